"""Incrementally maintain the customer-purchase join without a full rebuild for each batch."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.joins import skewed_join
from sluiceway.operators.transforms import drop_incomplete
from sluiceway.plans.sales.joining import TOTAL_PRICE
from sluiceway.plans.sales.merging import get_latest_customers_per_batch
from sluiceway.sources.keyed_table import (
    DEFAULT_NUM_BUCKETS,
    KeyedTable,
    partition_by_hash,
)
from sluiceway.sources.warehouse import align_batches, read_tables
from sluiceway.workspace import materialize, new_folder, release

_CUSTOMER_ATTRIBUTES_SCHEMA = "name STRING, email STRING, country STRING"
_PURCHASE_FIELDS = ["customer_id", "row_id", "product_name", "price", "quantity"]


class IncrementalJoin:
    """A materialized join of clean purchases with each customer's current name, email and country.

    Purchases of late-arriving customers are stored with null attributes and excluded from the result until
    the customer arrives. A batch rewrites only its own purchases and those of the customers it changes.
    """

    def __init__(
        self, spark: SparkSession, root: str, num_buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        purchase_schema = "customer_id BIGINT, row_id BIGINT, product_name STRING, price DOUBLE, quantity BIGINT"
        partitioning = partition_by_hash("customer_id", num_buckets)
        self._buyers = KeyedTable(
            spark,
            f"{root}/buyers",
            f"customer_id BIGINT, {_CUSTOMER_ATTRIBUTES_SCHEMA}",
            ["customer_id"],
            partitioning,
        )
        self._joined = KeyedTable(
            spark,
            f"{root}/joined",
            f"{purchase_schema}, {_CUSTOMER_ATTRIBUTES_SCHEMA}",
            ["customer_id", "row_id"],
            partitioning,
        )

    def apply(
        self, batch_no: int, customers: DataFrame | None, purchases: DataFrame
    ) -> None:
        """Merge one batch, skipping it if already merged. ``customers`` is None if the batch has no customers.

        The customer table is merged first. If the job fails before the joined table is merged,
        a retry resumes from the stored customer changes.
        """
        if self._joined.has_merged(batch_no):
            return
        affected = drop_incomplete(purchases).select(*_PURCHASE_FIELDS)
        if customers is not None:
            self._merge_buyers(batch_no, customers)
            changed_ids = self._buyers.changes(batch_no).select("customer_id")
            affected = affected.unionByName(
                self._joined.read(matching=changed_ids).select(*_PURCHASE_FIELDS)
            )
        affected = materialize(affected)
        customer_lookup = self._buyers.read_parts_of(affected)
        self._joined.merge(
            skewed_join(affected, customer_lookup, ["customer_id"], "left"), batch_no
        )
        release(affected)

    def apply_deliveries(self, customers: DataFrame, purchases: DataFrame) -> None:
        """Merge all unprocessed customer and purchase batches in order."""
        sources = {"customers": customers, "purchases": purchases}
        for batch_no, batch in align_batches(sources, after=self._joined.last_merge()):
            self.apply(
                batch_no,
                batch.get("customers"),
                batch.get("purchases", purchases.limit(0)),
            )

    def read(self) -> DataFrame:
        """Return the purchases that match a customer, with their total price."""
        matched = self._joined.read().filter("name IS NOT NULL")
        return matched.selectExpr(
            "row_id",
            "name",
            "email",
            "country",
            "product_name",
            "price",
            "quantity",
            f"{TOTAL_PRICE} AS total_price",
        )

    def waiting(self) -> DataFrame:
        """Return the purchases that have no matching customer yet."""
        return self._joined.read().filter("name IS NULL").select(*_PURCHASE_FIELDS)

    def _merge_buyers(self, batch_no: int, customers: DataFrame) -> None:
        """Upsert only the customers that are new or whose name, email or country changed."""
        incoming = get_latest_customers_per_batch(customers).selectExpr(
            "id AS customer_id", "details.name", "details.email", "details.country"
        )
        existing = self._buyers.read(matching=customers.selectExpr("id AS customer_id"))
        self._buyers.merge(
            incoming.join(existing, incoming.columns, "left_anti"), batch_no
        )


def incremental_customer_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all batches to a new materialized join and return its final state."""
    join = IncrementalJoin(spark, new_folder(spark, "incremental_join"))
    join.apply_deliveries(
        *read_tables(spark, data_dir, "customer_info", "product_purchases")
    )
    return join.read()
