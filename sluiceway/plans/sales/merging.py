"""Incremental table loads, applied one batch at a time.

Each batch is committed atomically under its ``batch_no``. Loads are idempotent,
and an interrupted job resumes from the first unprocessed batch.
"""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, max_by, struct

from sluiceway.operators.ordered import add_row_numbers
from sluiceway.operators.transforms import drop_incomplete
from sluiceway.sources.keyed_table import (
    DEFAULT_NUM_BUCKETS,
    KeyedTable,
    partition_by_hash,
)
from sluiceway.sources.versions import VersionedDataset
from sluiceway.sources.warehouse import (
    CUSTOMER_COLUMNS,
    TABLE_SCHEMAS,
    iter_batches,
    read_table,
    save_table,
)
from sluiceway.workspace import new_folder

_DETAIL_COLUMNS = ["name", "email", "ip_address", "city", "country"]


def get_latest_customers_per_batch(customers: DataFrame) -> DataFrame:
    """Return the latest clean row per customer and batch, with its attributes in the ``details`` struct."""
    latest_details = max_by(struct(*_DETAIL_COLUMNS), "row_id").alias("details")
    return drop_incomplete(customers).groupBy("id", "batch_no").agg(latest_details)


def open_customer_table(
    spark: SparkSession, root: str, num_buckets: int = DEFAULT_NUM_BUCKETS
) -> KeyedTable:
    """Open the table that stores the current row for each customer ID."""
    schema = f"{CUSTOMER_COLUMNS.toDDL()}, first_batch_no INT, last_batch_no INT"
    return KeyedTable(spark, root, schema, ["id"], partition_by_hash("id", num_buckets))


def merge_customers(customers: DataFrame, table: KeyedTable) -> None:
    """Upsert the customers from each unprocessed batch into ``table``."""
    for batch_no, batch in iter_batches(customers, after=table.last_merge()):
        existing = table.read(matching=batch.select("id")).select(
            "id", "first_batch_no"
        )
        changes = (
            get_latest_customers_per_batch(batch)
            .join(existing, "id", "left")
            .selectExpr(
                "id",
                "details.*",
                "coalesce(first_batch_no, batch_no) AS first_batch_no",
                "batch_no AS last_batch_no",
            )
        )
        table.merge(changes, batch_no)


def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all customer batches into a new table and return each customer's current row."""
    table = open_customer_table(spark, new_folder(spark, "customers"))
    merge_customers(read_table(spark, data_dir, "customer_info"), table)
    return table.read()


def save_customer_history(customers: DataFrame, output: str) -> DataFrame:
    """Save SCD Type 2 customer history, with each row valid from its batch until the batch that changes it.

    The input is deduplicated to one row per customer and batch before the window is applied.
    """
    customer_window = Window.partitionBy("id").orderBy("batch_no")
    history = (
        get_latest_customers_per_batch(customers)
        .withColumn("before", lag("details").over(customer_window))
        .filter("details IS DISTINCT FROM before")
        .withColumn("valid_to", lead("batch_no").over(customer_window))
        .selectExpr("id", "details.*", "batch_no AS valid_from", "valid_to")
    )
    return save_table(history, output)


def customer_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's change history across batches to support point-in-time queries."""
    return save_customer_history(
        read_table(spark, data_dir, "customer_info"),
        new_folder(spark, "customer_history"),
    )


def open_keyed_purchase_table(spark: SparkSession, root: str) -> VersionedDataset:
    """Open the append-only purchase table with the surrogate key ``purchase_key``; each version stores one batch."""
    return VersionedDataset(
        spark,
        root,
        f"{TABLE_SCHEMAS['product_purchases'].toDDL()}, purchase_key BIGINT",
    )


def append_with_surrogate_keys(purchases: DataFrame, table: VersionedDataset) -> None:
    """Append the clean rows of each new batch, assigning consecutive surrogate keys in arrival order."""
    last_batch_no = table.latest()
    last_key = (
        0
        if last_batch_no is None
        else table.read_versions().agg(F.max("purchase_key")).first()[0] or 0
    )
    for batch_no, batch in iter_batches(purchases, after=last_batch_no):
        observation = Observation()
        keyed_batch = add_row_numbers(
            drop_incomplete(batch), ["row_id"], "purchase_key", start=last_key + 1
        )
        table.publish(
            keyed_batch.observe(observation, count("*").alias("rows")), batch_no
        )
        last_key += observation.get["rows"]


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to all clean purchases, batch by batch, and return the stored keys."""
    table = open_keyed_purchase_table(spark, new_folder(spark, "keyed_purchases"))
    append_with_surrogate_keys(read_table(spark, data_dir, "product_purchases"), table)
    return table.read_versions().select("row_id", "batch_no", "id", "purchase_key")
