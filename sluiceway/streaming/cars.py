"""Incrementally update the three car tables from a stream of listings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from sluiceway.functions.cells import is_complete
from sluiceway.functions.choices import map_value
from sluiceway.operators.constraints import check_rows
from sluiceway.plans.cars.layout import CAR_TABLE, TABLE_OF_CONDITION
from sluiceway.sources.keyed_table import (
    DEFAULT_NUM_BUCKETS,
    KeyedTable,
    partition_by_hash,
)
from sluiceway.sources.versions import VersionedDataset
from sluiceway.sources.warehouse import CAR_COLUMNS
from sluiceway.streaming.queries import start_foreach_batch
from sluiceway.workspace import cached, run_concurrently

# Cars with an unmapped condition are kept in this partition as tombstones, so an older listing cannot restore them.
_WITHDRAWN = "withdrawn"

_LISTING_COLUMNS = ["batch_no", "row_id", *CAR_TABLE.names]
_VALIDATION_COLUMNS = "is_clean BOOLEAN, violations ARRAY<STRUCT<column_name: STRING, rule: STRING, cell: STRING>>"


class LiveCarTables:
    """Maintains the latest valid listing per registration in the table for its condition.

    The tables are partitions of one keyed table, so a car whose condition changes moves between
    tables in a single atomic merge. The result is independent of arrival order.
    """

    def __init__(
        self, spark: SparkSession, root: str, num_buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        self._root = root
        schema = f"batch_no INT, row_id BIGINT, {CAR_TABLE.schema.toDDL()}"
        keys = ["target", "registration"]
        partitioning = partition_by_hash("registration", num_buckets)
        self._tables = KeyedTable(
            spark,
            f"{root}/tables",
            f"target STRING, {schema}",
            keys,
            partitioning,
            ["target"],
        )
        self._quarantine = VersionedDataset(
            spark, f"{root}/quarantine", f"{schema}, {_VALIDATION_COLUMNS}"
        )

    def start(
        self, listings: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query over ``listings``."""
        validated_df = check_rows(
            listings.withColumn("is_clean", is_complete(CAR_COLUMNS)), CAR_TABLE
        )
        return start_foreach_batch(
            validated_df, "append", self._apply, self._root, poll_seconds
        )

    def read(self, table_name: str | None = None) -> DataFrame:
        """Return the cars in one table, or in all three, with the table name in ``target``."""
        targets = (
            list(TABLE_OF_CONDITION.values()) if table_name is None else [table_name]
        )
        return (
            self._tables.read()
            .filter(col("target").isin(targets))
            .select("target", *CAR_TABLE.names)
        )

    def quarantined(self) -> DataFrame:
        """Return the listings that were incomplete or violated a constraint."""
        return self._quarantine.read_versions().drop("version")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            invalid_df = batch_df.filter("NOT (is_clean AND fits)")
            valid_df = batch_df.filter("is_clean AND fits")
            writes = [
                partial(self._quarantine.publish, invalid_df, batch_id),
                partial(self._merge, valid_df, batch_id),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    def _merge(self, listings: DataFrame, batch_id: int) -> None:
        existing_df = self._tables.read(matching=listings.select("registration"))
        latest_df = (
            listings.select(*_LISTING_COLUMNS)
            .union(existing_df.select(*_LISTING_COLUMNS))
            .groupBy("registration")
            .agg(F.max(struct(*_LISTING_COLUMNS)).alias("newest"))
            .select("newest.*")
            .withColumn(
                "target",
                coalesce(
                    map_value(col("condition"), TABLE_OF_CONDITION), lit(_WITHDRAWN)
                ),
            )
        )
        self._tables.replace(existing_df, latest_df, batch_id)
