"""Upserts and deletes on plain Parquet directories."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit
from pyspark.sql.types import StructType

from sluiceway.functions.times import MICROS_PER_DAY
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.sizes import is_auto_broadcastable
from sluiceway.operators.transforms import union_by_name
from sluiceway.sources.filesystem import FileSystem
from sluiceway.sources.versions import VersionedDataset

DELETED_COLUMN = "deleted"

# Suitable for a few gigabytes. Create larger tables with more buckets to keep the bucket size about the same.
DEFAULT_NUM_BUCKETS = 4


def partition_by_hash(column: str, num_buckets: int = DEFAULT_NUM_BUCKETS) -> str:
    """Return a SQL expression that partitions by the hash of a key column."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def partition_by_day(column: str) -> str:
    """Return a SQL expression that partitions by the UTC day of a timestamp key column."""
    return f"unix_micros({column}) div {MICROS_PER_DAY}"


class KeyedTable:
    """A merge-on-read table with one current row per key. Key columns must not be null.

    Each merge writes only its changes, as one version of a ``VersionedDataset``, so it is atomic for readers.
    Rows are partitioned by ``partition``, an integer SQL expression over key columns such as ``partition_by_day``
    or ``partition_by_hash``; an existing table keeps the expression it was created with. The manifest lists the
    versions in each partition. A lookup reads only the partitions containing its keys, and a partition that reaches
    ``fold_every`` versions is compacted independently. ``subpartition_by`` lists key columns to prune by.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition: str,
        subpartition_by: Sequence[str] = (),
        fold_every: int = 16,
    ) -> None:
        self._columns = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        storage_schema = f"{self._columns.toDDL()}, {DELETED_COLUMN} BOOLEAN, carried BOOLEAN, part BIGINT"
        self._changes = VersionedDataset(
            spark, root, storage_schema, partition_by=["part", *subpartition_by]
        )
        self._files = FileSystem(spark, root)
        self._keys = list(keys)
        self._partition = self.details().get("partition", partition)
        self._fold_every = fold_every

    def last_merge(self) -> int | None:
        """Return the ID of the latest committed merge, or ``None`` if there is none."""
        return self._changes.latest()

    def has_merged(self, merge_id: int) -> bool:
        """Return whether this merge, or a later one, has already been committed."""
        last_merge_id = self.last_merge()
        return last_merge_id is not None and merge_id <= last_merge_id

    def merge(self, changes: DataFrame, merge_id: int, **metadata: Any) -> None:
        """Upsert the rows of ``changes``, which must be unique by key.

        If there is a ``deleted`` column, keys for which it is true are deleted. Merge IDs must
        increase: a merge whose ID is at or below the last committed one is a no-op.
        """
        if self.has_merged(merge_id):
            return
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        df = self._with_part(changes).withColumn("version", lit(merge_id))
        partitions = self._live_parts()
        if to_compact := {
            part: partitions.pop(part)
            for part in list(partitions)
            if len(partitions[part]) >= self._fold_every
        }:
            df = self._newest(union_by_name([self._stored(to_compact), df]))
            df = df.filter(f"version = {merge_id} OR NOT {DELETED_COLUMN}")
        self._changes.write(
            df.withColumn("carried", col("version") != merge_id), merge_id
        )
        for partition_path in self._files.glob(
            f"{self._changes.folder(merge_id)}/part=*"
        ):
            partitions.setdefault(partition_path.rpartition("=")[2], []).append(
                merge_id
            )
        self._changes.complete(
            merge_id, parts=partitions, partition=self._partition, **metadata
        )

    def replace(
        self, outdated: DataFrame, current: DataFrame, merge_id: int, **metadata: Any
    ) -> None:
        """In a single merge, upsert ``current`` and delete the keys that appear only in ``outdated``."""
        upserts = current.selectExpr("*", f"false AS {DELETED_COLUMN}")
        deletes = outdated.selectExpr(*self._keys, f"true AS {DELETED_COLUMN}")
        has_upsert = bool_or(~col(DELETED_COLUMN)).over(Window.partitionBy(*self._keys))
        changes = (
            union_by_name([upserts, deletes])
            .withColumn("_stays", has_upsert)
            .filter(f"NOT ({DELETED_COLUMN} AND _stays)")
        )
        self.merge(changes, merge_id, **metadata)

    def details(self) -> dict[str, Any]:
        """Return the metadata recorded with the latest merge."""
        last_merge_id = self.last_merge()
        return {} if last_merge_id is None else self._changes.details(last_merge_id)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally semi-joined to ``matching``, whose key columns must determine the partition."""
        if matching is None:
            return self._visible(self._all_newest(self._live_parts()))
        partitions = self._parts_of(matching)
        stored = self._stored(partitions)
        if partitions:
            stored = self._newest(
                skewed_join(stored, matching.distinct(), matching.columns, "left_semi")
            )
        return self._visible(stored)

    def read_parts_of(self, keys: DataFrame) -> DataFrame:
        """Read all current rows in the partitions containing ``keys``, for callers that join on those keys anyway."""
        return self._visible(self._all_newest(self._parts_of(keys)))

    def changes(self, merge_id: int) -> DataFrame:
        """Return the rows changed by one merge, with their ``deleted`` flag."""
        return (
            self._changes.read(merge_id)
            .filter("NOT carried")
            .select(*self._columns.names, DELETED_COLUMN)
        )

    def _with_part(self, df: DataFrame) -> DataFrame:
        """Add the partition column, first casting keys to the table's types so that equal keys hash the same."""
        typed_keys = {
            key: col(key).cast(self._columns[key].dataType)
            for key in self._keys
            if key in df.columns
        }
        return df.withColumns(typed_keys).withColumn(
            "part", expr(f"bigint({self._partition})")
        )

    def _live_parts(self) -> dict[str, list[int]]:
        return self.details().get("parts", {})

    def _parts_of(self, keys: DataFrame) -> dict[str, list[int]]:
        partitions = self._live_parts()
        partition_ids = (
            self._with_part(keys).selectExpr("collect_set(string(part))").first()[0]
            if partitions
            else []
        )
        return {part: partitions[part] for part in partition_ids if part in partitions}

    def _visible(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(f"NOT {DELETED_COLUMN}").select(*self._columns.names)

    def _stored(self, partitions: Mapping[str, Sequence[int]]) -> DataFrame:
        get_path = self._changes.folder
        return self._changes.read_folders(
            [
                f"{get_path(version)}/part={part}"
                for part in partitions
                for version in partitions[part]
            ]
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("_newest", latest_version)
            .filter("version = _newest")
            .drop("_newest")
        )

    def _all_newest(self, partitions: Mapping[str, Sequence[int]]) -> DataFrame:
        """Read the latest row per key, without a shuffle if the deltas on each partition's base version are small."""
        stored = self._stored(partitions)
        if all(len(versions) == 1 for versions in partitions.values()):
            return stored
        deltas = self._stored(
            {part: versions[1:] for part, versions in partitions.items()}
        ).select(*self._keys, "version")
        if not is_auto_broadcastable(deltas):
            return self._newest(stored)
        same_key = " AND ".join(f"stored.{key} = later.{key}" for key in self._keys)
        is_superseded = expr(f"{same_key} AND stored.version < later.version")
        return stored.alias("stored").join(
            deltas.alias("later"), is_superseded, "left_anti"
        )
