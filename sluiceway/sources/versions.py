"""Datasets that are published as numbered versions."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from sluiceway.functions.cells import quoted
from sluiceway.functions.literals import create_literal_df
from sluiceway.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from sluiceway.sources.filesystem import FileSystem, safe_overwrite

_MANIFEST = "_manifest.json"

# Gzipped CSV with a header row. No parallelism is lost, since uncompressed files are also read by one task each.
GZIP_CSV = "csv.gz"

_WRITE_OPTIONS = {
    "csv": WRITE_OPTIONS,
    GZIP_CSV: WRITE_OPTIONS
    | {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"},
}


class VersionNotFoundError(LookupError):
    """The requested version does not exist or was never committed."""


class VersionedDataset:
    """A directory with one ``version=N`` subdirectory of CSV or Parquet files per version.

    A version is committed once its manifest exists, and the manifest is written last. Readers see only
    committed versions, so an interrupted write is invisible and can be retried safely.
    Concurrent writers are not supported.

    ``file_format`` is ``parquet``, ``csv`` or ``csv.gz``. Either CSV format can read versions written in the other.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = "csv" if file_format == GZIP_CSV else file_format
        self._write_options = _WRITE_OPTIONS.get(file_format, {})
        self._partition_by = list(partition_by)
        self._files = FileSystem(spark, root)

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.root}/version={version}"

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return self._numbers(f"{self.root}/version=*/{_MANIFEST}")

    def latest(self) -> int | None:
        """Return the latest committed version or ``None``, using one listing regardless of the version count."""
        return next(
            filter(self.is_complete, reversed(self._numbers(f"{self.root}/version=*"))),
            None,
        )

    def is_complete(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return self._files.exists(f"{self.folder(version)}/{_MANIFEST}")

    def details(self, version: int) -> dict[str, Any]:
        """Return the metadata stored in a version's manifest."""
        return self._files.read_json(f"{self.folder(version)}/{_MANIFEST}")

    def publish(
        self, df: DataFrame, version: int | None = None, **metadata: Any
    ) -> int:
        """Write and commit a version (the next one by default), overwriting any existing data in it."""
        if version is None:
            version = (self.latest() or 0) + 1
        if self.is_complete(version):
            with safe_overwrite(self.spark, self.folder(version)) as staging_path:
                self._write(df, staging_path)
                self._files.create_json(f"{staging_path}/{_MANIFEST}", metadata)
        else:
            self.write(df, version)
            self.complete(version, **metadata)
        return version

    def write(self, df: DataFrame, version: int) -> None:
        """Write the data files of an uncommitted version. Call ``complete`` to finish publishing it."""
        self._write(df, self.folder(version))

    def complete(self, version: int, **metadata: Any) -> None:
        """Commit a written version by creating its manifest, making it visible to readers."""
        self._files.create_json(f"{self.folder(version)}/{_MANIFEST}", metadata)

    def resolve(self, version: int | None = None) -> int:
        """Return the requested committed version (the latest by default), or raise ``VersionNotFoundError``."""
        if version is None:
            version = self.latest()
            if version is None:
                raise VersionNotFoundError(f"{self.root} has no complete version")
        elif not self.is_complete(version):
            state = (
                "is unfinished"
                if self._files.exists(self.folder(version))
                else "does not exist"
            )
            raise VersionNotFoundError(f"Version {version} of {self.root} {state}")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read one committed version, the latest by default."""
        return self.read_versions([self.resolve(version)]).drop("version")

    def read_newest_or_empty(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if nothing has been published."""
        latest_version = self.latest()
        return self.read_versions(
            [] if latest_version is None else [latest_version]
        ).drop("version")

    def read_versions(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read several committed versions (all by default), with a ``version`` column."""
        resolved_versions = (
            self.versions() if versions is None else map(self.resolve, versions)
        )
        return self.read_folders(
            [self.folder(version) for version in resolved_versions]
        )

    def read_folders(self, paths: list[str]) -> DataFrame:
        """Read the given version or partition directories, with a ``version`` column."""
        schema = StructType([StructField("version", IntegerType()), *self.schema])
        if not paths:
            return create_literal_df(self.spark, [], schema.toDDL()).limit(0)
        reader = self.spark.read.options(
            basePath=self.root, **(READ_OPTIONS if self._format == "csv" else {})
        )
        return reader.load(paths, self._format, schema).select(
            *map(quoted, schema.names)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.select(*map(quoted, self.schema.names)).write.options(
            **self._write_options
        )
        writer.save(
            folder,
            self._format,
            "overwrite",
            self._partition_by or None,
            partitionOverwriteMode="static",
        )

    def _numbers(self, pattern: str) -> list[int]:
        return sorted(
            int(path.rpartition("/version=")[2].partition("/")[0])
            for path in self._files.glob(pattern)
        )
