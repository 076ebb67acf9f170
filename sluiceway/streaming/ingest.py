"""Watch a folder for CSV files, and clean and publish their rows as they arrive."""

import re
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluiceway.functions.cells import quoted
from sluiceway.sources.csv_records import read_csv_records
from sluiceway.sources.filesystem import TIMEOUT_SECONDS, POLL_SECONDS
from sluiceway.sources.outside_files import (
    IS_CLEAN,
    IS_MALFORMED,
    QUARANTINE_COLUMNS,
    VALIDATION_COLUMNS,
    validate_records,
    raise_on_wrong_header,
    wrong_header_file,
)
from sluiceway.sources.versions import VersionedDataset
from sluiceway.streaming.queries import start_query

# A larger backlog is split across multiple micro-batches.
_FILES_PER_BATCH = 10_000

_LISTING_COLUMNS = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


class FileIngest:
    """Appends the clean rows of each new CSV file (with header) in ``input_dir`` to a Parquet folder, exactly once.

    The stream only lists the files, so a large file can be read by multiple tasks. Each micro-batch is
    published as one version containing both its clean rows and its malformed records.
    A header mismatch fails the job before any data from that micro-batch is published.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, schema: StructType, root: str
    ) -> None:
        self._spark = spark
        self._inbox = input_dir
        self._schema = schema
        self._root = root
        output_schema = f"{schema.toDDL()}, {VALIDATION_COLUMNS}"
        self._published = VersionedDataset(spark, f"{root}/published", output_schema)

    def start(self, poll_seconds: float | None = None) -> StreamingQuery:
        """Start or resume the ingestion query."""
        reader = self._spark.readStream.option("maxFilesPerTrigger", _FILES_PER_BATCH)
        files_df = reader.load(self._inbox, "binaryFile", _LISTING_COLUMNS).select(
            "path"
        )
        return start_query(
            files_df.writeStream.foreachBatch(self._ingest), self._root, poll_seconds
        )

    def watch(
        self,
        poll_seconds: float = POLL_SECONDS,
        patience_seconds: float = TIMEOUT_SECONDS,
    ) -> None:
        """Ingest until the stream is idle for ``patience_seconds``; raise ``TimeoutError`` if no file arrived."""
        query = self.start(poll_seconds)
        last_seen_batch_id = None
        idle_since = time.monotonic()
        try:
            while not query.awaitTermination(poll_seconds):
                is_busy = query.status["isDataAvailable"] or query.lastProgress is None
                batch_ids = [
                    progress.batchId
                    for progress in query.recentProgress
                    if "addBatch" in progress.durationMs
                ]
                max_batch_id = max(batch_ids, default=last_seen_batch_id)
                if is_busy or max_batch_id != last_seen_batch_id:
                    last_seen_batch_id, idle_since = max_batch_id, time.monotonic()
                elif time.monotonic() - idle_since >= patience_seconds:
                    break
        finally:
            query.stop()
        if last_seen_batch_id is None:
            raise TimeoutError(
                f"No file arrived in {self._inbox} within {patience_seconds} seconds"
            )

    def read(self) -> DataFrame:
        """Return all clean rows published so far."""
        return (
            self._published.read_versions()
            .filter(IS_CLEAN)
            .select(*map(quoted, self._schema.names))
        )

    def quarantined(self) -> DataFrame:
        """Return each malformed record in full, with its source file, record number and rejection reason."""
        return (
            self._published.read_versions()
            .filter(IS_MALFORMED)
            .selectExpr(*QUARANTINE_COLUMNS)
        )

    def _ingest(self, files_df: DataFrame, batch_id: int) -> None:
        # Spark treats every path as a glob pattern, so escape glob metacharacters.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in files_df.collect()
        ]
        if paths and not self._published.is_complete(batch_id):
            header_check = Observation()
            validated_df = validate_records(
                read_csv_records(self._spark, paths), self._schema
            ).filter("_outcome != 'incomplete'")
            self._published.write(
                validated_df.observe(header_check, wrong_header_file().alias("wrong")),
                batch_id,
            )
            raise_on_wrong_header(header_check.get["wrong"], self._schema)
            self._published.complete(batch_id)
