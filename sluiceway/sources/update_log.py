"""Update events that notify waiting consumers when a dataset has been published."""

from collections.abc import Mapping
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from sluiceway.sources.filesystem import FileSystem
from sluiceway.workspace import generate_unique_name

_COLUMNS = "dataset STRING, version BIGINT, updated_at TIMESTAMP"


class UpdateLog:
    """An append-only log of dataset updates, stored as a directory with one small JSON file per entry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._files = FileSystem(spark, path)

    def announce(self, dataset: str, version: int | None = None) -> None:
        """Record that ``dataset`` has been published. Recording the same version again is a no-op."""
        self.announce_together({dataset: version})

    def announce_together(self, versions: Mapping[str, int | None]) -> None:
        """Record updates to several datasets atomically, so that consumers see all of them or none."""
        digest = sha256(repr(sorted(versions.items())).encode()).hexdigest()
        entry_path = f"{self._path}/{generate_unique_name('unversioned') if None in versions.values() else digest}.json"
        if not self._files.exists(entry_path):
            now = datetime.now(UTC).isoformat()
            updates = [
                {"dataset": name, "version": version, "updated_at": now}
                for name, version in versions.items()
            ]
            self._files.create_json(entry_path, updates)

    def read(self) -> DataFrame:
        """Read all update events recorded so far."""
        return self._spark.read.schema(_COLUMNS).json(self._path)

    def stream(self) -> DataFrame:
        """Read the update events as a stream, which can be started before the first event is written."""
        return self._spark.readStream.schema(_COLUMNS).json(f"{self._path}/*.json")
