"""Path listing and small control files on any file system that Spark supports (local, HDFS, S3, ...)."""

import json
import time
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import product
from typing import Any

from pyspark.sql import SparkSession

from sluiceway.workspace import generate_unique_name

POLL_SECONDS = 5
TIMEOUT_SECONDS = 600


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def exists(self, pattern: str) -> bool:
        """Return whether a path exists, or any path matches a glob pattern."""
        return bool(self._files.globStatus(self._path(pattern)))

    def uri(self, path: str) -> str:
        """Return the fully qualified, normalized URI of a path."""
        return self._files.makeQualified(self._path(path)).toString()

    def holds_only_spark_output(self, path: str) -> bool:
        """Return whether a path is absent, or is a directory containing only Spark part files and markers."""
        directory = self._path(path)
        if not self._files.exists(directory):
            return True
        spark_files = self._files.globStatus(
            self._path(directory, "{part-*,_SUCCESS,_temporary,.*.crc}")
        )
        return len(spark_files) == len(self._files.listStatus(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        destination = self._path(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}")

    def read_json(self, path: str) -> dict[str, Any]:
        """Read and parse a JSON control file."""
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: dict[str, Any] | list) -> None:
        """Create a JSON control file atomically by writing a hidden temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/{generate_unique_name('.draft')}"
        stream = self._files.create(self._path(temp_path))
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"There is no file or folder at {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``path`` would delete anything other than previous Spark output."""
    if not FileSystem(spark, path).holds_only_spark_output(path):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it will not be replaced"
        )


@contextmanager
def drafting(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging path, which replaces ``path`` only if the ``with`` block succeeds.

    Nothing is deleted. The previous output is moved to the sibling directory ``_replaced``, from which it
    can be restored. Partial output from a failed block is left there too.
    """
    fs = FileSystem(spark, path)
    parent, _, name = fs.uri(path).rpartition("/")
    staging_path, backup_path = (
        f"{parent}/_replaced/{generate_unique_name(prefix)}"
        for prefix in (f"{name}_draft", name)
    )
    yield staging_path
    if fs.exists(path):
        fs.move(path, backup_path)
    try:
        fs.move(staging_path, path)
    except Exception:
        if fs.exists(backup_path):
            fs.move(backup_path, path)
        raise


def safe_overwrite(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Stage a single Spark write as ``drafting`` does, or write directly to ``path`` if it does not exist yet."""
    return (
        drafting(spark, path)
        if FileSystem(spark, path).exists(path)
        else nullcontext(path)
    )


def require_sources_outside_outputs(
    spark: SparkSession, sources: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise ``FileExistsError`` if an output path contains a source, which would be overwritten before being read."""
    prefixes = {
        path: f"{FileSystem(spark, path).uri(path)}/" for path in (*sources, *outputs)
    }
    for source, output in product(sources, outputs):
        if prefixes[source].startswith(prefixes[output]):
            raise FileExistsError(
                f"{output} holds the source {source}, so it will not be replaced"
            )


def wait_for_path(
    spark: SparkSession,
    path: str,
    poll_seconds: float = POLL_SECONDS,
    patience_seconds: float = TIMEOUT_SECONDS,
) -> None:
    """Poll until ``path`` exists, or raise ``TimeoutError`` after ``patience_seconds``."""
    fs = FileSystem(spark, path)
    deadline = time.monotonic() + patience_seconds
    while not fs.exists(path):
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"{path} did not appear within {patience_seconds} seconds"
            )
        time.sleep(poll_seconds)
