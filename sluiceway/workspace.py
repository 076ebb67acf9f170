"""Helpers for intermediate storage that survives executor loss, and for running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by ``materialize`` to its folder. Only these DataFrames can be released.
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="sluiceway-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(purpose: str) -> str:
    """Generate a folder, table or database name that is unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/{generate_unique_name(purpose)}"


def _delete_materialized_folder(spark: SparkSession, folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path under the shared folder and delete the folder on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        _delete_materialized_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame backed by those files.

    Like a checkpoint, this truncates the lineage and survives executor loss. Parquet also gives
    downstream steps column pruning and accurate size statistics for join planning.
    """
    folder = new_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            _delete_materialized_folder(df.sparkSession, folder)


def materialize_measuring(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and evaluate the aggregate ``measure`` over them in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Override session settings and restore the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle.

    Waits for all actions to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
