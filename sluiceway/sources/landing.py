"""Files from the landing zone, as a table with one row per file."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.sources.warehouse import read_table


def landed_files(
    spark: SparkSession, data_dir: str, file_format: str, dataset: str | None = None
) -> DataFrame:
    """Read the archived files, filtered by format and optionally by dataset."""
    files = read_table(spark, data_dir, "landed_files")
    files = files.filter(files.file_format == file_format)
    return repartition_for_parallelism(
        files if dataset is None else files.filter(files.dataset == dataset)
    )
