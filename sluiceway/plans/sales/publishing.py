"""Producers: drop incomplete rows from a source and publish the rest for consumers."""

from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when
from pyspark.sql.types import StructType

from sluiceway.functions.cells import quoted
from sluiceway.functions.literals import create_literal_df
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.operators.transforms import union_with_labels, drop_incomplete
from sluiceway.sources.csv_files import read_csv, write_csv, write_csv_copies
from sluiceway.sources.filesystem import require_sources_outside_outputs, wait_for_path
from sluiceway.sources.outside_files import (
    IS_CLEAN,
    validate_source,
    copy_clean_records,
    is_parquet,
    read_source,
)
from sluiceway.sources.update_log import UpdateLog
from sluiceway.sources.versions import GZIP_CSV, VersionedDataset
from sluiceway.sources.warehouse import (
    PURCHASE_COLUMNS,
    list_batch_numbers,
    read_table,
    get_table_path,
)
from sluiceway.workspace import cached, new_folder, run_concurrently

_DESTINATIONS = ("local", "mirror")


def get_quarantine_path(output: str) -> str:
    """Return the path for malformed source records quarantined while publishing to ``output``."""
    return f"{output.rstrip('/')}_quarantine"


def publish_clean(
    spark: SparkSession,
    source: str,
    output: str,
    schema: StructType,
    updates: UpdateLog | None = None,
    mirrors: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the CSV at ``output`` and any ``mirrors`` with the clean rows of ``source``, and return those rows.

    Malformed records go to ``get_quarantine_path(output)``. A failed run leaves the previous output intact.
    The update is logged only after the write, so consumers never start on a partially written dataset.
    """
    require_sources_outside_outputs(
        spark, [source], [output, get_quarantine_path(output), *mirrors]
    )
    if mirrors or is_parquet(source):
        rows = read_source(spark, source, schema, get_quarantine_path(output))
        write_csv_copies(drop_incomplete(rows), [output, *mirrors])
    else:
        copy_clean_records(spark, source, schema, output, get_quarantine_path(output))
    if updates is not None:
        updates.announce(output)
    return read_csv(spark, output, schema)


def publish_with_ledger(
    spark: SparkSession,
    source: str,
    output: str,
    schema: StructType,
    updates: UpdateLog | None = None,
) -> DataFrame:
    """Publish a manually edited CSV as ``publish_clean`` does, and return a per-record audit report.

    The report has each record's ``file``, ``record_no`` and ``outcome``: ``ragged`` and ``bad_number`` are quarantined,
    ``incomplete`` is dropped, and ``published`` includes its values. Here "inf" is treated as an invalid number.
    """
    require_sources_outside_outputs(
        spark, [source], [output, get_quarantine_path(output)]
    )
    validated = validate_source(
        spark, source, schema, get_quarantine_path(output), infinities=False
    )
    is_clean = expr(IS_CLEAN)
    write_csv(validated.filter(is_clean).select(*map(quoted, schema.names)), output)
    if updates is not None:
        updates.announce(output)
    outcome = when(is_clean, "published").otherwise(col("_outcome")).alias("outcome")
    values = [when(is_clean, col(quoted(name))).alias(name) for name in schema.names]
    return validated.select(
        col("_file").alias("file"),
        col("_record_no").alias("record_no"),
        outcome,
        *values,
    )


def publish_version(
    rows: DataFrame,
    destinations: Sequence[VersionedDataset],
    updates: UpdateLog,
    version: int | None = None,
    **metadata: Any,
) -> int:
    """Publish the clean ``rows`` to every destination under the same version, then log the update.

    ``version`` defaults to the one after the latest version common to all destinations, so an interrupted
    publish is completed rather than skipped. The first destination identifies the dataset in the update log.
    """
    if version is None:
        version = max(_get_common_versions(destinations), default=0) + 1
    with cached(
        drop_incomplete(rows).select(*destinations[0].schema.names)
    ) as clean_rows:
        run_concurrently(
            rows.sparkSession,
            [
                partial(dest.publish, clean_rows, version, **metadata)
                for dest in destinations
            ],
        )
    updates.announce(destinations[0].root, version)
    return version


def publish_batches(
    records: DataFrame, destinations: Sequence[VersionedDataset], updates: UpdateLog
) -> None:
    """Publish a cumulative snapshot of the clean rows for each batch, with versions numbered from 1.

    Versions already complete at a destination are skipped, so a restart never overwrites them. Rows are
    cleaned once, and missing versions are written concurrently but committed in order.
    """
    batches = dict(enumerate(list_batch_numbers(records), start=1))
    pending = {
        version: [dest for dest in destinations if not dest.is_complete(version)]
        for version in batches
    }
    with cached(repartition_for_parallelism(drop_incomplete(records))) as clean_rows:
        snapshots = {
            version: clean_rows.filter(f"batch_no <= {batch_no}")
            for version, batch_no in batches.items()
        }
        writes = [
            partial(dest.write, snapshots[version], version)
            for version in batches
            for dest in pending[version]
        ]
        run_concurrently(records.sparkSession, writes)
    for version, batch_no in batches.items():
        for dest in pending[version]:
            dest.complete(version, batch_no=batch_no)
        updates.announce(destinations[0].root, version)


def _get_common_versions(destinations: Sequence[VersionedDataset]) -> set[int]:
    return set.intersection(*[set(dest.versions()) for dest in destinations])


def describe_purchase_versions(dataset: VersionedDataset) -> DataFrame:
    """Compute control totals from each complete version's files: row count, distinct products and total quantity."""
    version_batches = [
        (version, dataset.details(version)["batch_no"])
        for version in dataset.versions()
    ]
    versions = create_literal_df(
        dataset.spark, version_batches, "version INT, batch_no INT"
    )
    totals = (
        dataset.read_versions()
        .groupBy("version")
        .agg(
            count("*").alias("row_count"),
            count_distinct("product_name").alias("products"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    return versions.join(totals, "version", "left").fillna(0)


def versioned_purchases_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait for the purchases, publish one version per batch locally and to a mirror, and return their control totals.

    The CSV files are compressed because each version is a full snapshot and is stored twice.
    """
    wait_for_path(spark, get_table_path(data_dir, "product_purchases"))
    root = new_folder(spark, "purchase_versions")
    local, mirror = (
        VersionedDataset(spark, f"{root}/{name}", PURCHASE_COLUMNS, GZIP_CSV)
        for name in _DESTINATIONS
    )
    purchases = read_table(spark, data_dir, "product_purchases")
    publish_batches(purchases, [local, mirror], UpdateLog(spark, f"{root}/updates"))
    summaries = dict(
        zip(_DESTINATIONS, map(describe_purchase_versions, [local, mirror]))
    )
    return union_with_labels(summaries, "destination").selectExpr(
        "version", "* EXCEPT (version)"
    )
