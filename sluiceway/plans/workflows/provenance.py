"""Trace the lineage and source data age of each dataset update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from sluiceway.functions.times import seconds_between
from sluiceway.operators.as_of import latest_as_of
from sluiceway.operators.graphs import origin_summaries
from sluiceway.operators.joins import skewed_join
from sluiceway.plans.workflows.dependencies import get_dag_inputs
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize


def build_lineage_edges(
    updates: DataFrame, dags: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Build edges to each update (``target``) from the input updates that its run read (``source``).

    The producing run is the producer's earliest run with a successful attempt ending exactly at the update time.
    Inputs are resolved as of its execution date, or just before the update if there is no such run.
    """
    successes = attempts.filter("state = 'success'").groupBy(
        "dag_id", col("ended_at").alias("updated_at")
    )
    runs = successes.agg(F.min("execution_date").alias("read_at"))
    update_inputs = skewed_join(
        updates.drop("dataset"),
        get_dag_inputs(dags).select("dag_id", "dataset"),
        ["dag_id"],
    )
    read_times = skewed_join(
        update_inputs, runs, ["dag_id", "updated_at"], "left", keys_like=updates
    ).selectExpr(
        "update_id AS target",
        "dataset",
        "least(unix_micros(read_at), unix_micros(updated_at) - 1) AS instant",
    )
    update_log = updates.selectExpr(
        "dataset", "unix_micros(updated_at) AS instant", "update_id AS source"
    )
    matched = latest_as_of(
        materialize(read_times), update_log, ["dataset"], ["instant"], "source"
    )
    return matched.select("source", "target").dropna()


def dataset_update_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each dataset update back to its root updates and report the age of the oldest source data."""
    update_log, dags, attempts = read_tables(
        spark, data_dir, "dataset_updates", "dags", "task_attempts"
    )
    updates = materialize(update_log.drop("version").distinct())
    edges = materialize(build_lineage_edges(updates, dags, attempts))
    nodes = updates.selectExpr(
        "update_id AS target", "dataset", "struct(updated_at, update_id) AS label"
    )
    root_summaries = origin_summaries(
        edges, nodes.join(edges, "target", "left_anti"), order=["dataset", "label"]
    )
    oldest_source = coalesce("least_label", "label")
    return nodes.join(root_summaries, "target", "left").select(
        "label.update_id",
        "dataset",
        expr("coalesce(origins, 1) AS sources"),
        oldest_source.update_id.alias("oldest_source_id"),
        seconds_between(oldest_source.updated_at, "label.updated_at").alias(
            "data_age_seconds"
        ),
        expr("coalesce(level, 0) AS depth"),
    )
