"""Dependency graph analysis for tasks, DAGs and datasets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.operators.graphs import (
    LINKS_PER_ROW,
    closure,
    connected_groups,
    descendant_counts,
    levels,
)
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.transforms import union_by_name
from sluiceway.plans.workflows.task_runs import build_task_edges
from sluiceway.sources.warehouse import read_table, read_tables
from sluiceway.workspace import materialize, run_concurrently


def get_dag_inputs(dags: DataFrame) -> DataFrame:
    """Return one row per DAG and distinct trigger ``dataset``, with its ``input_no`` out of ``required_inputs``."""
    dag_inputs = dags.selectExpr(
        "dag_id", "array_distinct(array_compact(trigger_datasets)) AS inputs"
    )
    return dag_inputs.selectExpr(
        "dag_id",
        "size(inputs) AS required_inputs",
        "posexplode(inputs) AS (input_no, dataset)",
    )


def get_dag_outputs(dag_tasks: DataFrame) -> DataFrame:
    """Return one row per DAG and distinct ``dataset`` updated by its tasks."""
    return dag_tasks.selectExpr(
        "dag_id", "explode(array_compact(outlets)) AS dataset"
    ).distinct()


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all direct and transitive dependencies between datasets, with the minimum hop count."""
    dags, dag_tasks = read_tables(spark, data_dir, "dags", "dag_tasks")
    inputs = get_dag_inputs(dags).selectExpr("dag_id", "dataset AS source")
    edges = skewed_join(
        get_dag_outputs(dag_tasks).withColumnRenamed("dataset", "target"),
        inputs,
        ["dag_id"],
    )
    return closure(edges).toDF("upstream_dataset", "downstream_dataset", "hops")


def dag_dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of DAGs that share datasets and so must be paused or moved together."""
    dags, dag_tasks = read_tables(spark, data_dir, "dags", "dag_tasks")
    known_dag_outputs = skewed_join(
        get_dag_outputs(dag_tasks), dags.select("dag_id"), ["dag_id"], "left_semi"
    )
    edges = get_dag_inputs(dags).select("dag_id", "dataset").union(known_dag_outputs)
    members = connected_groups(edges, "dag_id", "dataset")
    groups = members.groupBy("label").agg(
        expr("min(dag_id) AS group_id"), expr("count(*) AS group_size")
    )
    return (
        dags.select("dag_id")
        .join(skewed_join(members, groups, ["label"]), "dag_id", "left")
        .selectExpr(
            "dag_id",
            "coalesce(group_id, dag_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def audit_task_graphs(
    dag_tasks: DataFrame, links_per_row: int = LINKS_PER_ROW
) -> DataFrame:
    """Return each task's ``level`` and its ``descendants`` and ``unknown_upstream`` counts.

    ``level`` is null for tasks in or downstream of a cycle.
    """
    known_tasks = dag_tasks.selectExpr(
        "dag_id", "task_id AS source", "true AS is_listed"
    )
    edges = materialize(
        skewed_join(
            build_task_edges(dag_tasks), known_tasks, ["dag_id", "source"], "left"
        )
    )
    valid_edges = edges.filter("is_listed")
    metric_jobs = [
        partial(metric_fn, valid_edges, ["dag_id"], links_per_row)
        for metric_fn in (levels, descendant_counts)
    ]
    depths, descendants = run_concurrently(dag_tasks.sparkSession, metric_jobs)
    task_metrics = [
        dag_tasks.selectExpr(
            "dag_id", "task_id", "0 AS level", "false AS after_circle"
        ),
        depths.selectExpr(
            "dag_id", "target AS task_id", "level", "level IS NULL AS after_circle"
        ),
        descendants.selectExpr("dag_id", "source AS task_id", "descendants"),
        edges.filter("is_listed IS NULL").selectExpr(
            "dag_id", "target AS task_id", "source AS unknown"
        ),
    ]
    return (
        union_by_name(task_metrics)
        .groupBy("dag_id", "task_id")
        .agg(
            expr("if(bool_or(after_circle), NULL, max(level)) AS level"),
            expr("coalesce(sum(descendants), 0) AS descendants"),
            expr("int(count(unknown)) AS unknown_upstream"),
        )
    )


def task_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the task graphs: report task depths, descendant counts, dangling edges and cycles."""
    return audit_task_graphs(read_table(spark, data_dir, "dag_tasks"))
