"""Reports on the producers, consumers and versions of datasets shared between workflows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from sluiceway.operators.constraints import with_first_holder
from sluiceway.operators.ordered import preceding_max
from sluiceway.operators.transforms import union_by_name
from sluiceway.plans.workflows.dependencies import get_dag_inputs, get_dag_outputs
from sluiceway.sources.warehouse import read_table, read_tables
from sluiceway.workspace import materialize


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the producers, consumers and updates of every dataset in the DAG definitions or update log.

    If a dataset has no updates, its consumers are never triggered.
    """
    dags, dag_tasks, updates = read_tables(
        spark, data_dir, "dags", "dag_tasks", "dataset_updates"
    )
    references = [
        get_dag_outputs(dag_tasks).selectExpr("dataset", "dag_id AS producer"),
        get_dag_inputs(dags).selectExpr("dataset", "dag_id AS consumer"),
        updates.select("dataset", "update_id", "version", "updated_at").distinct(),
    ]
    return (
        union_by_name(references)
        .groupBy("dataset")
        .agg(
            expr("count(producer) AS producers"),
            expr("count(consumer) AS consumers"),
            expr("count(update_id) AS updates"),
            expr("max(updated_at) AS last_updated_at"),
            expr("max(version) AS highest_version"),
        )
    )


def dataset_version_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates whose version is not the dataset's previous highest version plus one.

    An ``unset`` or ``repeated`` version means that a published snapshot cannot be addressed or was
    overwritten. A ``skipped`` version means that an update was lost or will arrive late, flagged as ``backwards``.
    """
    updates = read_table(spark, data_dir, "dataset_updates").select(
        "update_id", "dataset", "updated_at", "version"
    )
    fault_expr = """
        CASE WHEN version IS NULL THEN 'unset'
             WHEN first_use IS NOT NULL THEN 'repeated'
             WHEN version < highest_before THEN 'backwards'
             WHEN version - 1 > highest_before THEN 'skipped'
        END AS fault"""
    order_by = ["updated_at", "update_id"]
    with_previous_max = materialize(
        preceding_max(
            updates.distinct(), ["dataset"], order_by, "version", "highest_before"
        )
    )
    keyed = with_previous_max.withColumns(
        {"snapshot": struct("dataset", "version"), "place": struct(*order_by)}
    )
    classified = with_first_holder(keyed, "snapshot", "place", "first_use").selectExpr(
        *with_previous_max.columns, fault_expr
    )
    return classified.filter("fault IS NOT NULL")
