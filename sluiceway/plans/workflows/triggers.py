"""Dataset trigger reports: due refreshes, pending inputs, and the input versions each run read.

A refresh becomes due once every input of a DAG has been updated since its previous refresh, and
it consumes all of those updates. Updates are ordered by timestamp, then by ID.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit, sort_array, struct

from sluiceway.functions.times import seconds_between
from sluiceway.operators.as_of import count_as_of, latest_as_of
from sluiceway.operators.graphs import distances
from sluiceway.operators.groups import apply_by_group_size
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import add_row_numbers, running_total
from sluiceway.plans.workflows.dependencies import get_dag_inputs
from sluiceway.plans.workflows.task_runs import RUN_KEY
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import materialize

MAX_COLLECTED_UPDATES_PER_DAG = 2000

_ORDER_COLUMNS = ["updated_at", "update_id"]

# Sentinel age for the position before the first update. Age is a descending row number: the latest update is 1.
_START_SENTINEL = 2**63 - 1

# Folds over one DAG's sorted updates, accumulating the ready inputs, the pending update count and
# the refreshes. Once all inputs are ready, it appends a refresh and resets the other two fields.
_REPLAY_LOG = """
    aggregate(
        log,
        CAST(struct(array(), 0, array()) AS STRUCT<
            ready: ARRAY<INT>,
            waiting: BIGINT,
            refreshes: ARRAY<STRUCT<update_id: BIGINT, due_at: TIMESTAMP, updates_used: BIGINT>>>),
        (state, next) -> if(
            size(array_union(state.ready, array(next.input_no))) < required_inputs,
            struct(array_union(state.ready, array(next.input_no)) AS ready, state.waiting + 1 AS waiting,
                   state.refreshes AS refreshes),
            struct(array() AS ready, 0L AS waiting,
                   array_append(state.refreshes, struct(
                       next.update_id AS update_id, next.updated_at AS due_at, state.waiting + 1 AS updates_used
                   )) AS refreshes)),
        state -> state.refreshes)"""


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.select("dataset", *_ORDER_COLUMNS).distinct()


def _get_input_update_stats(dags: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each DAG input with its update count (``updates``) and latest update timestamp."""
    update_stats = updates.groupBy("dataset").agg(
        expr("count(*) AS updates"), expr("max(updated_at) AS last_updated_at")
    )
    return materialize(
        skewed_join(get_dag_inputs(dags), update_stats, ["dataset"], "left").fillna(
            0, "updates"
        )
    )


def _filter_input_updates(updates: DataFrame, inputs: DataFrame) -> DataFrame:
    return skewed_join(
        updates, inputs.select("dataset").distinct(), ["dataset"], "left_semi"
    )


def _replay_updates(inputs: DataFrame, updates: DataFrame) -> DataFrame:
    """Find refreshes for DAGs with few updates by collecting the updates into one array and replaying them in order."""
    return (
        skewed_join(inputs, _filter_input_updates(updates, inputs), ["dataset"])
        .groupBy("dag_id", "required_inputs")
        .agg(sort_array(collect_list(struct(*_ORDER_COLUMNS, "input_no"))).alias("log"))
        .selectExpr("dag_id", f"posexplode({_REPLAY_LOG}) AS (offset, refresh)")
        .selectExpr("dag_id", "offset + 1L AS refresh_no", "refresh.*")
    )


def _find_single_input_refreshes(inputs: DataFrame, updates: DataFrame) -> DataFrame:
    """Find refreshes for single-input DAGs, where every update triggers a refresh."""
    updates_with_count = updates.selectExpr("*", "1L AS updates_used")
    numbered_updates = running_total(
        updates_with_count, ["dataset"], _ORDER_COLUMNS, "updates_used", "refresh_no"
    )
    return skewed_join(
        numbered_updates, inputs, ["dataset"], keys_like=updates
    ).selectExpr(
        "dag_id", "refresh_no", "update_id", "updated_at AS due_at", "updates_used"
    )


def _build_refresh_edges(inputs: DataFrame, update_log: DataFrame) -> DataFrame:
    """Build edges from the start sentinel and each candidate refresh to the next refresh, using ``age`` as the node ID.

    A refresh is triggered either by an update of the DAG's least frequently updated input (an anchor) or by
    another input's first update after an anchor. Cost therefore scales with the number of anchors, regardless
    of how often the other inputs are updated.
    """

    def find_next_update_per_input(positions: DataFrame) -> DataFrame:
        next_positions = positions.selectExpr("*", "source - 1 AS age")
        probes = skewed_join(
            next_positions, inputs.select("dag_id", "dataset"), ["dag_id"]
        )
        return latest_as_of(
            probes,
            update_log.selectExpr("*", "age AS target"),
            ["dataset"],
            ["age"],
            "target",
        )

    least_updated_inputs = inputs.groupBy("dag_id").agg(
        expr("min(struct(updates, dataset)).dataset AS dataset")
    )
    anchors = skewed_join(update_log, least_updated_inputs, ["dataset"]).selectExpr(
        "dag_id", "age AS source"
    )
    anchor_successors = (
        find_next_update_per_input(anchors).select("dag_id", "target").dropna()
    )
    start_nodes = least_updated_inputs.select("dag_id", lit(_START_SENTINEL))
    candidates = materialize(
        anchors.union(anchor_successors).union(start_nodes).distinct()
    )
    next_refresh = expr("if(count(target) = count(*), min(target), NULL) AS target")
    return materialize(
        find_next_update_per_input(candidates)
        .groupBy("dag_id", "source")
        .agg(next_refresh)
        .dropna()
    )


def _with_updates_used(
    refreshes: DataFrame, inputs: DataFrame, update_log: DataFrame
) -> DataFrame:
    """Add ``updates_used``: the cumulative input update count at each refresh minus that at the previous refresh."""
    probes = skewed_join(refreshes, inputs.select("dag_id", "dataset"), ["dag_id"])
    cumulative_counts = (
        count_as_of(probes, update_log, ["dataset"], _ORDER_COLUMNS, "used")
        .groupBy("dag_id", "refresh_no", *_ORDER_COLUMNS)
        .agg(F.sum("used").alias("used"))
    )
    previous_counts = cumulative_counts.selectExpr(
        "dag_id", "refresh_no + 1 AS refresh_no", "used AS used_before"
    )
    return cumulative_counts.join(
        previous_counts, ["dag_id", "refresh_no"], "left"
    ).selectExpr(
        "dag_id",
        "refresh_no",
        "update_id",
        "updated_at AS due_at",
        "used - coalesce(used_before, 0) AS updates_used",
    )


def _find_refreshes_by_traversal(inputs: DataFrame, updates: DataFrame) -> DataFrame:
    """Find refreshes for any DAG by traversing the refresh edges from the start sentinel."""
    update_log = add_row_numbers(
        updates, [desc(name) for name in _ORDER_COLUMNS], "age"
    )
    refresh_path = distances(
        _build_refresh_edges(inputs, update_log),
        ["dag_id"],
        from_origin=f"source = {_START_SENTINEL}",
    )
    refreshes = refresh_path.selectExpr(
        "dag_id", "bigint(hops) AS refresh_no", "target AS age"
    )
    return _with_updates_used(
        skewed_join(refreshes, update_log.drop("dataset"), ["age"]), inputs, update_log
    )


def _find_large_dag_refreshes(inputs: DataFrame, updates: DataFrame) -> DataFrame:
    """Find refreshes for DAGs with too many updates to collect into one array."""
    single_input = inputs.filter("required_inputs = 1")
    multi_input = inputs.filter("required_inputs > 1")
    refreshes = _find_single_input_refreshes(
        single_input, _filter_input_updates(updates, single_input)
    )
    if multi_input.isEmpty():
        return refreshes
    return refreshes.unionByName(
        _find_refreshes_by_traversal(
            multi_input, _filter_input_updates(updates, multi_input)
        )
    )


def _find_refreshes(
    inputs: DataFrame, updates: DataFrame, gather_up_to: int
) -> DataFrame:
    group_sizes = inputs.groupBy("dag_id").agg(F.sum("updates").alias("count"))
    small_group_fn = partial(_replay_updates, updates=updates)
    large_group_fn = partial(_find_large_dag_refreshes, updates=updates)
    return apply_by_group_size(
        inputs, ["dag_id"], gather_up_to, small_group_fn, large_group_fn, group_sizes
    )


def due_refreshes(
    dags: DataFrame,
    updates: DataFrame,
    gather_up_to: int = MAX_COLLECTED_UPDATES_PER_DAG,
) -> DataFrame:
    """Return each DAG's refreshes with their sequence number, triggering update, and consumed update count."""
    update_log = _deduplicate_updates(updates)
    return _find_refreshes(
        _get_input_update_stats(dags, update_log), update_log, gather_up_to
    )


def pending_inputs(
    dags: DataFrame,
    updates: DataFrame,
    gather_up_to: int = MAX_COLLECTED_UPDATES_PER_DAG,
) -> DataFrame:
    """Count unconsumed updates per DAG and input, and the number of each DAG's inputs that have any.

    Single-input DAGs consume every update immediately, so their refreshes do not need to be computed.
    """
    update_log = _deduplicate_updates(updates)
    inputs = _get_input_update_stats(dags, update_log)
    last_refreshes = (
        _find_refreshes(inputs.filter("required_inputs > 1"), update_log, gather_up_to)
        .groupBy("dag_id")
        .agg(
            expr("max_by(due_at, refresh_no) AS updated_at"),
            expr("max_by(update_id, refresh_no) AS update_id"),
        )
    )
    return (
        count_as_of(
            inputs.join(last_refreshes, "dag_id", "left"),
            update_log,
            ["dataset"],
            _ORDER_COLUMNS,
            "used",
        )
        .withColumn(
            "pending_updates", expr("if(required_inputs = 1, 0, updates - used)")
        )
        .withColumn(
            "ready_inputs",
            expr("int(count_if(pending_updates > 0) OVER (PARTITION BY dag_id))"),
        )
        .select(
            "dag_id",
            "dataset",
            "pending_updates",
            "last_updated_at",
            "ready_inputs",
            "required_inputs",
        )
    )


def dataset_trigger_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive from the update log when each consumer DAG's inputs had all been updated."""
    return due_refreshes(*read_tables(spark, data_dir, "dags", "dataset_updates"))


def dataset_pending_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input readiness for each consumer DAG, e.g. "1 of 2 datasets updated"."""
    return pending_inputs(*read_tables(spark, data_dir, "dags", "dataset_updates"))


def missed_dataset_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report due refreshes with no matching dataset-triggered run, along with the DAG's next run time.

    A run matches a refresh if its execution date is at or after the due time and before the next refresh is due.
    """
    attempts, dags, updates = read_tables(
        spark, data_dir, "task_attempts", "dags", "dataset_updates"
    )
    refreshes = materialize(due_refreshes(dags, updates))
    next_refreshes = refreshes.selectExpr(
        "dag_id", "refresh_no - 1 AS refresh_no", "due_at AS next_due_at"
    )
    # Negate the timestamps so that the backward as-of join finds the next run.
    probes = refreshes.selectExpr("*", "-unix_micros(due_at) AS countdown")
    runs = attempts.filter("run_type = 'dataset'").selectExpr(
        "dag_id",
        "-unix_micros(execution_date) AS countdown",
        "execution_date AS next_run_at",
    )
    return (
        latest_as_of(probes, runs, ["dag_id"], ["countdown"], "next_run_at")
        .join(next_refreshes, ["dag_id", "refresh_no"], "left")
        .filter("next_run_at IS NULL OR next_run_at >= next_due_at")
        .select("dag_id", "update_id", "due_at", "next_run_at")
    )


def run_input_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's latest update and its age as of each dataset-triggered run's execution date."""
    attempts, dags, updates = read_tables(
        spark, data_dir, "task_attempts", "dags", "dataset_updates"
    )
    triggered_runs = attempts.filter("run_type = 'dataset'").select(*RUN_KEY)
    inputs = get_dag_inputs(dags).select("dag_id", "dataset")
    run_inputs = skewed_join(
        triggered_runs.distinct(), inputs, ["dag_id"], keys_like=triggered_runs
    )
    update_struct = struct("update_id", "version", "updated_at").alias("seen")
    update_log = updates.select(
        "dataset", col("updated_at").alias("execution_date"), update_struct
    )
    age_seconds = seconds_between("seen.updated_at", "execution_date").alias(
        "age_seconds"
    )
    return latest_as_of(
        run_inputs, update_log, ["dataset"], ["execution_date"], "seen"
    ).select(*RUN_KEY, "dataset", "seen.update_id", "seen.version", age_seconds)
