"""Tests for workflow report edge cases, fallbacks for oversized groups, and forecast accuracy."""

from math import log1p
from statistics import mean

import pytest

from sluiceway.plans.sql import seconds_between
from sluiceway.plans.workflows import sql
from sluiceway.plans.workflows.critical_path import critical_paths
from sluiceway.plans.workflows.deadlines import sla_misses
from sluiceway.plans.workflows.dependencies import audit_task_graphs
from sluiceway.plans.workflows.failures import failure_alerts, root_causes
from sluiceway.plans.workflows.forecasts import (
    DEFAULT_CUTOFF,
    sla_miss_risk,
    task_duration_forecast,
)
from sluiceway.plans.workflows.triggers import due_refreshes, pending_inputs
from sluiceway.sources.warehouse import read_tables
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    make_attempt,
    query_duckdb_rows,
    collect_sorted_rows,
    write_tables,
)

HOURLY_DAG = {"dag_id": "hourly", "schedule_minutes": 60, "default_sla_seconds": 100}
IS_PAST = f"execution_date < '{DEFAULT_CUTOFF}'"


def test_sla_deadlines_are_relative_to_run_start(spark, tmp_path):
    attempts = [
        make_attempt("on_the_dot", "success", ended=100),
        make_attempt("quick_but_late", "success", started=100, ended=100.5),
        make_attempt("own_sla", "success", ended=20),
        make_attempt("never_ends", "running"),
        make_attempt("rerun_by_hand", "success", ended=50),
        make_attempt("rerun_by_hand", "failed", ended=500, try_number=2),
        make_attempt("skipped_at_last", "failed", ended=500),
        make_attempt("skipped_at_last", "skipped", try_number=2),
        make_attempt("unscheduled", "running", dag_id="manual"),
    ]
    dags = [HOURLY_DAG, {"dag_id": "manual", "default_sla_seconds": 1}]
    tasks = [{"dag_id": "hourly", "task_id": "own_sla", "sla_seconds": 5}]
    data_dir = write_tables(
        tmp_path, task_attempts=attempts * 2, dags=dags, dag_tasks=tasks
    )

    def get_misses(as_of):
        sla_misses(spark, data_dir, as_of, f"{tmp_path}/misses")
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/misses").select(
                "task_id", "sla_level", "late_seconds"
            )
        )

    assert get_misses(make_timestamp(100)) == [
        ("own_sla", "task", 15.0),
        ("quick_but_late", "dag", 0.5),
    ]
    assert get_misses(make_timestamp(130))[0] == ("never_ends", "dag", 30.0)


def test_alerts_only_on_final_failure_with_retries_exhausted(spark, tmp_path):
    attempts = [
        make_attempt("will_retry", "failed"),
        make_attempt("rescued", "failed", try_number=2),
        make_attempt("rescued", "success", try_number=3),
        *[make_attempt("load", "failed", try_number=2)] * 2,
    ]
    data_dir = write_tables(
        tmp_path,
        task_attempts=attempts,
        dags=[HOURLY_DAG | {"alert_email": "team@alerts.example"}],
    )
    body = "DAG: hourly\nTask: load\nExecution Date: 2024-01-20 00:00:00+00:00"
    assert collect_sorted_rows(failure_alerts(spark, data_dir)) == [
        (
            "hourly",
            make_timestamp(),
            "load",
            2,
            "team@alerts.example",
            "Failed for Task: load",
            body,
        )
    ]


def test_refresh_requires_all_inputs_and_consumes_all_pending_updates(spark, tmp_path):
    updates = [
        (update_id, dataset, None, make_timestamp(update_id), None)
        for update_id, dataset in enumerate("AABBAA")
    ]
    inputs_by_dag = {"both": ["A", "B", "A", None], "starved": ["B", "C"]}
    dags = [
        {"dag_id": dag_id, "trigger_datasets": datasets}
        for dag_id, datasets in inputs_by_dag.items()
    ]
    data_dir = write_tables(tmp_path, dataset_updates=updates * 2, dags=dags)
    tables = read_tables(spark, data_dir, "dags", "dataset_updates")
    assert collect_sorted_rows(due_refreshes(*tables)) == [
        ("both", 1, 2, make_timestamp(2), 3),
        ("both", 2, 4, make_timestamp(4), 2),
    ]
    assert collect_sorted_rows(pending_inputs(*tables)) == [
        ("both", "A", 1, make_timestamp(5), 1, 2),
        ("both", "B", 0, make_timestamp(3), 1, 2),
        ("starved", "B", 2, make_timestamp(3), 1, 2),
        ("starved", "C", 0, None, 1, 2),
    ]


@pytest.mark.parametrize(
    "report, tables, limit, statement",
    [
        (critical_paths, ["task_attempts", "dag_tasks"], 3, sql.RUN_CRITICAL_PATH),
        (root_causes, ["task_attempts", "dag_tasks"], 1, sql.FAILURE_ROOT_CAUSES),
        (audit_task_graphs, ["dag_tasks"], 4, sql.TASK_DEPENDENCY_LEVELS),
        (due_refreshes, ["dags", "dataset_updates"], 10, sql.DATASET_TRIGGER_RUNS),
        (pending_inputs, ["dags", "dataset_updates"], 10, sql.DATASET_PENDING_INPUTS),
    ],
    ids=["critical_paths", "root_causes", "task_graphs", "refreshes", "pending_inputs"],
)
@pytest.mark.parametrize("inputs", ["sample", "odd"])
def test_oversized_group_fallback_matches_reference_sql(
    spark, request, inputs, report, tables, limit, statement
):
    data_dir = request.getfixturevalue(inputs)
    assert_matches_sql(
        report(*read_tables(spark, data_dir, *tables), limit), data_dir, statement
    )


def test_sla_miss_risk_beats_base_rate_on_holdout_runs(spark, sample):
    [(base_rate,)] = query_duckdb_rows(
        sample, f"SELECT avg(missed::INT) FROM {sql.ASSESSED} WHERE {IS_PAST}"
    )
    risks = collect_sorted_rows(sla_miss_risk(spark, sample))
    holdout_sql = f"SELECT dag_id, execution_date, task_id, missed FROM {sql.ASSESSED} WHERE NOT {IS_PAST}"
    assert [row[:4] for row in risks] == query_duckdb_rows(sample, holdout_sql)
    assert all(0 <= risk <= 1 for *_, risk in risks)
    brier_score = mean((risk - missed) ** 2 for *_, missed, risk in risks)
    assert brier_score < 0.85 * mean(
        (base_rate - missed) ** 2 for *_, missed, _ in risks
    )


def test_duration_forecast_beats_median_baseline_on_holdout_runs(spark, sample):
    durations_sql = f"""(SELECT DISTINCT dag_id, execution_date, task_id, try_number,
                     {seconds_between("started_at", "ended_at")} AS took
                 FROM task_attempts WHERE state = 'success' AND ended_at >= started_at)"""
    [(median_duration,)] = query_duckdb_rows(
        sample, f"SELECT median(took) FROM {durations_sql} WHERE {IS_PAST}"
    )
    forecasts = collect_sorted_rows(task_duration_forecast(spark, sample))
    assert [row[:5] for row in forecasts] == query_duckdb_rows(
        sample, f"FROM {durations_sql} WHERE NOT {IS_PAST}"
    )
    mean_abs_log_error = mean(
        abs(log1p(predicted) - log1p(actual)) for *_, actual, predicted in forecasts
    )
    assert mean_abs_log_error < 0.3 * mean(
        abs(log1p(median_duration) - log1p(actual)) for *_, actual, _ in forecasts
    )


@pytest.mark.parametrize(
    "history, risk, duration",
    [([], 0.5, 0), ([make_attempt("old", "success", ended=200)], 1, 200)],
)
def test_forecasts_for_unseen_tasks_have_no_target_leakage(
    spark, tmp_path, history, risk, duration
):
    duration_by_run = {1000: 1, 2000: 999}
    holdout_attempts = [
        make_attempt(
            "new", "success", started=run, ended=run + duration_by_run[run], run=run
        )
        for run in duration_by_run
    ]
    data_dir = write_tables(
        tmp_path, task_attempts=history + holdout_attempts, dags=[HOURLY_DAG]
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            sla_miss_risk(spark, data_dir, make_timestamp(500))
        )
    ] == [(False, risk), (True, risk)]
    forecasts = collect_sorted_rows(
        task_duration_forecast(spark, data_dir, make_timestamp(500))
    )
    assert [row[4:] for row in forecasts] == [(1, duration), (999, duration)]
