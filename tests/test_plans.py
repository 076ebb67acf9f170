"""Tests for Parquet predicate pushdown, column pruning and shuffle counts in report query plans."""

import re

import pytest
from pyspark.sql.functions import udf

from sluiceway.catalog import JOBS
from sluiceway.plans.access.audit import audit_events
from sluiceway.plans.workflows.deadlines import DEFAULT_AS_OF, assess_task_runs
from sluiceway.sources.warehouse import read_tables
from sluiceway.workspace import session_settings
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "job, pushed_filter, columns, shuffles",
    [
        (
            "login_counts",
            "EqualTo(action,login)",
            {"event_id", "ts", "user_id", "action"},
            3,
        ),
        ("route_rows", "In(condition,", {"row_id", "registration", "condition"}, 0),
        (
            "csv_column_profile",
            "EqualTo(file_format,csv)",
            {"file_id", "file_format", "content"},
            0,
        ),
        ("approx_active_users", "IsNotNull(user_id)", {"ts", "user_id", "action"}, 2),
        (
            "sla_miss_summary",
            "IsNotNull(schedule_minutes)",
            {"dag_id", "schedule_minutes", "default_sla_seconds"},
            2,
        ),
    ],
)
def test_report_pushes_down_filters_prunes_columns_and_limits_shuffles(
    spark, sample, job, pushed_filter, columns, shuffles
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS[job](spark, sample))
    [scan] = [line for line in plan.splitlines() if pushed_filter in line]
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) == columns
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "job, tables, options, passes",
    [
        (audit_events, ["access_log", "accounts", "role_grants"], {}, 3),
        (
            assess_task_runs,
            ["task_attempts", "dags", "dag_tasks"],
            {"as_of": DEFAULT_AS_OF},
            2,
        ),
    ],
)
def test_log_scan_count_is_bounded_without_broadcast_joins(
    spark, odd, as_if_huge, job, tables, options, passes
):
    log_df, *lookup_dfs = read_tables(spark, odd, *tables)
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    job(log_df.filter(count_rows_udf()), *lookup_dfs, **options).collect()
    assert 0 < rows_read.value <= passes * log_df.count()
