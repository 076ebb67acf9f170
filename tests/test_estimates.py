"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

import pytest

from sluiceway.operators.sketches import frequent_values
from sluiceway.plans.access.activity import approx_active_users
from sluiceway.plans.quality.deliveries import (
    approx_distinct_counts,
    open_sketch_store,
    update_distinct_counts,
)
from sluiceway.plans.quality.profiles import approx_frequent_values
from sluiceway.plans.sql import unpivot_cells, seconds_between
from sluiceway.plans.workflows.deadlines import approx_task_finish_quantiles
from sluiceway.sources.warehouse import PURCHASE_COLUMNS
from tests.support import query_duckdb_rows, collect_sorted_rows, table


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def close_to(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_cumulative_distinct_counts_per_batch(spark, data_dir):
    exact_sql = f"""
        SELECT d.batch_no, column_name, count(*),
            count(DISTINCT cell) FILTER (cell != '' AND NOT (column_name = 'price' AND cell = 'nan'))
        FROM (SELECT DISTINCT batch_no FROM product_purchases) d
        JOIN ({unpivot_cells("product_purchases", PURCHASE_COLUMNS.names)}) c ON c.batch_no <= d.batch_no GROUP BY ALL"""
    expected = [
        (*row[:3], close_to(row[3])) for row in query_duckdb_rows(data_dir, exact_sql)
    ]
    assert collect_sorted_rows(approx_distinct_counts(spark, data_dir)) == expected


def test_distinct_counts_update_incrementally_from_stored_sketches(spark, tmp_path):
    def update(*rows):
        batch_df = table(spark, rows, "batch_no INT, price DOUBLE")
        return collect_sorted_rows(
            update_distinct_counts(
                batch_df, ["price"], open_sketch_store(spark, str(tmp_path))
            )
        )

    update((1, None), (1, float("nan")), (2, 0.0), (2, 1.5))
    expected = [(1, "price", 2, 0), (2, "price", 4, 2), (3, "price", 6, 3)]
    assert update((3, -0.0), (3, 2.5)) == update((3, 9.0)) == expected


def test_frequent_purchase_values(spark, data_dir):
    exact_sql = f"""
        SELECT column_name, cell, count(*), sum(count(*)) OVER (PARTITION BY column_name)::BIGINT
        FROM ({unpivot_cells("product_purchases", ["customer_id", "product_name"])})
        WHERE cell != '' GROUP BY column_name, cell"""
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_frequent_values(spark, data_dir))
    }
    for column, value, count, total in query_duckdb_rows(data_dir, exact_sql):
        if (column, value) in estimates:
            assert (
                count >= 0.004 * total
                and abs(estimates.pop((column, value)) - count) <= 0.001 * total
            )
        else:
            assert count < 0.005 * total
    assert not estimates


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 1000 < 5 THEN 'at' WHEN id % 1000 < 9 AND id > 1000 THEN 'below' ELSE string(id) END"
    df = spark.range(600_000, numPartitions=3).selectExpr(f"{value_expr} AS value")
    [row] = frequent_values(df, ["value"], 0.005, 0.001).collect()
    assert row.cell == "at" and abs(row.count_estimate - 3000) <= 300


def test_daily_and_weekly_active_users(spark, data_dir):
    exact_sql = """
        WITH seen AS (SELECT DISTINCT action, ts::DATE AS day, user_id FROM access_log WHERE user_id IS NOT NULL)
        SELECT d.action, d.day, count(DISTINCT user_id) FILTER (s.day = d.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT action, day FROM seen) d
        JOIN seen s ON s.action = d.action AND s.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
    expected = [
        (*row[:2], *map(close_to, row[2:]))
        for row in query_duckdb_rows(data_dir, exact_sql)
    ]
    assert collect_sorted_rows(approx_active_users(spark, data_dir)) == expected


def test_finish_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT dag_id, task_id, list(waited)
        FROM (SELECT dag_id, task_id, {seconds_between("execution_date", "min(ended_at)")} AS waited FROM task_attempts
              WHERE state = 'success' AND ended_at IS NOT NULL GROUP BY dag_id, task_id, execution_date)
        GROUP BY ALL"""
    estimates = collect_sorted_rows(approx_task_finish_quantiles(spark, data_dir))
    for row, (*task_key, values) in zip(
        estimates, query_duckdb_rows(data_dir, exact_sql), strict=True
    ):
        assert row[:3] == (*task_key, len(values))
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:]):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
