"""Tests for profiling and previewing arbitrary tables, including scan counts."""

import pytest

from sluiceway.operators.profile import preview, profile_table
from sluiceway.sources.warehouse import read_table
from tests.support import get_physical_plan, collect_sorted_rows, table


def test_profile_supports_arbitrary_schemas(spark):
    rows = [
        (2, "b", None, 1.5),
        (1, "", None, float("nan")),
        (3, "B", None, 1.5),
        (4, "é", None, None),
    ]
    profile_df = profile_table(
        table(spark, rows, "id INT, `it's a.b` STRING, cell STRING, x DOUBLE"),
        "id",
        listed=2,
    )
    assert collect_sorted_rows(profile_df) == [
        (1, "id", "int", 0, 4, "1, 2", True),
        (2, "it's a.b", "str", 1, 3, "B, b", True),
        (3, "cell", "str", 4, 0, "", False),
        (4, "x", "float", 1, 2, "1.5, NaN", False),
    ]


def test_profile_lists_columns_of_empty_table(spark):
    assert collect_sorted_rows(profile_table(spark.range(0), "id")) == [
        (1, "id", None, 0, 0, "", False)
    ]


def test_profile_uses_constant_scan_count_and_partial_top_k(spark, sample):
    cars_df = read_table(spark, sample, "car_details")
    narrow_plan, wide_plan = (
        get_physical_plan(
            profile_table(cars_df, "row_id", cars_df.columns[:num_columns])
        )
        for num_columns in (2, 13)
    )
    assert narrow_plan.count("FileScan") == wide_plan.count("FileScan")
    assert "row_number(), 100, Partial" in wide_plan


@pytest.mark.parametrize(
    "size, shown",
    [(0, []), (3, [1, 2, 3]), (7, range(1, 8)), (11, {*range(1, 12)} - {6})],
)
def test_preview_returns_head_and_tail_without_duplicates(spark, size, shown):
    df = spark.range(size).selectExpr("10 * (id + 1) AS key").repartition(3)
    assert collect_sorted_rows(preview(df, "key")) == [
        (position, 10 * position) for position in sorted(shown)
    ]
