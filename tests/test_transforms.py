"""Tests for cleaning, casting, routing and constraint checks."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType

from sluiceway.operators import transforms
from sluiceway.operators.routing import route_by_random_split, route_by_value
from tests.support import collect_sorted_rows, table


def test_cleaning_drops_rows_with_missing_values_and_is_idempotent(spark):
    rows = [
        ("ok", 1.0),
        (" ", float("inf")),
        ("NA", 1.0),
        ("", 1.0),
        (None, 1.0),
        ("ok", float("nan")),
        ("ok", None),
    ]
    clean_df = transforms.drop_incomplete(
        table(spark, rows, "`unit.name` STRING, price DOUBLE")
    )
    assert (
        collect_sorted_rows(clean_df)
        == collect_sorted_rows(transforms.drop_incomplete(clean_df))
        == [(" ", float("inf")), ("ok", 1.0)]
    )


def test_casts_truncate_toward_zero_and_preserve_column_order(spark):
    rows = [("2001.0", -2.9, "a"), ("80k", 1e30, "b"), ("1000", 999.9, "c")]
    df = table(spark, rows, "x STRING, y DOUBLE, z STRING")
    cast_df = transforms.cast_columns(df, {"y": LongType(), "x": LongType()})
    assert collect_sorted_rows(cast_df) == [
        (1000, 999, "c"),
        (2001, -2, "a"),
        (None, None, "b"),
    ]
    assert collect_sorted_rows(
        transforms.cast_columns(df, {"x": LongType()}, below=2001).select("x").dropna()
    ) == [(1000,)]


def test_steps_apply_in_order(spark):
    df = table(spark, [(1, None), (2, "red")], "id INT, color STRING")
    drop_color = partial(transforms.drop_columns, columns=["color"])
    add_doubled_id = partial(
        transforms.derive_column, name="twice", expression="id * 2"
    )
    assert collect_sorted_rows(
        transforms.apply_steps(
            df, [transforms.drop_incomplete, drop_color, add_doubled_id]
        )
    ) == [(2, 4)]
    assert collect_sorted_rows(
        transforms.apply_steps(df, [drop_color, transforms.drop_incomplete])
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    "step",
    [
        partial(transforms.drop_columns, columns=["id", "colour"]),
        partial(transforms.cast_columns, types={"colour": LongType()}),
        partial(transforms.filter_equals, column="colour", value="red"),
        partial(transforms.group_count, keys=["colour"]),
    ],
)
def test_unknown_column_raises_error(spark, step):
    with pytest.raises(transforms.UnknownColumnError, match="colour"):
        step(spark.range(1))


def test_batches_are_unioned_by_column_name(spark):
    batches = [
        table(spark, [(1, "a")], "id INT, name STRING"),
        table(spark, [("b", 1)], "city STRING, id INT"),
    ]
    assert collect_sorted_rows(transforms.union_by_name(batches)) == [
        (1, "a", None),
        (1, None, "b"),
    ]


def test_counts_exclude_null_keys_and_sort_ties_by_code_point(spark):
    countries_df = table(
        spark,
        [(name,) for name in ["b", "é", "B", "z", "z", None, None, None]],
        "country STRING",
    )
    counts_df = transforms.sort_descending(
        transforms.group_count(countries_df, ["country"], "n"), "n", ["country"]
    )
    assert counts_df.collect() == [("z", 2), ("B", 1), ("b", 1), ("é", 1)]


def test_routes_match_exactly_and_a_literal_routes_all_rows(spark):
    df = table(spark, [("C",), ("E",), ("c",), (None,)], "choice STRING")
    routes = {"C": "left", "E": "right"}
    assert collect_sorted_rows(route_by_value(df, col("choice"), routes)) == [
        ("C", "left"),
        ("E", "right"),
    ]
    assert [row.route for row in route_by_value(df, lit("E"), routes).collect()] == [
        "right"
    ] * 4
    assert route_by_value(df, lit("unset"), routes).isEmpty()


def test_random_split_is_balanced_and_depends_only_on_seed_and_key(spark):
    def get_first_split_ids(df, seed):
        return {
            row.id
            for row in route_by_random_split(df, "id", seed, ("h", "t"))
            .filter("destination = 'h'")
            .collect()
        }

    keys_df = spark.range(10_000)
    assert abs(len(get_first_split_ids(keys_df, 1)) - 5000) < 250
    assert get_first_split_ids(keys_df, 1) == get_first_split_ids(
        keys_df.repartition(3), 1
    )
    assert (
        abs(
            len(get_first_split_ids(keys_df, 1) & get_first_split_ids(keys_df, 2))
            - 2500
        )
        < 250
    )
