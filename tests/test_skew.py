"""Tests that skew-aware operators match standard windows and joins without creating an oversized partition."""

from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from sluiceway.operators.as_of import count_as_of, latest_as_of
from sluiceway.operators.joins import inner_join, skewed_join
from sluiceway.operators.ordered import (
    forward_fill,
    preceding_max,
    add_row_numbers,
    running_total,
)
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.workspace import session_settings
from tests.support import (
    LARGE_SCALE_SETTINGS,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

ORDERED_WINDOW = "PARTITION BY key ORDER BY time, id"


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "24"}
    ):
        yield


@pytest.fixture
def events(spark):
    """Build skewed events: half share one key and a quarter have a null key. Times have ties, and some blocks have no mark."""
    return spark.range(12_000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 301 END AS key",
        "id * 7919 % 3 AS time",
        "id % 7 - 3 AS amount",
        "if(id % 1999 = 5, id, NULL) AS mark",
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_row_numbers_follow_sort_order_without_gaps(events):
    numbered_df = add_row_numbers(events, [desc("time"), "id"], "number", start=-5)
    sorted_rows = sorted(events.collect(), key=lambda row: (-row.time, row.id))
    assert collect_sorted_rows(numbered_df.select("number", "id")) == [
        (number, row.id) for number, row in enumerate(sorted_rows, -5)
    ]
    assert add_row_numbers(events.limit(0), ["id"], "number").isEmpty()


def test_running_total_matches_window_across_blocks(events):
    totals_df = running_total(events, ["key"], ["time", "id"], "amount", "total")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        events.withColumn("total", expr(f"sum(amount) OVER ({ORDERED_WINDOW})"))
    )
    assert max_partition_share(totals_df) < 0.2


def test_preceding_max_matches_window_across_blocks(events):
    window_spec = f"{ORDERED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    max_df = preceding_max(events, ["key"], ["time", "id"], "mark", "greatest")
    assert collect_sorted_rows(max_df) == collect_sorted_rows(
        events.withColumn("greatest", expr(f"max(mark) OVER ({window_spec})"))
    )


@pytest.mark.parametrize("own_row", [True, False])
def test_forward_fill_propagates_across_all_null_blocks(events, own_row):
    filled_df = forward_fill(
        events, ["key"], ["time", "id"], "mark", "last", own_row=own_row
    )
    window_spec = f"{ORDERED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if own_row else '1 PRECEDING'}"
    assert collect_sorted_rows(filled_df) == collect_sorted_rows(
        events.withColumn("last", expr(f"last(mark, true) OVER ({window_spec})"))
    )
    assert max_partition_share(filled_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, events, how):
    lookup_df = spark.range(400).selectExpr("int(id % 200) AS key", "id AS detail")
    assert collect_sorted_rows(
        skewed_join(events, lookup_df, ["key"], how)
    ) == collect_sorted_rows(events.join(lookup_df, "key", how))


def test_skewed_join_distributes_hot_key_with_aggregated_lookup(events):
    lookup_df = events.groupBy("key").count()
    assert max_partition_share(events.join(lookup_df, "key", "left")) >= 0.5
    assert max_partition_share(skewed_join(events, lookup_df, ["key"], "left")) < 0.15


def test_small_lookup_is_broadcast_instead_of_salted(spark, events):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        small_plan, large_plan = (
            get_physical_plan(
                skewed_join(events, spark.range(size).toDF("key"), ["key"])
            )
            for size in (10, 10**7)
        )
    assert "BroadcastHashJoin" in small_plan and "_salt" not in small_plan
    assert "_salt" in large_plan


def test_skewed_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="full"):
        skewed_join(events, events, ["key"], "full")


def test_inner_join_suffixes_duplicate_columns_and_supports_null_safe_keys(spark):
    left_df = table(
        spark, [(1, "a"), (1, "b"), (None, "c"), (2, "d")], "id INT, name STRING"
    )
    right_df = table(spark, [(10, 1), (11, None), (12, 3)], "id INT, owner BIGINT")
    joined_df = inner_join(left_df, right_df, "id", "owner")
    assert joined_df.columns == ["id_x", "name", "id_y", "owner"]
    assert collect_sorted_rows(joined_df) == [(1, "a", 10, 1), (1, "b", 10, 1)]
    null_safe_df = inner_join(left_df, right_df, "id", "owner", nulls_match=True)
    assert collect_sorted_rows(null_safe_df) == [
        *collect_sorted_rows(joined_df),
        (None, "c", 11, None),
    ]


def test_as_of_lookups_include_exact_matches(spark):
    entries = [("a", 10, "x"), ("a", 20, "y"), ("a", 20, "z"), ("b", 5, "w")]
    log_df = table(spark, entries, "key STRING, at INT, value STRING")
    probes_df = table(
        spark,
        [("a", 9), ("a", 10), ("a", 19), ("a", 20), ("c", 99)],
        "key STRING, at INT",
    )
    assert dict(
        latest_as_of(probes_df, log_df, ["key"], ["at"], "value")
        .select("at", "value")
        .collect()
    ) == {
        9: None,
        10: "x",
        19: "x",
        20: "z",
        99: None,
    }
    assert dict(
        count_as_of(probes_df, log_df, ["key"], ["at"], "n").select("at", "n").collect()
    ) == {
        9: 0,
        10: 1,
        19: 1,
        20: 3,
        99: 0,
    }


def test_repartitions_only_sources_with_too_few_files(spark, tmp_path):
    def create_parquet_source(num_files):
        spark.range(100_000, numPartitions=num_files).selectExpr(
            "md5(string(id))"
        ).write.parquet(f"{tmp_path}/{num_files}")
        return spark.read.parquet(f"{tmp_path}/{num_files}")

    single_file_df = create_parquet_source(1)
    multi_file_df = create_parquet_source(spark.sparkContext.defaultParallelism)
    assert (
        repartition_for_parallelism(single_file_df).rdd.getNumPartitions() > 1
        and repartition_for_parallelism(single_file_df)
        .exceptAll(single_file_df)
        .isEmpty()
    )
    assert repartition_for_parallelism(multi_file_df) is multi_file_df


def test_as_of_probes_with_same_key_and_time_are_spread_across_partitions(spark):
    probes_df = spark.range(6000).selectExpr("id", "'a' AS key", "1 AS at")
    counts_df = count_as_of(
        probes_df,
        table(spark, [("a", 1), ("a", 2)], "key STRING, at INT"),
        ["key"],
        ["at"],
        "n",
    )
    assert (
        counts_df.filter("n = 1").count() == 6000
        and max_partition_share(counts_df) < 0.2
    )
