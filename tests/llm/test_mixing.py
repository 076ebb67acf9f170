"""Tests for source mixing: hand-computed targets, the sampling rate formula and rounding error."""

import math
from collections import defaultdict
from random import Random

import pytest

from sluiceway.llm.mixing import plan_mix, replicate_rows
from sluiceway.llm.queries import assign_source_weights
from tests.llm.brute_force import words
from tests.llm.corpora import (
    make_documents_df,
    collect_and_check_passthrough,
    make_edge_case_docs,
)
from tests.support import collect_sorted_rows, table

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in collect_and_check_passthrough(plan_df, ["size", "copies"]):
        rows_by_source[row.source].append(row)
    return rows_by_source


def generate_texts(rng, total_words):
    bounds = [
        0,
        *sorted(rng.sample(range(1, total_words), total_words // 50)),
        total_words,
    ]
    return ["w " * (stop - start) for start, stop in zip(bounds, bounds[1:])]


def test_tilted_rates_meet_redistributed_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    source_sizes = {
        "tiny": 1000,
        "small": 9000,
        "middle": 20_000,
        "hot": 60_000,
        "unwanted": 10_000,
    }
    rows = [
        (rng.randrange(10**9), text, source)
        for source, size in source_sizes.items()
        for text in generate_texts(rng, size)
    ]
    docs_df = make_documents_df(spark, rows, ", source STRING")
    weights_df = table(
        spark,
        [("tiny", 5), ("small", 2), ("middle", 2.5), ("hot", 1), ("absent", 9)],
        WEIGHTS_SCHEMA,
    )
    rows_by_source = group_by_source(plan_mix(docs_df, weights_df))

    # "tiny" hits its cap first, and redistributing its excess caps "small" too. "middle" and "hot" share 70,000 words.
    for source, target in {
        "tiny": 3000,
        "small": 27_000,
        "middle": 50_000,
        "hot": 20_000,
        "unwanted": 0,
    }.items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.6
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=25
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), rel=1e-5)
    assert (
        group_by_source(plan_mix(docs_df.repartition(7), weights_df)) == rows_by_source
    )


def test_edge_case_rows_get_uniform_rates_when_size_power_is_zero(spark, as_if_huge):
    rows = [(*doc, [None, "a"][len(doc[1] or "") % 2]) for doc in make_edge_case_docs()]
    weights_df = table(spark, [(None, 1), ("a", 1), ("a", None)], WEIGHTS_SCHEMA)
    plan_df = plan_mix(
        make_documents_df(spark, rows, ", source STRING"), weights_df, size_power=0
    )
    for source_rows in group_by_source(plan_df).values():
        assert [row.size for row in source_rows] == [
            len(words(row.text)) for row in source_rows
        ]
        assert (
            source_rows[0].source_size == sum(row.size for row in source_rows)
            and source_rows[0].target > 0
        )
        assert all(
            row.rate == pytest.approx(row.target / row.source_size if row.size else 0)
            for row in source_rows
        )
    assert collect_sorted_rows(replicate_rows(plan_df).select("position", "copy")) == [
        (position, copy)
        for position, copies in collect_sorted_rows(
            plan_df.select("position", "copies")
        )
        for copy in range(copies)
    ]


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = table(
        spark, [(name,) for name in ("é", None, "b", "B", "b", "a")], "source STRING"
    )
    assert collect_sorted_rows(assign_source_weights(docs_df)) == [
        ("B", 5),
        ("a", 2),
        ("b", 1),
        ("é", 5),
        (None, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [], ", source STRING")
    assert plan_mix(docs_df, assign_source_weights(docs_df)).isEmpty()
