"""Tests that compare the single-row and distributed graph operators with a reference breadth-first search."""

from collections import Counter, defaultdict
from random import Random

import pytest

from sluiceway.operators.graphs import (
    closure,
    connected_groups,
    descendant_counts,
    distances,
    distributed,
    levels,
)
from sluiceway.workspace import materialize_measuring
from tests.support import collect_sorted_rows, table

RNG = Random(3)

GRAPHS = {
    "deep": [(node, node + 1) for node in range(150)],
    "diamond": [(0, 1), (1, 2), (2, 3), (0, 3), (0, 3)],
    "own_parent": [(0, 1), (1, 1), (1, 2)],
    "circle_with_tails": [(0, 1), (1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (1, 6)],
    "random": [(RNG.randrange(25), RNG.randrange(25)) for _ in range(35)],
}

HUB_EDGES = [
    edge for leaf in range(1, 60) for edge in ((0, leaf), (leaf, 60), (60, 60 + leaf))
]
CYCLIC_HUB_GRAPHS = {
    "after_hub": [*HUB_EDGES, (70, 70)],
    "through_hub": [*HUB_EDGES, (70, 5)],
}


def make_edges_df(spark, graphs):
    rows = [
        (name, source, target)
        for name, edges in graphs.items()
        for source, target in edges
    ]
    return table(spark, rows, "graph STRING, source INT, target INT")


def reference_graph_search(graphs, origins=None) -> list[tuple]:
    rows = []
    for name, edges in graphs.items():
        for origin in origins or {source for source, _ in edges}:
            visited, frontier, hops = {origin}, {origin}, 0
            while frontier:
                frontier, hops = {
                    target for source, target in edges if source in frontier
                } - visited, hops + 1
                visited |= frontier
                rows += [(name, origin, node, hops) for node in frontier]
    return sorted(rows)


def reference_topological_sort(graphs) -> list[tuple]:
    rows = []
    for name, edges in graphs.items():
        pending, level = {target for _, target in edges}, 1
        while ready := pending - {
            target for source, target in edges if source in pending
        }:
            rows += [(name, node, level) for node in ready]
            pending, level = pending - ready, level + 1
        rows += [(name, node, None) for node in pending]
    return rows


def test_distances_with_mixed_single_row_and_distributed_graphs(spark):
    assert collect_sorted_rows(
        distances(make_edges_df(spark, GRAPHS), ["graph"], "true", links_per_row=6)
    ) == reference_graph_search(GRAPHS)


def test_transitive_closure_has_one_distance_per_reachable_pair(spark):
    edges_df = make_edges_df(spark, GRAPHS).selectExpr(
        "graph || source AS source", "graph || target AS target"
    )
    expected = [
        (f"{name}{source}", f"{name}{target}", hops)
        for name, source, target, hops in reference_graph_search(GRAPHS)
    ]
    assert collect_sorted_rows(closure(edges_df)) == sorted(expected)


@pytest.mark.parametrize(
    "graphs, links_per_row", [(GRAPHS, 0), (GRAPHS, 1000), ({"hub": HUB_EDGES}, 0)]
)
def test_counts_distinct_descendants(spark, graphs, links_per_row):
    expected = Counter(
        (name, source) for name, source, _, _ in reference_graph_search(graphs)
    )
    counts_df = descendant_counts(
        make_edges_df(spark, graphs), ["graph"], links_per_row
    )
    assert collect_sorted_rows(counts_df) == [
        (*node, count) for node, count in expected.items()
    ]


@pytest.mark.parametrize(
    "graphs, links_per_row", [(GRAPHS, 0), (GRAPHS, 1000), ({"hub": HUB_EDGES}, 0)]
)
def test_distances_from_selected_origins(spark, graphs, links_per_row):
    distances_df = distances(
        make_edges_df(spark, graphs), ["graph"], "source IN (0, 3)", links_per_row
    )
    assert collect_sorted_rows(distances_df) == reference_graph_search(
        graphs, origins=[0, 3]
    )


@pytest.mark.parametrize(
    "graphs, links_per_row", [(GRAPHS, 0), (GRAPHS, 1000), (CYCLIC_HUB_GRAPHS, 0)]
)
def test_levels_are_null_in_and_downstream_of_cycles(spark, graphs, links_per_row):
    actual = collect_sorted_rows(
        levels(make_edges_df(spark, graphs), ["graph"], links_per_row)
    )
    assert sorted(actual, key=repr) == sorted(
        reference_topological_sort(graphs), key=repr
    )


def test_high_degree_node_does_not_inflate_intermediate_rows_or_iterations(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df, metric):
        materialized_df, metric_value = materialize_measuring(df, metric)
        row_counts.append(materialized_df.count())
        return materialized_df, metric_value

    monkeypatch.setattr(distributed, "materialize_measuring", materialize_and_count)
    graphs = {
        "hub_and_tail": [*HUB_EDGES, *[(node, node + 1) for node in range(119, 240)]]
    }
    assert collect_sorted_rows(
        distances(make_edges_df(spark, graphs), ["graph"], "source = 0", 0)
    ) == reference_graph_search(graphs, [0])
    assert len(row_counts) <= 2 * 8 and max(row_counts) <= len(graphs["hub_and_tail"])


def test_connected_components_span_long_chains_and_hubs(spark):
    chain = [(member, item) for member in range(100) for item in (member, member + 1)]
    hub = [(member, 1000) for member in range(200, 500)]
    edges_df = table(
        spark,
        [*chain, *hub, (600, 2000), (600, 2000), (600, 2001)],
        "member INT, item INT",
    )
    components = defaultdict(list)
    for member, label in collect_sorted_rows(
        connected_groups(edges_df, "member", "item")
    ):
        components[label].append(member)
    assert sorted(components.values()) == [
        list(range(100)),
        list(range(200, 500)),
        [600],
    ]
