"""Reachability, depth and connected components for graphs of any size and depth, including cyclic graphs.

``links`` is an edge list of ``source`` and ``target``, and ``keys`` identify the graph each edge belongs to.
Most workflow graphs are tiny, so ``gathered`` aggregates each into one row and processes it after a single
shuffle. Graphs with more than ``links_per_row`` edges are processed by ``distributed`` using iterative joins.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from sluiceway.operators.graphs import distributed, gathered
from sluiceway.operators.graphs.distributed import (
    closure,
    connected_groups,
    origin_summaries,
)
from sluiceway.operators.groups import apply_by_group_size

__all__ = [
    "LINKS_PER_ROW",
    "closure",
    "connected_groups",
    "descendant_counts",
    "distances",
    "levels",
    "origin_summaries",
]

LINKS_PER_ROW = 128


def _dispatch_by_graph_size(
    links: DataFrame,
    keys: Sequence[str],
    threshold: int,
    small_fn: Callable,
    large_fn: Callable,
) -> DataFrame:
    return apply_by_group_size(
        links,
        keys,
        threshold,
        partial(small_fn, keys=keys),
        partial(large_fn, keys=keys),
    )


def distances(
    links: DataFrame,
    keys: Sequence[str],
    from_origin: str,
    links_per_row: int = LINKS_PER_ROW,
) -> DataFrame:
    """Return the shortest distance in ``hops`` from each origin (``source``) to every other reachable ``target``.

    ``from_origin`` is a SQL predicate that is true for the outgoing edges of origin nodes.
    """
    flagged_edges = links.selectExpr(
        *keys, "source", "target", f"{from_origin} AS from_origin"
    )
    return _dispatch_by_graph_size(
        flagged_edges, keys, links_per_row, gathered.distances, distributed.distances
    )


def descendant_counts(
    links: DataFrame, keys: Sequence[str], links_per_row: int = LINKS_PER_ROW
) -> DataFrame:
    """Return the number of ``descendants`` of each node (``source``) that has at least one."""
    edges = links.select(*keys, "source", "target")
    counts = _dispatch_by_graph_size(
        edges,
        keys,
        links_per_row,
        gathered.descendant_counts,
        distributed.descendant_counts,
    )
    return counts.filter("descendants > 0")


def levels(
    links: DataFrame, keys: Sequence[str], links_per_row: int = LINKS_PER_ROW
) -> DataFrame:
    """Return the ``level`` of each ``target``: the number of edges in the longest path ending at it.

    The level is null for nodes in or downstream of a cycle.
    """
    return _dispatch_by_graph_size(
        links.select(*keys, "source", "target"),
        keys,
        links_per_row,
        gathered.levels,
        distributed.levels,
    )
