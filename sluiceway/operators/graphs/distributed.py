"""Graph operators as iterative joins, for graphs of any size. Each iteration is materialized to shared storage.

The algorithms use pointer jumping. Each node has a current state (``known``) and an incoming jump (shortcut
edge) from every node whose state it has yet to receive. In each iteration it merges those nodes' states and
replaces each jump with that node's own jumps. Jumps therefore double in ``length``, and the number of
iterations is logarithmic in the depth of the graph.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, lit

from sluiceway.operators.joins import skewed_join
from sluiceway.operators.ordered import add_row_numbers
from sluiceway.workspace import (
    materialize,
    materialize_measuring,
    release,
    run_concurrently,
)

# A node is a hub if bypassing it would create more jumps (in-degree * out-degree) than this multiple of its degree.
_HUB_GROWTH = 8

# Path lengths grow without bound in cycles, so cap them low enough that adding two cannot overflow.
_LONGEST = 2**30 - 1


def _extend_jumps(jumps: DataFrame, keys: Sequence[str], best: str) -> DataFrame:
    """Compose consecutive jumps. Jumps out of a hub are kept as is to avoid an incoming-by-outgoing cross product."""
    hubs = (
        jumps.selectExpr(*keys, "stack(2, source, 1, target, 0) AS (node, leaves)")
        .groupBy(*keys, "node")
        .agg(
            expr(f"sum(leaves) * sum(1D - leaves) > {_HUB_GROWTH} * count(*) AS is_hub")
        )
        .filter("is_hub")
        .selectExpr(*keys, "node AS source")
    )
    hub_jumps, non_hub_jumps = (
        skewed_join(jumps, hubs, hubs.columns, how)
        for how in ("left_semi", "left_anti")
    )
    next_jumps = non_hub_jumps.selectExpr(
        *keys, "source AS target", "target AS next_target", "length AS next_length"
    )
    extended_jumps = skewed_join(jumps, next_jumps, [*keys, "target"]).selectExpr(
        *keys,
        "source",
        "next_target AS target",
        f"least(length + next_length, {_LONGEST}) AS length",
    )
    return (
        extended_jumps.unionByName(hub_jumps)
        .groupBy(*keys, "source", "target")
        .agg(expr(f"{best}(length) AS length"))
    )


def _propagate(
    known: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: str,
    best: str = "min",
) -> tuple[DataFrame, bool]:
    """Propagate the per-``target`` state in ``known`` along the edges until the ``progress`` aggregate converges.

    ``merge_fn`` combines a node's own rows (``length`` 0) with the messages received over its jumps.
    ``best`` is the SQL aggregate applied to the lengths of parallel jumps. Returns the final state and
    whether any jumps remain.
    """
    jumps = links.selectExpr(*keys, "source", "target", "1 AS length")
    previous_progress = None
    while True:
        messages = skewed_join(
            jumps, known.withColumnRenamed("target", "source"), [*keys, "source"]
        ).drop("source")
        merged = merge_fn(messages.unionByName(known.withColumn("length", lit(0))))
        jobs = [
            partial(materialize_measuring, merged, expr(progress)),
            partial(
                materialize_measuring, _extend_jumps(jumps, keys, best), count("*")
            ),
        ]
        previous_dfs = known, jumps
        (known, current_progress), (jumps, jump_count) = run_concurrently(
            links.sparkSession, jobs
        )
        release(*previous_dfs)
        if not jump_count or current_progress == previous_progress:
            return known, jump_count > 0
        previous_progress = current_progress


def _nodes(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    return links.selectExpr(
        *keys, "explode(array(source, target)) AS target"
    ).distinct()


def distances(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the shortest distance in hops from each origin to every other reachable node."""

    def merge_distances(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "origin", "target").agg(
            expr("min(hops + length) AS hops")
        )

    links = materialize(links.distinct())
    origins = links.filter("from_origin").selectExpr(
        *keys, "source AS origin", "source AS target", "0 AS hops"
    )
    reachable, _ = _propagate(
        origins.distinct(),
        links,
        keys,
        merge_distances,
        progress="struct(count(*), sum(hops))",
    )
    return reachable.filter("hops > 0").selectExpr(
        *keys, "origin AS source", "target", "hops"
    )


def descendant_counts(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count descendants by propagating one bit per node along the reversed edges.

    Each row holds a bitset of 64 nodes, so sets are merged without enumerating node pairs.
    """

    def merge_bitsets(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "target", "word").agg(bit_or("bits").alias("bits"))

    reversed_edges = materialize(
        links.selectExpr(*keys, "target AS source", "source AS target").distinct()
    )
    indexed_nodes = add_row_numbers(
        _nodes(reversed_edges, keys), [*keys, "target"], "place"
    )
    initial_state = indexed_nodes.selectExpr(
        *keys, "target", "place div 64 AS word", "1L << int(place % 64) AS bits"
    )
    descendant_bits, _ = _propagate(
        initial_state,
        reversed_edges,
        keys,
        merge_bitsets,
        progress="sum(bit_count(bits))",
    )
    return descendant_bits.groupBy(*keys, expr("target AS source")).agg(
        expr("sum(bit_count(bits)) - 1 AS descendants")
    )


def levels(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the length of the longest path to each target node.

    A level is final once the node has no jumps left. If an iteration finalizes no nodes, all remaining nodes
    are in or downstream of a cycle.
    """

    def merge_levels(df: DataFrame) -> DataFrame:
        level = expr(f"least(max(level + length), {_LONGEST}) AS level")
        return df.groupBy(*keys, "target").agg(
            level, expr("max(length) > 0 AS had_jump")
        )

    links = materialize(links.distinct())
    initial_state = _nodes(links, keys).withColumn("level", lit(0))
    state, has_cycles = _propagate(
        initial_state,
        links,
        keys,
        merge_levels,
        progress="count_if(had_jump)",
        best="max",
    )
    return state.filter("level > 0").selectExpr(
        *keys, "target", f"if(had_jump AND {has_cycles}, NULL, level) AS level"
    )


def origin_summaries(
    links: DataFrame, origins: DataFrame, order: Sequence[str]
) -> DataFrame:
    """For each ``target`` in a single DAG, return its upstream ``origins`` count, their ``least_label`` and its ``level``.

    The ``origins`` input has a ``target`` and a ``label`` for every root node. Each root propagates one bit along
    the edges, with 64 consecutive roots (by ``order``) packed per row. The level is the length of the longest
    path from any root.
    """

    def merge_summaries(df: DataFrame) -> DataFrame:
        agg_exprs = [
            "bit_or(bits) AS bits",
            "min(label) AS label",
            "max(level + length) AS level",
        ]
        return df.groupBy("target", "word").agg(*map(expr, agg_exprs))

    initial_state = add_row_numbers(origins, order, "place").selectExpr(
        "target",
        "place div 64 AS word",
        "1L << int(place % 64) AS bits",
        "label",
        "0 AS level",
    )
    state, _ = _propagate(
        initial_state,
        links,
        [],
        merge_summaries,
        "struct(sum(bit_count(bits)), sum(level))",
        best="max",
    )
    summary_exprs = [
        "sum(bit_count(bits)) AS origins",
        "min(label) AS least_label",
        "max(level) AS level",
    ]
    return state.groupBy("target").agg(*map(expr, summary_exprs))


def closure(links: DataFrame) -> DataFrame:
    """Return the transitive closure of a single graph with shortest distances in ``hops``, excluding self-pairs.

    Uses path doubling: extending all paths of up to n hops by those of exactly n gives all distances up to 2n.
    """
    paths = materialize(links.selectExpr("source", "target", "1 AS hops").distinct())
    search_depth = max_hops = 1
    while max_hops == search_depth:
        jumps = paths.filter(f"hops = {search_depth}").selectExpr(
            "source AS target", "target AS next_target"
        )
        extended_paths = skewed_join(paths, jumps, ["target"]).selectExpr(
            "source", "next_target", f"hops + {search_depth}"
        )
        shortest_paths = (
            paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        previous_paths = paths
        paths, max_hops = materialize_measuring(shortest_paths, F.max("hops"))
        release(previous_paths)
        search_depth *= 2
    return paths.filter("source != target")


def connected_groups(edges: DataFrame, member_col: str, item_col: str) -> DataFrame:
    """Return one row per member with its connected component ``label``. Members that share an item are connected.

    Each iteration maps every label to the lowest-ranked label it shares an item with, and applies that
    mapping twice. Ranking by hash shrinks even a sorted chain by a constant factor per iteration.
    The members of an item are never joined pairwise.
    """
    labelled = materialize(
        edges.selectExpr(member_col, item_col, f"{member_col} AS label").distinct()
    )
    while True:
        representatives = labelled.groupBy(item_col).agg(
            expr("min(struct(xxhash64(label) AS rank, label)) AS leader")
        )
        label_updates = (
            skewed_join(labelled.select(item_col, "label"), representatives, [item_col])
            .filter("leader.label != label")
            .groupBy("label")
            .agg(expr("min(leader).label AS moved_to"))
        )
        label_updates, update_count = materialize_measuring(label_updates, count("*"))
        if not update_count:
            return labelled.select(member_col, "label").distinct()
        previous_dfs = labelled, label_updates
        for _ in range(2):
            labelled = skewed_join(labelled, label_updates, ["label"], "left")
            labelled = labelled.selectExpr(
                member_col, item_col, "coalesce(moved_to, label) AS label"
            )
        labelled = materialize(labelled)
        release(*previous_dfs)
