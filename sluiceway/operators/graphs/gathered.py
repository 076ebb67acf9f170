"""Graph operators implemented with array functions on one row per graph. Only for graphs known to be small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

_SUCCESSORS = (
    "filter(links, link -> array_contains(element_at(layers, -1), link.source)).target"
)


def _layers_sql(initial_layer: str, next_layer: str) -> str:
    """Build SQL for an array of node layers: ``initial_layer`` plus one per edge, stopping at an empty layer."""
    merge_sql = f"if(size(element_at(layers, -1)) = 0, layers, array_append(layers, {next_layer}))"
    return f"aggregate(links, array({initial_layer}), (layers, step) -> {merge_sql})"


# Layer n holds the nodes at distance n from ``origin``.
_BREADTH_FIRST = _layers_sql(
    "array(origin)", f"array_except({_SUCCESSORS}, flatten(layers))"
)

# Layer n holds the end nodes of all walks of n + 1 edges.
_WALK_ENDS = _layers_sql(
    "array_distinct(links.target)", f"array_distinct({_SUCCESSORS})"
)


def _collect_edges(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    edge_cols = [name for name in links.columns if name not in keys]
    return links.groupBy(*keys).agg(collect_list(struct(*edge_cols)).alias("links"))


def distances(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute shortest-path distances from each origin using breadth-first search."""
    return (
        _collect_edges(links, keys)
        .selectExpr(
            "*",
            "explode(array_distinct(filter(links, link -> link.from_origin).source)) AS origin",
        )
        .selectExpr(
            *keys, "origin AS source", f"posexplode({_BREADTH_FIRST}) AS (hops, layer)"
        )
        .filter("hops > 0")
        .selectExpr(*keys, "source", "explode(layer) AS target", "hops")
    )


def descendant_counts(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the descendants of each source node using breadth-first search."""
    origins = _collect_edges(links, keys).selectExpr(
        "*", "explode(array_distinct(links.source)) AS origin"
    )
    return origins.selectExpr(
        *keys,
        "origin AS source",
        f"size(flatten({_BREADTH_FIRST})) - 1L AS descendants",
    )


def levels(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the longest walk length to each node, or null if it exceeds the edge count, which implies a cycle."""
    return (
        _collect_edges(links, keys)
        .selectExpr(
            *keys,
            "size(links) AS link_count",
            f"posexplode({_WALK_ENDS}) AS (depth, layer)",
        )
        .selectExpr(
            *keys, "link_count", "depth + 1 AS level", "explode(layer) AS target"
        )
        .groupBy(*keys, "target")
        .agg(
            expr("CASE WHEN max(level) <= max(link_count) THEN max(level) END AS level")
        )
    )
