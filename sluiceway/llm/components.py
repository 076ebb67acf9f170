"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, greatest, least

from sluiceway.llm.tasks import store, materialize_with_metric
from sluiceway.operators.joins import skewed_join
from sluiceway.workspace import release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to the minimum id in its component, given edges from ``doc_id`` to a smaller ``root``.

    Component roots are omitted from the result. In each iteration, a document's parent is its smallest
    neighbour. The edge to the parent is redirected to the grandparent (pointer jumping), and every other
    edge moves to the parents of its endpoints, which halves path lengths. Each iteration is materialized
    and the previous one is released.
    """
    materialized = edges = store(edges.filter("doc_id != root"))
    while True:
        parents = store(edges.groupBy("doc_id").agg(F.min("root").alias("parent")))
        root_parents = parents.toDF("root", "above")
        # The join on root is skewed: each doc_id has few edges, but a third of the corpus may point to one root.
        endpoints = skewed_join(
            edges.join(parents, "doc_id"),
            root_parents,
            ["root"],
            "left",
            keys_like=edges,
        ).selectExpr(
            "if(root = parent, doc_id, parent) AS one",
            "coalesce(above, root) AS other",
            "root != parent OR above IS NOT NULL AS moved",
        )
        grouped_edges = endpoints.groupBy(
            greatest("one", "other").alias("doc_id"),
            least("one", "other").alias("root"),
        )
        next_edges, changed_count = materialize_with_metric(
            grouped_edges.agg(bool_or("moved").alias("moved")), count_if("moved")
        )
        release(materialized, parents)
        materialized = next_edges
        edges = next_edges.filter("doc_id != root").drop("moved")
        if not changed_count:
            return edges
