"""Distributed connected components, for graphs that need not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from boxclock.llm.joins import adaptive_skew_join
from boxclock.llm.steps import materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node id in its ``component``, given an edge list with two long columns.

    Root (minimum) nodes are omitted. Every edge points to its smaller endpoint. Each iteration reattaches a
    node from its minimum parent to that parent's minimum parent, and moves its other edges up to the parents
    (Liu and Tarjan 2019, "Simple Concurrent Labeling Algorithms for Connected Components"). The edge count
    never grows, the number of iterations is roughly logarithmic, and each iteration is materialized.
    """
    src, dst = (col(name).cast("long") for name in edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    while True:
        # Many nodes can emit the same edge, so deduplicate before the window partitions the edges by node.
        by_node = edges.distinct().withColumn(
            "least", F.min("parent").over(Window.partitionBy("node"))
        )
        grandparents = by_node.filter("parent = least").selectExpr(
            "node AS parent", "least AS grandparent"
        )
        updated_edges = adaptive_skew_join(
            by_node, grandparents, ["parent"], "left"
        ).selectExpr(
            "IF(parent = least, node, least) AS one",
            "coalesce(grandparent, parent) AS other",
            "parent != least OR grandparent IS NOT NULL AS moved",
        )
        directed_edge_exprs = [
            "greatest(one, other) AS node",
            "least(one, other) AS parent",
            "moved",
        ]
        materialized, metrics = materialize_with_metrics(
            updated_edges.filter("one != other").selectExpr(*directed_edge_exprs),
            moved="count_if(moved)",
        )
        edges = materialized.drop("moved")
        if not metrics["moved"]:
            return edges.withColumnRenamed("parent", "component")
