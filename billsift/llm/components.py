"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsift.llm.shared import Workspace


def _to_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Links each node's ``other`` ends, and the node itself, to the least of them all."""
    least = links.groupBy(F.col(node).alias("node")).agg(F.least(F.min(other), F.first(node)).alias("least"))
    moved = links.join(least, F.col(node) == F.col("node")).select(F.col(other).alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("node", "least")).where("a != b")


def components(links: DataFrame, workspace: Workspace, name: str = "components") -> DataFrame:
    """For each linked node its component's least node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``. Alternates large-star and small-star steps until every
    node hangs on the least one it can reach, and on no other; rounds grow with the logarithm of the
    longest path. A node with very many links is only ever a join key, so Spark can split it.
    """
    edges = workspace.table(links.where("a != b").select("a", "b").distinct(), f"{name}-0")
    for step in range(1, 200):
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both, "a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        edges = workspace.table(_to_least(large, "a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-{step}")
        inner = edges.join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        split = edges.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and split.isEmpty():
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
    raise RuntimeError("the components did not settle")
