"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientele.llm.common import stored


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest of them and itself."""
    both = edges if not larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    near = both.join(least, "a")
    if larger_only:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where("a <> b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b): node, root (the smallest node it is linked with).

    Large and small stars alternate until every node hangs from its root; the number of rounds
    grows with the logarithm of a component's size, and each round's edges are stored.
    """
    # Every edge points from the larger to the smaller node.
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "component-edges")
    while True:
        large = _hook(now, larger_only=True)
        small = stored(_hook(large, larger_only=False), "component-edges")
        # Done when the round changed nothing.
        same = now.count() == small.count() and now.exceptAll(small).isEmpty()
        now = small
        if same:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", "b").distinct())
