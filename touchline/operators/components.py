"""Connected components of an undirected graph given as an edge DataFrame.

Large-star and small-star steps alternate. In the first every node ties its larger
neighbours to the smallest node it knows, in the second its smaller ones. Chains shrink
by half or more per round, so the rounds grow with the logarithm of the longest path, not
with its length. Each step is a keyed minimum (combined before the shuffle) and a join that
adaptive execution can split, so a huge component is never gathered in one task. For that the minimum is
shuffled on its own: Spark doesn't split a join whose one side is an aggregate on the same key. The links
are checkpointed to the cluster's checkpoint folder every round: plans stay short, and
a lost executor's work is re-read, not recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` with ``least``, the smallest ``dst`` of each ``src``."""
    least = links.groupBy("src").agg(F.min("dst").alias("least")).hint("rebalance")
    return links.join(least, "src")


def _mark(links: DataFrame):
    """A value that changes whenever the set of links does."""
    return links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` → ``(node, component)``, where the component
    is the smallest node reachable from the node. Without ``nodes``, only nodes that have
    an edge to another node are returned."""
    links = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    mark = _mark(links)
    while mark[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = (_with_least(both).where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("least", "src").alias("dst")))
        tied = _with_least(large)
        links = (tied.select("src", F.col("least").alias("dst"))
                 .unionByName(tied.where(F.col("dst") > F.col("least"))
                              .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
                 .distinct().checkpoint())
        before, mark = mark, _mark(links)
        if mark == before:
            break
    found = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    if nodes is None:
        roots = links.select("dst").distinct()
        return found.unionByName(roots.select(F.col("dst").alias("node"), F.col("dst").alias("component")))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
