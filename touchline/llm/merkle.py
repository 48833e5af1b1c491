"""A manifest that proves each document of a dataset by hashes.

Every document is a leaf. The leaves of a source, ordered by id, form a tree in which sixteen
neighbours make one node; the sources' roots form another tree, whose root stands for the whole
dataset. Whoever holds that one digest can check a single document with the digests beside its
way up, and a changed document gives another root.

The trees are built level by level with keyed aggregations. A superblock is what lies below one
node three levels up, 4096 leaves at most. Its leaves and the nodes around its way to the root are
cogrouped, so one task at a time holds one superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.ranks import ranked
from touchline.llm.staging import staged

BITS = 4
RUN = 1 << BITS
BLOCK_LEVELS = 3
HEX = 64

RESULT = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def record_digest(values: Iterable[Column]) -> Column:
    """SHA-256 of a record. Each value is preceded by its length, so no two records read the same."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts]), 256)


def parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes(tree, at, n, digest)``, with ``run``, the digests below each node, and ``below``,
    the number of nodes that its tree has there. The only node of a tree stays as it is."""
    run = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"])
    return (nodes.groupBy("tree", "n", F.shiftright("at", BITS).alias("above")).agg(run.alias("run"))
            .select("tree", F.col("above").alias("at"), F.shiftright(F.col("n") + RUN - 1, BITS).alias("n"),
                    F.when(F.col("n") == 1, F.col("run")[0]).otherwise(
                        F.sha2(F.concat_ws("", "run"), 256)).alias("digest"),
                    "run", F.col("n").alias("below")))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and each level above, up to the one where every tree has a single node."""
    levels = [staged(nodes, "nodes")]
    while not levels[-1].where("n > 1").isEmpty():
        levels.append(staged(parents(levels[-1]), "nodes"))
    return levels


def _ways_up(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """For each node of the lowest level its way to the root: its ``slots`` in the ``runs`` it lies in, lowest first.
    ``roots(tree, at, slots, runs, ...)`` holds how each tree goes on; its other columns are kept."""
    ways = roots
    kept = [c for c in roots.columns if c not in ("tree", "at", "slots", "runs")]
    for level in reversed(levels[1:]):
        down = (ways.join(level.select("tree", "at", "run", "below"), ["tree", "at"])
                .select("*", F.posexplode("run").alias("_slot", "_digest")))
        same = F.col("below") == 1
        ways = down.select(
            "tree", (F.col("at") * RUN + F.col("_slot")).alias("at"),
            F.when(same, F.col("slots")).otherwise(F.concat(F.array("_slot"), F.col("slots"))).alias("slots"),
            F.when(same, F.col("runs")).otherwise(
                F.concat(F.array(F.concat_ws("", "run")), F.col("runs"))).alias("runs"), *kept)
    return ways


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _prove_block(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Proofs of one superblock's leaves, given its node's way to the root."""
    leaves, way = leaves.sort_values("at"), outer.iloc[0]
    levels, width = ["".join(leaves["leaf"])], int(leaves["n"].iloc[0])
    while width > 1 and len(levels) <= BLOCK_LEVELS:
        below, size = levels[-1], RUN * HEX
        levels.append("".join(_digest(below[i:i + size]) for i in range(0, len(below), size)))
        width = -(-width // RUN)
    above = [(slot * HEX, run) for slot, run in zip(way["slots"], way["runs"])]
    proofs, folded = [], []
    for i, (leaf, found) in enumerate(zip(leaves["leaf"], leaves["found"])):
        path = []
        for level in levels[:-1]:
            start = (i >> BITS) * RUN * HEX
            path.append(((i % RUN) * HEX, level[start:start + RUN * HEX]))
            i >>= BITS
        path += above
        proofs.append(_digest("".join(run[:at] + run[at + HEX:] for at, run in path)))
        node = found or leaf
        for at, run in path:
            node = _digest(run[:at] + node + run[at + HEX:])
        folded.append(node)
    return pd.DataFrame({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "subroot": way["subroot"], "root": way["root"],
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == way["root"] for f in folded]})


def prove_documents(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """Check every row of ``docs(doc_id, source, lang, n_chars, text)`` against the dataset's root.

    ``found`` is the text as a copy holds it now, by default ``text`` itself. Returns per row its ``leaf``, the
    ``subroot`` of its source, the ``root``, a digest of the proof (the nodes beside its way up, lowest first),
    ``folded_root``, which the text found and the proof lead to, and whether that is the root.

    Null values have a digest of their own, also as ids and sources; rows without an id come first in their source.
    Repeated rows are leaves of their own. An empty table gives an empty one. Other columns are ignored.
    """
    text = F.col("text")
    found = text if found is None else found
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("doc_id").cast("long"),
        # The empty name is the null source's, so it sorts first.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        record_digest([*head, text]).alias("leaf"),
        F.when(~found.eqNullSafe(text), record_digest([*head, found])).alias("found"))
    leaves = staged(ranked(leaves, "tree", [F.asc_nulls_first("doc_id"), F.col("leaf")]), "leaves")
    nodes = leaves.select("tree", "at", "n", F.col("leaf").alias("digest"))
    for _ in range(BLOCK_LEVELS):
        nodes = parents(nodes)
    blocks = _levels(nodes)
    subroots = blocks[-1].select(F.lit("").alias("all"), F.col("tree").alias("name"), "digest")
    sources = staged(ranked(subroots, "all", [F.col("name")]), "subroots")
    tops = _levels(sources.select(F.col("all").alias("tree"), "at", "n", "digest"))
    root = tops[-1].select("tree", "at", F.array().cast("array<int>").alias("slots"),
                           F.array().cast("array<string>").alias("runs"), F.col("digest").alias("root"))
    ways = (_ways_up(tops, root).drop("tree").join(sources, "at")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), "slots", "runs", "root",
                    F.col("digest").alias("subroot")))
    ways = _ways_up(blocks, ways).withColumnRenamed("at", "block")
    block = F.shiftright("at", BITS * BLOCK_LEVELS).alias("block")
    return (leaves.select("*", block).groupBy("tree", "block").cogroup(ways.groupBy("tree", "block"))
            .applyInPandas(_prove_block, RESULT))
