"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are dealt to shards of a bounded size by a hash. Each shard's graph is built in one
task and stored as one row of flat arrays: the vectors, their ids, and for every layer the
neighbours of each node, padded with -1. Queries come in blocks; each block is searched in every
shard, and the shards' results are merged.

Equal vectors are one node with their smallest ids. A vector that fills a large part of the
table would otherwise crowd every neighbour list and make the rest unreachable.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged


class Graph:
    """Hierarchical navigable small world over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = 12, width: int = 64, seed: int = 1) -> Graph:
        n = len(vectors)
        tops = np.minimum((-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(links)).astype(int), 8)
        layers = [np.full((n, 2 * links if k == 0 else links), -1, np.int32) for k in range(tops.max() + 1)]
        graph = cls(vectors, layers, 0)
        top = int(tops[0])
        for node in range(1, n):
            own = int(tops[node])
            near = [(graph._distances(vectors[node], [graph.entry])[0], graph.entry)]
            for k in range(top, own, -1):
                near = graph._search(vectors[node], near, 1, k)
            for k in range(min(top, own), -1, -1):
                near = graph._search(vectors[node], near, width, k)
                chosen = graph._spread(near, links)
                layers[k][node, :len(chosen)] = chosen
                for other in chosen:
                    graph._link(other, node, k)
            if own > top:
                top, graph.entry = own, node
        return graph

    def _distances(self, x: np.ndarray, nodes) -> np.ndarray:
        d = self.vectors[nodes] - x
        return np.einsum("ij,ij->i", d, d)

    def _spread(self, near: list[tuple[float, int]], most: int) -> list[int]:
        """Up to ``most`` nodes, nearest first, leaving out those nearer to a chosen node than
        to the centre; these fill what room is left."""
        nodes = np.array([i for _, i in near])
        v = self.vectors[nodes]
        norms = np.einsum("ij,ij->i", v, v)
        between = norms[:, None] + norms - 2 * v @ v.T
        chosen, rest, closest = [], [], np.full(len(nodes), np.inf, np.float32)
        for i, (d, _) in enumerate(near):
            if len(chosen) == most:
                break
            if d < closest[i]:
                chosen.append(i)
                np.minimum(closest, between[i], out=closest)
            else:
                rest.append(i)
        return nodes[chosen + rest[:most - len(chosen)]].tolist()

    def _link(self, node: int, to: int, k: int) -> None:
        row = self.layers[k][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = to
            return
        others = np.append(row, to)
        distances = self._distances(self.vectors[node], others)
        order = np.argsort(distances)
        kept = self._spread(list(zip(distances[order].tolist(), others[order].tolist())), len(row))
        row[:len(kept)] = kept

    def _search(self, x: np.ndarray, starts: list[tuple[float, int]], width: int, k: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes found in layer ``k``, nearest first."""
        seen = {i for _, i in starts}
        todo = list(starts)
        heapq.heapify(todo)
        best = [(-d, i) for d, i in starts]
        heapq.heapify(best)
        while todo:
            d, node = heapq.heappop(todo)
            if len(best) >= width and d > -best[0][0]:
                break
            fresh = [i for i in self.layers[k][node].tolist() if i >= 0 and i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for d, i in zip(self._distances(x, fresh).tolist(), fresh):
                if len(best) < width:
                    heapq.heappush(best, (-d, i))
                elif d < -best[0][0]:
                    heapq.heapreplace(best, (-d, i))
                else:
                    continue
                heapq.heappush(todo, (d, i))
        return sorted((-d, i) for d, i in best)

    def nearest(self, x: np.ndarray, width: int) -> list[int]:
        near = [(float(self._distances(x, [self.entry])[0]), self.entry)]
        for k in range(len(self.layers) - 1, 0, -1):
            near = self._search(x, near, 1, k)
        return [i for _, i in self._search(x, near, width, 0)]


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` with an id and a vector of finite numbers that isn't zero."""
    v = F.col("embedding")
    return vectors.select(F.col("vec_id").cast("long"), v.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists(v, lambda x: x != 0)
        & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def build_index(vectors: DataFrame, k: int = 10, shard_rows: int = 4096) -> DataFrame:
    """Graphs of all ``vectors(vec_id, embedding)``, one row per shard and vector length, written to
    the shared work folder. Every distinct vector keeps its ``k + 1`` smallest ids."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = staged(usable(vectors).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-nodes.count() // shard_rows))
    dealt = nodes.select(F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int").alias("shard"),
                         F.size("embedding").alias("dims"), "embedding", "ids")

    def build(table: pa.Table) -> pa.Table:
        dims = table["dims"][0].as_py()
        exact = np.array(table["embedding"].combine_chunks().flatten()).reshape(-1, dims)
        graph = Graph.build(exact.astype(np.float32))
        return pa.table({
            "shard": table["shard"][:1], "dims": table["dims"][:1], "entry": pa.array([graph.entry], pa.int32()),
            "vectors": [exact.tobytes()], "ids": [table["ids"].to_pylist()],
            "layers": [[layer.tobytes() for layer in graph.layers]]})

    return staged(dealt.groupBy("shard", "dims").applyInArrow(
        build, "shard int, dims int, entry int, vectors binary, ids array<array<bigint>>, layers array<binary>"), "graphs")


def search(index: DataFrame, queries: DataFrame, k: int = 10, width: int = 96, block: int = 512) -> DataFrame:
    """The ``k`` nearest rows found for each of ``queries(vec_id, embedding)``, the query's own left out.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision; equal distances are ranked by id. Queries that are null, zero or not finite give no
    rows. Vectors of another length are never neighbours.
    """
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // block))
    shards = index.select("shard", "dims")
    packed = (asked.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.size("embedding").alias("dims"),
                           F.struct("vec_id", "embedding").alias("query"))
              .groupBy("block", "dims").agg(F.collect_list("query").alias("queries"))
              .join(shards, "dims"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                dims, entry, vectors, ids, layers, asked = (c[row].as_py() for c in batch.columns)
                exact = np.frombuffer(vectors).reshape(-1, dims)
                graph = Graph(exact.astype(np.float32), [
                    np.frombuffer(x, np.int32).reshape(len(exact), -1) for x in layers], entry)
                found = []
                for query in asked:
                    x = np.array(query["embedding"])
                    nodes = graph.nearest(x.astype(np.float32), width)
                    scores = np.sqrt(((exact[nodes] - x) ** 2).sum(axis=1))
                    near = sorted((s, i) for s, node in zip(scores.tolist(), nodes) for i in ids[node]
                                  if i != query["vec_id"])[:k]
                    found += [(query["vec_id"], i, s) for s, i in near]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    found = (index.join(packed, ["shard", "dims"])
             .select("dims", "entry", "vectors", "ids", "layers", "queries")
             .mapInArrow(searched, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
