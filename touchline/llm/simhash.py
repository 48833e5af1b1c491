"""Near-duplicate documents by SimHash and BK-trees.

A document's fingerprint has a bit set where over half of its shingles' hashes have it.
Fingerprints that differ in few bits belong together. They are searched in BK-trees: a
node's children are keyed by their integer distance to it, and a search for radius r around x
follows only the edges from d - r to d + r, d being the distance between x and the node.

Trees are built per shard. The 64 bits are cut into ``radius + 4`` blocks; two fingerprints
within the radius agree in at least four of them, so for every choice of four blocks the
fingerprints that agree there form a shard, and each pair within the radius meets in one.
A shard's tree goes to the one task that also holds its queries. As only distinct
fingerprints enter and four blocks fix most bits, a shard's size has a bound that does not
depend on the corpus: copies, however many, are one entry.

A tree yields at most one link per entry, to the smallest document of its component in
the shard. Connected components over these links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import staged
from touchline.operators.components import connected_components

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
FIXED_BLOCKS = 4


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text: XXH64 of its word shingles, repeats included, A-Z in lower case."""
    import xxhash
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined, hashed = b" ".join, xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [hashed(joined(words), seed)]
    else:
        hashes = [hashed(joined(s), seed) for s in zip(*(words[i:] for i in range(shingle)))]
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):  # a very long text takes no more memory than this
        part = np.array(hashes[i:i + 65_536], dtype="<u8")
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fp)`` of every row, the fingerprint as a signed long."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle, seed) for t in batch.column(1)], "u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(found.view("i8"))], names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(made, "doc_id bigint, fp bigint")


class BKTree:
    """Fingerprints whose children are keyed by Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, x: int) -> None:
        node = self.root
        while True:
            d = (node[0] ^ x).bit_count()
            child = node[1].get(d)
            if child is None:
                node[1][d] = (x, {})
                return
            node = child

    def within(self, x: int, radius: int) -> list[int]:
        found, todo = [], [self.root]
        while todo:
            y, children = todo.pop()
            d = (y ^ x).bit_count()
            if d <= radius:
                found.append(y)
            if len(children) <= 2 * radius:
                todo += [c for e, c in children.items() if d - radius <= e <= d + radius]
            else:
                todo += [children[e] for e in range(d - radius, d + radius + 1) if e in children]
        return found


def shard_links(entries: list[tuple[int, int]], radius: int) -> list[tuple[int, int]]:
    """Links ``(document, smallest document of its component)`` among one shard's
    ``(fingerprint, document)`` entries."""
    parent = {fp: fp for fp, _ in entries}
    doc = dict(entries)

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    tree = BKTree(entries[0][0])
    for fp, _ in entries[1:]:
        for near in tree.within(fp, radius):
            a, b = top(fp), top(near)
            if a != b:
                a, b = (a, b) if doc[a] < doc[b] else (b, a)
                parent[b] = a
        tree.add(fp)
    return [(d, doc[top(fp)]) for fp, d in entries if doc[top(fp)] != d]


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that connect all ``prints(fp, doc)`` within ``radius`` bits;
    fingerprints must be distinct."""
    blocks = radius + FIXED_BLOCKS
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(blocks), FIXED_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fp", "doc", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "bits"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the shard that the last batch broke off in

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            cut = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            starts, ends = np.r_[0, cut], np.r_[cut, rows.shape[1]]
            found = []
            for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += shard_links(list(zip((rows[2, s:e].view("u8")).tolist(), rows[3, s:e].tolist())), radius)
            if found:
                src, dst = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())],
                                                 names=["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype("i8") for c in batch.columns])
            same = (rows[0] == rows[0, -1]) & (rows[1] == rows[1, -1])
            if held and same.all() and (held[0][:2, 0] == rows[:2, 0]).all():
                held.append(rows)
                continue
            last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if held or last:
                yield from links(np.concatenate([*held, rows[:, :last]], axis=1))
            held = [rows[:, last:]]
        if held:
            yield from links(np.concatenate(held, axis=1))

    return (keyed.select("choice", "bits", "fp", "doc").repartition("choice", "bits")
            .sortWithinPartitions("choice", "bits", "fp").mapInArrow(linked, "src bigint, dst bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """Group the rows of ``docs(doc_id, text)`` whose fingerprints link at ``radius`` bits or fewer.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id reachable over links, the document itself included. A text of fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint zero and is
    linked like any other. Rows without an id are left out; a repeated row gives a
    repeated result. An empty table gives an empty one.
    """
    found = staged(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle, seed), "fingerprints")
    prints = staged(found.groupBy("fp").agg(F.min("doc_id").alias("doc")), "distinct-fingerprints")
    groups = connected_components(None, near_links(prints, radius))
    named = (prints.join(groups, F.col("doc") == F.col("node"), "left")
             .select("fp", F.coalesce("component", "doc").alias("component_id")))
    return found.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
