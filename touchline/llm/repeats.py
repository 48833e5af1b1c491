"""Remove passages that earlier documents already hold.

Every byte covered by a string of 50 bytes that also starts in a document with a smaller id is
removed. Finding these strings is a question of sorting suffixes, of which only the first 50
bytes matter, so the suffixes are sorted to that depth by a difference cover:

1. Positions whose offset modulo 21 lies in a difference cover are sampled, one in four. For any two
   positions some shift below 21 leads to sampled positions on both sides, so equal strings of
   50 bytes always hold an equal sampled string of 30 bytes at the same shift. Sampled strings are
   named by a hash, the names are sorted, and equal neighbours from different places are kept.
2. The remaining suffixes are placed by these names: only those with a kept name within reach can
   be equal over 50 bytes. They are named by all 50 bytes and merged in document order; a name
   whose neighbour stems from an earlier document marks a repeat.

Documents are cut into blocks of consecutive ids. What is sorted travels as packed arrays, a block's
names of one range in one row, so a string in a million documents is at most two entries per block, and
no range grows with the copies inside a block. Documents equal to an earlier one are known by two hashes of
their text and skip the second step. Names have 62 bits in the second step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import staged

PERIOD = 21
# A difference cover of 21: every remainder is a difference of two of these.
COVER = (0, 1, 4, 14, 16)
LENGTH = 50
SAMPLED = LENGTH - PERIOD + 1
BLOCK_BYTES = 8_000_000
RANGE_NAMES = 2_000_000
# The second step's names are merged in so many turns; each needs its share of the shuffle space.
MERGES = 2
NAME_BITS = {SAMPLED: 46, LENGTH: 62}
_BYTE_VALUES = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
_ROWS = "part int, block bigint, names binary"


def window_names(data: np.ndarray, length: int, stretch: int = 1 << 15) -> np.ndarray:
    """A name for the string of ``length`` bytes at each position, by stretches that fit a CPU's cache."""
    count = max(0, len(data) - length + 1)
    names = np.empty(count, np.uint64)
    for i in range(0, count, stretch):
        part = _names(data[i:i + stretch + length - 1], length)
        names[i:i + len(part)] = part
    return names


def _names(data: np.ndarray, length: int) -> np.ndarray:
    """Names built from those of half the length."""
    half, size, power = _BYTE_VALUES[data], 1, np.array([0x9E3779B97F4A7C15], np.uint64)
    whole, done = None, 0
    while size <= length:
        if length & size:
            count = len(data) - done - size + 1
            whole = half.copy() if whole is None else whole[:count] * power + half[done:done + count]
            done += size
        if 2 * size <= length:
            half = half[:-size] * power + half[size:]
            power = power * power
        size *= 2
    whole ^= whole >> np.uint64(32)
    whole *= np.uint64(0xD6E8FEB86659FD93)
    whole ^= whole >> np.uint64(29)
    return whole >> np.uint64(64 - NAME_BITS[length])


def distinct(names: np.ndarray) -> np.ndarray:
    """Sorted names without repeats."""
    names = np.sort(names)
    return names[np.r_[True, names[1:] != names[:-1]]] if len(names) else names


def at_most_twice(names: np.ndarray) -> np.ndarray:
    """Sorted names, each once or, if it recurs, twice."""
    names = np.sort(names)
    return names[np.r_[np.ones(min(2, len(names)), bool), names[2:] != names[:-2]]]


def pack_names(names: np.ndarray) -> bytes:
    """Sorted names as their differences, each in as few bytes as the largest needs."""
    steps = np.diff(names)
    width = max(1, (int(steps.max()).bit_length() + 7) // 8) if len(steps) else 1
    return bytes([width]) + names[:1].tobytes() + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


class Known:
    """A sorted set of names; a table of their last bits settles most questions."""

    MASK = np.uint64((1 << 22) - 1)

    def __init__(self, names: np.ndarray):
        self.names = names
        self.table = np.zeros(1 << 22, bool)
        self.table[(names & self.MASK).astype(np.int64)] = True

    def has(self, names: np.ndarray) -> np.ndarray:
        found = self.table[(names & self.MASK).astype(np.int64)]
        at = np.flatnonzero(found)
        if len(at):
            place = np.minimum(np.searchsorted(self.names, names[at]), len(self.names) - 1)
            found[at] = self.names[place] == names[at]
        return found


def within_reach(marks: np.ndarray, size: int, before: int, after: int) -> np.ndarray:
    """For each of ``size`` positions, whether a mark lies between ``before`` ahead of it and ``after`` past it."""
    upto = np.zeros(size + 1, np.int32)
    upto[marks + 1] = 1
    np.cumsum(upto, out=upto)
    padded = np.concatenate([np.zeros(before, np.int32), upto, np.full(after, upto[-1], np.int32)])
    return padded[before + after + 1:][:size] > padded[:size]


def unpack_names(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, np.uint8, offset=9).reshape(-1, packed[0])
    wide = np.zeros((len(steps) + 1, 8), np.uint8)
    wide[0] = np.frombuffer(packed, np.uint8, 8, 1)
    wide[1:, :packed[0]] = steps
    return np.cumsum(wide.view(np.uint64).ravel(), dtype=np.uint64)


class Block:
    """The texts of some documents, joined; in those marked as copies no string is looked at."""

    def __init__(self, texts: list[bytes], copies: np.ndarray | None = None):
        self.copies = np.zeros(len(texts), bool) if copies is None else copies
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def positions(self, length: int) -> np.ndarray:
        """Whether a string of ``length`` bytes starts at each position without leaving its document."""
        inside = np.ones(len(self.data) + 1, bool)
        for size, end, copy in zip(self.sizes.tolist(), self.ends.tolist(), self.copies.tolist()):
            inside[end - (size if copy else min(size, length - 1)):end] = False
        return inside[:max(0, len(self.data) - length + 1)]

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the difference cover and their names."""
        cover = np.zeros(PERIOD, bool)
        cover[list(COVER)] = True
        if len(self.data) < SAMPLED:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        chosen = np.concatenate([np.resize(cover, size) for size in self.sizes.tolist()])
        at = np.flatnonzero(chosen[:len(self.data) - SAMPLED + 1] & self.positions(SAMPLED))
        return at, window_names(self.data, SAMPLED)[at]

    def candidates(self, shared: Known) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose 50 bytes may recur, and their names: a name within reach is in ``shared``."""
        at, names = self.sampled()
        if len(self.data) < LENGTH or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        near = within_reach(at[shared.has(names)], len(self.data), 0, PERIOD - 1)
        chosen = np.flatnonzero(near[:len(self.data) - LENGTH + 1] & self.positions(LENGTH))
        return chosen, window_names(self.data, LENGTH)[chosen]


def _in_ranges(block: int, names: np.ndarray, bits: int, range_bits: int) -> list[tuple[int, int, bytes]]:
    """Rows ``(part, block, packed names)`` of sorted names, cut by their leading bits."""
    parts = (names >> np.uint64(bits - range_bits)).astype(np.int64) if range_bits else np.zeros(len(names), np.int64)
    cuts = np.r_[0, np.flatnonzero(np.diff(parts)) + 1, len(names)] if len(names) else [0]
    return [(int(parts[s]), block, pack_names(names[s:e])) for s, e in zip(cuts[:-1], cuts[1:])]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[] for _ in schema], schema)],
                    schema=schema)


_ROW_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("names", pa.binary())])


def _shared(table: pa.Table) -> pa.Table:
    """Of a range's sampled names, those of each block that occur more than once."""
    packs = [unpack_names(p.as_py()) for p in table["names"]]
    names = np.sort(np.concatenate(packs))
    again = Known(distinct(names[1:][names[1:] == names[:-1]]))
    rows = [(part, block, pack_names(distinct(own))) for part, block, pack in zip(
        table["part"].to_pylist(), table["block"].to_pylist(), packs) if len(own := pack[again.has(pack)])]
    return _table(rows, _ROW_SCHEMA)


def _earlier(table: pa.Table) -> pa.Table:
    """Of a range's names, those of each block that an earlier block has too."""
    packs = [unpack_names(p.as_py()) for p in table["names"]]
    names = np.concatenate(packs)
    owners = np.repeat(np.array(table["block"]), [len(p) for p in packs])
    order = np.argsort(names)
    ranked, ranked_owners = names[order], owners[order]
    starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    first = np.repeat(np.minimum.reduceat(ranked_owners, starts), np.diff(np.r_[starts, len(ranked)]))
    repeat = np.zeros(len(names), bool)
    repeat[order] = ranked_owners > first
    ends = np.cumsum([len(p) for p in packs]).tolist()
    rows = [(part, block, pack_names(own)) for part, block, pack, end in zip(
        table["part"].to_pylist(), table["block"].to_pylist(), packs, ends)
        if len(own := pack[repeat[end - len(pack):end]])]
    return _table(rows, _ROW_SCHEMA)


def _known(table: pa.Table, step: int) -> Known:
    packs = [unpack_names(n.as_py()) for n, s in zip(table["names"], table["step"]) if s.as_py() == step]
    return Known(np.sort(np.concatenate(packs)) if packs else np.zeros(0, np.uint64))


def _copies(blocks: DataFrame) -> DataFrame:
    """Per block the ids of documents whose whole text an earlier document has."""
    def packed(table: pa.Table) -> pa.Table:
        ids = distinct(np.array(table["doc_id"]).view(np.uint64))
        return _table([(0, table["block"][0].as_py(), pack_names(ids))], _ROW_SCHEMA)

    keys = blocks.select("block", "doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    first = keys.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    return (keys.join(first, ["a", "b"]).where(F.col("doc_id") > F.col("first")).select("block", "doc_id")
            .groupBy("block").applyInArrow(packed, _ROWS))


def _texts(column: pa.ChunkedArray) -> list[bytes]:
    """The texts of a block's compressed column."""
    unpack = zstandard.ZstdDecompressor().decompress
    return [unpack(t) for t in column.to_pylist()]


def _in_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``(block, doc_id, text, size)``, blocks being runs of consecutive ids; equal ids stay together. Texts
    are compressed, as they are shuffled in each step."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, last = None, 0, None
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            blocks = []
            sizes = pc.binary_length(batch.column(1)).cast(pa.int64())
            for doc_id, size in zip(batch.column(0).to_pylist(), sizes.to_pylist()):
                if block is None or held >= block_bytes and doc_id != last:
                    block, held = doc_id, 0
                held, last = held + size, doc_id
                blocks.append(block)
            texts = pa.array([pack(t.as_py()) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), batch.column(0), texts, sizes],
                                             names=["block", "doc_id", "text", "size"])

    return (docs.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
            .mapInArrow(dealt, "block bigint, doc_id bigint, text binary, size bigint"))


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, range_names: int = RANGE_NAMES) -> DataFrame:
    """Apply the rule to every row of ``docs(doc_id, text)``, on the text's UTF-8 bytes.

    A task holds about ``block_bytes`` of text, or one longer document, or ``range_names`` names;
    neither changes the result.

    Returns ``doc_id, n_bytes, n_removed, removed`` (runs of removed bytes as ``(start, end)``) and
    ``kept_sha256`` of the remaining bytes; ``keep_bytes`` cuts the runs out of a text.

    A null text is empty. Rows without an id are left out. Repeated rows have equal ids, so
    neither counts as the earlier one. An empty table gives an empty result.
    """
    blocks = staged(_in_blocks(docs, block_bytes), "blocks")
    total = blocks.agg(F.sum("size")).first()[0] or 0
    blocks = blocks.drop("size")
    range_bits = max(0, (int(total * len(COVER) / PERIOD) // range_names).bit_length())

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.array(batch.column(0))
            cuts = np.r_[0, np.flatnonzero(np.diff(owners)) + 1, len(owners)]
            for s, e in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                _, names = Block(_texts(batch.column(2)[s:e])).sampled()
                yield from _table(_in_ranges(int(owners[s]), at_most_twice(names), NAME_BITS[SAMPLED], range_bits),
                                  _ROW_SCHEMA).to_batches()

    shared = staged(blocks.mapInArrow(sample, _ROWS).groupBy("part").applyInArrow(_shared, _ROWS)
                    .select("block", "names", F.lit(1).alias("step"))
                    .unionByName(_copies(blocks).select("block", "names", F.lit(0).alias("step"))), "shared-names")

    def candidates(turn: int):
        def found(left: pa.Table, right: pa.Table) -> pa.Table:
            if not left.num_rows:
                return _table([], _ROW_SCHEMA)
            copies = _known(right, 0).has(np.array(left["doc_id"]).view(np.uint64))
            _, names = Block(_texts(left["text"]), copies).candidates(_known(right, 1))
            names = distinct(names[names % np.uint64(MERGES) == turn])
            return _table(_in_ranges(left["block"][0].as_py(), names, NAME_BITS[LENGTH], range_bits), _ROW_SCHEMA)
        return found

    known = shared
    for turn in range(MERGES):
        merged = (blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(candidates(turn), _ROWS)
                  .groupBy("part").applyInArrow(_earlier, _ROWS))
        known = known.unionByName(
            staged(merged.select("block", "names", F.lit(2).alias("step")), "earlier-names"))
    result = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("kept_sha256", pa.string())])

    def removed(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows:
            return _table([], result)
        ids, texts = np.array(left["doc_id"]), _texts(left["text"])
        copies = _known(right, 0).has(ids.view(np.uint64))
        block = Block(texts, copies)
        at, names = block.candidates(_known(right, 1))
        repeat = _known(right, 2).has(names)
        # Inside the block: a name recurs if its first document has a smaller id.
        order = np.argsort(names)
        ranked = names[order]
        owners = ids[np.searchsorted(block.ends, at[order], side="right")]
        if len(order):
            starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
            first = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.r_[starts, len(order)]))
            repeat[order] |= owners > first
        covered = within_reach(at[repeat], len(block.data), LENGTH - 1, 0)
        rows = []
        for doc_id, text, end, copy in zip(ids.tolist(), texts, block.ends.tolist(), copies.tolist()):
            own = covered[end - len(text):end]
            own |= copy and len(text) >= LENGTH
            edges = np.flatnonzero(np.diff(np.r_[False, own, False])).tolist()
            runs = [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])]
            rows.append((doc_id, len(text), int(own.sum()), runs, hashlib.sha256(keep_bytes(text, runs)).hexdigest()))
        return _table(rows, result)

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        removed, "doc_id bigint, n_bytes bigint, n_removed bigint, "
                 "removed array<struct<start:bigint,end:bigint>>, kept_sha256 string")


def keep_bytes(text: bytes, removed: list[dict]) -> bytes:
    """``text`` without the removed runs."""
    parts, at = [], 0
    for run in removed:
        parts.append(text[at:run["start"]])
        at = run["end"]
    return b"".join([*parts, text[at:]])
