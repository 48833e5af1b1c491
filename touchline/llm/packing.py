"""Pack tokenised documents into training sequences of several context sizes.

Every document becomes its token ids and one end id. Whole windows of the largest context
are cut off long documents; what is left is routed to the smallest tier that holds it.
Each tier is packed in turn, the largest first: an item opens a sequence, and its gap is
filled with the largest items of the shorter tiers that fit, the last one being cut where
nothing fits. Every sequence is thus full; the few tokens left at the end of a partition are
cut at powers of two, so no tier needs padding.

Finished sequences of one tier are put in the order of their attention cost (the sum of
squared piece lengths) and taken ``step`` at a time: the sequences of one step group have
equal length and nearly equal cost, so no worker of a step waits for another.

Packing needs no shuffle. A partition is packed as its rows stream by, holding a bounded
number of unfinished documents, and gives the same result when it is run again.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space, and some letters and marks, as the vocabulary's split pattern sees them.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_MARKS = ".,!?;:*#$%&"
# A word up to white space or a mark; or anything else up to white space.
_SEGMENT = re.compile(f" ?[{_LETTERS}]++(?=[ \\n{_MARKS}])|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_BREAK = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])")
# How the byte-level vocabulary splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ID_BYTES = 4

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, context int, step_group bigint")


class SegmentTokens(dict):
    """Token ids of text segments as little-endian unsigned 32-bit bytes.

    A byte-level vocabulary never merges over the start of white space after a word, nor over a mark
    after a letter, so a text's ids are those of its segments in a row. Segments recur, so
    most are looked up; the table is emptied when it is full.
    """

    def __init__(self, path: str, special: dict[str, int], most: int = 500_000):
        super().__init__()
        import tiktoken
        with open(path, "rb") as ranks:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=known, special_tokens=special)
        self._special = list(special)
        self._most = most

    def __missing__(self, segment: str) -> bytes:
        found = array("I", self._encoding.encode_ordinary(segment)).tobytes()
        if len(self) >= self._most:
            self.clear()
        if len(segment) <= 64:
            self[segment] = found
        return found

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        parts, start = [], 0
        while start < len(text):  # by stretches, so a very long text isn't held word by word
            cut = _BREAK.search(text, min(start + 1_000_000, len(text)))
            end = cut.start() if cut else len(text)
            parts.append(b"".join(map(self.__getitem__, _SEGMENT.findall(text, start, end))))
            start = end
        return b"".join(parts)


class Packer:
    """Packs pieces ``(doc_id, start, ids, doc_tokens)`` into full sequences of the given tiers."""

    def __init__(self, tiers: list[int], first_id: int, step: int):
        self.tiers = sorted(tiers)
        self.next_id = first_id
        self.next_group = first_id
        self.step = step
        self.waiting: list[tuple] = []  # (length, arrival, piece), shortest first
        self.arrived = 0
        self.closed: dict[int, list] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, most = len(ids) // _ID_BYTES, self.tiers[-1]
        whole = total - total % most
        for start in range(0, whole, most):
            self._close([(doc_id, start, ids[start * _ID_BYTES:(start + most) * _ID_BYTES], total)], most)
        if total > whole:
            self._wait((doc_id, whole, ids[whole * _ID_BYTES:], total))

    def _wait(self, piece: tuple) -> None:
        self.arrived += 1
        insort(self.waiting, (len(piece[2]) // _ID_BYTES, self.arrived, piece))

    def pack(self) -> None:
        """Turn waiting pieces into full sequences, tier by tier, the largest first."""
        for k in range(len(self.tiers) - 1, -1, -1):
            size, shorter = self.tiers[k], self.tiers[k - 1] if k else 0
            while self.waiting and shorter < self.waiting[-1][0] <= size and self._waiting_tokens(size):
                length, _, piece = self.waiting.pop()
                pieces, gap = [piece], size - length
                while gap:
                    at = bisect_right(self.waiting, (gap, float("inf")))
                    if at:  # the longest that fits
                        length, _, piece = self.waiting.pop(at - 1)
                    else:  # none fits: cut the shortest
                        _, _, (doc, start, ids, total) = self.waiting.pop(0)
                        piece, length = (doc, start, ids[:gap * _ID_BYTES], total), gap
                        self._wait((doc, start + gap, ids[gap * _ID_BYTES:], total))
                    pieces.append(piece)
                    gap -= length
                self._close(pieces, size)

    def _waiting_tokens(self, least: int) -> bool:
        """Whether at least so many tokens wait."""
        total = 0
        for length, _, _ in reversed(self.waiting):
            total += length
            if total >= least:
                return True
        return False

    def finish(self) -> None:
        """Pack everything; the last tokens go to sequences of power-of-two length."""
        self.pack()
        left = sum(length for length, _, _ in self.waiting)
        while left:
            size = 1 << (left.bit_length() - 1)
            pieces, gap = [], size
            while gap:
                length, _, (doc, start, ids, total) = self.waiting.pop()
                if length > gap:
                    self._wait((doc, start + gap, ids[gap * _ID_BYTES:], total))
                    ids, length = ids[:gap * _ID_BYTES], gap
                pieces.append((doc, start, ids, total))
                gap -= length
            self._close(pieces, size)
            left -= size
        for size in sorted(self.closed):
            self._group(size)

    def _close(self, pieces: list[tuple], size: int) -> None:
        rows, offset, cost = [], 0, 0
        for doc, start, ids, total in pieces:
            length = len(ids) // _ID_BYTES
            rows.append((doc, start, length, zlib.crc32(ids), total, self.next_id, offset, size))
            offset += length
            cost += length * length
        self.closed.setdefault(size, []).append((cost, self.next_id, rows))
        self.next_id += 1
        if len(self.closed[size]) >= 64 * self.step:
            self._group(size)

    def _group(self, size: int) -> None:
        done = sorted(self.closed.pop(size, []))
        for i in range(0, len(done), self.step):
            for _, _, rows in done[i:i + self.step]:
                self.rows += [(*row, self.next_group) for row in rows]
            self.next_group += 1

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack_documents(docs: DataFrame, tokenizer: str, contexts: tuple[int, ...] = (128, 256, 512, 1024),
                   end_id: int = 0, special: dict[str, int] | None = None, step: int = 8, pool: int = 4096) -> DataFrame:
    """Pack every row of ``docs(doc_id, text)``; returns one row per piece.

    ``tokenizer`` is the path, on every worker, of a byte-level vocabulary as ranks; ``special`` gives the ids of
    strings that are one token wherever they occur. ``contexts`` are the tiers (powers of two), ``step`` the sequences in a
    step group, ``pool`` the documents held before they are packed.
    ``start`` and ``length`` locate a piece in its document's ids (``doc_tokens`` with the
    end id), ``sequence_id`` and ``offset`` in the sequences, ``context`` is the sequence's
    length.

    A null text is empty: its document is the end id alone. Rows without an id and
    repeated rows are packed as documents of their own. An empty table gives no pieces.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("context", pa.int32()), ("step_group", pa.int64())])
    end = end_id.to_bytes(_ID_BYTES, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = SegmentTokens(tokenizer, special or {})
        packer = Packer(list(contexts), TaskContext.get().partitionId() << 40, step)

        def out() -> Iterator[pa.RecordBatch]:
            if rows := packer.take():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, tokens.encode(text.as_py() or "") + end)
                if len(packer.waiting) >= pool:
                    packer.pack()
                if len(packer.rows) >= 20_000:
                    yield from out()
        packer.finish()
        yield from out()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECE_SCHEMA)
