"""Collocations: phrases of two to four words that occur together far more often than apart.

Words get numbers by frequency, and texts become arrays of numbers. Neighbouring numbers are counted in tiles
of the square of all pairs: common words have low numbers, so the tiles at the square's corner are full and are
counted by direct addressing, and all other pairs as a sorted list. Pairs get numbers by frequency in turn and
replace the words, so that counting pairs again gives phrases of three words, and then of four.

This happens in chunks of some megabytes of text. Each deals its counts to shares by a hash, and a share
adds up the counts of all chunks. A chunk learns the numbers of its
own words by a join, so no table of all words is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.ranks import ranked
from touchline.llm.staging import staged
from touchline.operators.ranking import top_n_per_group

LONGEST = 4
CHUNK_BYTES = 8 << 20
SHARE_PHRASES = 2_000_000
# The number of a word that is not frequent, and of a mark between pieces. There may be as many frequent words.
NONE = np.uint32(0xFFFFFFFF)
TILE_BITS, TILES = 10, 8
MARKS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_UPPER + MARKS + b"\t", _UPPER.lower() + b"." * len(MARKS) + b" ")


def _packed(codes: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(codes, np.uint32).tobytes(), codec="zstd", asbytes=True)


def _unpacked(codes: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(codes, 4 * size, codec="zstd", asbytes=True), np.uint32)


def _encoded(texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[str], np.ndarray]]:
    """Chunks of the texts: each word's place in the chunk's vocabulary, the vocabulary, and its words' counts."""
    text, start = b" . ".join(texts), 0
    while start < len(text):
        end = text.find(b".", start + CHUNK_BYTES)  # no phrase spans a mark
        end = len(text) if end < 0 else end
        part = text[start:end].replace(b".", b" . ").strip()
        start = end + 1
        if part:
            words = pc.ascii_split_whitespace(pa.array([part.decode()])).flatten().dictionary_encode()
            codes = words.indices.to_numpy().astype(np.uint32)
            vocabulary = words.dictionary.to_pylist()
            counts = np.bincount(codes, minlength=len(vocabulary))
            if "." in vocabulary:
                mark = vocabulary.index(".")
                counts[mark] = 0
                codes[codes == mark] = NONE
            yield codes, vocabulary, counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, size = TaskContext.get().partitionId() << 32, {}, 0

    def flushed() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, texts in held.items():
            for codes, vocabulary, counts in _encoded(texts):
                number += 1
                yield pa.RecordBatch.from_pydict({
                    "chunk": [number], "lang": [lang], "size": [len(codes)], "codes": pa.array([_packed(codes)], pa.binary()),
                    "words": pa.array([vocabulary], pa.list_(pa.string())), "counts": [counts.tolist()]})

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            held.setdefault(lang, []).append(text.as_py().translate(_PLAIN))
            size += len(held[lang][-1])
            if size >= CHUNK_BYTES:
                yield from flushed()
                held, size = {}, 0
    yield from flushed()


def rank_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours without ``NONE``, most frequent first: their first and second numbers, and counts.
    Also each position's pair as its place in that order, or ``NONE``."""
    at = np.flatnonzero((codes[:-1] != NONE) & (codes[1:] != NONE))
    first, second = codes[:-1][at].astype(np.int64), codes[1:][at].astype(np.int64)
    tiles = np.where(np.maximum(first, second) < TILES << TILE_BITS,
                     (first >> TILE_BITS) * TILES + (second >> TILE_BITS), TILES * TILES)
    cells, mask, size = 1 << 2 * TILE_BITS, (1 << TILE_BITS) - 1, 0
    pairs, counts, place = [], [], np.empty(len(at), np.int64)
    sparse = np.ones(len(at), bool)
    for tile in np.flatnonzero(np.bincount(tiles, minlength=1)[:TILES * TILES] >= cells // 8):
        own = np.flatnonzero(tiles == tile)
        cell = (first[own] & mask) << TILE_BITS | second[own] & mask
        table = np.bincount(cell, minlength=cells)
        hit = np.flatnonzero(table)
        pairs.append((tile // TILES << TILE_BITS) + (hit >> TILE_BITS) << 32 | (tile % TILES << TILE_BITS) + (hit & mask))
        counts.append(table[hit])
        table[hit] = np.arange(size, size + len(hit))
        place[own], size, sparse[own] = table[cell], size + len(hit), False
    rest, inverse, n = np.unique((first << 32 | second)[sparse], return_inverse=True, return_counts=True)
    place[sparse] = inverse + size
    pairs, counts = np.concatenate([*pairs, rest]), np.concatenate([*counts, n])
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    new = np.full(max(len(codes) - 1, 0), NONE)
    new[at] = rank[place]
    return pairs[order] >> 32, pairs[order] & 0xFFFFFFFF, counts[order], new


def count_phrases(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For two words up to ``longest``: the words' numbers of each distinct phrase, a row each, and its counts. A phrase is a
    pair of shorter ones that overlap in all but one word."""
    words = None
    for _ in range(2, longest + 1):
        first, second, counts, codes = rank_pairs(codes)
        words = np.stack([first, second], 1) if words is None else np.column_stack([words[first], words[second, -1]])
        yield words, counts


def _planes(values: np.ndarray) -> bytes:
    """Numbers, compressed byte by byte from the lowest, as neighbours differ little in the higher bytes."""
    return pa.compress(np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes(),
                       codec="zstd", asbytes=True)


def _values(planes: bytes, size: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(planes, 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).ravel()


def _dealt(shares: int):
    """Counts the phrases of each chunk and deals them to ``shares`` lists by a hash. ``head`` and ``tail`` hold the numbers of
    two words each; ``NONE`` stands for words that a shorter phrase lacks."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, size in zip(batch.column(0), batch.column(1)):
                for words, counts in count_phrases(_unpacked(codes.as_py(), size.as_py()), LONGEST):
                    full = [words[:, i] if i < words.shape[1] else int(NONE) for i in range(LONGEST)]
                    head, tail = full[0] << 32 | full[1], np.zeros(len(words), np.int64) + full[2] << 32 | full[3]
                    mixed = (head.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ tail.view(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
                    share = (mixed >> np.uint64(32)) % np.uint64(shares)
                    order = np.argsort(share.astype(np.uint16 if shares < 1 << 16 else np.uint64), kind="stable")
                    ends = np.cumsum(np.bincount(share[order].astype(np.int64), minlength=0))
                    rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "share": pa.array([k for k, _ in rows], pa.int64()), "size": pa.array([len(own) for _, own in rows], pa.int64()),
                        **{name: pa.array([_planes(column[own]) for _, own in rows], pa.binary())
                           for name, column in (("head", head), ("tail", tail), ("n", counts))}})
    return counted


def _added_up(min_count: int):
    """Sums the counts of equal phrases in one share and keeps the frequent ones."""
    def added(share: pa.Table) -> pa.Table:
        sizes = share["size"].to_pylist()
        head, tail, n = (np.concatenate([_values(x.as_py(), size) for x, size in zip(share[c], sizes)]) for c in ("head", "tail", "n"))
        order = np.lexsort((tail, head))
        head, tail = head[order], tail[order]
        starts = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])]))
        f = np.add.reduceat(n[order], starts)
        often = starts[f >= min_count]
        return pa.table({"head": head[often], "tail": tail[often], "f": f[f >= min_count]})
    return added


def _with_numbers(chunk: pa.Table, numbers: pa.Table) -> pa.Table:
    """A chunk with its words' numbers in place of their places in its vocabulary."""
    codes = _unpacked(chunk["codes"][0].as_py(), chunk["size"][0].as_py())
    known = np.full(int(codes[codes != NONE].max(initial=0)) + 2, NONE)
    known[numbers["place"].to_numpy()] = numbers["id"].to_numpy()
    codes = known[np.minimum(codes, len(known) - 1)]
    return pa.table({"codes": pa.array([_packed(codes)], pa.binary()), "size": [len(codes)]})


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, f`` of all phrases of up to four words that occur ``min_count`` times, and
    ``lang, n``, the number of words of each language, from ``docs(lang, text)``."""
    chunks = staged(docs.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        _chunks, "chunk bigint, lang string, size bigint, codes binary, words array<string>, counts array<bigint>"), "chunks")
    held = (chunks.select(F.col("chunk").alias("of"), "lang", "counts", F.posexplode("words").alias("place", "word"))
            .withColumn("n", F.get("counts", F.col("place"))).where("n > 0").drop("counts"))
    totals = held.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = held.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= min_count)
    words = staged(ranked(frequent.withColumn("all", F.lit("")), "all", [F.desc("f"), F.col("lang"), F.col("word")])
                   .select("lang", "word", "f", F.col("at").alias("id")), "words")
    numbers = held.join(words, ["lang", "word"]).select("of", "place", "id")
    numbered = staged(chunks.select("chunk", "size", "codes").groupBy("chunk").cogroup(numbers.groupBy("of")).applyInArrow(
        _with_numbers, "codes binary, size bigint"), "numbered")
    # As many shares as keep each at a few million phrases, whatever the size of the corpus.
    shares = 1 + (LONGEST - 1) * (numbered.agg(F.sum("size")).first()[0] or 0) // SHARE_PHRASES
    found = staged(numbered.mapInArrow(_dealt(shares), "share bigint, size bigint, head binary, tail binary, n binary")
                   .groupBy("share").applyInArrow(_added_up(min_count), "head bigint, tail bigint, f bigint"), "found")
    low = F.lit(0xFFFFFFFF)
    phrases = found.select("f", *[x.alias(f"w{i}") for i, x in enumerate(
        y for c in ("head", "tail") for y in (F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(low)))])
    for i in range(LONGEST):
        word = words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), *(["lang"] if i == 0 else []))
        phrases = phrases.join(word, f"w{i}", "left")
    phrases = phrases.select("lang", F.concat_ws(" ", *[f"word{i}" for i in range(LONGEST)]).alias("phrase"), "f",
                             sum((F.col(f"w{i}") != low).cast("int") for i in range(LONGEST)).alias("words"))
    return staged(phrases.unionByName(words.select("lang", F.col("word").alias("phrase"), "f", F.lit(1).alias("words"))), "phrases"), totals


def collocations(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest collocations of each language of ``docs(lang, text)``.

    A phrase of two to four words that occurs ``a >= min_count`` times is cut in two parts, which occur ``l`` and ``r``
    times. Its score is ``2,000,000 a / (l + r)``, rounded down, for the cut that gives the least (the first of
    equal ones). Phrases that a longer frequent phrase holds in ``covered_percent`` of their occurrences or more are left out.
    Phrases don't go past punctuation or line ends; A to Z count as lower case. ``n`` is the language's number of words.

    A null language is ``und``, a null text is empty. Repeated rows count each time. Ties go to the higher ``a``, then to the phrase
    that sorts first. An empty table gives an empty one. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(docs, min_count)
    cuts = phrases.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"),
        F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
    counts = phrases.select("lang", "phrase", "f")
    scored = (cuts.join(counts.withColumnsRenamed({"phrase": "left", "f": "l"}), ["lang", "left"])
              .join(counts.withColumnsRenamed({"phrase": "right", "f": "r"}), ["lang", "right"])
              .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0)) DIV (l + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = phrases.where("words > 2").select("lang", "f", F.explode(F.expr("""
        flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), at ->
            array_join(slice(split(phrase, ' '), at, size), ' '))))""")).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    exact = "CAST({} AS DECIMAL(20,0)) * {}"
    apart = (scored.join(longer, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | F.expr(f"{exact.format('longer', 100)} < {exact.format('a', covered_percent)}"))
             .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = top_n_per_group(apart, most, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
