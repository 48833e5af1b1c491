"""Quality rules over documents: repetition inside a text, and lines that many
documents of one host share.

A host's menus, notices and licence footers recur on its pages as identical
lines. Every line is normalised and hashed, the distinct texts that hold it are
counted per host, and lines above the limit are removed. A document left with too
little text is rejected. One document keeps each such line: the smallest id among those that
pass the rules even without all their frequent lines. If there is none, the smallest id that
passes the base rules keeps all its lines. So no line of an otherwise sound document disappears
from the corpus, and one of a family of edited copies survives. Exact copies of a text count once: copying alone makes no line
boilerplate.

Only built-in functions run: the text is read once and reduced to counts and line
hashes, which are written to the shared work folder; the later joins and counts
read that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.staging import staged

# The ASCII white space that separates words: space, and tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACES_PATTERN = r"[\x20\x09-\x0D]+"

# Word positions covered by windows of {n} words that occur twice or more. The windows'
# hashes are bound to `h` and their sorted form to `s`, so each is computed once a row.
_REPEATED = """
element_at(transform(array(transform(
    sequence(1, greatest(size(words) - {n} + 1, 1)), i -> xxhash64(slice(words, i, {n})))),
  h -> CASE WHEN size(words) < {n} OR size(array_distinct(h)) = size(h) THEN 0L ELSE
    aggregate(
      sort_array(filter(element_at(transform(
        array(sort_array(transform(h, (x, i) -> struct(x, i)))),
        s -> transform(s, (e, k) -> CASE
          WHEN k > 0 AND s[greatest(k - 1, 0)].x = e.x THEN e.i
          WHEN k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].x = e.x THEN e.i END)), 1),
        p -> p IS NOT NULL)),
      struct(0L AS n, -{n} AS last),
      (a, p) -> struct(a.n + least({n}, p - a.last) AS n, p AS last),
      a -> a.n) END), 1)
"""


def words_of(text: Column) -> Column:
    """Words of a text: its runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACES_PATTERN))


def _line_key(line: Column) -> Column:
    """Hash of a line in lower case, trimmed, with single spaces."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(SPACES)), SPACES_PATTERN, " ")))


def text_profile(docs: DataFrame, host: str = "source", window: int = 8) -> DataFrame:
    """One row per document: word and symbol counts, repeated lines and words, and
    ``lines``, the hash and word count of each line that holds a word."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(
        "doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        text.alias("text"), words_of(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("kept_lines"))
    return base.select(
        "doc_id", "host", F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("kept_lines") - F.size(F.array_distinct("kept_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED.format(n=window)).cast("long").alias("n_repeat_words"),
        F.transform("kept_lines", lambda x: F.struct(
            _line_key(x).alias("line"),
            F.size(F.split(F.btrim(x, F.lit(SPACES)), SPACES_PATTERN)).alias("n"))).alias("lines"))


def frequent_lines(profile: DataFrame, min_texts: int, min_share: float) -> DataFrame:
    """``(host, line)`` of lines in at least ``min_texts`` distinct texts
    and ``min_share`` of the distinct texts of their host."""
    held = profile.select("host", "text_key", F.explode(
        F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    counts = (held.groupBy("host", "line", "text_key").agg(F.lit(1).alias("one"))
              .groupBy("host", "line").agg(F.count("*").alias("texts"))
              .where(F.col("texts") >= min_texts))
    hosts = (profile.groupBy("host", "text_key").agg(F.lit(1).alias("one"))
             .groupBy("host").agg(F.count("*").alias("host_texts")))
    return (counts.join(hosts, "host").where(F.col("texts") >= min_share * F.col("host_texts"))
            .select("host", "line"))


def _words_in(lines: str) -> Column:
    """Words of a document's lines whose hash is in the column ``lines``; 0 if that is null."""
    return F.when(F.col(lines).isNull(), F.lit(0).cast("long")).otherwise(F.expr(
        f"aggregate(lines, 0L, (a, x) -> a + IF(array_contains({lines}, x.line), x.n, 0))"))


def lines_to_remove(marked: DataFrame) -> DataFrame:
    """``(doc_id, removed_lines)`` from ``marked(doc_id, host, frequent, rank)``: all frequent lines of a document
    but those it keeps. The smallest ``(rank, doc_id)`` keeps a line; a keeper of rank 1 keeps all its lines."""
    kept = (marked.select("host", "rank", "doc_id", F.explode("frequent").alias("line"))
            .groupBy("host", "line").agg(F.min(F.struct("rank", "doc_id")).alias("keeper"))
            .groupBy("keeper.doc_id").agg(F.collect_set("line").alias("own"),
                                          F.max(F.col("keeper.rank") == 1).alias("whole")))
    return (marked.select("doc_id", "frequent").distinct().join(kept, "doc_id", "left")
            .where(~F.coalesce("whole", F.lit(False)))
            .select("doc_id", F.when(F.col("own").isNull(), F.col("frequent")).otherwise(
                F.array_except("frequent", "own")).alias("removed_lines")))


def quality_rules(docs: DataFrame, host: str = "source", min_words: int = 20,
                  max_repeat_percent: int = 30, min_texts: int = 20, min_share: float = 0.05,
                  min_left: float = 0.3) -> DataFrame:
    """Judge every document with an id; returns one row per document.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat_percent`` of
    them in word windows that the text repeats. ``removed_lines`` are the hashes of
    its lines above the host's limits, ``n_removed_words`` their words. ``kept`` is
    false if the base rules fail, or if fewer than ``min_words`` words or ``min_left``
    of all words are left after the removal.

    A null text counts as empty (0 words, not kept), a null host as the host "". Rows
    without ``doc_id`` are left out; a repeated row gives a repeated result. Other columns
    are ignored, whatever their names.
    """
    profile = staged(text_profile(docs.where(F.col("doc_id").isNotNull()), host), "quality")
    frequent = frequent_lines(profile, min_texts, min_share)
    hits = (profile.select("doc_id", "host", F.explode(F.array_distinct("lines")).alias("x"))
            .select("doc_id", "host", F.col("x.line").alias("line"))
            .join(frequent, ["host", "line"])
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("frequent")))
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))

    def enough_without(n_removed: Column) -> Column:
        left = F.col("n_words") - n_removed
        return (left >= min_words) & (left >= min_left * F.col("n_words"))

    marked = staged(profile.join(hits, "doc_id").select(
        "doc_id", "host", "frequent",
        F.when(base_failed, 2).when(enough_without(_words_in("frequent")), 0).otherwise(1).alias("rank")), "marked")
    judged = (profile.join(lines_to_remove(marked), "doc_id", "left")
              .withColumn("n_removed_words", _words_in("removed_lines")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & enough_without(F.col("n_removed_words"))).alias("kept"),
        "n_removed_words",
        F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose hash is in ``removed``."""
    return F.when(F.size(removed) == 0, text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"),
        lambda x: (F.btrim(x, F.lit(SPACES)) == "") | ~F.array_contains(removed, _line_key(x))), "\n"))
