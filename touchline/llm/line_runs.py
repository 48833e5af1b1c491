"""Remove lines that many documents repeat, keeping each once.

Documents arrive in batches, newest first. The hashes of all lines kept so far lie in sorted runs, one
per batch, in levels: once a level has ``FANOUT`` runs, they are merged into one run of the next. A new
batch is anti-joined with the runs: what none of them holds is kept and becomes a run of its own. Runs
are tables bucketed and sorted by hash, so a batch is shuffled once and the runs never again.

Only built-in functions run. Texts are read once for their lines' hashes and once to leave lines out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.staging import staged
from touchline.session import new_run_id, work_path

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FANOUT = 4
HASH = ["hash", "check"]

# Marks the first line of each hash in a list sorted by hash. The list is bound to `s`, so it is sorted once a row.
_FIRST = """
element_at(transform(array({lines}), s -> transform(s, (x, i) -> struct(
    x.hash, x.check, x.at, i = 0 OR s[greatest(i - 1, 0)].hash != x.hash OR s[greatest(i - 1, 0)].check != x.check AS first))), 1)
"""


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and all other characters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class LineRuns:
    """Sorted runs of line hashes in levels, each a table ``(hash, check, doc_id)`` of the session's catalog.

    ``levels`` names the runs; with a lasting catalog, pass them on to go on from there."""

    def __init__(self, spark: SparkSession, levels: list[list[str]] | None = None):
        self.spark = spark
        self.levels = levels or []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{new_run_id()}"
        (lines.repartition(self.buckets, *HASH).write.bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", work_path(self.spark, "llm", name)).saveAsTable(name))
        return name

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Rows of ``lines`` whose hash is in no run."""
        return reduce(lambda left, run: left.join(self.spark.table(run).select(*HASH), HASH, "left_anti"),
                      [run for level in self.levels for run in level], lines)

    def add(self, lines: DataFrame) -> None:
        """Add ``lines(hash, check, doc_id)``, none of which is in a run yet, and merge full levels."""
        run, level = self._write(lines), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FANOUT:
                return
            run = self._write(reduce(DataFrame.unionByName, map(self.spark.table, self.levels[level])))
            self.levels[level] = []
            level += 1

    def lines(self) -> DataFrame:
        """All lines of all runs."""
        return reduce(DataFrame.unionByName, [self.spark.table(run) for level in self.levels for run in level])


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, hash, check, at, first`` of each line of at least ``min_chars`` characters: two hashes of the line,
    trimmed and in lower case, its place in the text, and whether the document has no such line before."""
    keys = F.transform(F.split(ascii_lower(F.col("text")), "\n"), lambda x: F.btrim(x, F.lit(SPACES)))
    hashed = F.transform(keys, lambda x, i: F.when(F.length(x) >= min_chars, F.struct(
        F.xxhash64(x).alias("hash"), F.xxhash64(F.lit(1), x).alias("check"), i.alias("at"))))
    lists = docs.select("doc_id", F.filter(hashed, lambda x: x.isNotNull()).alias("lines"))
    return lists.select("doc_id", F.expr(f"inline({_FIRST.format(lines='sort_array(lines)')})"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 8) -> DataFrame:
    """Leave out lines that ``min_docs`` documents or more hold, but for the document with the largest id.

    Lines are compared without white space at their ends and with A to Z in lower case; those under
    ``min_chars`` characters always stay. Returns ``doc_id, n_lines, n_dropped`` and the text that is left.

    A null text is one empty line. Rows without an id are left out and don't count. Repeated rows count as documents of their own and
    each gives a result; if their id is the largest, all of them keep the line. An empty table gives an empty one.
    Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    batch = reduce(lambda a, b: a + b, [(F.col("doc_id") > cut).cast("int") for cut in sorted(set(cuts))], F.lit(0))
    lines = staged(hashed_lines(docs, min_chars).withColumn("batch", batch), "lines", ["batch"])
    shared = staged(lines.groupBy(*HASH).agg(F.count_if("first").alias("docs")).where(F.col("docs") >= min_docs)
                    .select(*HASH), "shared")
    runs = LineRuns(docs.sparkSession)
    for number in range(len(set(cuts)), -1, -1):
        own = lines.where(F.col("batch") == number).groupBy(*HASH).agg(F.max("doc_id").alias("doc_id"))
        runs.add(runs.unseen(own.join(shared, HASH, "left_semi")))
    keepers = runs.lines().withColumnRenamed("doc_id", "keeper")
    dropped = (lines.join(keepers, HASH).where(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id").agg(F.collect_set("at").alias("dropped")))
    own_lines = F.split("text", "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped"), lambda i: F.get("lines", i))
    return (docs.join(dropped, "doc_id", "left")
            .select("doc_id", "text", own_lines.alias("lines"), "dropped")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text")))
