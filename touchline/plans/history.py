"""The combined fixtures as each month's scrapes left them.

Scrapes are loaded month by month into a table that starts empty. A later scrape of a view always replaces an
earlier one, so what a month changes is the best line per view of that month. These changes are kept under their month: the
table as of any month is the newest change of each view up to then. Some months are loaded in one pass; a
pass ends by writing the audit of its months, and a replay that stopped goes on after the last one written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.dedup import keep_first, latest_scrape_order
from touchline.plans import cleaning
from touchline.sources import sinks

VIEW = ["date", "team", "opponent"]


def with_month(raw: DataFrame) -> DataFrame:
    """``raw`` with ``load_month``, the UTC month of its scrape, whatever the session's time zone."""
    return raw.withColumn("load_month", F.date_format(F.to_utc_timestamp("scraped_at", F.current_timezone()), "yyyy-MM"))


class ScrapeHistory:
    """Monthly changes of the combined fixtures below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def audit(self) -> DataFrame | None:
        """``load_month, lines, inserted, corrected, total`` of every month loaded; None before the first."""
        try:
            return self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.root}/audit")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _changes(self, passes: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/changes/{first}" for first in passes])

    def _passes(self) -> list[str]:
        done = self.audit()
        return [] if done is None else sorted(r[0] for r in done.select("first_month").distinct().collect())

    def fixtures_as_of(self, month: str) -> DataFrame:
        """The combined fixtures after the load of ``month``, given as yyyy-MM."""
        changes = self._changes(self._passes()).where(F.col("load_month") <= month)
        return keep_first(changes, VIEW, [F.desc("load_month")]).select(*cleaning.GOLD_FIXTURE_COLUMNS)

    def replay(self, raw: DataFrame, until: str | None = None, months_per_pass: int = 36) -> DataFrame:
        """Load the months of ``raw`` that are not loaded yet, up to ``until``, and return the audit of all."""
        raw = with_month(raw)
        passes, total, last = self._passes(), 0, ""
        if passes:
            last, total = self.audit().agg(F.max("load_month"), F.max("total")).first()
        months = [r[0] for r in raw.where(F.col("load_month") > last).select("load_month").distinct().orderBy("load_month").collect()]
        months = [m for m in months if until is None or m <= until]
        for i in range(0, len(months), months_per_pass):
            own = months[i:i + months_per_pass]
            total = self._load(raw.where(F.col("load_month").between(own[0], own[-1])), own[0], passes, total)
            passes.append(own[0])
        done = self.audit()
        if done is None:
            return self.spark.createDataFrame([], "load_month string, lines bigint, inserted bigint, corrected bigint, total bigint")
        return done.drop("first_month")

    def _load(self, raw: DataFrame, first: str, passes: list[str], before: int) -> int:
        """Load some months in one pass and return how many views the table holds then."""
        typed = cleaning.typed_fixture_lines(raw).select(*cleaning.GOLD_FIXTURE_COLUMNS, "line_no")
        best = keep_first(with_month(typed), [*VIEW, "load_month"], latest_scrape_order())
        sinks.write_parquet(best.drop("line_no"), f"{self.root}/changes/{first}")
        # What a month inserts or corrects shows in the scores alone: only these are compared over the months.
        scores = self._changes([*passes, first]).select(*VIEW, "load_month", "gf", "ga")
        earlier = F.lag(F.struct("gf", "ga")).over(Window.partitionBy(*VIEW).orderBy("load_month"))
        counts = scores.withColumn("_earlier", earlier).where(F.col("load_month") >= first).groupBy("load_month").agg(
            F.count_if(F.col("_earlier").isNull()).alias("inserted"),
            F.count_if(F.col("_earlier") != F.struct("gf", "ga")).alias("corrected"))
        lines = raw.groupBy("load_month").agg(F.count("*").alias("lines"))
        # One row a month: the running total needs no more than one task.
        so_far = F.sum(F.coalesce("inserted", F.lit(0))).over(Window.orderBy("load_month")) + before
        audit = lines.join(counts, "load_month", "left").select(
            "load_month", "lines", F.coalesce("inserted", F.lit(0)).alias("inserted"), F.coalesce("corrected", F.lit(0)).alias("corrected"),
            so_far.cast("long").alias("total"), F.lit(first).alias("first_month"))
        sinks.write_parquet(audit.coalesce(1), f"{self.root}/audit/{first}")
        return self.audit().agg(F.max("total")).first()[0]
