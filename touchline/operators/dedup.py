"""Keep one row per key under a total order.

``keep_first`` is a ``row_number() == 1`` filter. Spark plans it with a
``WindowGroupLimit`` on the map side as well, so each input partition keeps
only its best row per key before the shuffle: a key holding a third of all
rows (a file ingested many times) is cut down before it reaches one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys are equal): the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_scrape_order(scraped_at: str = "scraped_at", line_no: str = "line_no",
                        source_file: str = "source_file") -> list[Column]:
    """Latest scrape first, then the lowest line, then the smallest file name.

    Rows equal in all three are copies, so this order is total on distinct rows."""
    return [F.col(scraped_at).desc(), F.col(line_no).asc(), F.col(source_file).asc()]
