"""Top-N cuts with a total order, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as TakeOrderedAndProject: each
    partition keeps its own top n, only those reach the final merge)."""
    return df.orderBy(*order).limit(int(n))


def top_n_per_group(df: DataFrame, n: int, groups: Sequence[str], order: Sequence[Column],
                    rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of each group, with a 1-based ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= int(n))
    return out if rank_col else out.drop(name)


def competition_rank(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                     col: str = "position") -> DataFrame:
    """1 + the number of rows of the group strictly ahead under ``order`` (ties share)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(col, F.rank().over(w).cast("int"))
