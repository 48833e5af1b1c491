"""Positions of rows in the order of their group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import staged


def ranked(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``at``, the position from 0 in the order of the row's group, and ``n``, the group's size.

    Rows are sorted across all tasks at once, so a group may span any number of them. A row's position is
    its place in its part plus the group's rows in earlier parts. ``group`` must not be null.
    """
    keys = [F.col(group), *order]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = staged(staged(rows, "unranked").repartitionByRange(parts, *keys).sortWithinPartitions(*keys).withColumns(
        {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ranked")
    sizes = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    own = Window.partitionBy(group)
    shifts = sizes.select(
        group, "_part", F.sum("_rows").over(own).alias("n"),
        (F.sum("_rows").over(own.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return (placed.join(shifts, [group, "_part"])
            .select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("at"), "n"))
