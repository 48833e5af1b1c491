"""Intermediate results written once and read back.

A written table cuts the lineage: executors lost later cost a re-read, not a
recomputation from the source. It lies below the folder all executors share
(``spark.checkpoint.dir``), one fresh folder per call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.session import new_run_id, work_path

# Makes Spark drop a query's shuffle files when it ends, not when the driver collects its garbage.
_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back, in a folder for each value of
    ``partition_by``."""
    path = work_path(df.sparkSession, "llm", f"{name}-{new_run_id()}")
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_SHUFFLES, "false")
    conf.set(_CLEAN_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(_CLEAN_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
