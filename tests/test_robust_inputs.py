"""Inputs that once lost rows or never ended. All pages, files and names are made up for the tests."""

import random

from pyspark.sql import functions as F

from touchline import jobs
from touchline.sources.tables import read_table


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    source = str(data_root / "sf0.001")
    rows = read_table(spark, source, "fixture_rows")
    rows.repartition(3).write.parquet(f"{tmp_path}/fixture_rows.parquet")
    got = jobs.stream_fixture_ingest(spark, str(tmp_path))
    want = jobs.gold_fixtures(spark, source)
    assert got.count() == want.count() > 0
    assert got.select(*want.columns).exceptAll(want).isEmpty()


def test_load_results_has_one_row_per_key(spark, data_root):
    folder = data_root / "odd" if (data_root / "odd").exists() else data_root / "sf0.001"
    got = jobs.load_results(spark, str(folder))
    assert got.groupBy("match_date", "team", "opponent").count().where(F.col("count") > 1).isEmpty()


def test_tasks_get_no_more_rows_when_a_table_grows(spark):
    from touchline.sources.tables import spread
    rows = spark.range(0, 5_000, 1, spark.sparkContext.defaultParallelism)
    spread_out = spread(rows, ["id"], 100)
    assert spread_out.rdd.getNumPartitions() == 50
    assert spread_out.count() == 5_000
    assert spread(rows, ["id"], 5_000).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_a_large_row_group_is_dealt_out(spark, tmp_path):
    """The scan of one row group has a task for each piece of the file, but a single one reads all rows."""
    from touchline.sources.tables import spread
    n, setting = 4_000, "spark.sql.files.maxPartitionBytes"
    spark.range(0, n, 1, 1).write.parquet(f"{tmp_path}/rows.parquet")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100")
    try:
        rows = spark.read.parquet(f"{tmp_path}/rows.parquet")
        assert rows.rdd.getNumPartitions() >= 40
        shares = spread(rows, ["id"], 100).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in shares) == n
    assert max(r["count"] for r in shares) < 200
