"""Writing tiers, snapshots and exports.

Every write goes to a folder the caller names (normally below the shared
checkpoint folder, see ``touchline.session.work_path``). Snapshots are written
to a new folder per run and never over the folder being read, so a reader of
the previous snapshot is never disturbed and a failed run leaves it intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.text import slugify

# With this setting each task moves its own files to their place when it ends. By default one process moves the files of
# all tasks, one by one, which takes long for a folder per team or scrape. Only for new folders: a failed write leaves files.
TASKS_MOVE_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

# A local or mounted disk gets no checksum file beside each file: with one, a small file takes four times as long. Other stores ignore this.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# File system calls under way at once when finished files get their names.
RENAMES_AT_ONCE = 16


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the whole dataset at ``path``, partitions that ``df`` lacks included: a rerun
    replaces, never appends."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that several rows hold, with the ``count`` of these rows."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when a key appears twice."""
    dup = repeated(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: duplicate key {dict(dup[0].asDict())}")


def export_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """Write a report as UTF-8 CSV with a header line and '"' quoting (inner quotes
    doubled). ``single_file`` coalesces to one task: only for small reports."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def write_csv_folders(df: DataFrame, path: str, by: Sequence[str], order: Sequence[Column]) -> None:
    """One CSV file with a header for each value of ``by``, in a folder named for it, rows in ``order``. Only for
    tables whose rows per value are few, such as reports. Making the files takes the time, not their bytes, so the number of
    tasks is set: left to adaptive execution, thousands of small files go to one task."""
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    (df.repartition(tasks, *by).sortWithinPartitions(*by, *order).write.mode("overwrite").partitionBy(*by)
     .options(**TASKS_MOVE_FILES, **NO_CHECKSUM_FILES)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a CSV written by ``export_csv``."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).schema(schema).csv(path))


def write_per_team_files(rows: DataFrame, kind: str, root: str,
                         order: Sequence[str] = ("page_id", "row_idx")) -> None:
    """One CSV file with header per team slug, ``<root>/<slug>_<kind>.csv``, rows in page order, and all teams' rows in the
    folder ``<root>/all_teams_<kind>.csv``. ``root`` is a new folder, or holds files of other kinds.

    Rows are hash-partitioned by slug so each slug's rows sit in exactly one task. One file per team
    is the point of this output; a slug's rows come from that team's stored pages,
    so one task holds at most a few pages' tables, never a share of the data. Spark names the files it writes itself, so the
    finished ones are renamed through the file system's own interface, which works on any store that Spark writes to."""
    root = root.rstrip("/")
    parts = f"{root}/_parts/{kind}"
    with_slug = rows.withColumn("slug", slugify("team_name"))
    write_csv_folders(with_slug, parts, ["slug"], [F.col(c) for c in order])
    export_csv(rows, f"{root}/all_teams_{kind}.csv", single_file=False)
    jvm, conf = rows.sparkSession._jvm, rows.sparkSession._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    files = path(parts).getFileSystem(conf)
    folders = files.listStatusIterator(path(parts))

    def name_files(_) -> None:
        while (folder := next_folder()) is not None:
            slug = folder.getName()
            if not slug.startswith("slug="):
                continue
            for part in files.listStatus(folder):
                name = f"{root}/{slug.removeprefix('slug=')}_{kind}.csv"
                if part.getPath().getName().endswith(".csv") and not files.rename(part.getPath(), path(name)):
                    raise FileExistsError(name)

    lock = Lock()

    def next_folder():
        with lock:
            return folders.next().getPath() if folders.hasNext() else None

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(name_files, range(RENAMES_AT_ONCE)))
