"""Fixed schemas of the raw scrapes and the warehouse, and their readers.

Every table is read with an explicit schema: no inference, so a drifted file
fails loudly instead of binding columns by position. Readers only declare the
scan; Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

# Columns of one line of a team's "scores and fixtures" file, in file order.
FIXTURE_TEXT_COLUMNS = [
    "date", "time", "comp", "round", "day", "venue", "result", "gf", "ga", "opponent",
    "xg", "xga", "poss", "attendance", "captain", "formation", "opp_formation",
    "referee", "notes", "team_name", "team_url",
]

# Columns of one line of a team's season "standard stats" file, in file order.
SQUAD_TEXT_COLUMNS = [
    "player", "nation", "pos", "age", "mp", "playing_time_mp", "starts", "minutes",
    "nineties", "gls", "ast", "g_plus_a", "g_minus_pk", "pk", "pkatt", "crdy", "crdr",
    "matches", "team_name", "team_url",
]

_TAG_FIELDS = [
    T.StructField("source_file", _S),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
]

FIXTURE_ROWS_SCHEMA = T.StructType(_TAG_FIELDS + [T.StructField(c, _S) for c in FIXTURE_TEXT_COLUMNS])
SQUAD_ROWS_SCHEMA = T.StructType(_TAG_FIELDS + [T.StructField(c, _S) for c in SQUAD_TEXT_COLUMNS])

SITE_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", _S),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", _S),
])

COMPETITIONS_SCHEMA = T.StructType([
    T.StructField("competition_id", T.LongType()),
    T.StructField("competition", _S),
    T.StructField("country", _S),
    T.StructField("kind", _S),
    T.StructField("tier", T.IntegerType()),
])

SEASONS_SCHEMA = T.StructType([
    T.StructField("season_id", T.LongType()),
    T.StructField("season", _S),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

TEAMS_SCHEMA = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("team", _S),
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
])

PLAYERS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("player", _S),
    T.StructField("team_id", T.LongType()),
    T.StructField("position", _S),
    T.StructField("nationality", _S),
])

PLAYER_STATS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("matches_played", T.IntegerType()),
    T.StructField("yellow_cards", T.IntegerType()),
    T.StructField("red_cards", T.IntegerType()),
])

FIXTURES_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("kickoff", _S),
    T.StructField("round", _S),
    T.StructField("venue", _S),
    T.StructField("competition_id", T.LongType()),
    T.StructField("season_id", T.LongType()),
])

TEAM_RESULTS_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("goals_for", T.IntegerType()),
    T.StructField("goals_against", T.IntegerType()),
    T.StructField("outcome", _S),
])

SCHEMAS = {
    "fixture_rows": FIXTURE_ROWS_SCHEMA,
    "squad_rows": SQUAD_ROWS_SCHEMA,
    "site_pages": SITE_PAGES_SCHEMA,
    "competitions": COMPETITIONS_SCHEMA,
    "seasons": SEASONS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "players": PLAYERS_SCHEMA,
    "player_stats": PLAYER_STATS_SCHEMA,
    "fixtures": FIXTURES_SCHEMA,
    "team_results": TEAM_RESULTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table (``<folder>/<name>.parquet``) with its fixed schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Warehouse:
    """The seven warehouse relations of one folder, scanned lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("competitions", "seasons", "teams", "players", "player_stats",
                    "fixtures", "team_results"):
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def spread(df: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """Hash-partition a stored table by ``keys`` unless its scan gives every core rows and no task more than
    ``rows_per_task``. CPU-heavy steps (regex cleaning, HTML tokenising) then use every core, and what a task sorts or
    hands to Python stays the same however large the table is: packed files unfold to many times their size, so the bytes
    that a scan gives each task don't bound it. Nor does the number of its tasks: a row group is read by one task, and the
    others of its file get nothing. The rows are counted from the files' footers. Hashing on a row key (not a file name)
    spreads a hot file too."""
    shares = df.groupBy(F.spark_partition_id()).count()
    tasks, most, rows = shares.agg(F.count("*"), F.max("count"), F.sum("count")).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if tasks >= cores and most <= rows_per_task:
        return df
    return df.repartition(max(cores, -(-(rows or 0) // rows_per_task)), *keys)
