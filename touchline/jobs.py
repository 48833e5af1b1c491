"""Runnable jobs: each takes a session and the folder holding the stored tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the DataFrame-level
operators they compose live in ``touchline.plans``.
"""

from __future__ import annotations

from collections.abc import Sequence

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.text import season_of_path
from touchline.plans import (cleaning, dashboards, features, forecast, history, identity, pages, prediction, ratings, raw_reports, reports,
                             warehouse)
from touchline.plans import refresh as refresh_plans
from touchline.session import new_run_id, work_path
from touchline.store import KINDS, RELATIONS, WarehouseStore
from touchline.sources import csv_tree, sinks
from touchline.streaming import ingest
from touchline.sources.tables import FIXTURE_ROWS_SCHEMA, SQUAD_ROWS_SCHEMA, Warehouse, read_table, spread


def output_root(spark: SparkSession, folder: str, *parts: str) -> str:
    """Where jobs over ``folder`` write: below the shared checkpoint folder, one
    subfolder per input folder so two inputs never overwrite each other."""
    tag = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "out", tag, *parts)


def _kept(df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written to a new folder below ``<name>`` and read back, so what a job returns is what it left on disk."""
    path = output_root(df.sparkSession, folder, name, new_run_id())
    sinks.write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ------------------------------------------------------------------ reports


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.league_table(w.team_results, w.teams)


def league_table_for_teams(spark: SparkSession, folder: str,
                           team_names: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.league_table_for_teams(w.team_results, w.teams, team_names)


def league_table_by_scope(spark: SparkSession, folder: str,
                          competition_names: Sequence[str] | None = None,
                          season_labels: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.league_table_by_scope(w.team_results, w.fixtures, w.teams, w.competitions,
                                         w.seasons, competition_names, season_labels)


def standings_all_leagues(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.standings_all_leagues(w.team_results, w.fixtures, w.teams, w.competitions, w.seasons)


def total_goals_per_team(spark: SparkSession, folder: str,
                         team_names: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.total_goals_per_team(w.team_results, w.teams, team_names)


def avg_goals_per_match(spark: SparkSession, folder: str,
                        team_names: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.avg_goals_per_match(w.team_results, w.teams, team_names)


def best_defense(spark: SparkSession, folder: str,
                 team_names: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.best_defense(w.team_results, w.teams, team_names)


def matches_played_per_team(spark: SparkSession, folder: str,
                            team_names: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.matches_played_per_team(w.team_results, w.teams, team_names)


def approx_matches_played_per_team(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.approx_matches_played_per_team(w.team_results, w.teams)


def overview(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.overview(w.teams, w.team_results, w.players)


def list_teams(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_teams(read_table(spark, folder, "teams"))


def count_players(spark: SparkSession, folder: str) -> DataFrame:
    return reports.count_players(read_table(spark, folder, "players"))


def list_nationalities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_nationalities(read_table(spark, folder, "players"))


def approx_players_per_nationality(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_players_per_nationality(read_table(spark, folder, "players"))


def nationality_distribution(spark: SparkSession, folder: str,
                             team_names: Sequence[str] | None = None, nationalities: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.nationality_distribution(w.players, w.teams, team_names, nationalities)


def top_scorers(spark: SparkSession, folder: str, n: int = reports.DEFAULT_TOP_N) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.top_scorers(w.player_stats, w.players, w.teams, n)


def top_scorers_filtered(spark: SparkSession, folder: str, n: int = reports.DEFAULT_TOP_N,
                         team_names: Sequence[str] | None = None,
                         nationalities: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.top_scorers(w.player_stats, w.players, w.teams, n, team_names, nationalities)


def most_decisive(spark: SparkSession, folder: str, n: int = reports.DEFAULT_TOP_N,
                  team_names: Sequence[str] | None = None, nationalities: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.most_decisive(w.player_stats, w.players, w.teams, n, team_names, nationalities)


def most_disciplined(spark: SparkSession, folder: str, n: int = reports.DEFAULT_TOP_N,
                     team_names: Sequence[str] | None = None, nationalities: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.most_disciplined(w.player_stats, w.players, w.teams, n, team_names, nationalities)


def top_scorer_per_team(spark: SparkSession, folder: str,
                        team_names: Sequence[str] | None = None, nationalities: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.top_scorer_per_team(w.player_stats, w.players, w.teams, team_names, nationalities)


def top_scorers_per_team_ties(spark: SparkSession, folder: str,
                              team_names: Sequence[str] | None = None, nationalities: Sequence[str] | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.top_scorers_per_team_ties(w.player_stats, w.players, w.teams, team_names, nationalities)


def top_scorers_per_season(spark: SparkSession, folder: str, n: int = reports.DEFAULT_TOP_N) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.top_scorers_per_season(w.player_stats, w.players, w.teams, w.competitions,
                                          w.seasons, n)


# ------------------------------------------------------------------ cleaning

# Scraped lines that a task cleans and sorts: some 250 MB when typed. Pages that a task holds at once: some 25 MB.
LINES_PER_TASK = 500_000
PAGES_PER_TASK = 1_000


def _raw_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "fixture_rows"), ["source_file", "line_no"], LINES_PER_TASK)


def _raw_squads(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "squad_rows"), ["source_file", "line_no"], LINES_PER_TASK)


def _silver(raw: DataFrame, silver: DataFrame, folder: str, kind: str) -> DataFrame:
    """Keep a cleaned tier by season, sorted by team, and beside it the lines that each file lost."""
    tier = silver.withColumn("in_season", F.coalesce(season_of_path("source_file"), F.lit("none")))
    kept = _kept(tier.repartition("in_season", "team").sortWithinPartitions("in_season", "team"), folder, f"silver/{kind}", ["in_season"])
    _kept(cleaning.dropped_lines_per_file(raw, kept), folder, f"silver/{kind}_dropped")
    return kept.drop("in_season")


def silver_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each fixtures file, keep the cleaned tier and count the lines dropped per file."""
    raw = _raw_fixtures(spark, folder)
    return _silver(raw, cleaning.silver_fixtures(raw), folder, "fixtures")


def silver_fixtures_legacy(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.silver_fixtures_legacy(_raw_fixtures(spark, folder))


def silver_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each squad file, keep the cleaned tier and count the lines dropped per file."""
    raw = _raw_squads(spark, folder)
    return _silver(raw, cleaning.silver_player_stats(raw), folder, "standard_stats")


def _gold(raw: DataFrame, gold: DataFrame, is_data: Column, folder: str, kind: str) -> DataFrame:
    """Keep a combined tier, and beside it how many lines it had and lost as duplicates."""
    kept = _kept(gold, folder, f"gold/{kind}")
    lines = raw.agg(F.count_if(is_data).alias("lines"))
    _kept(lines.withColumn("removed", F.col("lines") - kept.count()), folder, f"gold/{kind}_removed")
    return kept


def gold_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all fixtures files, keep the combined tier and count the duplicates removed."""
    raw = _raw_fixtures(spark, folder)
    return _gold(raw, cleaning.gold_fixtures(raw), cleaning.is_fixture_data_line(), folder, "fixtures")


def gold_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all squad files, keep the combined tier and count the duplicates removed."""
    raw = _raw_squads(spark, folder)
    return _gold(raw, cleaning.gold_player_stats(raw), cleaning.is_squad_data_line(), folder, "standard_stats")


def clean_generic(spark: SparkSession, folder: str, table: str = "team_results") -> DataFrame:
    return cleaning.clean_generic(read_table(spark, folder, table))


def isolate_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that can't be loaded; their lines go to a quarantine table and all other lines to a loadable one."""
    raw = _raw_fixtures(spark, folder)
    bad = _kept(cleaning.isolate_bad_files(raw), folder, "bad_files")
    for name, how in (("quarantine", "left_semi"), ("loadable", "left_anti")):
        _kept(raw.join(bad.select(*cleaning.FILE_KEY), cleaning.FILE_KEY, how).select(*raw.columns), folder, name)
    return bad


def route_by_filename(spark: SparkSession, folder: str) -> DataFrame:
    files = (_raw_fixtures(spark, folder).select("source_file")
             .unionByName(_raw_squads(spark, folder).select("source_file")))
    return cleaning.route_by_filename(files)


def resolve_schema_variant(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.resolve_schema_variant(_raw_squads(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.duplicate_report(_raw_fixtures(spark, folder), _raw_squads(spark, folder))


# ------------------------------------------------------------------ warehouse load

def _gold_fix(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.gold_fixtures_full(_raw_fixtures(spark, folder))


def _gold_squad(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.gold_player_stats_full(_raw_squads(spark, folder))


def load_competitions_seasons(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    merged = warehouse.load_competitions_seasons(_gold_fix(spark, folder), w.competitions, w.seasons)
    return _kept(merged, folder, "loads/competitions_seasons")


def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    merged = warehouse.load_teams(_gold_fix(spark, folder), _gold_squad(spark, folder), w.teams,
                                w.competitions, w.seasons)
    return _kept(merged, folder, "loads/teams")


def load_players(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    merged = warehouse.load_players(_gold_squad(spark, folder), w.players, w.teams, w.seasons)
    return _kept(merged, folder, "loads/players")


def resolve_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return warehouse.resolve_player_ids(_gold_squad(spark, folder), w.players, w.teams, w.seasons)


def load_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    merged = warehouse.load_player_stats(_gold_squad(spark, folder), w.players, w.player_stats,
                                       w.teams, w.seasons)
    return _kept(merged, folder, "loads/player_stats")


def load_matches(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    merged = warehouse.load_matches(_gold_fix(spark, folder), w.fixtures, w.teams, w.competitions,
                                  w.seasons)
    return _kept(merged, folder, "loads/matches")


def load_results(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    merged = warehouse.load_results(_gold_fix(spark, folder), w.fixtures, w.team_results, w.teams)
    return _kept(merged, folder, "loads/results")


def results_changed_since_load(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return warehouse.results_changed_since_load(_gold_fix(spark, folder), w.fixtures,
                                                w.team_results, w.teams)


def warehouse_invariants(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return warehouse.warehouse_invariants(w.fixtures, w.team_results)


# ------------------------------------------------------------------ raw reports

def league_table_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.league_table_from_raw(_gold_fix(spark, folder),
                                             read_table(spark, folder, "competitions"))


def player_leaderboard_from_raw(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return raw_reports.player_leaderboard_from_raw(_gold_squad(spark, folder), n)


def team_player_goal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.team_player_goal_reconciliation(
        _gold_fix(spark, folder), _gold_squad(spark, folder), read_table(spark, folder, "competitions"))


def mirrored_view_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return raw_reports.mirrored_view_conflicts(_gold_fix(spark, folder))


# ------------------------------------------------------------------ stored pages

def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "site_pages"), ["page_id"], PAGES_PER_TASK)


def discover_team_links(spark: SparkSession, folder: str) -> DataFrame:
    return pages.discover_team_links(_pages(spark, folder))


def extract_html_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pages.extract_html_tables(_pages(spark, folder))


def _team_files(rows: DataFrame, folder: str, kind: str) -> DataFrame:
    """Write extracted rows as a CSV file per team and one table of all teams, and return them."""
    kept = _kept(rows, folder, f"pages/{kind}")
    sinks.write_per_team_files(kept, kind, output_root(rows.sparkSession, folder, "team_files", new_run_id()))
    return kept


def extract_squad_stats_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _team_files(pages.team_page_rows(_pages(spark, folder))[1], folder, "standard_stats")


def extract_fixtures_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    return _team_files(pages.team_page_rows(_pages(spark, folder))[2], folder, "scores_fixtures")


def team_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = _pages(spark, folder)
    links, stats, fixtures = pages.team_page_rows(p)
    return pages.team_page_coverage(p, links, stats, fixtures)


# ------------------------------------------------------------------ writing jobs

def _bronze(spark: SparkSession, folder: str, table: str, kind: str, schema: T.StructType) -> DataFrame:
    raw = read_table(spark, folder, table)
    tier = cleaning.bronze(raw, kind)
    path = output_root(spark, folder, "bronze", kind)
    sinks.write_parquet(tier, path, partition_by=["season"])
    sinks.write_parquet(cleaning.row_counts_per_file(raw), output_root(spark, folder, "bronze", f"{kind}_counts"))
    full = T.StructType(schema.fields[:3] + [T.StructField("season", T.StringType()),
                                             T.StructField("kind", T.StringType())] + schema.fields[3:])
    return spark.read.schema(full).parquet(path).select(*tier.columns)


def bronze_fixture_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every scraped fixtures line unchanged in the raw tier, partitioned by season."""
    return _bronze(spark, folder, "fixture_rows", "fixtures", FIXTURE_ROWS_SCHEMA)


def bronze_squad_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land every scraped squad-stats line unchanged in the raw tier, partitioned by season."""
    return _bronze(spark, folder, "squad_rows", "standard_stats", SQUAD_ROWS_SCHEMA)


def export_league_table_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the league table as one UTF-8 CSV file with a header; returns it read back."""
    table = league_table(spark, folder)
    path = output_root(spark, folder, "exports", "league_table_csv")
    sinks.export_csv(table, path)
    return sinks.read_csv_export(spark, path, table.schema)


def write_per_team_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write extracted stats and fixtures as one CSV per team slug and kind, in a new folder;
    returns the rows written per (slug, kind)."""
    _, stats, fixtures = pages.team_page_rows(_pages(spark, folder))
    stats, fixtures = _kept(stats, folder, "pages/standard_stats"), _kept(fixtures, folder, "pages/scores_fixtures")
    root = output_root(spark, folder, "team_files", new_run_id())
    sinks.write_per_team_files(stats, "standard_stats", root)
    sinks.write_per_team_files(fixtures, "scores_fixtures", root)
    return pages.per_team_file_counts(stats, fixtures)


# ------------------------------------------------------------------ streams

def stream_fixture_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored fixture lines through the incremental gold merge."""
    root = output_root(spark, folder, "stream", "fixtures")
    return ingest.stream_fixture_ingest(spark, folder, root, file_glob="fixture_rows.parquet*")


def stream_squad_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored squad lines through the incremental gold merge."""
    root = output_root(spark, folder, "stream", "squads")
    return ingest.stream_squad_ingest(spark, folder, root, file_glob="squad_rows.parquet*")


def stream_league_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored fixture lines and publish league standings after each batch."""
    root = output_root(spark, folder, "stream", "league_table")
    return ingest.stream_league_table(spark, folder, root, read_table(spark, folder, "competitions"),
                                      file_glob="fixture_rows.parquet*")


# ------------------------------------------------------------------ club identity

def unify_team_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return identity.unify_team_spellings(_raw_fixtures(spark, folder), _raw_squads(spark, folder))


# ------------------------------------------------------------------ prediction

def predict_match_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return prediction.predict_match_outcomes(_gold_fix(spark, folder),
                                             read_table(spark, folder, "competitions"))


def forecast_season_finish(spark: SparkSession, folder: str) -> DataFrame:
    """Final points and title chance of every league team, as foreseen at the turn of the year."""
    return forecast.forecast_season_finish(_gold_fix(spark, folder), read_table(spark, folder, "competitions"))


def pre_match_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.pre_match_features(_gold_fix(spark, folder))


# ------------------------------------------------------------------ whole load

def warehouse_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the stored raw scrapes into the warehouse; returns the rows each relation had before,
    those inserted and those it has now.

    With ``root`` the load builds on the last one there, and finishes one that was interrupted; without, it starts
    from the warehouse stored in ``folder``."""
    store = WarehouseStore(spark, root or output_root(spark, folder, "warehouse", new_run_id()), Warehouse(spark, folder))
    before = store.current()
    store.load(_raw_fixtures(spark, folder), _raw_squads(spark, folder))
    after = store.current()
    counts = [getattr(w, name).select(F.lit(name).alias("relation"), F.lit(new).alias("new"))
              for name in RELATIONS for w, new in ((before, False), (after, True))]
    stored, total = (F.count_if(c).cast("long") for c in (~F.col("new"), F.col("new")))
    return (reduce(DataFrame.unionByName, counts).groupBy("relation")
            .agg(stored.alias("stored"), (total - stored).alias("inserted"), total.alias("total")))


# ------------------------------------------------------------------ end to end

def refresh(spark: SparkSession, raw_fixtures: DataFrame, raw_squads: DataFrame, site_pages: DataFrame,
            stored, root: str, left_out: DataFrame | None = None) -> DataFrame:
    """Pages and raw scrapes → raw, cleaned and combined tiers → merged warehouse →
    league table export, all below ``root``. Returns one row per written dataset
    with its row count and folder. ``left_out``, a list of files that were not read, is
    written to the quarantine."""
    _, stats, fixtures = pages.team_page_rows(site_pages)
    fx_lines = raw_fixtures.unionByName(refresh_plans.page_fixture_lines(fixtures, site_pages))
    sq_lines = raw_squads.unionByName(refresh_plans.page_squad_lines(stats, site_pages))
    written: dict[str, str] = {}

    def keep(name: str, df: DataFrame, partition_by=()) -> None:
        path = f"{root}/{name}"
        sinks.write_parquet(df, path, partition_by)
        written[name] = path

    if left_out is not None:
        keep("quarantine/files", left_out)
    keep("bronze/fixtures", cleaning.bronze(fx_lines, "fixtures"), ["season"])
    keep("bronze/standard_stats", cleaning.bronze(sq_lines, "standard_stats"), ["season"])
    fx_bronze = spark.read.parquet(written["bronze/fixtures"]).select(*FIXTURE_ROWS_SCHEMA.fieldNames())
    sq_bronze = spark.read.parquet(written["bronze/standard_stats"]).select(*SQUAD_ROWS_SCHEMA.fieldNames())
    keep("silver/fixtures", cleaning.silver_fixtures(cleaning.loadable_fixture_lines(fx_bronze))
         .withColumn("season", cleaning.season_of_path("source_file")), ["season"])
    keep("silver/standard_stats", cleaning.silver_player_stats(sq_bronze), ["season"])
    store = WarehouseStore(spark, f"{root}/warehouse", stored)
    version = store.load(fx_bronze, sq_bronze, leave_bad_files=True)
    for kind in KINDS:
        written[f"gold/{kind}"] = f"{root}/warehouse/combined/{kind}/v={version}"
    written.update({f"warehouse/{name}": f"{root}/warehouse/{name}/v={version}" for name in RELATIONS})
    table = reports.league_table(store.current().team_results, store.current().teams)
    written["exports/league_table_csv"] = sinks.export_csv(table, f"{root}/exports/league_table_csv")
    parts = []
    for name, path in written.items():
        reader = spark.read.option("header", True).csv if name.startswith("exports/") else spark.read.parquet
        parts.append(reader(path).groupBy().count().select(
            F.lit(name).alias("dataset"), F.col("count").cast("long").alias("rows"), F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole refresh over the stored pages, raw scrapes and warehouse of ``folder``."""
    return refresh(spark, _raw_fixtures(spark, folder), _raw_squads(spark, folder), _pages(spark, folder),
                   Warehouse(spark, folder), output_root(spark, folder, "refresh", new_run_id()))


def refresh_from_csv_tree(spark: SparkSession, csv_root: str, warehouse_folder: str,
                          pages_folder: str | None = None) -> DataFrame:
    """The whole refresh over scraped CSV files below ``csv_root`` (and, if given, the
    stored pages of ``pages_folder``) into the warehouse stored in ``warehouse_folder``.
    Files without a column that every line needs are left out and listed in the quarantine."""
    from touchline.sources.tables import SITE_PAGES_SCHEMA
    left_out = (csv_tree.files_missing_columns(spark, csv_root, ["date", "opponent"], "*fixtures*.csv")
                .unionByName(csv_tree.files_missing_columns(spark, csv_root, ["player"], "*stats*.csv")))
    fx = csv_tree.read_fixture_csv_tree(spark, csv_root).join(left_out, "source_file", "left_anti")
    sq = csv_tree.read_squad_csv_tree(spark, csv_root).join(left_out, "source_file", "left_anti")
    site = (_pages(spark, pages_folder) if pages_folder
            else spark.createDataFrame([], SITE_PAGES_SCHEMA))
    return refresh(spark, fx, sq, site, Warehouse(spark, warehouse_folder),
                   output_root(spark, csv_root, "refresh"), left_out)


def players_from_csv_tree(spark: SparkSession, csv_root: str, root: str, file_glob: str = "*stats*.csv",
                          tags: csv_tree.Tags | None = None) -> DataFrame:
    """Build the combined player table from squad files below ``csv_root`` whose headers differ. Files that name no players
    are left out whole and listed in ``<root>/left_out`` with the missing column; the table is written to ``<root>/players``."""
    records, left_out, players = f"{root}/records", f"{root}/left_out", f"{root}/players"
    sinks.write_parquet(csv_tree.scan_records(spark, csv_root, file_glob), records)  # the many small files are opened once
    scan = spark.read.parquet(records)
    sinks.write_parquet(csv_tree.files_missing_columns(spark, csv_root, ["player"], file_glob, tags=tags, scan=scan), left_out)
    files = spark.read.parquet(left_out).drop("missing")
    raw = (csv_tree.read_squad_csv_tree(spark, csv_root, file_glob=file_glob, tags=tags, scan=scan)
           .join(files, files.columns, "left_anti"))
    sinks.write_parquet(cleaning.gold_player_stats(raw), players)
    return spark.read.parquet(players)


# ------------------------------------------------------------------ added reports

def home_away_table(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.home_away_table(w.team_results, w.fixtures, w.teams, w.seasons)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.head_to_head(w.team_results, w.fixtures, w.teams)


def discipline_per_season(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.discipline_per_season(w.player_stats, w.players, w.teams, w.team_results, w.seasons)


def form_table(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    w = Warehouse(spark, folder)
    return reports.form_table(w.team_results, w.fixtures, w.teams, w.competitions, w.seasons, as_of)


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating, adjusted for opponents, of every club and season."""
    w = Warehouse(spark, folder)
    return ratings.team_strength_ratings(w.fixtures, w.team_results, w.teams, w.seasons)


def replay_scrape_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the stored fixture lines month by month; returns the audit of every load. With ``root`` it goes on after
    the last month loaded there."""
    root = root or output_root(spark, folder, "history", new_run_id())
    return history.ScrapeHistory(spark, root).replay(read_table(spark, folder, "fixture_rows"))


def publish_dashboards(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every report of every league and nationality as CSV; returns their ranked figures."""
    w = Warehouse(spark, folder)
    every = dashboards.all_reports(w.competitions, w.teams, w.players, w.player_stats, w.team_results)
    dashboards.write_reports(every, root or output_root(spark, folder, "dashboards"))
    return dashboards.report_values(every)
