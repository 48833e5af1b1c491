"""Raw → silver → gold cleaning: SQL statements and invented edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_for
from touchline import jobs
from touchline.plans import cleaning
from touchline.sources.tables import FIXTURE_ROWS_SCHEMA, SQUAD_ROWS_SCHEMA

CLEANING = {
    "silver_fixtures": cleaning.SILVER_FIXTURES_SQL,
    "gold_fixtures": cleaning.GOLD_FIXTURES_SQL,
    "silver_fixtures_legacy": cleaning.SILVER_FIXTURES_LEGACY_SQL,
    "silver_player_stats": cleaning.SILVER_PLAYER_STATS_SQL,
    "gold_player_stats": cleaning.GOLD_PLAYER_STATS_SQL,
    "clean_generic": cleaning.CLEAN_GENERIC_TEAM_RESULTS_SQL,
    "isolate_bad_files": cleaning.ISOLATE_BAD_FILES_SQL,
    "route_by_filename": cleaning.ROUTE_BY_FILENAME_SQL,
    "resolve_schema_variant": cleaning.RESOLVE_SCHEMA_VARIANT_SQL,
    "duplicate_report": cleaning.DUPLICATE_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CLEANING))
def test_cleaning_matches_sql(spark, folder, name):
    assert_same(getattr(jobs, name)(spark, folder), duck_for(folder), CLEANING[name])


T0 = dt.datetime(2020, 6, 1, 10, 0, 0)
T1 = dt.datetime(2020, 9, 1, 10, 0, 0)
FX = "raw/2019-2020/Aston/Aston_Villa_scores_fixtures.csv"


def fixture(line, date, opp, gf="1", ga="0", venue="Home", time="15:00", team="Aston Villa",
            result="W", scraped=T0, source=FX, comp="League One"):
    row = {c: None for c in FIXTURE_ROWS_SCHEMA.fieldNames()}
    row.update(source_file=source, line_no=line, scraped_at=scraped, date=date, time=time, comp=comp,
               venue=venue, result=result, gf=gf, ga=ga, opponent=opp, team_name=team,
               team_url="https://stats.example.test/en/squads/0000abcd/2019-2020/Aston-Villa-Stats")
    return tuple(row[c] for c in FIXTURE_ROWS_SCHEMA.fieldNames())


def test_fixture_repairs(spark):
    # Invented scrape lines covering the repairs.
    raw = spark.createDataFrame([
        fixture(2, "2019-08-10", "Leeds", time="21:00 (20:00)"),
        fixture(3, "2019-08-17", "eng Tottenham ", gf="1 (3)", ga="1 (4)", result="D", venue="neutral"),
        fixture(4, "Date", "Opponent", gf="GF", ga="GA", time="Time"),
        fixture(5, "TBD", "Leeds"),
        fixture(6, " 2019-08-24", "  ", gf="2"),
        fixture(7, "2019-08-31", "Wolves", team=None, gf="x"),
        fixture(8, "2019-08-10", "Leeds", gf="5"),
    ], FIXTURE_ROWS_SCHEMA)
    rows = {r.line_no: r for r in cleaning.silver_fixtures(raw).collect()}
    assert sorted(rows) == [2, 3, 7]          # headers, bad dates, empty opponents, in-file repeats go
    assert rows[2].time == "21:00:00" and rows[2].gf == 1.0
    assert rows[3].opponent == "Tottenham" and (rows[3].gf, rows[3].ga) == (1.0, 1.0)
    assert rows[3].venue == "Neutral"
    assert rows[7].team == "Aston" and rows[7].gf == 0.0   # folder names the team
    legacy = {r.line_no: r for r in cleaning.silver_fixtures_legacy(raw).collect()}
    assert len(legacy) == 7 and legacy[2].time is None and legacy[3].gf == 0.0
    assert legacy[4].date is None


def test_gold_latest_scrape_wins_and_copies_collapse(spark):
    other = "raw/2019-2020/Aston/copy_scores_fixtures.csv"
    raw = spark.createDataFrame([
        fixture(2, "2019-08-10", "Leeds", gf="1"),
        fixture(2, "2019-08-10", "Leeds", gf="1"),                  # identical copy
        fixture(9, "2019-08-10", "Leeds", gf="2", scraped=T1),      # later rescrape wins
        fixture(3, "2019-08-10", "Leeds", gf="3", scraped=T1),      # ... at its lowest line
        fixture(1, "2019-08-17", "Wolves", gf="4", source=other),
        fixture(1, "2019-08-17", "Wolves", gf="5"),                 # same time and line: smaller file
    ], FIXTURE_ROWS_SCHEMA)
    gold = {(r.date.isoformat(), r.opponent): r for r in cleaning.gold_fixtures(raw).collect()}
    assert gold[("2019-08-10", "Leeds")].gf == 3.0
    assert gold[("2019-08-17", "Wolves")].source_file == FX
    # Any partitioning of the input gives the same rows.
    again = cleaning.gold_fixtures(raw.repartition(5, "line_no")).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, gold.values()))


def squad(line, player, mp=None, pt=None, gls="1", team="Leeds", nation="eng ENG", scraped=T0,
          source="raw/2019-2020/Leeds/Leeds_standard_stats.csv"):
    row = {c: None for c in SQUAD_ROWS_SCHEMA.fieldNames()}
    row.update(source_file=source, line_no=line, scraped_at=scraped, player=player, nation=nation,
               mp=mp, playing_time_mp=pt, gls=gls, team_name=team,
               team_url="https://stats.example.test/en/squads/0000beef/2019-2020/Leeds-Stats")
    return tuple(row[c] for c in SQUAD_ROWS_SCHEMA.fieldNames())


def test_squad_cleaning(spark):
    # Invented squad lines: headers, totals, drifted appearances column, '3.0' integers.
    raw = spark.createDataFrame([
        squad(2, " Ann Lee ", mp="3.0", gls="2.0"),
        squad(3, "Bob", pt="7", gls=None, nation=None),
        squad(4, None), squad(5, "Player"), squad(6, "Squad Total"), squad(7, "Opponent Total"),
        squad(8, "Ann Lee", mp="9"),
    ], SQUAD_ROWS_SCHEMA)
    rows = {r.player: r for r in cleaning.silver_player_stats(raw).collect()}
    assert set(rows) == {"Ann Lee", "Bob"}
    assert (rows["Ann Lee"].mp, rows["Ann Lee"].gls, rows["Ann Lee"].line_no) == (3.0, 2.0, 2)
    assert rows["Bob"].mp == 7.0 and rows["Bob"].gls == 0.0 and rows["Bob"].nation is None
    assert rows["Bob"].season == "2019-2020"
    variant = cleaning.resolve_schema_variant(raw).first()
    assert (variant.variant, variant.data_lines) == ("both", 3)


def test_bad_files_are_isolated_whole(spark):
    raw = spark.createDataFrame([
        fixture(2, "2019-08-10", "Leeds"), fixture(3, "Date", "Opponent"), fixture(4, "10/08/2019", "X"),
        fixture(2, "2019-08-10", "Leeds", source="raw/2019-2020/B/B_scores_fixtures.csv"),
    ], FIXTURE_ROWS_SCHEMA)
    bad = cleaning.isolate_bad_files(raw).collect()
    assert [(r.source_file, r.lines, r.bad_lines, r.first_bad_line) for r in bad] == [(FX, 3, 1, 4)]
    kept = cleaning.loadable_fixture_lines(raw).select("source_file").distinct().collect()
    assert [r.source_file for r in kept] == ["raw/2019-2020/B/B_scores_fixtures.csv"]


def test_bronze_keeps_every_line(spark, folder):
    out = jobs.bronze_fixture_ingest(spark, folder)
    raw = jobs._raw_fixtures(spark, folder)
    assert out.count() == raw.count()
    cols = raw.columns
    assert sorted(map(tuple, out.select(*cols).collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    assert out.where(F.col("kind") != "fixtures").count() == 0
    again = jobs.bronze_fixture_ingest(spark, folder)          # a rerun replaces, never appends
    assert again.count() == raw.count()
