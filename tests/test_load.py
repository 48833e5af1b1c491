"""Warehouse loads: rerun idempotence, invariants, raw-scrape reports against SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from touchline import jobs
from touchline.sources.tables import FIXTURE_ROWS_SCHEMA, Warehouse


def test_raw_standings_laws(spark, folder):
    t = jobs.league_table_from_raw(spark, folder)
    assert t.where(F.col("points") != 3 * F.col("wins") + F.col("draws")).count() == 0
    per = t.groupBy("competition", "season").agg(
        (F.sum("wins") - F.sum("losses")).alias("w"), (F.sum("goals_for") - F.sum("goals_against")).alias("g"))
    assert per.where((F.col("w") != 0) | (F.col("g") != 0)).count() == 0


T0 = dt.datetime(2021, 6, 1)


def line(team, opp, venue, gf, ga, result, date="2020-10-01", comp="League"):
    row = {c: None for c in FIXTURE_ROWS_SCHEMA.fieldNames()}
    folder = team.replace(" ", "_")
    row.update(source_file=f"raw/2020-2021/{folder}/{folder}_scores_fixtures.csv", line_no=2,
               scraped_at=T0, date=date, time="15:00", comp=comp, venue=venue, result=result,
               gf=gf, ga=ga, opponent=opp, team_name=team, team_url="https://x/en/squads/00000001/")
    return tuple(row[c] for c in FIXTURE_ROWS_SCHEMA.fieldNames())


def written_plans(monkeypatch, load):
    """The plan and input files of each dataset written during ``load``, by the path below the store."""
    from touchline.sources import sinks
    plans, write = {}, sinks.write_parquet

    def noted(df, path, *args):
        plans[path.split("/store/")[-1]] = (df._jdf.queryExecution().optimizedPlan().toString(), df.inputFiles())
        write(df, path, *args)

    monkeypatch.setattr(sinks, "write_parquet", noted)
    load()
    monkeypatch.undo()
    return plans
