"""Ratings against a direct solution, the scrape history across stops, and dashboards against single reports."""

import csv
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import cleaning, dashboards, history, ratings, reports
from touchline.sources.tables import Warehouse, read_table


def exact_ratings(matches):
    out = {}
    for season in {m.season_id for m in matches}:
        own = [m for m in matches if m.season_id == season]
        teams = sorted({t for m in own for t in (m.home_team_id, m.away_team_id)})
        at = {t: i for i, t in enumerate(teams)}
        rows, wanted = np.zeros((len(own) + len(teams), len(teams) + 1)), np.zeros(len(own) + len(teams))
        for i, m in enumerate(own):
            rows[i, at[m.home_team_id]] += 1
            rows[i, at[m.away_team_id]] -= 1
            rows[i, -1], wanted[i] = m.home, m.margin
        rows[len(own):, :-1] = np.eye(len(teams))
        found = np.linalg.lstsq(rows, wanted, rcond=None)[0]
        out |= {(season, t): 100 + found[i] for t, i in at.items()}
    return out


def test_ratings_equal_a_direct_solution(spark, folder):
    w = Warehouse(spark, folder)
    got = ratings.strength_ratings(w.fixtures, w.team_results).collect()
    want = exact_ratings(ratings.counted_matches(w.fixtures, w.team_results).collect())
    assert {(r.season_id, r.team_id) for r in got} == set(want) and len(got) == len(want)
    assert max(abs(r.rating - want[r.season_id, r.team_id]) for r in got) < 0.001
    for season in {r.season_id for r in got}:
        assert abs(np.mean([r.rating for r in got if r.season_id == season]) - 100) < 0.001


def test_ratings_of_no_and_neutral_matches(spark, folder):
    w = Warehouse(spark, folder)
    assert ratings.strength_ratings(w.fixtures.limit(0), w.team_results).count() == 0
    one = w.fixtures.orderBy("match_id").limit(1).withColumn("venue", F.lit("Neutral"))
    m = ratings.counted_matches(one, w.team_results).first()
    got = {r.team_id: r.rating for r in ratings.strength_ratings(one, w.team_results).collect()}
    assert got[m.home_team_id] - 100 == pytest.approx(m.margin / 3, abs=0.001) == 100 - got[m.away_team_id]


def test_history_laws(spark, folder, tmp_path):
    raw = read_table(spark, folder, "fixture_rows")
    whole = history.ScrapeHistory(spark, str(tmp_path / "whole"))
    audit = sorted(map(tuple, whole.replay(raw).collect()))
    gold = cleaning.gold_fixtures(raw)
    assert audit[-1][4] == gold.count() and sum(a[1] for a in audit) == raw.count()
    assert [a[4] for a in audit] == np.cumsum([a[2] for a in audit]).tolist()
    assert sum(a[3] for a in audit) > 0
    middle = audit[len(audit) // 2][0]
    parts = history.ScrapeHistory(spark, str(tmp_path / "parts"))
    assert sorted(map(tuple, parts.replay(raw, until=middle).collect())) == audit[:len(audit) // 2 + 1]
    until_then = cleaning.gold_fixtures(history.with_month(raw).where(F.col("load_month") <= middle).drop("load_month"))
    for held in (whole, parts):
        as_of = held.fixtures_as_of(middle)
        assert as_of.exceptAll(until_then).isEmpty() and until_then.exceptAll(as_of).isEmpty()
    assert sorted(map(tuple, parts.replay(raw).collect())) == audit
    assert sorted(map(tuple, parts.replay(raw).collect())) == audit


def test_dashboards_equal_single_reports(spark, folder, tmp_path):
    w = Warehouse(spark, folder)
    rows = jobs.publish_dashboards(spark, folder, str(tmp_path)).collect()
    got = {}
    for r in rows:
        got.setdefault((r.choice_kind, r.choice, r.report), []).append((r.team, r.player, r.value))
    leagues = sorted({c for kind, c, _ in got if kind == "league"})
    nations = sorted({c for kind, c, _ in got if kind == "nationality"})
    for kind, choice in (("league", leagues[0]), ("league", leagues[-1]), ("nationality", nations[0])):
        teams, players = w.teams, w.players
        if kind == "league":
            teams = teams.join(w.competitions.where((F.col("competition") == choice) & (F.col("kind") == "league")), "competition_id", "left_semi")
        else:
            players = players.where(F.col("nationality") == choice)
        for name, value in dashboards.VALUES.items():
            of_players = name in ("top_scorers", "most_decisive", "most_disciplined", "top_scorer_per_team")
            if kind == "nationality" and not of_players:
                assert (kind, choice, name) not in got
                continue
            single = getattr(reports, name)(*([w.player_stats, players, teams] if of_players else [w.team_results, teams])).collect()
            want = [(r.team, r.player if of_players else "", r[value]) for r in single]
            assert sorted(got.get((kind, choice, name), [])) == sorted(want), (choice, name)
            if want:
                files = [f for f in Path(tmp_path, name, f"choice_kind={kind}").glob("*/*.csv") if f"choice={choice}" == f.parent.name]
                if files:  # names with special characters are escaped in the path
                    lines = list(csv.DictReader(files[0].open(encoding="utf-8")))
                    assert sorted((x["team"], int(x[value])) for x in lines) == sorted((t, v) for t, _, v in want)
    assert {p.name for p in tmp_path.iterdir()} == {*dashboards.VALUES, "nationality_distribution", "avg_goals_per_match"}


def test_meetings_take_one_row_per_club(spark):
    sides = spark.createDataFrame([(1, 10, 20), (1, 20, 10), (1, 10, 20), (1, 20, 10), (1, 10, 30), (1, 30, 10)],
                                  "season_id long, team_id long, other long")
    met = {r.other: sorted(zip(r.team_ids, r.times)) for r in ratings.opponents_met(sides).collect()}
    assert met == {10: [(20, 2), (30, 1)], 20: [(10, 2)], 30: [(10, 1)]}
    assert ratings.opponents_met(sides).count() == 3


def test_history_keeps_only_the_combined_columns(spark, folder, tmp_path):
    history.ScrapeHistory(spark, str(tmp_path)).replay(read_table(spark, folder, "fixture_rows"))
    changes = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "changes"))
    assert set(changes.columns) == {*cleaning.GOLD_FIXTURE_COLUMNS, "load_month"}
