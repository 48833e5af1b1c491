"""Dashboard reports against DuckDB statements of the same reports."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck_for
from touchline import jobs
from touchline.plans import reports
from touchline.sources.tables import Warehouse

REPORTS = {
    "league_table": reports.LEAGUE_TABLE_SQL,
    "standings_all_leagues": reports.STANDINGS_ALL_LEAGUES_SQL,
    "total_goals_per_team": reports.TOTAL_GOALS_PER_TEAM_SQL,
    "best_defense": reports.BEST_DEFENSE_SQL,
    "matches_played_per_team": reports.MATCHES_PLAYED_PER_TEAM_SQL,
    "overview": reports.OVERVIEW_SQL,
    "list_teams": reports.LIST_TEAMS_SQL,
    "count_players": reports.COUNT_PLAYERS_SQL,
    "list_nationalities": reports.LIST_NATIONALITIES_SQL,
    "nationality_distribution": reports.NATIONALITY_DISTRIBUTION_SQL,
    "top_scorers": reports.TOP_SCORERS_SQL,
    "most_decisive": reports.MOST_DECISIVE_SQL,
    "most_disciplined": reports.MOST_DISCIPLINED_SQL,
    "top_scorer_per_team": reports.TOP_SCORER_PER_TEAM_SQL,
    "top_scorers_per_team_ties": reports.TOP_SCORERS_PER_TEAM_TIES_SQL,
    "top_scorers_per_season": reports.TOP_SCORERS_PER_SEASON_SQL,
    "home_away_table": reports.HOME_AWAY_TABLE_SQL,
    "head_to_head": reports.HEAD_TO_HEAD_SQL,
    "discipline_per_season": reports.DISCIPLINE_PER_SEASON_SQL,
    "form_table": reports.FORM_TABLE_SQL,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, folder, name):
    assert_same(getattr(jobs, name)(spark, folder), duck_for(folder), REPORTS[name])


def test_goals_per_match(spark):
    teams = spark.createDataFrame([(1, "Ayr"), (2, "Bray"), (3, "Bray"), (4, "Cork")], "team_id bigint, team string")
    results = spark.createDataFrame(
        [(10, 1, "Victoire", 3, 1), (11, 1, "Nul", 2, 2), (10, 2, "Défaite", 1, 3), (12, 3, None, None, 4), (13, 9, "Nul", 1, 1)],
        "match_id bigint, team_id bigint, outcome string, goals_for int, goals_against int")
    got = [tuple(r) for r in reports.avg_goals_per_match(results, teams).collect()]
    assert got == [("Ayr", 2.5, 1.5, 5, 3, 2), ("Bray", 0.5, 3.5, 1, 7, 2)]


def test_form_takes_one_result_when_clubs_of_one_name_meet(spark):
    teams = spark.createDataFrame([(1, "Bray"), (2, "Bray")], "team_id bigint, team string")
    results = spark.createDataFrame([(10, 1, "Victoire", 2, 0), (10, 2, "Défaite", 0, 2)],
                                    "match_id bigint, team_id bigint, outcome string, goals_for int, goals_against int")
    fixtures = spark.sql("SELECT 10L match_id, DATE '2024-01-02' match_date, 5L competition_id, 6L season_id")
    got = reports.form_table(results, fixtures, teams, spark.sql("SELECT 5L competition_id, 'L' competition, 'league' kind"),
                             spark.sql("SELECT 6L season_id, '2023-2024' season")).collect()
    assert [tuple(r) for r in got] == [("L", "2023-2024", "Bray", 1, 3, 2, 0, 2, "W")]


def test_league_table_laws(spark, folder):
    t = jobs.league_table(spark, folder)
    assert t.where(F.col("points") != 3 * F.col("wins") + F.col("draws")).count() == 0
    tot = t.agg(F.sum("wins"), F.sum("losses"), F.sum("goals_for"), F.sum("goals_against")).first()
    # Over the stored warehouse every match has two mirrored rows.
    if folder.endswith("sf0.01"):
        assert tot[0] == tot[1] and tot[2] == tot[3]


def test_team_filter_before_aggregation(spark, folder):
    con = duck_for(folder)
    names = [r[0] for r in con.execute("SELECT DISTINCT team FROM teams ORDER BY team LIMIT 3").fetchall()]
    full = {r.team: r for r in jobs.league_table(spark, folder).collect()}
    part = jobs.league_table_for_teams(spark, folder, names + ["No Such Club"]).collect()
    assert {r.team for r in part} == {n for n in names if n in full}
    for r in part:
        assert r == full[r.team]


def test_scope_filter_keeps_only_chosen_competitions(spark, folder):
    con = duck_for(folder)
    leagues = [r[0] for r in con.execute(
        "SELECT competition FROM competitions WHERE kind = 'league'").fetchall()]
    seasons = ["2019-2020", "2020-2021"]
    got = jobs.league_table_by_scope(spark, folder, leagues, seasons)
    sql = f"""
      SELECT t.team, {reports._STANDINGS_SELECT}
      FROM team_results r JOIN teams t ON r.team_id = t.team_id
      WHERE r.match_id IN (SELECT f.match_id FROM fixtures f
                           JOIN competitions c ON f.competition_id = c.competition_id
                           JOIN seasons s ON f.season_id = s.season_id
                           WHERE c.competition IN ({", ".join(repr(x) for x in leagues)})
                             AND s.season IN ('2019-2020', '2020-2021'))
      GROUP BY t.team"""
    assert_same(got, con, sql)
    # Empty lists mean no filter.
    assert_same(jobs.league_table_by_scope(spark, folder, [], []), con, reports.LEAGUE_TABLE_SQL)


def test_top_scorers_filters(spark, folder):
    con = duck_for(folder)
    team = con.execute("SELECT team FROM teams ORDER BY team LIMIT 1").fetchone()[0]
    nat = con.execute("SELECT nationality FROM players WHERE nationality IS NOT NULL "
                      "ORDER BY nationality LIMIT 1").fetchone()[0]
    got = jobs.top_scorers_filtered(spark, folder, 5, [team], [nat])
    sql = f"""
      SELECT p.player, t.team, SUM(COALESCE(s.goals, 0))::BIGINT AS goals
      FROM player_stats s JOIN players p ON s.player_id = p.player_id
      JOIN teams t ON p.team_id = t.team_id
      WHERE t.team = {team!r} AND p.nationality = {nat!r}
      GROUP BY p.player, t.team ORDER BY goals DESC, p.player, t.team LIMIT 5"""
    assert_same(got, con, sql)


def test_top_n_is_exactly_min_n_groups(spark, folder):
    for n in (3, 50):
        assert jobs.top_scorers(spark, folder, n).count() == min(
            n, duck_for(folder).execute(
                "SELECT COUNT(*) FROM (SELECT DISTINCT p.player, t.team FROM player_stats s "
                "JOIN players p USING (player_id) JOIN teams t USING (team_id))").fetchone()[0])


def test_approximate_counts_within_bounds(spark, folder):
    exact = {r.team: r.matches_played for r in jobs.matches_played_per_team(spark, folder).collect()}
    approx = {r.team: r.matches_played for r in jobs.approx_matches_played_per_team(spark, folder).collect()}
    assert set(exact) == set(approx)
    for team, n in exact.items():
        assert abs(approx[team] - n) <= max(1, 0.05 * n)
    con = duck_for(folder)
    exact_nat = dict(con.execute("SELECT nationality, COUNT(DISTINCT player) FROM players "
                                 "WHERE nationality IS NOT NULL GROUP BY 1").fetchall())
    approx_nat = {r.nationality: r.players for r in jobs.approx_players_per_nationality(spark, folder).collect()}
    assert set(exact_nat) == set(approx_nat)
    for k, n in exact_nat.items():
        assert abs(approx_nat[k] - n) <= max(1, 0.05 * n)


def test_reports_on_invented_rows(spark):
    from touchline.sources.tables import PLAYERS_SCHEMA, PLAYER_STATS_SCHEMA, TEAMS_SCHEMA
    teams = spark.createDataFrame([(1, "Alpha", 1, 1), (2, "Alpha", 1, 2), (3, "Beta", 1, 1)], TEAMS_SCHEMA)
    players = spark.createDataFrame([
        (10, "Ann", 1, "FW", "xx"), (11, "Ann", 2, "FW", "xx"), (12, "Bob", 1, "MF", None),
        (13, "Cid", 3, "DF", "yy"), (14, "Dee", 3, "DF", "yy")], PLAYERS_SCHEMA)
    stats = spark.createDataFrame([
        (10, 3, 1, 5, 1, 0), (11, 2, None, 5, 0, 1), (12, 5, 0, 5, 2, 0),
        (13, 0, 0, 1, 0, 0), (14, 0, 0, 1, 0, 0)], PLAYER_STATS_SCHEMA)
    top = reports.top_scorers(stats, players, teams, 10).collect()
    # One name at one club sums over seasons; ties at the cut go to the smaller name.
    assert [tuple(r) for r in top] == [("Ann", "Alpha", 5), ("Bob", "Alpha", 5), ("Cid", "Beta", 0),
                                       ("Dee", "Beta", 0)]
    one = {r.team: (r.player, r.goals) for r in reports.top_scorer_per_team(stats, players, teams).collect()}
    assert one == {"Alpha": ("Ann", 5), "Beta": ("Cid", 0)}
    ties = sorted(tuple(r) for r in reports.top_scorers_per_team_ties(stats, players, teams).collect())
    assert ties == [("Alpha", "Ann", 5), ("Alpha", "Bob", 5), ("Beta", "Cid", 0), ("Beta", "Dee", 0)]
    disc = reports.most_disciplined(stats, players, teams, 1).first()
    assert (disc.player, disc.discipline_score) == ("Ann", 4)
    nat = reports.top_scorers(stats, players, teams, 10, nationalities=["xx"]).collect()
    assert [r.player for r in nat] == ["Ann"]


def test_form_table_before_a_date(spark, folder):
    con = duck_for(folder)
    cut = con.execute("SELECT MAX(match_date) - INTERVAL 60 DAY FROM fixtures").fetchone()[0]
    sql = reports.FORM_TABLE_SQL.replace(
        "JOIN seasons se ON f.season_id = se.season_id\n",
        f"JOIN seasons se ON f.season_id = se.season_id AND f.match_date < DATE '{cut:%Y-%m-%d}'\n", 1)
    assert sql != reports.FORM_TABLE_SQL
    assert_same(jobs.form_table(spark, folder, as_of=f"{cut:%Y-%m-%d}"), con, sql)


def test_form_table_laws(spark, folder):
    t = jobs.form_table(spark, folder)
    assert t.where((F.col("matches") > 5) | (F.length("form") != F.col("matches"))).count() == 0


@pytest.mark.parametrize("name", ["total_goals_per_team", "avg_goals_per_match", "best_defense",
                                  "matches_played_per_team", "nationality_distribution", "top_scorer_per_team",
                                  "top_scorers_per_team_ties"])
def test_reports_take_team_names(spark, data_root, name):
    folder = str(data_root / "sf0.001")
    report = getattr(jobs, name)
    full = report(spark, folder).collect()
    chosen = sorted({r.team for r in full})[:2]
    assert report(spark, folder, team_names=chosen).collect() == [r for r in full if r.team in chosen]


def test_player_reports_take_nationalities(spark, data_root):
    folder = str(data_root / "sf0.001")
    nation = jobs.list_nationalities(spark, folder).first()[0]
    own = {r.player for r in Warehouse(spark, folder).players.where(F.col("nationality") == nation).collect()}
    for report in (jobs.most_decisive, jobs.most_disciplined):
        got = report(spark, folder, nationalities=[nation]).collect()
        assert got and {r.player for r in got} <= own
