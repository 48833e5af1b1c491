"""Dashboard reports over the stored warehouse.

Every report groups by team *name* (not id), so a club stored once per season,
or two homonym clubs, form one group. Functions take warehouse DataFrames and
return lazy DataFrames; nothing is collected.

Aggregations that need a distinct match count are done in two steps, first per
(team, match) and then per team, so Spark needs no Expand over the input and
both steps combine partially on the map side: a team holding a third of all
result rows is pre-aggregated before it is shuffled.

The ``*_SQL`` constants state the same reports in DuckDB SQL over tables
registered under their own names; tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.football import DRAW, LOSS, POINTS_DRAW, POINTS_WIN, WIN
from touchline.operators.ranking import competition_rank, top_n, top_n_per_group

DEFAULT_TOP_N = 10

# League matches a team's form covers, counting back from its latest one.
FORM_MATCHES = 5

STANDINGS_COLUMNS = ["team", "points", "goals_for", "goals_against", "goal_diff",
                     "matches_played", "wins", "draws", "losses"]


# --------------------------------------------------------------------------- joins

def results_with_team(team_results: DataFrame, teams: DataFrame,
                      team_names: Sequence[str] | None = None) -> DataFrame:
    """Result rows with their team's name, of ``team_names`` only if given; results without a
    team drop out."""
    return team_results.join(filter_in(teams.select("team_id", "team"), "team", team_names), "team_id")


def stats_with_player_team(player_stats: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Player season stats with the player's name, nationality and team name."""
    p = players.select("player_id", "player", "team_id", "nationality")
    return (player_stats.join(p, "player_id")
            .join(teams.select("team_id", "team"), "team_id"))


def filter_in(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; an empty list keeps everything.
    NULL never matches a non-empty list."""
    if not values:
        return df
    return df.where(F.col(column).isin(list(values)))


# ------------------------------------------------------------------ team reports

def _per_team_match(results: DataFrame, group: Sequence[str]) -> DataFrame:
    """Step one of the standings: one row per group and match."""
    o = F.col("outcome")
    return (results.groupBy(*group, "match_id").agg(
        F.sum(F.when(o == WIN, POINTS_WIN).when(o == DRAW, POINTS_DRAW).otherwise(0)).alias("points"),
        F.sum(F.coalesce(F.col("goals_for"), F.lit(0))).alias("goals_for"),
        F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).alias("goals_against"),
        F.count_if(o == WIN).alias("wins"),
        F.count_if(o == DRAW).alias("draws"),
        F.count_if(o == LOSS).alias("losses"),
    ))


def standings(results: DataFrame, group: Sequence[str] = ("team",)) -> DataFrame:
    """Points (3 a win, 1 a draw), goals, goal difference, distinct matches, wins,
    draws and losses per ``group``, from result rows with ``outcome``."""
    group = list(group)
    per_match = _per_team_match(results, group)
    out = per_match.groupBy(*group).agg(
        F.sum("points").cast("long").alias("points"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
        F.count(F.lit(1)).cast("long").alias("matches_played"),
        F.sum("wins").cast("long").alias("wins"),
        F.sum("draws").cast("long").alias("draws"),
        F.sum("losses").cast("long").alias("losses"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))
    return out.select(*group, *STANDINGS_COLUMNS[1:])


def _standings_order() -> list[Column]:
    return [F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team")]


def league_table(team_results: DataFrame, teams: DataFrame) -> DataFrame:
    """Standings per team name over every stored result, best first."""
    return standings(results_with_team(team_results, teams)).orderBy(*_standings_order())


def league_table_for_teams(team_results: DataFrame, teams: DataFrame,
                           team_names: Sequence[str] | None) -> DataFrame:
    """The league table of chosen team names; the filter is applied before aggregating."""
    r = filter_in(results_with_team(team_results, teams), "team", team_names)
    return standings(r).orderBy(*_standings_order())


def scoped_results(team_results: DataFrame, fixtures: DataFrame, competitions: DataFrame,
                   seasons: DataFrame, competition_names: Sequence[str] | None,
                   season_labels: Sequence[str] | None) -> DataFrame:
    """Result rows whose match lies in the chosen competitions and seasons."""
    comps = filter_in(competitions.select("competition_id", "competition"), "competition",
                      competition_names)
    seas = filter_in(seasons.select("season_id", "season"), "season", season_labels)
    scope = (fixtures.select("match_id", "competition_id", "season_id")
             .join(comps, "competition_id", "left_semi")
             .join(seas, "season_id", "left_semi")
             .select("match_id"))
    return team_results.join(scope, "match_id", "left_semi")


def league_table_by_scope(team_results: DataFrame, fixtures: DataFrame, teams: DataFrame,
                          competitions: DataFrame, seasons: DataFrame,
                          competition_names: Sequence[str] | None = None,
                          season_labels: Sequence[str] | None = None) -> DataFrame:
    """The league table over results of chosen competitions and seasons only."""
    r = scoped_results(team_results, fixtures, competitions, seasons,
                       competition_names, season_labels)
    return standings(results_with_team(r, teams)).orderBy(*_standings_order())


def standings_all_leagues(team_results: DataFrame, fixtures: DataFrame, teams: DataFrame,
                          competitions: DataFrame, seasons: DataFrame) -> DataFrame:
    """Final standings of every league competition in every season, with positions."""
    leagues = competitions.where(F.col("kind") == "league").select("competition_id", "competition")
    scope = (fixtures.select("match_id", "competition_id", "season_id")
             .join(leagues, "competition_id")
             .join(seasons.select("season_id", "season"), "season_id")
             .select("match_id", "competition", "season"))
    r = results_with_team(team_results, teams).join(scope, "match_id")
    table = standings(r, ["competition", "season", "team"])
    ranked = competition_rank(table, ["competition", "season"],
                              [F.desc("points"), F.desc("goal_diff"), F.desc("goals_for")])
    return (ranked.select("competition", "season", "team", "position", *STANDINGS_COLUMNS[1:])
            .orderBy("competition", "season", "position", "team"))


def total_goals_per_team(team_results: DataFrame, teams: DataFrame,
                         team_names: Sequence[str] | None = None) -> DataFrame:
    """Goals scored and conceded per team name."""
    return (results_with_team(team_results, teams, team_names).groupBy("team").agg(
        F.sum(F.coalesce(F.col("goals_for"), F.lit(0))).cast("long").alias("total_goals_for"),
        F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).cast("long").alias("total_goals_against"),
    ).orderBy(F.desc("total_goals_for"), "team"))


def avg_goals_per_match(team_results: DataFrame, teams: DataFrame,
                        team_names: Sequence[str] | None = None) -> DataFrame:
    """Goals per distinct match, scored and conceded, per team name (unrounded)."""
    t = standings(results_with_team(team_results, teams, team_names))
    return (t.select(
        "team",
        F.try_divide(F.col("goals_for").cast("double"), F.col("matches_played")).alias("avg_scored_per_match"),
        F.try_divide(F.col("goals_against").cast("double"), F.col("matches_played")).alias("avg_conceded_per_match"),
        F.col("goals_for").alias("total_goals_for"),
        F.col("goals_against").alias("total_goals_against"),
        "matches_played",
    ).orderBy(F.desc("avg_scored_per_match"), "team"))


def best_defense(team_results: DataFrame, teams: DataFrame,
                 team_names: Sequence[str] | None = None) -> DataFrame:
    """Goals conceded per team name, fewest first, every team with results."""
    return (results_with_team(team_results, teams, team_names).groupBy("team").agg(
        F.sum(F.coalesce(F.col("goals_against"), F.lit(0))).cast("long").alias("goals_conceded"))
        .orderBy("goals_conceded", "team"))


def matches_played_per_team(team_results: DataFrame, teams: DataFrame,
                            team_names: Sequence[str] | None = None) -> DataFrame:
    """Distinct matches with a stored result per team name."""
    r = results_with_team(team_results, teams, team_names).select("team", "match_id")
    return (r.distinct().groupBy("team")
            .agg(F.count(F.lit(1)).cast("long").alias("matches_played"))
            .orderBy(F.desc("matches_played"), "team"))


def approx_matches_played_per_team(team_results: DataFrame, teams: DataFrame,
                                   rsd: float = 0.01) -> DataFrame:
    """Approximate distinct matches per team name (HyperLogLog++ sketches, merged
    partially on the map side; no per-team shuffle of match ids)."""
    return (results_with_team(team_results, teams).groupBy("team")
            .agg(F.approx_count_distinct("match_id", rsd).cast("long").alias("matches_played"))
            .orderBy(F.desc("matches_played"), "team"))


def overview(teams: DataFrame, team_results: DataFrame, players: DataFrame) -> DataFrame:
    """The summary tiles: team rows, team names with results, player rows."""
    n_teams = teams.agg(F.count(F.lit(1)).cast("long").alias("teams"))
    with_results = (teams.join(team_results.select("team_id"), "team_id", "left_semi")
                    .agg(F.count_distinct("team").cast("long").alias("teams_with_results")))
    n_players = players.agg(F.count(F.lit(1)).cast("long").alias("players"))
    one = F.lit(1).alias("_k")
    return (n_teams.select(one, "*")
            .join(with_results.select(one, "*"), "_k")
            .join(n_players.select(one, "*"), "_k")
            .select("teams", "teams_with_results", "players"))


def list_teams(teams: DataFrame) -> DataFrame:
    return teams.select("team_id", "team").orderBy("team", "team_id")


def count_players(players: DataFrame) -> DataFrame:
    return players.agg(F.count(F.lit(1)).cast("long").alias("cnt"))


def list_nationalities(players: DataFrame) -> DataFrame:
    return (players.where(F.col("nationality").isNotNull())
            .select("nationality").distinct().orderBy("nationality"))


def approx_players_per_nationality(players: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct player names per known nationality."""
    return (players.where(F.col("nationality").isNotNull()).groupBy("nationality")
            .agg(F.approx_count_distinct("player", rsd).cast("long").alias("players"))
            .orderBy(F.desc("players"), "nationality"))


def nationality_distribution(players: DataFrame, teams: DataFrame, team_names: Sequence[str] | None = None,
                             nationalities: Sequence[str] | None = None) -> DataFrame:
    """Player rows per team name and known nationality."""
    known = players.where(F.col("nationality").isNotNull()).select("team_id", "nationality")
    return (filter_in(known, "nationality", nationalities)
            .join(filter_in(teams.select("team_id", "team"), "team", team_names), "team_id")
            .groupBy("team", "nationality").agg(F.count(F.lit(1)).cast("long").alias("count"))
            .orderBy("team", F.desc("count"), "nationality"))


# ---------------------------------------------------------------- player reports

def _player_sums(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                 team_names: Sequence[str] | None = None,
                 nationalities: Sequence[str] | None = None) -> DataFrame:
    j = stats_with_player_team(player_stats, players, teams)
    j = filter_in(filter_in(j, "team", team_names), "nationality", nationalities)
    z = F.lit(0)
    return j.groupBy("player", "team").agg(
        F.sum(F.coalesce(F.col("goals"), z)).cast("long").alias("goals"),
        F.sum(F.coalesce(F.col("assists"), z)).cast("long").alias("assists"),
        F.sum(F.coalesce(F.col("yellow_cards"), z)).cast("long").alias("yellows"),
        F.sum(F.coalesce(F.col("red_cards"), z)).cast("long").alias("reds"),
    )


def top_scorers(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                n: int = DEFAULT_TOP_N, team_names: Sequence[str] | None = None,
                nationalities: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` (player, team) groups with most goals; ties to the smaller names."""
    s = _player_sums(player_stats, players, teams, team_names, nationalities)
    return top_n(s.select("player", "team", "goals"), n,
                 [F.desc("goals"), F.asc("player"), F.asc("team")])


def most_decisive(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                  n: int = DEFAULT_TOP_N,
                  team_names: Sequence[str] | None = None,
                  nationalities: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` groups with the highest goals + assists."""
    s = _player_sums(player_stats, players, teams, team_names, nationalities).withColumn(
        "influence", F.col("goals") + F.col("assists"))
    return top_n(s.select("player", "team", "goals", "assists", "influence"), n,
                 [F.desc("influence"), F.asc("player"), F.asc("team")])


def most_disciplined(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                     n: int = DEFAULT_TOP_N,
                     team_names: Sequence[str] | None = None,
                     nationalities: Sequence[str] | None = None) -> DataFrame:
    """The ``n`` most carded groups by yellows + 3 * reds, as the dashboard lists them."""
    s = _player_sums(player_stats, players, teams, team_names, nationalities).withColumn(
        "discipline_score", F.col("yellows") + 3 * F.col("reds"))
    return top_n(s.select("player", "team", "yellows", "reds", "discipline_score"), n,
                 [F.desc("discipline_score"), F.asc("player"), F.asc("team")])


def top_scorer_per_team(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                        team_names: Sequence[str] | None = None,
                        nationalities: Sequence[str] | None = None) -> DataFrame:
    """Exactly one leader per team name, even on 0 goals; ties to the smaller player name."""
    s = _player_sums(player_stats, players, teams, team_names, nationalities).select("team", "player", "goals")
    return (top_n_per_group(s, 1, ["team"], [F.desc("goals"), F.asc("player")], rank_col=None)
            .orderBy(F.desc("goals"), "team"))


def top_scorers_per_team_ties(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                              team_names: Sequence[str] | None = None,
                              nationalities: Sequence[str] | None = None) -> DataFrame:
    """Every player level with the team name's highest goal total."""
    s = _player_sums(player_stats, players, teams, team_names, nationalities).select("team", "player", "goals")
    ranked = competition_rank(s, ["team"], [F.desc("goals")], col="_pos")
    return (ranked.where(F.col("_pos") == 1).drop("_pos")
            .orderBy(F.desc("goals"), "team", "player"))


def top_scorers_per_season(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                           competitions: DataFrame, seasons: DataFrame,
                           n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` best scorers of each competition and season, ranked from 1."""
    t = (teams.select("team_id", "team", "competition_id", "season_id")
         .join(competitions.select("competition_id", "competition"), "competition_id")
         .join(seasons.select("season_id", "season"), "season_id"))
    j = (player_stats.select("player_id", "goals")
         .join(players.select("player_id", "player", "team_id"), "player_id")
         .join(t, "team_id"))
    s = j.groupBy("competition", "season", "player", "team").agg(
        F.sum(F.coalesce(F.col("goals"), F.lit(0))).cast("long").alias("goals"))
    ranked = top_n_per_group(s, n, ["competition", "season"],
                             [F.desc("goals"), F.asc("player"), F.asc("team")])
    return (ranked.select("competition", "season", F.col("rank").cast("int"), "player", "team", "goals")
            .orderBy("competition", "season", "rank"))


# ------------------------------------------------------------- added reports

def home_away_table(team_results: DataFrame, fixtures: DataFrame, teams: DataFrame,
                    seasons: DataFrame) -> DataFrame:
    """Standings per season, team name and side: 'home', 'away', or 'neutral' for
    matches at a neutral venue."""
    f = (fixtures.select("match_id", "home_team_id", "venue", "season_id")
         .join(seasons.select("season_id", "season"), "season_id"))
    r = team_results.join(f, "match_id").withColumn(
        "side", F.when(F.col("venue") == "Neutral", "neutral")
        .when(F.col("team_id") == F.col("home_team_id"), "home").otherwise("away"))
    table = standings(results_with_team(r, teams), ["season", "team", "side"])
    return table.orderBy("season", "team", "side")


def head_to_head(team_results: DataFrame, fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """All-time record of every pair of team names that met, seen from the name that
    sorts first (team_a): matches, wins of each, draws and goals of each."""
    names = teams.select("team_id", "team")
    f = fixtures.select("match_id", "home_team_id", "away_team_id")
    r = (team_results.join(f, "match_id")
         .withColumn("opponent_id", F.when(F.col("team_id") == F.col("home_team_id"), F.col("away_team_id"))
                     .otherwise(F.col("home_team_id")))
         .join(names, "team_id")
         .join(names.withColumnsRenamed({"team_id": "opponent_id", "team": "opponent"}), "opponent_id")
         .where(F.col("team") < F.col("opponent")))
    o = F.col("outcome")
    return (r.groupBy(F.col("team").alias("team_a"), F.col("opponent").alias("team_b")).agg(
        F.count_distinct("match_id").cast("long").alias("matches"),
        F.count_if(o == WIN).cast("long").alias("team_a_wins"),
        F.count_if(o == DRAW).cast("long").alias("draws"),
        F.count_if(o == LOSS).cast("long").alias("team_b_wins"),
        F.sum(F.coalesce("goals_for", F.lit(0))).cast("long").alias("team_a_goals"),
        F.sum(F.coalesce("goals_against", F.lit(0))).cast("long").alias("team_b_goals"))
        .orderBy("team_a", "team_b"))


def discipline_per_season(player_stats: DataFrame, players: DataFrame, teams: DataFrame,
                          team_results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Cards per season and team name from the players' season totals: player rows,
    yellows, reds, the card score (a red counts three), the distinct matches the
    team has a stored result for, and cards (yellow or red) per such match, NULL
    when it has none."""
    t = teams.select("team_id", "team", "season_id").join(seasons.select("season_id", "season"), "season_id")
    cards = (player_stats.select("player_id", "yellow_cards", "red_cards")
             .join(players.select("player_id", "team_id"), "player_id")
             .join(t, "team_id")
             .groupBy("season", "team").agg(
                 F.count(F.lit(1)).cast("long").alias("players"),
                 F.sum(F.coalesce(F.col("yellow_cards"), F.lit(0))).cast("long").alias("yellows"),
                 F.sum(F.coalesce(F.col("red_cards"), F.lit(0))).cast("long").alias("reds")))
    # Distinct matches in two steps, so both aggregations combine on the map side.
    games = (team_results.select("team_id", "match_id").join(t, "team_id")
             .select("season", "team", "match_id").distinct()
             .groupBy("season", "team").agg(F.count(F.lit(1)).cast("long").alias("matches")))
    out = cards.join(games, ["season", "team"], "left").withColumn(
        "matches", F.coalesce(F.col("matches"), F.lit(0).cast("long")))
    return (out.select(
        "season", "team", "players", "yellows", "reds",
        (F.col("yellows") + 3 * F.col("reds")).cast("long").alias("card_score"),
        "matches",
        F.when(F.col("matches") > 0,
               (F.col("yellows") + F.col("reds")).cast("double") / F.col("matches")).alias("cards_per_match"))
        .orderBy("season", F.desc("card_score"), "team"))


def form_table(team_results: DataFrame, fixtures: DataFrame, teams: DataFrame,
               competitions: DataFrame, seasons: DataFrame, as_of: str | None = None,
               last: int = FORM_MATCHES) -> DataFrame:
    """Each team name's form in every league and season: its ``last`` league
    matches (latest first by date, then match id), before ``as_of`` when given,
    with points, goals, goal difference and the results as a W/D/L string, oldest
    first. A match stored twice for a team name counts once, by its better result."""
    leagues = competitions.where(F.col("kind") == "league").select("competition_id", "competition")
    f = (fixtures.select("match_id", "match_date", "competition_id", "season_id")
         .join(leagues, "competition_id")
         .join(seasons.select("season_id", "season"), "season_id"))
    if as_of is not None:
        f = f.where(F.col("match_date") < F.lit(as_of).cast("date"))
    group = ["competition", "season", "team"]
    per_match = (results_with_team(team_results, teams).join(f.drop("competition_id", "season_id"), "match_id")
                 .groupBy(*group, "match_id", "match_date").agg(F.max(F.struct(
                     "outcome", F.coalesce("goals_for", F.lit(0)).alias("gf"),
                     F.coalesce("goals_against", F.lit(0)).alias("ga"))).alias("best"))
                 .select(*group, "match_id", "match_date", "best.*"))
    recent = top_n_per_group(per_match, last, group, [F.desc("match_date"), F.desc("match_id")], None)
    o = F.col("outcome")
    letter = F.when(o == WIN, "W").when(o == DRAW, "D").otherwise("L")
    out = recent.groupBy(*group).agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.sum(F.when(o == WIN, POINTS_WIN).when(o == DRAW, POINTS_DRAW).otherwise(0)).cast("long").alias("points"),
        F.sum("gf").cast("long").alias("goals_for"),
        F.sum("ga").cast("long").alias("goals_against"),
        F.array_sort(F.collect_list(F.struct("match_date", "match_id", letter.alias("r")))).alias("_seq"))
    return (out.select(*group, "matches", "points", "goals_for", "goals_against",
                       (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
                       F.array_join(F.transform("_seq", lambda x: x["r"]), "").alias("form"))
            .orderBy("competition", "season", F.desc("points"), F.desc("goal_diff"), "team"))


# ------------------------------------------------------------ reference SQL (DuckDB)

_STANDINGS_SELECT = """
    SUM(CASE WHEN r.outcome = 'Victoire' THEN 3 WHEN r.outcome = 'Nul' THEN 1 ELSE 0 END)::BIGINT AS points,
    SUM(COALESCE(r.goals_for, 0))::BIGINT AS goals_for,
    SUM(COALESCE(r.goals_against, 0))::BIGINT AS goals_against,
    (SUM(COALESCE(r.goals_for, 0)) - SUM(COALESCE(r.goals_against, 0)))::BIGINT AS goal_diff,
    COUNT(DISTINCT r.match_id)::BIGINT AS matches_played,
    COUNT(*) FILTER (WHERE r.outcome = 'Victoire')::BIGINT AS wins,
    COUNT(*) FILTER (WHERE r.outcome = 'Nul')::BIGINT AS draws,
    COUNT(*) FILTER (WHERE r.outcome = 'Défaite')::BIGINT AS losses
"""

LEAGUE_TABLE_SQL = f"""
SELECT t.team, {_STANDINGS_SELECT}
FROM team_results r JOIN teams t ON r.team_id = t.team_id
GROUP BY t.team
ORDER BY points DESC, goal_diff DESC, goals_for DESC, t.team
"""

STANDINGS_ALL_LEAGUES_SQL = f"""
WITH s AS (
  SELECT c.competition, se.season, t.team, {_STANDINGS_SELECT}
  FROM team_results r
  JOIN teams t ON r.team_id = t.team_id
  JOIN fixtures f ON r.match_id = f.match_id
  JOIN competitions c ON f.competition_id = c.competition_id AND c.kind = 'league'
  JOIN seasons se ON f.season_id = se.season_id
  GROUP BY c.competition, se.season, t.team)
SELECT competition, season, team,
       (RANK() OVER (PARTITION BY competition, season
                     ORDER BY points DESC, goal_diff DESC, goals_for DESC))::INTEGER AS position,
       points, goals_for, goals_against, goal_diff, matches_played, wins, draws, losses
FROM s
"""

TOTAL_GOALS_PER_TEAM_SQL = """
SELECT t.team, SUM(COALESCE(r.goals_for, 0))::BIGINT AS total_goals_for,
       SUM(COALESCE(r.goals_against, 0))::BIGINT AS total_goals_against
FROM team_results r JOIN teams t ON r.team_id = t.team_id
GROUP BY t.team
"""

BEST_DEFENSE_SQL = """
SELECT t.team, SUM(COALESCE(r.goals_against, 0))::BIGINT AS goals_conceded
FROM team_results r JOIN teams t ON r.team_id = t.team_id
GROUP BY t.team
"""

MATCHES_PLAYED_PER_TEAM_SQL = """
SELECT t.team, COUNT(DISTINCT r.match_id)::BIGINT AS matches_played
FROM team_results r JOIN teams t ON r.team_id = t.team_id
GROUP BY t.team
"""

OVERVIEW_SQL = """
SELECT (SELECT COUNT(*) FROM teams)::BIGINT AS teams,
       (SELECT COUNT(DISTINCT t.team) FROM teams t
         WHERE t.team_id IN (SELECT team_id FROM team_results))::BIGINT AS teams_with_results,
       (SELECT COUNT(*) FROM players)::BIGINT AS players
"""

LIST_TEAMS_SQL = "SELECT team_id, team FROM teams"

COUNT_PLAYERS_SQL = "SELECT COUNT(*)::BIGINT AS cnt FROM players"

LIST_NATIONALITIES_SQL = "SELECT DISTINCT nationality FROM players WHERE nationality IS NOT NULL"

NATIONALITY_DISTRIBUTION_SQL = """
SELECT t.team, p.nationality, COUNT(*)::BIGINT AS count
FROM players p JOIN teams t ON p.team_id = t.team_id
WHERE p.nationality IS NOT NULL
GROUP BY t.team, p.nationality
"""

_PLAYER_SUMS_SQL = """
SELECT p.player, t.team,
       SUM(COALESCE(s.goals, 0))::BIGINT AS goals,
       SUM(COALESCE(s.assists, 0))::BIGINT AS assists,
       SUM(COALESCE(s.yellow_cards, 0))::BIGINT AS yellows,
       SUM(COALESCE(s.red_cards, 0))::BIGINT AS reds
FROM player_stats s
JOIN players p ON s.player_id = p.player_id
JOIN teams t ON p.team_id = t.team_id
GROUP BY p.player, t.team
"""

TOP_SCORERS_SQL = f"""
SELECT player, team, goals FROM ({_PLAYER_SUMS_SQL})
ORDER BY goals DESC, player, team LIMIT 10
"""

MOST_DECISIVE_SQL = f"""
SELECT player, team, goals, assists, goals + assists AS influence FROM ({_PLAYER_SUMS_SQL})
ORDER BY influence DESC, player, team LIMIT 10
"""

MOST_DISCIPLINED_SQL = f"""
SELECT player, team, yellows, reds, yellows + 3 * reds AS discipline_score FROM ({_PLAYER_SUMS_SQL})
ORDER BY discipline_score DESC, player, team LIMIT 10
"""

TOP_SCORER_PER_TEAM_SQL = f"""
SELECT team, player, goals FROM (
  SELECT team, player, goals,
         ROW_NUMBER() OVER (PARTITION BY team ORDER BY goals DESC, player) AS rn
  FROM ({_PLAYER_SUMS_SQL}))
WHERE rn = 1
"""

TOP_SCORERS_PER_TEAM_TIES_SQL = f"""
SELECT team, player, goals FROM (
  SELECT team, player, goals, MAX(goals) OVER (PARTITION BY team) AS best
  FROM ({_PLAYER_SUMS_SQL}))
WHERE goals = best
"""

TOP_SCORERS_PER_SEASON_SQL = """
SELECT competition, season, rank::INTEGER AS rank, player, team, goals FROM (
  SELECT c.competition, se.season, p.player, t.team,
         SUM(COALESCE(s.goals, 0))::BIGINT AS goals,
         ROW_NUMBER() OVER (PARTITION BY c.competition, se.season
                            ORDER BY SUM(COALESCE(s.goals, 0)) DESC, p.player, t.team) AS rank
  FROM player_stats s
  JOIN players p ON s.player_id = p.player_id
  JOIN teams t ON p.team_id = t.team_id
  JOIN competitions c ON t.competition_id = c.competition_id
  JOIN seasons se ON t.season_id = se.season_id
  GROUP BY c.competition, se.season, p.player, t.team)
WHERE rank <= 10
"""

HOME_AWAY_TABLE_SQL = f"""
SELECT se.season, t.team,
       CASE WHEN f.venue = 'Neutral' THEN 'neutral' WHEN r.team_id = f.home_team_id THEN 'home'
            ELSE 'away' END AS side,
       {_STANDINGS_SELECT}
FROM team_results r
JOIN fixtures f ON r.match_id = f.match_id
JOIN seasons se ON f.season_id = se.season_id
JOIN teams t ON r.team_id = t.team_id
GROUP BY ALL
"""

HEAD_TO_HEAD_SQL = """
SELECT t.team AS team_a, o.team AS team_b,
       COUNT(DISTINCT r.match_id)::BIGINT AS matches,
       COUNT(*) FILTER (WHERE r.outcome = 'Victoire')::BIGINT AS team_a_wins,
       COUNT(*) FILTER (WHERE r.outcome = 'Nul')::BIGINT AS draws,
       COUNT(*) FILTER (WHERE r.outcome = 'Défaite')::BIGINT AS team_b_wins,
       SUM(COALESCE(r.goals_for, 0))::BIGINT AS team_a_goals,
       SUM(COALESCE(r.goals_against, 0))::BIGINT AS team_b_goals
FROM team_results r
JOIN fixtures f ON r.match_id = f.match_id
JOIN teams t ON r.team_id = t.team_id
JOIN teams o ON o.team_id = CASE WHEN r.team_id = f.home_team_id THEN f.away_team_id ELSE f.home_team_id END
WHERE t.team < o.team
GROUP BY t.team, o.team
"""

DISCIPLINE_PER_SEASON_SQL = """
WITH cards AS (
    SELECT se.season, t.team, COUNT(*)::BIGINT AS players,
           SUM(COALESCE(s.yellow_cards, 0))::BIGINT AS yellows,
           SUM(COALESCE(s.red_cards, 0))::BIGINT AS reds
    FROM player_stats s
    JOIN players p ON s.player_id = p.player_id
    JOIN teams t ON p.team_id = t.team_id
    JOIN seasons se ON t.season_id = se.season_id
    GROUP BY se.season, t.team),
games AS (
    SELECT se.season, t.team, COUNT(DISTINCT r.match_id)::BIGINT AS matches
    FROM team_results r
    JOIN teams t ON r.team_id = t.team_id
    JOIN seasons se ON t.season_id = se.season_id
    GROUP BY se.season, t.team)
SELECT c.season, c.team, c.players, c.yellows, c.reds,
       (c.yellows + 3 * c.reds)::BIGINT AS card_score,
       COALESCE(g.matches, 0)::BIGINT AS matches,
       CASE WHEN COALESCE(g.matches, 0) > 0 THEN (c.yellows + c.reds)::DOUBLE / g.matches END
           AS cards_per_match
FROM cards c LEFT JOIN games g ON c.season = g.season AND c.team = g.team
"""

FORM_TABLE_SQL = """
WITH m AS (
    SELECT DISTINCT ON (c.competition, se.season, t.team, r.match_id, f.match_date)
           c.competition, se.season, t.team, r.match_id, f.match_date, r.outcome,
           COALESCE(r.goals_for, 0) AS gf, COALESCE(r.goals_against, 0) AS ga
    FROM team_results r
    JOIN teams t ON r.team_id = t.team_id
    JOIN fixtures f ON r.match_id = f.match_id
    JOIN competitions c ON f.competition_id = c.competition_id AND c.kind = 'league'
    JOIN seasons se ON f.season_id = se.season_id
    ORDER BY r.outcome DESC NULLS LAST, gf DESC, ga DESC),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY competition, season, team
                                 ORDER BY match_date DESC, match_id DESC) AS rn
    FROM m)
SELECT competition, season, team, COUNT(*)::BIGINT AS matches,
       SUM(CASE outcome WHEN 'Victoire' THEN 3 WHEN 'Nul' THEN 1 ELSE 0 END)::BIGINT AS points,
       SUM(gf)::BIGINT AS goals_for, SUM(ga)::BIGINT AS goals_against,
       (SUM(gf) - SUM(ga))::BIGINT AS goal_diff,
       string_agg(CASE outcome WHEN 'Victoire' THEN 'W' WHEN 'Nul' THEN 'D' ELSE 'L' END, ''
                  ORDER BY match_date, match_id) AS form
FROM ranked
WHERE rn <= 5
GROUP BY competition, season, team
"""
