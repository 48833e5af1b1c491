"""The whole dashboard for many filters at once.

A dashboard belongs to a choice: a league, whose clubs alone count, or a nationality, whose players alone count. Filters
come before grouping, so a choice is simply one more grouping column. Players' season totals are summed once per league,
nationality, player and club, and that small table serves every player report of every choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import top_n_per_group
from touchline.plans.reports import DEFAULT_TOP_N, standings
from touchline.sources import sinks

CHOICE = ["choice_kind", "choice"]
# The figure that each report is ranked by. Reports without one are files only.
VALUES = {
    "top_scorers": "goals", "most_decisive": "influence", "most_disciplined": "discipline_score", "top_scorer_per_team": "goals",
    "total_goals_per_team": "total_goals_for", "league_table": "points", "best_defense": "goals_conceded",
    "matches_played_per_team": "matches_played",
}


def _choices(league: Column, nationality: Column | None = None) -> Column:
    """Rows ``choice_kind, choice`` of the filters that a row passes."""
    kinds = {"league": league} | ({} if nationality is None else {"nationality": nationality})
    return F.inline(F.filter(F.array(*[F.struct(F.lit(kind).alias("choice_kind"), value.alias("choice")) for kind, value in kinds.items()]),
                             lambda x: x["choice"].isNotNull()))


def player_reports(league_teams: DataFrame, players: DataFrame, player_stats: DataFrame, n: int) -> dict[str, DataFrame]:
    """The player reports of every choice. ``league_teams`` holds all clubs, with the name of their league or null."""
    of_players = players.select("player_id", "player", "team_id", "nationality").join(league_teams, "team_id")
    own = ["league", "nationality", "player", "team"]
    stats = {"goals": "goals", "assists": "assists", "yellows": "yellow_cards", "reds": "red_cards"}
    base = (player_stats.join(of_players, "player_id").groupBy(*own)
            .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(name) for name, c in stats.items()]))
    sums = (base.select("player", "team", *stats, _choices(F.col("league"), F.col("nationality")))
            .groupBy(*CHOICE, "player", "team").agg(*[F.sum(c).cast("long").alias(c) for c in stats])
            .withColumns({"influence": F.col("goals") + F.col("assists"), "discipline_score": F.col("yellows") + 3 * F.col("reds")})
            .checkpoint())

    def best(value: str, *columns: str) -> DataFrame:
        rows = sums.select(*CHOICE, "player", "team", *columns, value)
        return top_n_per_group(rows, n, CHOICE, [F.desc(value), F.asc("player"), F.asc("team")], None)

    counts = (of_players.where(F.col("nationality").isNotNull())
              .select("team", F.col("nationality"), _choices(F.col("league"), F.col("nationality")))
              .groupBy(*CHOICE, "team", "nationality").agg(F.count("*").alias("count")))
    return {
        "top_scorers": best("goals"),
        "most_decisive": best("influence", "goals", "assists"),
        "most_disciplined": best("discipline_score", "yellows", "reds"),
        "top_scorer_per_team": top_n_per_group(sums.select(*CHOICE, "team", "player", "goals"), 1, [*CHOICE, "team"],
                                               [F.desc("goals"), F.asc("player")], None),
        "nationality_distribution": counts,
    }


def team_reports(league_teams: DataFrame, team_results: DataFrame) -> dict[str, DataFrame]:
    """The reports on results of every league, all from one table of standings."""
    results = team_results.join(league_teams.where(F.col("league").isNotNull()), "team_id").select(
        "*", _choices(F.col("league")))
    table = standings(results, [*CHOICE, "team"]).checkpoint()
    per_match = [F.try_divide(F.col(c).cast("double"), F.col("matches_played")) for c in ("goals_for", "goals_against")]
    return {
        "total_goals_per_team": table.select(*CHOICE, "team", F.col("goals_for").alias("total_goals_for"),
                                             F.col("goals_against").alias("total_goals_against")),
        "league_table": table,
        "best_defense": table.select(*CHOICE, "team", F.col("goals_against").alias("goals_conceded")),
        "matches_played_per_team": table.select(*CHOICE, "team", "matches_played"),
        "avg_goals_per_match": table.select(
            *CHOICE, "team", per_match[0].alias("avg_scored_per_match"), per_match[1].alias("avg_conceded_per_match"),
            F.col("goals_for").alias("total_goals_for"), F.col("goals_against").alias("total_goals_against"), "matches_played"),
    }


def all_reports(competitions: DataFrame, teams: DataFrame, players: DataFrame, player_stats: DataFrame, team_results: DataFrame,
                n: int = DEFAULT_TOP_N) -> dict[str, DataFrame]:
    """Every report with all its columns, for every league and every known nationality."""
    leagues = competitions.where(F.col("kind") == "league").select("competition_id", F.col("competition").alias("league"))
    league_teams = teams.select("team_id", "team", "competition_id").join(leagues, "competition_id", "left").drop("competition_id")
    return player_reports(league_teams, players, player_stats, n) | team_reports(league_teams, team_results)


def report_values(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per choice and report row, with the figure that the report is ranked by."""
    return reduce(DataFrame.unionByName, [reports[name].select(
        *CHOICE, F.lit(name).alias("report"), "team", (F.col("player") if "player" in reports[name].columns else F.lit("")).alias("player"),
        F.col(value).cast("long").alias("value")) for name, value in VALUES.items()])


def write_reports(reports: dict[str, DataFrame], root: str) -> None:
    """Each report of each choice as CSV with a header, in ``<report>/choice_kind=.../choice=...``."""
    for name, rows in reports.items():
        value = VALUES.get(name, "team")
        order = [F.asc(value) if value in ("team", "goals_conceded") else F.desc(value), F.asc("team")]
        sinks.write_csv_folders(rows, f"{root}/{name}", CHOICE, order)
