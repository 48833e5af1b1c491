"""Club ratings: goal difference adjusted for the strength of opponents.

In each season the ratings r and one home advantage h minimise the squared errors of
``margin = r_home - r_away + h`` over all matches, plus the squared ratings, which ties leagues that never
meet to the same average. That is a sparse linear system with one unknown per club, far too large for one
task at many clubs, so it is solved by conjugate gradients: a step multiplies by the matrix of meetings (one join and
one keyed sum) and updates all seasons at once. Only a few numbers per season come to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AVERAGE = 100.0
KEY = ["season_id", "team_id"]


def counted_matches(fixtures: DataFrame, team_results: DataFrame) -> DataFrame:
    """Each fixture with a result row of its home team: its season, sides, margin and whether it was played at home."""
    margin = team_results.select("match_id", F.col("team_id").alias("home_team_id"),
                                 (F.col("goals_for") - F.col("goals_against")).cast("double").alias("margin"))
    return (fixtures.select("match_id", "season_id", "home_team_id", "away_team_id", "venue")
            .join(margin.where(F.col("margin").isNotNull()).dropDuplicates(["match_id", "home_team_id"]), ["match_id", "home_team_id"])
            .select("season_id", "home_team_id", "away_team_id", "margin",
                    F.coalesce(F.col("venue") == "Home", F.lit(False)).cast("double").alias("home")))


def _of_season(values: dict[int, float]) -> Column:
    """The row's season's value; there are only as many as seasons."""
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col("season_id")]


def opponents_met(sides: DataFrame) -> DataFrame:
    """One row per season and club ``other`` with the clubs it met, ``team_ids``, and how many ``times``. Every step of the solution
    shuffles the meetings; as lists they take a fraction of the bytes of one row each."""
    return (sides.groupBy(*KEY, "other").agg(F.count("*").cast("int").alias("times"))
            .groupBy("season_id", "other").agg(F.collect_list(F.struct("team_id", "times")).alias("met"))
            .select("season_id", "other", F.col("met.team_id").alias("team_ids"), F.col("met.times").alias("times")))


def strength_ratings(fixtures: DataFrame, team_results: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """``season_id, team_id, matches, rating`` of every club with a counted match, within ``tolerance`` of the exact
    solution. Ratings of a season average 100."""
    matches = counted_matches(fixtures, team_results)
    sides = matches.select("season_id", F.inline(F.array(
        *[F.struct(F.col(team).alias("team_id"), F.col(other).alias("other"), (sign * F.col("margin")).alias("margin"),
                   (sign * F.col("home")).alias("home"))
          for team, other, sign in (("home_team_id", "away_team_id", 1), ("away_team_id", "home_team_id", -1))]))).checkpoint()
    meetings = opponents_met(sides).checkpoint()
    # ``x`` solves the system, ``r`` is what it still misses, ``p`` the direction of the next step. At first x is 0.
    state = sides.groupBy(*KEY).agg(F.count("*").alias("matches"), F.sum("home").alias("home"), F.sum("margin").alias("r")).select(
        "*", (F.col("matches") + 1.0).alias("scale"), F.lit(0.0).alias("x"), (F.col("r") / (F.col("matches") + 1)).alias("p")).checkpoint()
    advantage = {}  # the same three numbers for each season's home advantage, and its number of matches at home
    for row in matches.groupBy("season_id").agg(F.sum("home").alias("n"), F.sum(F.col("home") * F.col("margin")).alias("r")).collect():
        advantage[row.season_id] = {"n": max(row.n, 1.0), "r": row.r, "x": 0.0, "p": row.r / max(row.n, 1.0)}
    while advantage:
        met = (meetings.join(state.select("season_id", F.col("team_id").alias("other"), F.col("p").alias("of_other")), ["season_id", "other"])
               .select("season_id", "of_other", F.inline(F.arrays_zip(F.col("team_ids").alias("team_id"), F.col("times").alias("times"))))
               .groupBy(*KEY).agg(F.sum(F.col("times") * F.col("of_other")).alias("met")))
        state = state.join(met, KEY).withColumn("q", F.col("scale") * F.col("p") - F.col("met") + F.col("home") * _of_season(
            {s: a["p"] for s, a in advantage.items()})).drop("met").checkpoint()
        r, p, q, scale = (F.col(c) for c in ("r", "p", "q", "scale"))
        sums = state.groupBy("season_id").agg(
            F.sum(p * q).alias("pq"), F.sum(r * r / scale).alias("rr"), F.sum(r * q / scale).alias("rq"), F.sum(q * q / scale).alias("qq"),
            F.sum(F.col("home") * p).alias("hp"), F.sum(r * r).alias("missed")).collect()
        if all(s.missed + advantage[s.season_id]["r"] ** 2 <= tolerance ** 2 for s in sums):
            break
        step, turn = {}, {}
        for s in sums:
            a = advantage[s.season_id]
            aq = a["n"] * a["p"] + s.hp
            pq, rr = s.pq + a["p"] * aq, s.rr + a["r"] ** 2 / a["n"]
            t = rr / pq if pq > 0 else 0.0
            left = max(rr - 2 * t * (s.rq + a["r"] * aq / a["n"]) + t * t * (s.qq + aq * aq / a["n"]), 0.0)
            step[s.season_id], turn[s.season_id] = t, left / rr if rr > 0 else 0.0
            a["x"] += t * a["p"]
            a["r"] -= t * aq
            a["p"] = a["r"] / a["n"] + turn[s.season_id] * a["p"]
        t, u = _of_season(step), _of_season(turn)
        state = state.select(*KEY, "matches", "home", "scale", (F.col("x") + t * p).alias("x"), (r - t * q).alias("r"),
                             ((r - t * q) / scale + u * p).alias("p"))
    return state.select(*KEY, F.col("matches").cast("long"), (F.lit(AVERAGE) + F.col("x")).alias("rating"))


def team_strength_ratings(fixtures: DataFrame, team_results: DataFrame, teams: DataFrame, seasons: DataFrame) -> DataFrame:
    """Ratings with the names of seasons and clubs; clubs that share a name stay apart."""
    return (strength_ratings(fixtures, team_results)
            .join(seasons.select("season_id", "season"), "season_id")
            .join(teams.select("team_id", "team").dropDuplicates(["team_id"]), "team_id", "left")
            .select("team_id", "season", "team", "matches", "rating"))
