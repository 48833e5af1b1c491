"""What was known about both sides of a match before kick-off, as training data.

A side's state after each match day (its last results and the day itself) is built once
per name. A match takes the newest state of an earlier day, so nothing of the same
day or later leaks in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Earlier matches that a side's form covers.
FORM_MATCHES = 5


def _state_before(views: DataFrame) -> DataFrame:
    """``(name, date, last_date, recent)`` for every name and day that occurs on either side of a view."""
    days = (views.select(F.col("team").alias("name"), "date", F.struct("opponent", "points", "diff").alias("view"))
            .unionByName(views.select(F.col("opponent").alias("name"), "date", F.lit(None).alias("view")))
            .groupBy("name", "date").agg(F.sort_array(F.collect_list("view")).alias("day")))
    played = F.size("day") > 0
    by_day = Window.partitionBy("name", "played").orderBy("date")
    recent = F.flatten(F.collect_list("day").over(by_day.rowsBetween(1 - FORM_MATCHES, 0)))
    after = days.withColumn("played", played).withColumn("recent", recent).withColumn(
        "state", F.when(F.col("played"), F.struct(
            "date", F.slice("recent", F.greatest(F.size("recent") - FORM_MATCHES + 1, F.lit(1)), FORM_MATCHES)
            .alias("recent"))))
    earlier = Window.partitionBy("name").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return (after.withColumn("before", F.last("state", ignorenulls=True).over(earlier))
            .select("name", "date", F.col("before.date").alias("last_date"), F.col("before.recent").alias("recent")))


def pre_match_features(gold: DataFrame) -> DataFrame:
    """Rest, form and past meetings of both sides for every row of ``gold(date, team, opponent, gf, ga)``.

    A side without an earlier match has a null rest and zero form. A match without goals
    counts as played, with no points and no goal difference."""
    gf, ga = F.col("gf"), F.col("ga")
    views = gold.select(
        "date", "team", "opponent",
        F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).cast("long").alias("points"),
        F.coalesce((gf - ga).cast("long"), F.lit(0).cast("long")).alias("diff"))
    met = Window.partitionBy("team", "opponent").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    out = (views.withColumn("meetings", F.count(F.lit(1)).over(met))
           .withColumn("meeting_points", F.coalesce(F.sum("points").over(met), F.lit(0).cast("long"))))
    states = _state_before(views)
    for side, prefix in (("team", ""), ("opponent", "opp_")):
        def total(field: str):
            return F.coalesce(F.aggregate("recent", F.lit(0).cast("long"), lambda a, x: a + x[field]),
                              F.lit(0).cast("long"))
        state = states.select(F.col("name").alias(side), "date", "last_date",
                              total("points").alias(f"{prefix}form_points"),
                              total("diff").alias(f"{prefix}form_goal_diff"))
        out = (out.join(state, [side, "date"])
               .withColumn(f"{prefix}rest_days", F.datediff("date", "last_date")).drop("last_date"))
    return out.select("date", "team", "opponent", "rest_days", "form_points", "form_goal_diff", "opp_rest_days",
                      "opp_form_points", "opp_form_goal_diff", "meetings", "meeting_points")
