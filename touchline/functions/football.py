"""Match semantics as column expressions: outcomes, points, home/away orientation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome labels the warehouse stores for a team's view of a match.
WIN, LOSS, DRAW = "Victoire", "Défaite", "Nul"

POINTS_WIN, POINTS_DRAW = 3, 1


def outcome(goals_for: str | Column, goals_against: str | Column) -> Column:
    gf = F.col(goals_for) if isinstance(goals_for, str) else goals_for
    ga = F.col(goals_against) if isinstance(goals_against, str) else goals_against
    return F.when(gf > ga, WIN).when(gf < ga, LOSS).otherwise(DRAW)


def mirror_result_letter(c: str | Column) -> Column:
    """The letter the other side should report: W with L, D with D."""
    r = F.col(c) if isinstance(c, str) else c
    return F.when(r == "W", "L").when(r == "L", "W").when(r == "D", "D")


def home_is_team(venue: str | Column, team: str | Column, opponent: str | Column) -> Column:
    """True when the row's team is the home side: venue Home, or a neutral/unknown venue
    where the team's name sorts first by code point."""
    v = F.col(venue) if isinstance(venue, str) else venue
    t = F.col(team) if isinstance(team, str) else team
    o = F.col(opponent) if isinstance(opponent, str) else opponent
    return (F.when(v == "Home", True)
            .when(v == "Away", False)
            .otherwise(t <= o))
