"""One identity per club across its spellings.

A club appears under several spellings: its file folder, its ``team_name``,
and the opponent names other clubs' files give it. The site's 8-hex club id in
``team_url`` ties a folder and a team name together; an opponent spelling
joins a club only by being exactly one of its spellings. Clubs are the
connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import club_id_of_url, clean_opponent, folder_team, trim_to_null
from touchline.operators.components import connected_components

_SPELLING, _CLUB = "s:", "c:"


def spelling_edges(raw_rows: DataFrame) -> DataFrame:
    """(spelling, club_id) pairs a raw row asserts: its folder and its team_name. A file repeats these values on every line, so
    they are taken apart once for each distinct row."""
    raw_rows = raw_rows.select("source_file", "team_name", "team_url").distinct()
    club = club_id_of_url("team_url")
    folder = raw_rows.select(folder_team("source_file").alias("spelling"), club.alias("club_id"))
    named = raw_rows.select(trim_to_null("team_name").alias("spelling"), club.alias("club_id"))
    return folder.unionByName(named).where(F.col("spelling").isNotNull()).distinct()


def unify_team_spellings(raw_fixtures: DataFrame, raw_squads: DataFrame) -> DataFrame:
    """One row per spelling: the smallest club id of its component (NULL if none) and
    the number of spellings in the component."""
    cols = ["source_file", "team_name", "team_url"]
    pairs = spelling_edges(raw_fixtures.select(*cols).unionByName(raw_squads.select(*cols))).checkpoint()
    opponents = (raw_fixtures.select("opponent").distinct().select(clean_opponent("opponent").alias("spelling"))
                 .where(F.col("spelling").isNotNull() & (F.col("spelling") != "")))
    spellings = pairs.select("spelling").unionByName(opponents).distinct()
    edges = pairs.where(F.col("club_id").isNotNull()).select(
        F.concat(F.lit(_SPELLING), "spelling").alias("src"),
        F.concat(F.lit(_CLUB), "club_id").alias("dst"))
    nodes = (spellings.select(F.concat(F.lit(_SPELLING), "spelling").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node"))))
    comp = connected_components(nodes, edges)
    per_comp = comp.groupBy("component").agg(
        F.min(F.when(F.col("node").startswith(_CLUB), F.expr("substring(node, 3)"))).alias("club_id"),
        F.count_if(F.col("node").startswith(_SPELLING)).cast("long").alias("spellings"))
    return (comp.where(F.col("node").startswith(_SPELLING))
            .join(per_comp, "component")
            .select(F.expr("substring(node, 3)").alias("spelling"), "club_id", "spellings"))
