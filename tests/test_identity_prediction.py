"""Club identity (against a brute-force union-find), prediction (probability laws,
no use of test goals, held-out accuracy) and CSV exports (exact round trips)."""

import datetime as dt
import re

import duckdb
from pyspark.sql import functions as F

from conftest import normalise
from touchline import jobs
from touchline.plans import identity, reports
from touchline.sources import sinks
from touchline.sources.tables import FIXTURE_ROWS_SCHEMA, SQUAD_ROWS_SCHEMA


def brute_force_spellings(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for source, name, url, opp in rows:
        m = re.search(r"/squads/([0-9a-fA-F]{8})(?:/|$)", url or "")
        cid = m.group(1) if m else None
        folder = re.search(r"([^/]*)/[^/]*$", source)
        spellings = [folder.group(1).replace("_", " ") if folder else ""]
        if name is not None and name.strip():
            spellings.append(name.strip())
        for s in spellings:
            find(("s", s))
            if cid:
                parent[find(("s", s))] = find(("c", cid))
        if opp is not None:
            o = re.sub(r"^[a-z]{2,3} ", "", opp.strip())
            if o:
                find(("s", o))
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        cids = sorted(m[1] for m in members if m[0] == "c")
        sps = [m[1] for m in members if m[0] == "s"]
        for s in sps:
            out[s] = (cids[0] if cids else None, len(sps))
    return out


def test_spellings_match_union_find(spark, folder):
    got = {r.spelling: (r.club_id, r.spellings) for r in jobs.unify_team_spellings(spark, folder).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT source_file, team_name, team_url, opponent FROM '{folder}/fixture_rows.parquet' "
        f"UNION ALL SELECT source_file, team_name, team_url, NULL FROM '{folder}/squad_rows.parquet'").fetchall()
    assert got == brute_force_spellings(rows)


def test_spellings_on_invented_rows(spark):
    def fx(folder, name, cid, opp):
        row = {c: None for c in FIXTURE_ROWS_SCHEMA.fieldNames()}
        row.update(source_file=f"raw/2020-2021/{folder}/{folder}_scores_fixtures.csv", line_no=1,
                   scraped_at=dt.datetime(2021, 1, 1), team_name=name, opponent=opp,
                   team_url=f"https://x/en/squads/{cid}/2020-2021/x")
        return tuple(row[c] for c in FIXTURE_ROWS_SCHEMA.fieldNames())
    raw = spark.createDataFrame([
        fx("Aston", "Aston Villa", "0000000a", "eng Leeds United"),
        fx("Leeds", "Leeds United", "0000000b", "Aston Villa"),
        fx("Wolves", None, "0000000c", "Nowhere FC"),
    ], FIXTURE_ROWS_SCHEMA)
    squads = spark.createDataFrame([], SQUAD_ROWS_SCHEMA)
    got = {r.spelling: (r.club_id, r.spellings) for r in identity.unify_team_spellings(raw, squads).collect()}
    assert got == {"Aston": ("0000000a", 2), "Aston Villa": ("0000000a", 2),
                   "Leeds": ("0000000b", 2), "Leeds United": ("0000000b", 2),
                   "Wolves": ("0000000c", 1), "Nowhere FC": (None, 1)}


def test_league_table_csv_round_trip(spark, tmp_path):
    from touchline.sources.tables import TEAMS_SCHEMA, TEAM_RESULTS_SCHEMA
    # Invented team names with a comma, quotes and non-ASCII letters.
    teams = spark.createDataFrame([(1, 'Team "A", Ltd', 1, 1), (2, "Ñandú Ørsted", 1, 1)], TEAMS_SCHEMA)
    results = spark.createDataFrame([(1, 1, 2, 1, "Victoire"), (1, 2, 1, 2, "Défaite")], TEAM_RESULTS_SCHEMA)
    table = reports.league_table(results, teams)
    path = sinks.export_csv(table, str(tmp_path / "csv"))
    back = sinks.read_csv_export(spark, path, table.schema)
    assert normalise(back.collect()) == normalise(table.collect())
    import glob
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    assert text.splitlines()[0] == ",".join(reports.STANDINGS_COLUMNS)
    assert '"Team ""A"", Ltd"' in text


def test_components_split_a_hot_node(spark):
    """A node with nine tenths of all links: the join of links and minima is split over tasks."""
    from touchline.operators import components
    links = [(1, i) for i in range(2, 18_002)] + [(20_000 + 2 * i, 20_001 + 2 * i) for i in range(2000)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = components._with_least(edges.repartition(8))
        assert joined.where("src = 1").count() == 18_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    found = {r.node: r.component for r in components.connected_components(None, edges).collect()}
    assert all(found[b] == found[a] == a for a, b in links)


def test_spellings_are_taken_apart_once_per_distinct_value(spark):
    same = (F.col("id") % 1).cast("string")
    raw = spark.range(5).select(F.concat(F.lit("raw/2020-2021/A_B/"), same).alias("source_file"), F.concat(F.lit("A B "), same).alias("team_name"),
                                F.concat(F.lit("/en/squads/0123abcd/"), same).alias("team_url"))
    edges = identity.spelling_edges(raw)
    assert {tuple(r) for r in edges.collect()} == {("A B", "0123abcd"), ("A B 0", "0123abcd")}
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [source_file#") == 2  # below the folder's and the name's spelling alike
