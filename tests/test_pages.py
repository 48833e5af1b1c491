"""Stored pages: rendered tables must extract back to the rows they were made from."""

import datetime as dt
import html

from pyspark.sql import functions as F
from touchline.sources.tables import SITE_PAGES_SCHEMA

ORIGIN = "https://stats.example.test"

# Invented clubs and players, with non-ASCII names and an ampersand.
CLUBS = [("aaaa0001", "Ørsta & Co"), ("aaaa0002", "Beta Town"), ("aaaa0003", "Çity FC"),
         ("aaaa0004", "Delta"), ("aaaa0005", "Echo"), ("aaaa0006", "Foxes"), ("aaaa0007", "Golf"),
         ("aaaa0008", "Hotel"), ("aaaa0009", "India"), ("aaaa0010", "Juliet")]


def club_url(cid, name, absolute):
    path = f"/en/squads/{cid}/2024-2025/{name.replace(' ', '-')}-Stats"
    return ORIGIN + path if absolute else path


def competition_page():
    nav = "".join(f'<tr><td><a href="/en/comps/0/history/">Season {i}</a></td></tr>' for i in range(9))
    links = []
    for i, (cid, name) in enumerate(CLUBS):
        links.append(f'<tr><th>{i + 1}</th><td><a href="{club_url(cid, name, i % 2 == 0)}"> '
                     f'{html.escape(name)} </a></td></tr>')
    links.append(f'<tr><th>2</th><td><a href="{club_url(*CLUBS[1], True)}">Beta Town</a></td></tr>')
    return (f'<html><body><table class="nav">{nav}</table><div><!--\n<table><thead><tr><th>Rk</th>'
            f'<th>Squad</th></tr></thead><tbody>{"".join(links)}</tbody></table>\n--></div></body></html>')


STATS_ROWS = [
    ["Ann Ørn", "no NOR", "FW", "21", "30", "28", "2,519", "28.0", "12", "3", "15", "10", "2", "2", "1", "0"],
    ["Bo", "", "GK", "30", "1", "0", "12", "0.1", "0", "0", "0", "0", "0", "0", "0", "0"],
]
FIXTURE_ROWS = [
    ["2024-08-10", "15:00", "League", "Matchweek 1", "Sat", "Home", "W", "2", "1", "Beta Town",
     "1.2", "0.8", "55", "12,000", "Ann Ørn", "4-3-3", "4-4-2", "Ref One", ""],
    ["2024-08-17", "17:30 (16:30)", "Cup", "Final", "Sat", "Neutral", "D", "1 (4)", "1 (3)",
     "eng Delta", "", "", "", "", "Ann Ørn", "4-3-3", "3-5-2", "Ref Two", "Pens"],
]


def team_page(name):
    top = ('<tr><th colspan="5"></th><th colspan="3">Playing Time</th><th colspan="8">Performance</th>'
           '<th colspan="2">Expected</th><th colspan="2">Per 90 Minutes</th><th></th></tr>')
    low = "".join(f"<th>{h}</th>" for h in
                  ["Player", "Nation", "Pos", "Age", "MP", "Starts", "Min", "90s", "Gls", "Ast", "G+A",
                   "G-PK", "PK", "PKatt", "CrdY", "CrdR", "xG", "npxG", "Gls", "Ast", "Matches"])
    body = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r)
                   + '<td>0.1</td><td>0.1</td><td>0.5</td><td>0.1</td><td><a href="/m">Matches</a></td></tr>'
                   for r in STATS_ROWS)
    fx_head = "".join(f"<th>{h}</th>" for h in
                      ["Date", "Time", "Comp", "Round", "Day", "Venue", "Result", "GF", "GA", "Opponent",
                       "xG", "xGA", "Poss", "Attendance", "Captain", "Formation", "Opp Formation",
                       "Referee", "Match Report", "Notes"])
    fx_body = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r[:18])
                      + '<td><a href="/r">Match Report</a></td>' + f"<td>{r[18]}</td></tr>"
                      for r in FIXTURE_ROWS)
    return (f"<html><body><table><thead>{top}<tr>{low}</tr></thead><tbody>{body}</tbody></table>"
            f"<!-- <table><thead><tr>{fx_head}</tr></thead><tbody>{fx_body}</tbody></table> -->"
            f"</body></html>")


def site(spark):
    t = dt.datetime(2025, 7, 1)
    rows = [(1, ORIGIN + "/en/comps/0/2024-2025/Stats", t, competition_page()),
            (2, club_url(*CLUBS[0], True), t, team_page(CLUBS[0][1])),
            (3, club_url(*CLUBS[1], True), t, team_page(CLUBS[1][1])),
            (4, club_url(*CLUBS[1], True), t, team_page(CLUBS[1][1])),     # stored twice
            (5, ORIGIN + "/en/about/", t, "<html><body><p>No table</p></body></html>"),
            (6, ORIGIN + "/en/squads/broken/", t, "<table><tr><th>Player<th>Gls<tr><td>x<td>3<div><p>open")]
    return spark.createDataFrame(rows, SITE_PAGES_SCHEMA)


def test_team_files_are_written_from_rows_extracted_once(spark, tmp_path, monkeypatch):
    from touchline import jobs
    from touchline.sources import sinks
    site(spark).write.parquet(str(tmp_path / "site_pages.parquet"))
    sources, write = [], sinks.write_per_team_files
    monkeypatch.setattr(sinks, "write_per_team_files", lambda rows, *args: (sources.extend(rows.inputFiles()), write(rows, *args)))
    counts = {(r.slug, r.kind): r.rows for r in jobs.write_per_team_files(spark, str(tmp_path)).collect()}
    assert counts[("Beta_Town", "standard_stats")] == 4
    assert sources and all("/pages/" in f for f in sources)


def test_many_small_team_files_are_written_by_many_tasks(spark, tmp_path):
    from touchline.sources import sinks
    rows = spark.range(60).select(F.concat(F.lit("t"), "id").alias("slug"), "id")
    sinks.write_csv_folders(rows, str(tmp_path / "files"), ["slug"], [F.col("id")])
    files = [p.name for p in (tmp_path / "files").glob("slug=*/*") if p.name.startswith("part-")]
    assert len(files) == 60
    assert len({name.split("-")[1] for name in files}) > 8
    assert not list((tmp_path / "files").glob("slug=*/.*.crc"))
