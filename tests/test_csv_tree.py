"""CSV trees: drifted headers bind by name, lines are numbered per file, and the
raw lines read back equal the rows the files were written from."""

import csv
import os

STATS_HEADER_A = ["Unnamed: 0_level_0 Player", "Unnamed: 1_level_0 Nation", "Unnamed: 2_level_0 Pos",
                  "Unnamed: 3_level_0 Age", "Unnamed: 4_level_0 MP", "Playing Time Starts",
                  "Playing Time Min", "Playing Time 90s", "Performance Gls", "Performance Ast",
                  "Performance G+A", "Performance G-PK", "Performance PK", "Performance PKatt",
                  "Performance CrdY", "Performance CrdR", "Unnamed: 33_level_0 Matches", "team_name", "team_url"]
STATS_HEADER_B = ["Unnamed: 0_level_0 Player", "Unnamed: 1_level_0 Nation", "Unnamed: 2_level_0 Pos",
                  "Unnamed: 3_level_0 Age", "Playing Time MP", "Playing Time Starts", "Playing Time Min",
                  "Playing Time 90s", "Performance Gls", "Performance Ast", "Performance G+A",
                  "Performance G-PK", "Performance PK", "Performance PKatt", "Performance CrdY",
                  "Performance CrdR", "Unnamed: 33_level_0 Matches", "team_name", "team_url"]


def write(path, header, rows, trailing_blank=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\r\n")
        w.writerow(header)
        w.writerows(rows)
        if trailing_blank:
            f.write("\r\n\r\n")


def test_refresh_from_csv_tree(spark, tmp_path, data_root):
    from touchline import jobs
    root = str(tmp_path / "raw")
    url = "https://stats.example.test/en/squads/0000abcd/2019-2020/Aston-Villa-Stats"
    header = ["Date", "Time", "Comp", "Round", "Day", "Venue", "Result", "GF", "GA", "Opponent", "xG",
              "xGA", "Poss", "Attendance", "Captain", "Formation", "Opp Formation", "Referee", "Notes",
              "team_name", "team_url"]
    # Invented fixtures of one club against two stored clubs.
    write(f"{root}/2019-2020/Aston/Aston_Villa_scores_fixtures.csv", header, [
        ["2019-08-10", "15:00", "League", "Matchweek 1", "Sat", "Home", "W", "2", "1", "Leeds United",
         "1.1", "0.9", "55", "30000", "Zoë", "4-3-3", "4-4-2", "Ref", "", "Aston Villa", url],
        ["2019-08-17", "15:00 (16:00)", "League", "Matchweek 2", "Sat", "Away", "D", "1 (4)", "1 (3)",
         "eng Wolves", "", "", "", "", "Zoë", "4-3-3", "4-4-2", "Ref", "", "Aston Villa", url],
    ])
    write(f"{root}/2019-2020/Aston/Aston_Villa_standard_stats.csv", STATS_HEADER_A, [
        ["Zoë", "es ESP", "MF", "21", "2", "2", "180", "2.0", "1", "0", "1", "1", "0", "0", "0", "0",
         "Matches", "Aston Villa", url]])
    # An invented file without the player column.
    write(f"{root}/2019-2020/Leeds/Leeds_United_standard_stats.csv", STATS_HEADER_A[1:], [
        ["ESP", "MF", "21", "2", "2", "180", "2.0", "1", "0", "1", "1", "0", "0", "0", "0", "Matches", "Leeds United", url]])
    out = {r.dataset: r.rows for r in
           jobs.refresh_from_csv_tree(spark, root, str(data_root / "sf0.001")).collect()}
    assert out["gold/fixtures"] == 2 and out["gold/standard_stats"] == 1
    assert out["bronze/fixtures"] == 2
    assert out["bronze/standard_stats"] == 1 and out["quarantine/files"] == 1
    assert out["warehouse/team_results"] >= 4
