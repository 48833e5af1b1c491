"""Raw → silver → gold: cleaning the scraped fixtures and squad lines.

Bronze keeps each scraped line unchanged with its file, line and scrape time.
Silver cleans each file on its own (a file is one ``source_file`` scraped at one
``scraped_at``): typed values, repaired cells, header and total lines removed,
and one line per key within the file. Gold combines all files into one row per
key, the latest scrape winning.

All cleaning is column expressions in one projection; the only shuffles are the
dedup windows, which Spark pre-limits on the map side (see ``operators.dedup``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import (
    leading_clock, leading_number, parse_iso_date, strict_clock, to_number)
from touchline.functions.text import (
    clean_opponent, file_name, parent_folder, season_of_path, team_of_row, trim_to_null,
    trim_unicode)
from touchline.operators.dedup import keep_first, latest_scrape_order

FILE_KEY = ["source_file", "scraped_at"]

# Venue labels a cleaned fixture may carry (matched ignoring case).
VENUES = ["Home", "Away", "Neutral"]

# Measures of a squad line, from age to red cards.
SQUAD_MEASURES = ["age", "mp", "starts", "minutes", "nineties", "gls", "ast", "g_plus_a",
                  "g_minus_pk", "pk", "pkatt", "crdy", "crdr"]

SILVER_FIXTURE_COLUMNS = [
    "source_file", "scraped_at", "line_no", "date", "time", "comp", "round", "day", "venue",
    "result", "gf", "ga", "opponent", "xg", "xga", "poss", "attendance", "captain", "formation",
    "opp_formation", "referee", "notes", "team", "team_url"]

GOLD_FIXTURE_COLUMNS = [
    "date", "team", "opponent", "time", "comp", "round", "venue", "result", "gf", "ga", "xg",
    "xga", "poss", "attendance", "captain", "referee", "notes", "source_file", "scraped_at"]

SILVER_SQUAD_COLUMNS = [
    "source_file", "scraped_at", "line_no", "season", "player", "nation", "pos", *SQUAD_MEASURES,
    "team", "team_url"]

GOLD_SQUAD_COLUMNS = [
    "player", "team", "season", "nation", "pos", "age", "mp", "starts", "minutes", "gls", "ast",
    "pk", "pkatt", "crdy", "crdr", "scraped_at"]


# ------------------------------------------------------------------ line filters

def is_fixture_data_line() -> Column:
    """A fixtures line worth keeping: a yyyy-MM-dd date and a non-empty opponent.
    Repeated header lines ('Date') and blank or 'TBD' dates fail it."""
    return (parse_iso_date("date").isNotNull()
            & F.coalesce(trim_unicode("opponent") != "", F.lit(False)))


def is_squad_data_line() -> Column:
    """A squad line naming a player: not empty, not the 'Player' header, not a total."""
    p = trim_to_null("player")
    return F.coalesce(
        p.isNotNull() & (p != "Player") & ~p.contains("Squad") & ~p.contains("Opponent"),
        F.lit(False))


def is_fixture_header_or_date() -> Column:
    """The date cell is a repeated header or a valid date; other lines make a file unloadable."""
    d = trim_unicode("date")
    return F.coalesce((d == "Date") | parse_iso_date("date").isNotNull(), F.lit(False))


# --------------------------------------------------------------------- fixtures

def _canonical_venue(c: str) -> Column:
    v = F.lower(trim_unicode(c))
    out = F.lit(None).cast("string")
    for label in reversed(VENUES):
        out = F.when(v == label.lower(), F.lit(label)).otherwise(out)
    return out


def typed_fixture_lines(raw: DataFrame) -> DataFrame:
    """Every data line of the raw fixtures, typed and repaired, before any dedup."""
    return raw.where(is_fixture_data_line()).select(
        "source_file", "scraped_at", "line_no",
        parse_iso_date("date").alias("date"),
        leading_clock("time").alias("time"),
        trim_to_null("comp").alias("comp"),
        trim_to_null("round").alias("round"),
        trim_to_null("day").alias("day"),
        _canonical_venue("venue").alias("venue"),
        trim_to_null("result").alias("result"),
        leading_number("gf").alias("gf"),
        leading_number("ga").alias("ga"),
        clean_opponent("opponent").alias("opponent"),
        to_number("xg").alias("xg"),
        to_number("xga").alias("xga"),
        to_number("poss").alias("poss"),
        to_number("attendance").alias("attendance"),
        trim_to_null("captain").alias("captain"),
        trim_to_null("formation").alias("formation"),
        trim_to_null("opp_formation").alias("opp_formation"),
        trim_to_null("referee").alias("referee"),
        trim_to_null("notes").alias("notes"),
        team_of_row("team_name", "source_file").alias("team"),
        trim_to_null("team_url").alias("team_url"),
    )


def silver_fixtures(raw: DataFrame) -> DataFrame:
    """Cleaned fixtures, one line per (date, team, opponent) within each file."""
    typed = typed_fixture_lines(raw)
    return keep_first(typed, [*FILE_KEY, "date", "team", "opponent"],
                      [F.col("line_no").asc()]).select(*SILVER_FIXTURE_COLUMNS)


def gold_fixtures_full(raw: DataFrame) -> DataFrame:
    """One row per (date, team, opponent) over all files: the latest scrape, then the
    lowest line, then the smallest file name. Keeps every cleaned column.

    Within one file the gold order and the silver order agree (lowest line first),
    so deduplicating the typed lines once under the gold order equals silver
    followed by gold, with one shuffle instead of two."""
    typed = typed_fixture_lines(raw)
    return keep_first(typed, ["date", "team", "opponent"], latest_scrape_order())


def gold_fixtures(raw: DataFrame) -> DataFrame:
    return gold_fixtures_full(raw).select(*GOLD_FIXTURE_COLUMNS)


def silver_fixtures_legacy(raw: DataFrame) -> DataFrame:
    """The original cleaner without repairs: every line kept, whole cells parsed strictly."""
    def whole_number(c: str) -> Column:
        return to_number(c, trim=False).alias(c)
    return raw.select(
        "source_file", "scraped_at", "line_no",
        parse_iso_date("date", trim=False).alias("date"),
        strict_clock("time").alias("time"),
        "comp", "round", "venue", "result",
        whole_number("gf"), whole_number("ga"),
        "opponent",
        whole_number("xg"), whole_number("xga"), whole_number("poss"), whole_number("attendance"),
        "team_name",
    )


# ------------------------------------------------------------------------ squads

def typed_squad_lines(raw: DataFrame) -> DataFrame:
    """Every player line of the raw squad files, typed, before any dedup. The
    appearances column is whichever of the two header variants the file filled."""
    measures = []
    for m in SQUAD_MEASURES:
        if m == "mp":
            cell = F.coalesce(trim_to_null("mp"), trim_to_null("playing_time_mp"))
        else:
            cell = F.col(m)
        measures.append(to_number(cell).alias(m))
    return raw.where(is_squad_data_line()).select(
        "source_file", "scraped_at", "line_no",
        season_of_path("source_file").alias("season"),
        trim_to_null("player").alias("player"),
        trim_to_null("nation").alias("nation"),
        trim_to_null("pos").alias("pos"),
        *measures,
        team_of_row("team_name", "source_file").alias("team"),
        F.col("team_url"),
    )


def silver_player_stats(raw: DataFrame) -> DataFrame:
    """Cleaned squad lines, one per (player, team) within each file."""
    typed = typed_squad_lines(raw)
    return keep_first(typed, [*FILE_KEY, "player", "team"],
                      [F.col("line_no").asc()]).select(*SILVER_SQUAD_COLUMNS)


def gold_player_stats_full(raw: DataFrame) -> DataFrame:
    """One row per (player, team, season): latest scrape, lowest line, smallest file.
    As for fixtures, one dedup under the gold order equals silver then gold."""
    typed = typed_squad_lines(raw)
    return keep_first(typed, ["player", "team", "season"], latest_scrape_order())


def gold_player_stats(raw: DataFrame) -> DataFrame:
    return gold_player_stats_full(raw).select(*GOLD_SQUAD_COLUMNS)


# ------------------------------------------------------------------ other files

def clean_generic(df: DataFrame) -> DataFrame:
    """A file of no known kind: distinct rows, numeric NULLs as 0, text untouched."""
    return df.distinct().fillna(0)


# -------------------------------------------------------------- file-level audits

def route_by_filename(source_files: DataFrame, column: str = "source_file") -> DataFrame:
    """Kind, team folder and season of each distinct raw file, from its path alone.
    'fixtures' is tested before 'stats'; the shared 'all_teams' folder stays out of gold."""
    name = F.lower(file_name(column))
    folder = parent_folder(column)
    kind = (F.when(name.contains("fixtures"), "fixtures")
            .when(name.contains("stats"), "stats").otherwise("other"))
    return (source_files.select(column).distinct().select(
        F.col(column).alias("source_file"),
        kind.alias("file_kind"),
        folder.alias("folder"),
        season_of_path(column).alias("season"),
        (folder != "all_teams").alias("in_gold"),
    ))


def isolate_bad_files(raw_fixtures: DataFrame) -> DataFrame:
    """Fixture files (file = source_file at one scrape) holding a line whose date is
    neither a header nor a valid date; such a file is set aside whole."""
    bad = ~is_fixture_header_or_date()
    return (raw_fixtures.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(bad).cast("long").alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).cast("int").alias("first_bad_line"))
        .where(F.col("bad_lines") > 0))


def loadable_fixture_lines(raw_fixtures: DataFrame) -> DataFrame:
    """The raw lines of every file that has no bad line."""
    bad_files = isolate_bad_files(raw_fixtures).select(*FILE_KEY)
    return raw_fixtures.join(bad_files, FILE_KEY, "left_anti")


def resolve_schema_variant(raw_squads: DataFrame) -> DataFrame:
    """Which appearances column each squad file fills on its player lines."""
    data = is_squad_data_line()
    agg = raw_squads.groupBy(*FILE_KEY).agg(
        F.count_if(data).cast("long").alias("data_lines"),
        F.count_if(data & F.col("mp").isNotNull()).alias("_mp"),
        F.count_if(data & F.col("playing_time_mp").isNotNull()).alias("_pt"))
    variant = (F.when((F.col("_mp") > 0) & (F.col("_pt") > 0), "both")
               .when(F.col("_mp") > 0, "mp")
               .when(F.col("_pt") > 0, "playing_time_mp")
               .otherwise("none"))
    return agg.select(*FILE_KEY, variant.alias("variant"), "data_lines")


def duplicate_report(raw_fixtures: DataFrame, raw_squads: DataFrame,
                     gold_fix: DataFrame | None = None, gold_squad: DataFrame | None = None) -> DataFrame:
    """Per kind and raw file: its lines over all scrapes, the gold rows it supplied, and
    the data lines removed as duplicates on the way to gold."""
    gold_fix = gold_fix if gold_fix is not None else gold_fixtures_full(raw_fixtures)
    gold_squad = gold_squad if gold_squad is not None else gold_player_stats_full(raw_squads)

    def one(kind: str, raw: DataFrame, data: Column, gold: DataFrame) -> DataFrame:
        per_file = raw.groupBy("source_file").agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_if(data).cast("long").alias("_data"))
        kept = gold.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("kept_in_gold"))
        return (per_file.join(kept, "source_file", "left")
                .select(F.lit(kind).alias("kind"), "source_file", "lines",
                        F.coalesce("kept_in_gold", F.lit(0)).cast("long").alias("kept_in_gold"),
                        (F.col("_data") - F.coalesce("kept_in_gold", F.lit(0))).cast("long").alias("removed")))

    return (one("fixtures", raw_fixtures, is_fixture_data_line(), gold_fix)
            .unionByName(one("standard_stats", raw_squads, is_squad_data_line(), gold_squad)))


def dropped_lines_per_file(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Lines each file lost in silver: headers, invalid lines and in-file repeats."""
    lines = raw.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).cast("long").alias("lines"))
    kept = silver.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).cast("long").alias("kept"))
    return (lines.join(kept, FILE_KEY, "left")
            .select(*FILE_KEY, "lines", F.coalesce("kept", F.lit(0)).cast("long").alias("kept"))
            .withColumn("dropped", F.col("lines") - F.col("kept")))


# ------------------------------------------------------------------------ bronze

def bronze(raw: DataFrame, kind: str) -> DataFrame:
    """The raw tier: every line unchanged, tagged with its season and kind."""
    cols = raw.columns
    tags = [c for c in ("source_file", "line_no", "scraped_at") if c in cols]
    rest = [c for c in cols if c not in tags]
    return raw.select(*tags, season_of_path("source_file").alias("season"),
                      F.lit(kind).alias("kind"), *rest)


def row_counts_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows"))


# ------------------------------------------------------------ reference SQL (DuckDB)
# Unicode white space, as a RE2 class: tab to carriage return, U+0085 and the
# separator categories.
_WS = r"[\t-\r\x{85}\p{Z}]"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _null_if_empty_sql(x: str) -> str:
    return f"NULLIF({_trim_sql(x)}, '')"


def _number_sql(x: str, trim: bool = True) -> str:
    t = _trim_sql(x) if trim else x
    return (f"COALESCE(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END, 0.0)")


def _date_sql(x: str, trim: bool = True) -> str:
    t = _trim_sql(x) if trim else x
    return f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({t} AS DATE) END"


def _leading_sql(x: str) -> str:
    return f"COALESCE(TRY_CAST(NULLIF(regexp_extract({_trim_sql(x)}, '^(\\d+)', 1), '') AS DOUBLE), 0.0)"


def _team_sql() -> str:
    return (f"COALESCE({_null_if_empty_sql('team_name')}, "
            "replace(regexp_extract(source_file, '([^/]*)/[^/]*$', 1), '_', ' '))")


def _season_sql(x: str = "source_file") -> str:
    return f"NULLIF(regexp_extract({x}, '(\\d{{4}}-\\d{{4}})', 1), '')"


_TYPED_FIXTURES_SQL = f"""
SELECT source_file, scraped_at, line_no,
  {_date_sql('date')} AS date,
  CASE WHEN regexp_matches({_trim_sql('time')}, '^([01]\\d|2[0-3]):[0-5]\\d')
       THEN regexp_extract({_trim_sql('time')}, '^(([01]\\d|2[0-3]):[0-5]\\d)', 1) || ':00' END AS time,
  {_null_if_empty_sql('comp')} AS comp, {_null_if_empty_sql('round')} AS round,
  {_null_if_empty_sql('day')} AS day,
  CASE lower({_trim_sql('venue')}) WHEN 'home' THEN 'Home' WHEN 'away' THEN 'Away'
       WHEN 'neutral' THEN 'Neutral' END AS venue,
  {_null_if_empty_sql('result')} AS result,
  {_leading_sql('gf')} AS gf, {_leading_sql('ga')} AS ga,
  regexp_replace({_trim_sql('opponent')}, '^[a-z]{{2,3}} ', '') AS opponent,
  {_number_sql('xg')} AS xg, {_number_sql('xga')} AS xga, {_number_sql('poss')} AS poss,
  {_number_sql('attendance')} AS attendance,
  {_null_if_empty_sql('captain')} AS captain, {_null_if_empty_sql('formation')} AS formation,
  {_null_if_empty_sql('opp_formation')} AS opp_formation, {_null_if_empty_sql('referee')} AS referee,
  {_null_if_empty_sql('notes')} AS notes,
  {_team_sql()} AS team, {_null_if_empty_sql('team_url')} AS team_url
FROM fixture_rows
WHERE {_date_sql('date')} IS NOT NULL AND COALESCE({_trim_sql('opponent')} <> '', false)
"""

SILVER_FIXTURES_SQL = f"""
SELECT {', '.join(SILVER_FIXTURE_COLUMNS)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, scraped_at, date, team, opponent
                               ORDER BY line_no) AS rn
  FROM ({_TYPED_FIXTURES_SQL})) WHERE rn = 1
"""

_GOLD_FIXTURE_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, team, opponent
                               ORDER BY scraped_at DESC, line_no, source_file) AS rn
  FROM ({_TYPED_FIXTURES_SQL})) WHERE rn = 1
"""

GOLD_FIXTURES_SQL = f"SELECT {', '.join(GOLD_FIXTURE_COLUMNS)} FROM ({_GOLD_FIXTURE_ROWS_SQL})"

SILVER_FIXTURES_LEGACY_SQL = f"""
SELECT source_file, scraped_at, line_no, {_date_sql('date', trim=False)} AS date,
  CASE WHEN regexp_full_match(time, '([01]\\d|2[0-3]):[0-5]\\d') THEN time || ':00' END AS time,
  comp, round, venue, result,
  {_number_sql('gf', False)} AS gf, {_number_sql('ga', False)} AS ga, opponent,
  {_number_sql('xg', False)} AS xg, {_number_sql('xga', False)} AS xga,
  {_number_sql('poss', False)} AS poss, {_number_sql('attendance', False)} AS attendance, team_name
FROM fixture_rows
"""

_SQUAD_DATA_SQL = (f"COALESCE({_null_if_empty_sql('player')} IS NOT NULL AND {_trim_sql('player')} <> 'Player' "
                   f"AND NOT contains({_trim_sql('player')}, 'Squad') "
                   f"AND NOT contains({_trim_sql('player')}, 'Opponent'), false)")

_TYPED_SQUADS_SQL = f"""
SELECT source_file, scraped_at, line_no, {_season_sql()} AS season,
  {_null_if_empty_sql('player')} AS player, {_null_if_empty_sql('nation')} AS nation,
  {_null_if_empty_sql('pos')} AS pos,
  {_number_sql('age')} AS age,
  {_number_sql(f"COALESCE({_null_if_empty_sql('mp')}, {_null_if_empty_sql('playing_time_mp')})")} AS mp,
  {', '.join(f"{_number_sql(m)} AS {m}" for m in SQUAD_MEASURES[2:])},
  {_team_sql()} AS team, team_url
FROM squad_rows WHERE {_SQUAD_DATA_SQL}
"""

SILVER_PLAYER_STATS_SQL = f"""
SELECT {', '.join(SILVER_SQUAD_COLUMNS)} FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, scraped_at, player, team
                               ORDER BY line_no) AS rn
  FROM ({_TYPED_SQUADS_SQL})) WHERE rn = 1
"""

_GOLD_SQUAD_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY player, team, season
                               ORDER BY scraped_at DESC, line_no, source_file) AS rn
  FROM ({_TYPED_SQUADS_SQL})) WHERE rn = 1
"""

GOLD_PLAYER_STATS_SQL = f"SELECT {', '.join(GOLD_SQUAD_COLUMNS)} FROM ({_GOLD_SQUAD_ROWS_SQL})"

CLEAN_GENERIC_TEAM_RESULTS_SQL = """
SELECT COALESCE(match_id, 0) AS match_id, COALESCE(team_id, 0) AS team_id,
       COALESCE(goals_for, 0) AS goals_for, COALESCE(goals_against, 0) AS goals_against, outcome
FROM (SELECT DISTINCT * FROM team_results)
"""

ISOLATE_BAD_FILES_SQL = f"""
SELECT source_file, scraped_at, COUNT(*)::BIGINT AS lines, COUNT(*) FILTER (WHERE bad)::BIGINT AS bad_lines,
       MIN(line_no) FILTER (WHERE bad)::INTEGER AS first_bad_line
FROM (SELECT source_file, scraped_at, line_no,
             NOT COALESCE({_trim_sql('date')} = 'Date' OR {_date_sql('date')} IS NOT NULL, false) AS bad
      FROM fixture_rows)
GROUP BY source_file, scraped_at
HAVING COUNT(*) FILTER (WHERE bad) > 0
"""

ROUTE_BY_FILENAME_SQL = """
SELECT source_file,
  CASE WHEN contains(lower(regexp_extract(source_file, '([^/]*)$', 1)), 'fixtures') THEN 'fixtures'
       WHEN contains(lower(regexp_extract(source_file, '([^/]*)$', 1)), 'stats') THEN 'stats'
       ELSE 'other' END AS file_kind,
  regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS folder,
  NULLIF(regexp_extract(source_file, '(\\d{4}-\\d{4})', 1), '') AS season,
  regexp_extract(source_file, '([^/]*)/[^/]*$', 1) <> 'all_teams' AS in_gold
FROM (SELECT source_file FROM fixture_rows UNION SELECT source_file FROM squad_rows)
"""

RESOLVE_SCHEMA_VARIANT_SQL = f"""
SELECT source_file, scraped_at,
  CASE WHEN n_mp > 0 AND n_pt > 0 THEN 'both' WHEN n_mp > 0 THEN 'mp'
       WHEN n_pt > 0 THEN 'playing_time_mp' ELSE 'none' END AS variant,
  data_lines
FROM (SELECT source_file, scraped_at,
        COUNT(*) FILTER (WHERE {_SQUAD_DATA_SQL})::BIGINT AS data_lines,
        COUNT(*) FILTER (WHERE {_SQUAD_DATA_SQL} AND mp IS NOT NULL) AS n_mp,
        COUNT(*) FILTER (WHERE {_SQUAD_DATA_SQL} AND playing_time_mp IS NOT NULL) AS n_pt
      FROM squad_rows GROUP BY source_file, scraped_at)
"""

DUPLICATE_REPORT_SQL = f"""
WITH gf AS ({_GOLD_FIXTURE_ROWS_SQL}), gs AS ({_GOLD_SQUAD_ROWS_SQL}),
fx AS (SELECT source_file, COUNT(*)::BIGINT AS lines,
              COUNT(*) FILTER (WHERE {_date_sql('date')} IS NOT NULL
                               AND COALESCE({_trim_sql('opponent')} <> '', false))::BIGINT AS data
       FROM fixture_rows GROUP BY source_file),
sq AS (SELECT source_file, COUNT(*)::BIGINT AS lines,
              COUNT(*) FILTER (WHERE {_SQUAD_DATA_SQL})::BIGINT AS data
       FROM squad_rows GROUP BY source_file)
SELECT 'fixtures' AS kind, fx.source_file, fx.lines, COALESCE(k.n, 0)::BIGINT AS kept_in_gold,
       (fx.data - COALESCE(k.n, 0))::BIGINT AS removed
FROM fx LEFT JOIN (SELECT source_file, COUNT(*) AS n FROM gf GROUP BY 1) k USING (source_file)
UNION ALL
SELECT 'standard_stats', sq.source_file, sq.lines, COALESCE(k.n, 0)::BIGINT,
       (sq.data - COALESCE(k.n, 0))::BIGINT
FROM sq LEFT JOIN (SELECT source_file, COUNT(*) AS n FROM gs GROUP BY 1) k USING (source_file)
"""
