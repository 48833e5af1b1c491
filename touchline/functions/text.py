"""Column expressions over scraped text. All run inside the JVM (codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white space characters: tab to carriage return, space, U+0085,
# no-break space, ogham space, U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

# A season path segment such as 2019-2020.
SEASON_PATTERN = r"(\d{4}-\d{4})"

# Lower-case country code and a space in front of a cross-border opponent, e.g. "eng Tottenham".
COUNTRY_PREFIX = r"^[a-z]{2,3} "

# Characters a team-file name may keep: letters, digits, space, '-' and '_'.
_SLUG_DROP = r"[^\p{L}\p{N} _-]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: str | Column) -> Column:
    """Strip Unicode white space at both ends (F.trim leaves tabs and no-break spaces)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def trim_to_null(c: str | Column) -> Column:
    """Trimmed text, with the empty string as NULL."""
    t = trim_unicode(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def season_of_path(path: str | Column) -> Column:
    """The first dddd-dddd part of a path, NULL if none."""
    s = F.regexp_extract(col_of(path), SEASON_PATTERN, 1)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def parent_folder(path: str | Column) -> Column:
    """Name of the folder holding the file (the path segment before the last '/')."""
    return F.regexp_extract(col_of(path), r"([^/]*)/[^/]*$", 1)


def file_name(path: str | Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(col_of(path), r"([^/]*)$", 1)


def folder_team(path: str | Column) -> Column:
    """The team named by a file's folder: the folder with '_' read as a space."""
    return F.translate(parent_folder(path), "_", " ")


def strip_country_prefix(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), COUNTRY_PREFIX, "")


def clean_opponent(c: str | Column) -> Column:
    """Trimmed opponent without the lower-case country prefix of cross-border games."""
    return strip_country_prefix(trim_unicode(c))


def team_of_row(team_name: str | Column, source_file: str | Column) -> Column:
    """A raw row's team: its trimmed team_name, else the folder of its file."""
    return F.coalesce(trim_to_null(team_name), folder_team(source_file))


def slugify(c: str | Column) -> Column:
    """A file-safe form of a name: letters, digits, space, '-' and '_'; trimmed; spaces as '_'."""
    kept = F.regexp_replace(col_of(c), _SLUG_DROP, "")
    return F.translate(trim_unicode(kept), " ", "_")


def absolutize_url(href: str | Column, origin: str) -> Column:
    """Prefix the site origin to links that start with '/'."""
    h = col_of(href)
    return F.when(h.startswith("/"), F.concat(F.lit(origin.rstrip("/")), h)).otherwise(h)


def club_id_of_url(url: str | Column) -> Column:
    """The 8-hex club id that follows '/squads/' in a team URL, NULL if none."""
    s = F.regexp_extract(col_of(url), r"/squads/([0-9a-fA-F]{8})(?:/|$)", 1)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
