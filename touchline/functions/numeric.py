"""Typed values from scraped text: numbers, dates, kick-off times.

ANSI mode makes a plain cast of '1 (3)' raise, and try_cast accepts 'NaN' and
'1d'; every parser below guards with a pattern and uses try_* functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.text import col_of, trim_unicode

# A plain decimal number as a cleaner accepts it: optional sign, digits with an
# optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
CLOCK_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d$"
LEADING_CLOCK = r"^(([01]\d|2[0-3]):[0-5]\d)"


def to_number(c: str | Column, default: float | None = 0.0, trim: bool = True) -> Column:
    """The cell as a double; ``default`` when empty or not a number."""
    t = trim_unicode(c) if trim else col_of(c)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def leading_number(c: str | Column, default: float = 0.0) -> Column:
    """Leading digits as a number (a bracketed shoot-out figure is ignored), else ``default``."""
    digits = F.regexp_extract(trim_unicode(c), r"^(\d+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("double")), F.lit(float(default)))


def to_int(c: str | Column) -> Column:
    """A number truncated to an integer, 0 when missing; goes through double because
    try_cast('2.0' AS INT) is NULL."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0)).cast("double").try_cast("int")


def parse_iso_date(c: str | Column, trim: bool = True) -> Column:
    """A yyyy-MM-dd cell as a date; anything else (a header, 'TBD', '') is NULL."""
    t = trim_unicode(c) if trim else col_of(c)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def leading_clock(c: str | Column) -> Column:
    """The leading HH:mm of a cell written as HH:mm:00 ('21:00 (20:00)' gives '21:00:00')."""
    hhmm = F.regexp_extract(trim_unicode(c), LEADING_CLOCK, 1)
    return F.when(hhmm != "", F.concat(hhmm, F.lit(":00")))


def strict_clock(c: str | Column) -> Column:
    """The whole cell parsed strictly as HH:mm, written HH:mm:ss; otherwise NULL."""
    v = col_of(c)
    return F.when(v.rlike(CLOCK_PATTERN), F.concat(v, F.lit(":00")))
