"""Cleaning and typing of landed text values.

Landed values are text exactly as the source files carried them.  These
expressions trim outer spaces and parse month/day/year dates and plain
decimal numbers; anything that does not fit the expected shape becomes NULL
rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year dates with one- or two-digit month and day.  Patterns end in \z
# (the very end of the text): Java's $ would also accept a trailing line break.
MDY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# An optional minus sign, digits, then optionally a point and more digits.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip outer U+0020 spaces only; tabs and other whitespace stay."""
    return F.trim(_col(c))


def parse_mdy_date(c: str | Column) -> Column:
    """Parse ``M/D/YYYY`` text (after trimming) to a date; NULL if not a real date."""
    t = trim_spaces(c)
    return F.when(t.rlike(MDY_DATE_PATTERN), F.call_function("try_to_date", t, F.lit("M/d/yyyy")))


def parse_number(c: str | Column) -> Column:
    """Parse a plain decimal number (after trimming) to double; NULL otherwise."""
    t = trim_spaces(c)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_number(c: str | Column) -> Column:
    """Parse a plain decimal number and round it half away from zero to bigint."""
    t = trim_spaces(c)
    # the first decimal alone decides; casting to a shorter decimal first would round twice
    whole = F.concat(F.lit("0"), F.regexp_extract(t, r"^[+-]?(\d*)", 1)).try_cast("bigint")
    size = whole + F.when(F.regexp_extract(t, r"\.(\d)", 1) >= "5", 1).otherwise(0)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), F.when(t.startswith("-"), -size).otherwise(size))


def date_key(d: str | Column) -> Column:
    """Calendar key of a date as the number ``yyyymmdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def date_from_key(k: str | Column) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))
