"""Tolerant parsers from feed text to typed values.

Malformed or out-of-range input becomes NULL instead of failing the job, so
one bad field never stops a load. Integers drop their fraction; decimals
round half away from zero to their scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.text import clean_text

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# The two kinds of them: with digits before the point, and without.
WHOLE_PATTERN = r"^[+-]?[0-9]+[.]?[0-9]*$"
FRACTION_PATTERN = r"^[+-]?[.][0-9]+$"
# yyyy-MM-dd HH:mm:ss, each field zero-padded.
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
# M/d/yy H:m, fields padded or not.
MONTH_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})$"
# Two-digit years from this value up belong to the 1900s, lower ones to the 2000s.
TWO_DIGIT_YEAR_PIVOT = 70


def _number_text(c: Column | str) -> Column:
    t = clean_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t)


def parse_int(c: Column | str) -> Column:
    """Integer from text; a fraction is dropped, overflow or junk gives NULL."""
    t = clean_text(c)
    return F.when(t.rlike(WHOLE_PATTERN), F.substring_index(t, ".", 1).try_cast("int")).when(t.rlike(FRACTION_PATTERN), F.lit(0))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal(precision, scale) from text, rounded half up; junk or overflow gives NULL."""
    return _number_text(c).try_cast(f"decimal({precision},{scale})")


def parse_flag(c: Column | str) -> Column:
    """1 only for the text TRUE in any case and padding, else 0 (NULL too)."""
    return F.when(F.upper(clean_text(c)) == F.lit("TRUE"), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")


def _make_ts(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    return F.try_make_timestamp_ntz(
        years=y.cast("int"), months=mo.cast("int"), days=d.cast("int"),
        hours=h.cast("int"), mins=mi.cast("int"), secs=s.cast("decimal(16,6)"),
    )


def parse_timestamp(c: Column | str, first_chars: int | None = None) -> Column:
    """timestamp_ntz from ``yyyy-MM-dd HH:mm:ss``; impossible dates give NULL.

    The pattern check makes the format strict; the cast then rejects
    impossible dates and times. With ``first_chars`` only that many leading
    characters are read, which drops a fractional-second tail.
    """
    t = clean_text(c)
    if first_chars is not None:
        t = F.substring(t, 1, first_chars)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """date from ``yyyy-MM-dd``; impossible dates give NULL."""
    t = clean_text(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_month_first_timestamp(c: Column | str) -> Column:
    """timestamp_ntz from month-first ``M/d/yy H:m``; years 70-99 are 19xx, others 20xx.

    One regular-expression pass rewrites a matching value as
    ``20yy-M-d H:m:00`` (a non-matching value is left unchanged and gives
    NULL); the cast rejects impossible dates and times, and years from the
    pivot up move back a century.
    """
    t = clean_text(c)
    rewritten = F.regexp_replace(t, MONTH_FIRST_PATTERN, "20$3-$1-$2 $4:$5:00")
    parsed = F.when(rewritten != t, rewritten.try_cast("timestamp_ntz"))
    yy = F.substring(rewritten, 3, 2).try_cast("int")
    return F.when(yy >= TWO_DIGIT_YEAR_PIVOT, F.timestamp_add("YEAR", F.lit(-100), parsed)).otherwise(parsed)
