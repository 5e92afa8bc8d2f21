"""Text normalisation.

Raw feeds carry every value as text. The literal ``\\N`` marks a NULL, as in
the feeds' CSV exports; padding is U+0020 spaces only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_marker_to_null(c: Column | str) -> Column:
    """The value, or NULL where the feed wrote the literal NULL marker."""
    c = _col(c)
    return F.when(c == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(c)


def clean_text(c: Column | str) -> Column:
    """Trim spaces from a text value; the NULL marker becomes NULL."""
    return F.trim(null_marker_to_null(c))


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, otherwise the value."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL, the NULL marker, or empty after trimming."""
    t = clean_text(c)
    return t.isNull() | (t == F.lit(""))


def fold(c: Column | str) -> Column:
    """Case-folded form used to compare, join and group text keys."""
    return F.upper(_col(c))
