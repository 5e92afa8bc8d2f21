"""Rule-based labelling and NULL-propagating comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, object]], default: object) -> Column:
    """Label by the first rule whose condition holds, else ``default``.

    A condition that is NULL does not hold, so NULL input takes the default.
    """
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if out is None else out.otherwise(d)


def null_safe_least(a: Column, b: Column) -> Column:
    """Smaller of two values, NULL when either is NULL (Spark's least skips NULLs)."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))


NULL_SAFE_LEAST = null_safe_least
