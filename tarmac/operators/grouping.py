"""Case-insensitive grouping and NULL-safe joins.

Text keys compare case-insensitively: rows are grouped and joined on the
upper-cased key, and a group shows the smallest spelling it contains. NULL
is a group of its own but never matches in an ordinary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import fold


def fold_group_by(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Group on the folded ``keys``; each key column shows its smallest spelling.

    Partial aggregation runs before the shuffle, so a hot key costs one
    partial row per task rather than its full row count.
    """
    folded = [fold(F.col(k)).alias(f"__fold_{i}") for i, k in enumerate(keys)]
    shown = [F.min(F.col(k)).alias(k) for k in keys]
    out = df.groupBy(*folded).agg(*shown, *aggs)
    return out.drop(*[f"__fold_{i}" for i in range(len(keys))])


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other; the right copies of ``on`` are dropped."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in on])


def attach_group_aggregates(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Add per-group aggregates to every row, like an unordered window over ``keys``.

    The aggregate runs with map-side combining and is joined back on the key
    (NULL-safe, so NULL forms one group). This replaces a window that would
    sort each whole group inside one task; adaptive execution splits a hot
    key on the row side of the join.
    """
    grouped = df.groupBy(*keys).agg(*aggs)
    return join_null_safe(df, grouped, list(keys), "left")
