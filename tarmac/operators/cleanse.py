"""Table-level cleaning operators: each takes and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import fold, is_blank


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is NULL, the NULL marker, or blank."""
    return df.where(~is_blank(key))


def keep_referenced(df: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Keep rows whose every (column, parent, parent column) reference finds a parent key equal in any case."""
    out = df
    for col, parent, parent_col in references:
        keys = parent.select(fold(parent_col).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
        out = out.join(keys, fold(out[col]) == keys["__ref"], "left_semi")
    return out
