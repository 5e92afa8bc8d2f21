"""Data-quality rule shapes. Each returns the violating rows of one check.

A predicate that evaluates to NULL is not a violation, except where a rule
says NULL keys are reported (duplicate and orphan keys).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import fold


@dataclass(frozen=True)
class RowRule:
    """Rows of ``table`` where ``predicate`` is true."""

    check_id: str
    table: str
    predicate: Column

    def violations(self, df: DataFrame) -> DataFrame:
        return df.where(self.predicate).select(
            F.lit(self.check_id).alias("check_id"), F.lit(self.table).alias("table_name"), F.col("id")
        )


@dataclass(frozen=True)
class AcceptedValuesRule:
    """Distinct values of ``column`` outside ``accepted`` (compared case-insensitively); NULL passes."""

    check_id: str
    table: str
    column: str
    accepted: tuple[str, ...]

    def failing(self) -> Column:
        value = F.col(self.column).cast("string")
        return value.isNotNull() & ~fold(value).isin(*[a.upper() for a in self.accepted])

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.failing())
            .select(
                F.lit(self.check_id).alias("check_id"),
                F.lit(self.table).alias("table_name"),
                F.col(self.column).cast("string").alias("value"),
            )
            .distinct()
        )


@dataclass(frozen=True)
class KeyRule:
    """Key values that are NULL or repeated, compared case-insensitively; shows the smallest spelling."""

    check_id: str
    table: str
    key: str

    def violations(self, df: DataFrame) -> DataFrame:
        k = F.col(self.key).cast("string")
        grouped = df.groupBy(fold(k).alias("__k")).agg(
            F.min(k).alias("key_value"), F.count(F.lit(1)).alias("key_rows")
        )
        return grouped.where(F.col("__k").isNull() | (F.col("key_rows") > 1)).select(
            F.lit(self.check_id).alias("check_id"), F.lit(self.table).alias("table_name"), "key_value", "key_rows"
        )


@dataclass(frozen=True)
class ReferenceRule:
    """Child rows whose key finds no parent key (case-insensitive); a NULL child key is an orphan."""

    check_id: str
    table: str
    child_key: str
    parent_table: str
    parent_key: str

    def violations(self, child: DataFrame, parent: DataFrame) -> DataFrame:
        parents = parent.select(fold(F.col(self.parent_key)).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
        c = child.select("id", F.col(self.child_key).alias("key_value"), fold(F.col(self.child_key)).alias("__ck"))
        orphans = c.join(parents, c["__ck"] == parents["__pk"], "left_anti")
        return orphans.select(
            F.lit(self.check_id).alias("check_id"), F.lit(self.table).alias("table_name"), "id", "key_value"
        )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
