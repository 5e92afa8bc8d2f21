"""Running values over a numbered sequence of any length.

A window over all rows, or over one busy group, runs in one task. Here the
sequence is cut into blocks of consecutive numbers. Each block is scanned on
its own, and what it hands on is one row, so the second scan, over the blocks,
stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Consecutive rows that one task scans.
BLOCK_ROWS = 1 << 20


def carry_forward(rows: DataFrame, number: str, value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Replace ``value`` by the last value that isn't NULL, up to and including the row itself, in order of ``number``.

    ``number`` holds distinct whole numbers, as :func:`~tarmac.operators.numbering.number_rows` gives them.
    """
    blocks = rows.withColumn("__block", F.floor(F.col(number) / block_rows))
    ends = blocks.groupBy("__block").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(number))).alias("__end"))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select("__block", F.last("__end", ignorenulls=True).over(earlier).alias("__before"))
    own = F.last(value, ignorenulls=True).over(Window.partitionBy("__block").orderBy(number))
    filled = blocks.withColumn(value, own).join(handed_on, "__block")
    return filled.withColumn(value, F.coalesce(value, "__before")).select(rows.columns)
