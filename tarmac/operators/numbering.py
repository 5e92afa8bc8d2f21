"""Consecutive numbering and dense ranking at scale.

A window ``row_number()`` with no partition runs in one task, and one
partitioned by a hot key sorts that key's rows in one task. These operators
instead range-partition on the full ordering (so a hot group, or a block of
identical rows, is split across tasks), store the sorted rows once, and add
per-partition offsets, whose count is bounded by the number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.grouping import join_null_safe
from tarmac.session import materialize

_PID = "__nr_pid"
_POS = "__nr_pos"
_TIE = "__nr_tie"
_ALL = "__nr_all"
_FIRST = "__nr_first"
_BLOCK = "__nr_block"
_LAST = "__nr_last"
_OPENS = "__nr_opens"
#: Rows that one task sorts where their number is known; more would spill to disk.
SORTED_ROWS = 250_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    name: str = "row_no",
    stage_name: str = "numbering",
    size: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..k within each group (1..n overall without groups).

    ``order`` lists sort expressions (with their direction and NULL order);
    rows equal on the whole ordering get distinct numbers in no fixed order.
    Group columns compare exactly, NULL forming one group; fold them first
    for case-insensitive groups.

    All rows are numbered in (groups, order) sequence first. A row's number
    within its group is then its distance from the group's first row, so
    groups of any size take the same path.

    Callers that have stored ``df`` give its number of rows as ``size``, so that
    the number of sorting tasks grows with it.
    """
    if not groups:
        return _number_overall(df, order, name, stage_name, size)
    return _number_in_groups(_number_overall(df, _group_order(groups, order), _ALL, stage_name, size), groups, name).drop(_ALL)


def number_with_previous(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str],
    keep: Sequence[str],
    name: str = "row_no",
    stage_name: str = "numbering",
) -> DataFrame:
    """Number rows within groups and attach the previous row's ``keep`` columns as ``prev_<column>``.

    Rows are first numbered overall and cut into blocks of ``SORTED_ROWS``. Each group is scanned block by block, so
    its rows move once and a hot group is split. A group that continues from one block to the next takes up the last
    row of the earlier block; there is one such row per block. ``order`` must be a total order within each group.
    """
    rows = _number_overall(df, _group_order(groups, order), _ALL, stage_name)
    rows = rows.withColumn(_BLOCK, F.floor((F.col(_ALL) - 1) / SORTED_ROWS))
    last = rows.where(F.col(_ALL) % SORTED_ROWS == 0).select(*groups, (F.col(_BLOCK) + 1).alias(_BLOCK), F.struct(*keep).alias(_LAST))
    split = join_null_safe(rows.select(*groups, _ALL), F.broadcast(last.select(*groups).distinct()), groups)
    last = join_null_safe(last, split.groupBy(*groups).agg(F.min(_ALL).alias(_FIRST)), groups)
    scan = Window.partitionBy(*groups, _BLOCK).orderBy(_ALL)
    scanned = rows.withColumns({_OPENS: F.min(_ALL).over(scan), **{f"prev_{k}": F.lag(k).over(scan) for k in keep}})
    out = join_null_safe(scanned, F.broadcast(last), [*groups, _BLOCK], "left")
    opens = F.col(_ALL) == F.col(_OPENS)
    out = out.withColumns({f"prev_{k}": F.when(opens, F.col(_LAST)[k]).otherwise(F.col(f"prev_{k}")) for k in keep})
    number = F.col(_ALL) - F.coalesce(_FIRST, _OPENS) + 1
    return out.withColumn(name, number.cast("int")).drop(_ALL, _BLOCK, _LAST, _FIRST, _OPENS)


def _group_order(groups: Sequence[str], order: Sequence[Column]) -> list[Column]:
    return [F.col(g).asc_nulls_first() for g in groups] + list(order)


def _number_in_groups(df: DataFrame, groups: Sequence[str], name: str) -> DataFrame:
    """Turn overall numbers into numbers within groups."""
    first = df.groupBy(*groups).agg(F.min(_ALL).alias(_FIRST))
    out = join_null_safe(df, first, groups, "left")
    return out.withColumn(name, (F.col(_ALL) - F.col(_FIRST) + 1).cast("int")).drop(_FIRST)


def _number_overall(df: DataFrame, order: Sequence[Column], name: str, stage_name: str, size: int | None = None) -> DataFrame:
    """Range-partition on the ordering, store once, and offset each partition's row positions."""
    sort_spec = list(order) + [F.col(_TIE).asc()]
    tasks = -(-(size or 0) // SORTED_ROWS)
    # Few rows are left to Spark, which joins small partitions; it never splits those of a sort.
    wanted = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    staged = materialize(
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(*wanted, *sort_spec)
        .sortWithinPartitions(*sort_spec)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id()),
        stage_name,
    )
    # One count per partition. The offsets travel as a single text constant, however many partitions there are.
    counts = dict(staged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect())
    sizes = [counts.get(pid, 0) for pid in range(max(counts, default=0) + 1)]
    offsets = F.split(F.lit(",".join(map(str, accumulate(sizes, initial=0)))), ",").cast("array<bigint>")
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), _LOCAL_BITS)
    return staged.withColumn(name, F.element_at(offsets, F.col(_PID) + 1) + local + 1).drop(_PID, _POS, _TIE)


def dense_rank_within(
    df: DataFrame,
    value: str,
    descending: bool = True,
    groups: Sequence[str] = (),
    name: str = "dense_rank",
) -> DataFrame:
    """Add the dense rank of ``value`` within each group; NULL values rank last.

    Distinct (group, value) pairs are numbered with :func:`number_rows` and
    joined back, so equal values share a rank without sorting every row.
    """
    distinct = df.select(*groups, value).distinct()
    direction = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ranked = number_rows(distinct, [direction], groups, name, stage_name="dense-rank")
    ranked = ranked.withColumn(name, F.col(name).cast("int"))
    return join_null_safe(df, ranked, [*groups, value], "left")
