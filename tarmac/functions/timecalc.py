"""Time arithmetic on wall-clock (timestamp_ntz) values: whole elapsed units and the run timestamp.

Differences are computed from calendar fields (days since the epoch and the
time of day), so they do not depend on the session time zone or its
daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def as_of_literal(as_of: str) -> Column:
    """The run timestamp as a timestamp_ntz literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def epoch_seconds(wall_clock: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp_ntz (fractions dropped)."""
    days = F.datediff(wall_clock.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60 + F.second(wall_clock)
    return days * 86400 + clock.cast("bigint")


def _whole_units(start: Column, end: Column, unit_seconds: int) -> Column:
    diff = epoch_seconds(end) - epoch_seconds(start)
    truncated = (diff - diff % unit_seconds) / unit_seconds
    return truncated.try_cast("int")


def completed_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from start to end (negative when end is earlier), as int."""
    return _whole_units(start, end, 60)


def completed_hours(start: Column, end: Column) -> Column:
    """Whole hours from start to end, as int."""
    return _whole_units(start, end, 3600)


def _place_in_year(wall_clock: Column) -> Column:
    """Month, day and time of day as one number, MMddHHmmss."""
    parts = (F.month, F.dayofmonth, F.hour, F.minute, F.second)
    return sum((part(wall_clock).cast("bigint") * 100 ** (4 - i) for i, part in enumerate(parts)), F.lit(0))


def _forward_years(start: Column, end: Column) -> Column:
    before = _place_in_year(end) < _place_in_year(start)
    return F.year(end) - F.year(start) - F.when(before, 1).otherwise(0)


def completed_years(start: Column, end: Column) -> Column:
    """Completed years from start to end: 2000-02-29 to 2025-02-28 is 24; negative when end is earlier."""
    a, b = start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    return F.when(b >= a, _forward_years(a, b)).otherwise(-_forward_years(b, a)).try_cast("int")


def wall_clock_to_instant(wall_clock: Column) -> Column:
    """The instant whose UTC reading is ``wall_clock``, as a timestamp (for event-time watermarks)."""
    return F.timestamp_seconds(epoch_seconds(wall_clock))


def instant_to_wall_clock(instant: Column) -> Column:
    """The UTC reading of an instant, as a timestamp_ntz."""
    secs = F.unix_seconds(instant)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int"))
    clock = F.pmod(secs, F.lit(86400))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (clock / 3600).cast("int"), ((clock % 3600) / 60).cast("int"), (clock % 60).cast("decimal(16,6)"),
    )
