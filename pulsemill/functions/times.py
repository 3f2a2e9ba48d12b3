"""Date and time expressions for epoch timestamps. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def epoch_millis(time: ColumnOrName, unit: str = "ms") -> Column:
    """Convert a time column to epoch milliseconds. ``unit`` is ``"ms"``, ``"s"`` or ``"timestamp"``."""
    if unit == "ms":
        return to_column(time)
    if unit == "s":
        return to_column(time) * F.lit(1000).cast("bigint")
    if unit == "timestamp":
        return F.unix_millis(time)
    raise ValueError(f"unknown time unit {unit!r}")


def hour_of_day(time: ColumnOrName, unit: str = "ms") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.floor(F.pmod(epoch_millis(time, unit), F.lit(DAY_MS)) / HOUR_MS).cast(
        "int"
    )


def calendar_date(time: ColumnOrName, unit: str = "ms") -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(F.floor(epoch_millis(time, unit) / DAY_MS).cast("int"))


def days_between(end: ColumnOrName, start: ColumnOrName, unit: str = "ms") -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return (epoch_millis(end, unit) - epoch_millis(start, unit)) / DAY_MS
