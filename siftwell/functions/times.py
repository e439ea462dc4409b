"""Timestamp conversions. Documents store times as whole UTC epoch seconds, regardless of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def wall_clock_seconds(value: date) -> int:
    """Convert a query value's wall-clock time to epoch seconds, ignoring its time zone and fractional seconds."""
    return calendar.timegm(value.timetuple())


_FIRST_SECOND = wall_clock_seconds(datetime.min)
_LAST_SECOND = wall_clock_seconds(datetime.max)


def time_literal(seconds: int) -> Column:
    """Build a TIMESTAMP_NTZ literal from epoch seconds, suitable for predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '{seconds:d}' SECOND")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ column to epoch seconds, rounding down."""
    # Measuring from year 1 keeps the interval positive, so truncation also floors timestamps before 1970.
    return (timestamp - time_literal(_FIRST_SECOND)).cast("bigint") + _FIRST_SECOND


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to TIMESTAMP_NTZ, returning null outside years 1 to 9999."""
    return when(
        seconds.between(_FIRST_SECOND, _LAST_SECOND),
        time_literal(0) + seconds.cast("interval second"),
    )
