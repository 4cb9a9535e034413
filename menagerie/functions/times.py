"""UTC time buckets and dates, computed from epoch time so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from menagerie.functions.numbers import floor_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
FIVE_MINUTES = 5 * MINUTE
DAY = 24 * 60 * MINUTE


def interval_start(timestamp: Column | str, length: int = FIVE_MINUTES) -> Column:
    """Floor a timestamp to the start of its UTC-aligned interval of ``length`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(length)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
