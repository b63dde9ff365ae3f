"""Time column expressions; ``ts`` columns are epoch milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Epoch milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def event_time(ts: Column) -> Column:
    """Epoch milliseconds as a UTC instant; null outside the years 1 to 9999,
    so one absurd clock value fails no job."""
    return F.when(ts.between(FIRST_MS, LAST_MS), F.timestamp_millis(ts))


def whole_seconds(ts: Column) -> Column:
    """floor(ts / 1000) computed exactly on integers, negatives included."""
    return ((ts - F.pmod(ts, F.lit(1000))) / 1000).cast("long")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing the instant ``ts`` milliseconds.

    Epoch arithmetic, so the result does not depend on the session time zone.
    """
    return window_start(ts, 3_600_000)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of the instant ``ts`` milliseconds, in any session time zone; null where :func:`event_time` is."""
    known = F.when(ts.between(FIRST_MS, LAST_MS), ts)
    return F.date_from_unix_date(((known - F.pmod(known, F.lit(86_400_000))) / 86_400_000).cast("int"))


def instant_hour_start(instant: Column) -> Column:
    """Start of the UTC hour of a timestamp column, in any session time zone."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def window_start(ts: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` window since the epoch that holds ``ts``; null where :func:`event_time` is."""
    known = F.when(ts.between(FIRST_MS, LAST_MS), ts)
    return F.timestamp_millis(known - F.pmod(known, F.lit(width_ms)))


def timestamp_to_millis(col: Column) -> Column:
    """An instant in whole milliseconds, rounding microseconds down."""
    return F.unix_millis(col)
