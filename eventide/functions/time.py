"""Event-time expressions: epoch milliseconds, UTC days and hours, windows.

Days are computed from epoch arithmetic, so they are UTC days whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp (UTC instant, ms precision)."""
    return F.timestamp_millis(ms)


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return utc_day_of_ms(F.unix_millis(ts))


def wall_clock_day(ts_ntz: Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ wall-clock value."""
    return F.to_date(ts_ntz)


def wall_clock_micros(ts_ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ wall-clock value."""
    seconds = F.unix_date(F.to_date(ts_ntz)).cast("long") * 86_400 \
        + F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("long")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    ms = F.unix_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def tumbling_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))
