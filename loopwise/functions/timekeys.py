"""Time keys computed on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(ts: Column | str) -> Column:
    """Timestamp as epoch milliseconds (BIGINT)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned interval of ``size_ms`` holding ``ms`` (floor, also below zero)."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("bigint"))


def utc_hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_millis(floor_to(epoch_ms(ts), HOUR_MS))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ms = epoch_ms(ts)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return (F.pmod(epoch_ms(ts), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")
