"""Event-time windows over the passenger-car log: counts, lateness and closing.

Window semantics follow a record-at-a-time stream processor: a log partition's
*stream time* is the greatest record time seen so far in it, a record is late
when its window closed (end + grace) at or before the stream time at its
arrival, and a window is published once the overall stream time passes its
end plus grace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.messages import count_message
from loopwise.functions.timekeys import MINUTE_MS, epoch_ms, floor_to
from loopwise.operators.dedup import log_records
from loopwise.operators.ordered import order_bucket, running_max
from loopwise.schemas import PASSENGER_CAR

GRACE_MS = 1_000
# Offsets per bucket when a log partition's stream time is computed in pieces.
OFFSET_BUCKET = 1 << 16


def passenger_cars(records: DataFrame, by: str = "swiss10Class", code: str = PASSENGER_CAR) -> DataFrame:
    """Log records of passenger cars (class text exactly ``code``), one per position."""
    return log_records(records.where(F.col(by) == code))


def with_window(records: DataFrame, time_col: str = "ts", size_ms: int = MINUTE_MS) -> DataFrame:
    """Add ``t_ms`` and the epoch-aligned window ``window_start_ms`` / ``window_end_ms``."""
    t = epoch_ms(time_col)
    start = floor_to(t, size_ms)
    return records.withColumns({
        "t_ms": t,
        "window_start_ms": start,
        "window_end_ms": start + F.lit(size_ms),
    })


def tumbling_count(records: DataFrame, key: str = "collector", time_col: str = "ts",
                   size_ms: int = MINUTE_MS) -> DataFrame:
    """Records per key in ``[start, start + size)`` windows aligned to the epoch.

    Empty windows give no row; null keys are skipped.  Partial counts are
    combined on each map task, so a busy key costs one row per task.
    """
    w = with_window(records.where(F.col(key).isNotNull()), time_col, size_ms)
    return (
        w.groupBy(key, "window_start_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(key, "window_start_ms", (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "n")
    )


def sliding_count(records: DataFrame, key: str = "collector", time_col: str = "ts",
                  size_ms: int = MINUTE_MS, slide_ms: int = 10_000) -> DataFrame:
    """Records per key in windows ``[s, s + size)`` for every multiple ``s`` of ``slide``.

    Records are first counted per slide interval, and only those counts are
    spread over the ``size / slide`` windows that contain them.
    """
    if size_ms % slide_ms:
        raise ValueError("size_ms must be a multiple of slide_ms")
    t = epoch_ms(time_col)
    per_slide = (
        records.where(F.col(key).isNotNull())
        .groupBy(key, floor_to(t, slide_ms).alias("_slide_start"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    steps = F.sequence(F.lit(0), F.lit(size_ms // slide_ms - 1))
    spread = per_slide.select(
        key, "_n",
        F.explode(F.transform(steps, lambda k: F.col("_slide_start") - k * F.lit(slide_ms))).alias("window_start_ms"),
    )
    return spread.groupBy(key, "window_start_ms").agg(F.sum("_n").alias("n"))


def with_stream_time(records: DataFrame, partition_col: str = "log_partition",
                     order_col: str = "record_offset", bucket_width: int = OFFSET_BUCKET,
                     copy_flag: str | None = None) -> DataFrame:
    """Add ``stream_time_ms``: the greatest ``t_ms`` among earlier records of the same
    log partition in offset order (null for the first).  Needs ``t_ms``.

    Copies of a position (identical rows) do not change the stream time of any
    record, so the input need not be de-duplicated; ``copy_flag`` names a
    column marking every copy after the first, found in the same window.
    """
    return running_max(
        records, [partition_col], [order_col], order_bucket(F.col(order_col), bucket_width),
        "t_ms", "stream_time_ms", include_current=False, copy_flag=copy_flag,
    )


def is_late(grace_ms: int = GRACE_MS) -> Column:
    """Late: the record's window had closed by the stream time of its arrival."""
    return F.coalesce(F.col("window_end_ms") + F.lit(grace_ms) <= F.col("stream_time_ms"), F.lit(False))


def grace_split(pw: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS,
                partition_col: str = "log_partition", order_col: str = "record_offset") -> DataFrame:
    """Passenger-car records with window, stream time and an ``is_late`` flag."""
    timed = with_stream_time(with_window(pw, size_ms=size_ms), partition_col, order_col)
    return timed.withColumn("is_late", is_late(grace_ms))


def grace_filter(pw: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS,
                 partition_col: str = "log_partition", order_col: str = "record_offset") -> DataFrame:
    """The records that are not late; their columns unchanged."""
    kept = grace_split(pw, size_ms, grace_ms, partition_col, order_col).where(~F.col("is_late"))
    return kept.select(*pw.columns)


def closed_windows(counts: DataFrame, stream_time_ms: Column, grace_ms: int = GRACE_MS) -> DataFrame:
    """Windows already closed at ``stream_time_ms``: end + grace <= stream time.

    ``stream_time_ms`` is normally a scalar subquery over the input (its
    greatest record time), evaluated once, not joined.
    """
    return counts.where(F.col("window_end_ms") + F.lit(grace_ms) <= stream_time_ms)


def max_time_ms(records: DataFrame, time_col: str = "ts") -> Column:
    """Greatest record time in epoch ms, as a scalar subquery."""
    return records.agg(F.max(epoch_ms(time_col))).scalar()


def count_messages(counts: DataFrame, key: str = "collector") -> DataFrame:
    """Re-key per-window counts by collector with the counting topic's text message."""
    return counts.select(
        key,
        count_message(F.col("n"), F.col("window_start_ms"), F.col("window_end_ms"), F.col(key)).alias("message"),
    )


def minute_count_final(records: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Final passenger-car counts per collector and minute, as published once per window.

    Late records (by their log partition's stream time) are not counted; a
    window is published only once the greatest passenger-car time passes its
    end plus grace.  Output: collector, window_start_ms, window_end_ms, n, message.

    Copies of a log position are dropped inside the stream-time window (they
    sit next to each other there), so no separate de-duplicating shuffle runs.
    """
    pw = records.where(F.col("swiss10Class") == PASSENGER_CAR)
    timed = with_stream_time(with_window(pw, size_ms=size_ms), copy_flag="_is_copy")
    on_time = timed.where(~F.col("_is_copy") & ~is_late(grace_ms))
    counts = (
        on_time.groupBy("collector", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    final = closed_windows(counts, max_time_ms(pw), grace_ms)
    return final.select(
        "collector", "window_start_ms", "window_end_ms", "n",
        count_message(F.col("n"), F.col("window_start_ms"), F.col("window_end_ms"), F.col("collector")).alias("message"),
    )


def complete_counts(records: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int = GRACE_MS) -> DataFrame:
    """Passenger cars per collector and closed minute: ``n`` counts all records, ``in_time`` those that were not late."""
    pw = records.where(F.col("swiss10Class") == PASSENGER_CAR)
    timed = with_stream_time(with_window(pw, size_ms=size_ms), copy_flag="_is_copy").where(~F.col("_is_copy"))
    counts = timed.groupBy("collector", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~is_late(grace_ms)).alias("in_time"))
    return closed_windows(counts, max_time_ms(pw), grace_ms)
