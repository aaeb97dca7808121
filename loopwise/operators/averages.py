"""Per-station means of headway, gap and length: all-time and running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.timekeys import epoch_ms
from loopwise.operators.ordered import order_bucket, running_sums

MEASURES = ["headway", "gap", "length"]
# Milliseconds of record time per bucket when running means are computed in pieces.
TIME_BUCKET_MS = 10_000


def keyed_averages(records: DataFrame, key: str = "collector", measures: list[str] = MEASURES) -> DataFrame:
    """All-time mean of each measure per key, as ``average_<measure>``.

    ``avg`` sums integers as DOUBLE, so large values cannot overflow; partial
    sums and counts are combined on each map task before the shuffle.
    """
    return records.groupBy(key).agg(*[F.avg(m).alias(f"average_{m}") for m in measures])


def running_averages(records: DataFrame, key: str = "collector", order: list[str] | None = None,
                     measures: list[str] = MEASURES, time_col: str = "ts",
                     bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Means over each record and all earlier records of its key, one row per record.

    Records are ordered by time, then log partition, then offset.  A key's
    records are split into time buckets so a busy station is spread over many
    tasks (see ``operators.ordered``).
    """
    order = order or [time_col, "log_partition", "record_offset"]
    bucket = order_bucket(epoch_ms(time_col), bucket_ms)
    summed = running_sums(records, [key], order, bucket, measures)
    return summed.select(
        "log_partition", "record_offset", key,
        *[(F.col(f"cum_{m}") / F.col("cum_n")).alias(f"average_{m}") for m in measures],
    )
