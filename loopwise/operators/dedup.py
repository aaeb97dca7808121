"""Removing copies: repeated log positions and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.schemas import RECORD_POSITION


def log_records(records: DataFrame, position: list[str] = RECORD_POSITION) -> DataFrame:
    """One row per log record: rows equal in the position columns are copies of one
    record (overlapping dumps), so any one is kept.  Equal values at different
    positions stay separate records."""
    return records.dropDuplicates(position)


def retry_dedup(records: DataFrame, detection_cols: list[str] | None = None) -> DataFrame:
    """Collapse detections that a producer retry wrote twice.

    Log records equal in the detection columns (collector, ts and the measures,
    class text compared exactly) are one detection; the copy with the smallest
    log partition, then smallest offset, is kept.  Grouping by the detection
    columns spreads the work over all detections and also collapses repeated
    positions (they are identical rows) without a separate shuffle; the
    partial ``min`` keeps one small struct per group on each map task.
    """
    cols = detection_cols or ["collector", "ts", "headway", "gap", "length", "swiss10Class"]
    first = (
        records
        .groupBy(*cols)
        .agg(F.min(F.struct("log_partition", "record_offset")).alias("_first"))
    )
    return first.select(
        F.col("_first.log_partition").alias("log_partition"),
        F.col("_first.record_offset").alias("record_offset"),
        *cols,
    )

