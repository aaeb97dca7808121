"""Minute counts by Spark's watermark, over segments with restarts in between."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from loopwise.schemas import TRAFFIC_RECORDS
from loopwise.streaming import jobs
from tests.compare import spark_rows

START = datetime(2024, 5, 1, 8, tzinfo=timezone.utc)


def test_closed_windows_are_published_once(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    # (offset, seconds after the start); one copied record, and one that is older than its predecessor.
    segments = [[(0, 1), (1, 30), (1, 30), (2, 59)], [(3, 60.5), (4, 58)], [(5, 61), (6, 90)], [(6, 90), (7, 200)]]
    published = []
    for i, segment in enumerate(segments):
        rows = [{"record_offset": offset, "log_partition": 0, "collector": "A", "ts": START + timedelta(seconds=s),
                 "headway": 1, "gap": 1, "length": 400, "swiss10Class": "SWISS10_PW"} for offset, s in segment]
        spark.createDataFrame(rows, TRAFFIC_RECORDS).write.parquet(f"{landing}/seg_{i}")
        jobs.minute_count_watermark_stream(spark, f"{landing}/seg_*", out, checkpoint, max_files_per_trigger=None)
        windows = spark_rows(jobs.published_minute_counts(spark, out).select("window_start_ms", "n"))
        published.append({((start - int(START.timestamp() * 1000)) // 60_000, n): c for (start, n), c in windows.items()})
    assert published == [{}, {}, {(0, 4): 1}, {(0, 4): 1, (1, 3): 1}]
