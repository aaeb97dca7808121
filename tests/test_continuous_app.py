"""The chained streams against the batch jobs over the same feed."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from loopwise.plans import app, feed
from loopwise.plans.lookup import class_rows
from loopwise.session import new_run_dir
from loopwise.streaming.app import CLASSES, ENRICHED, TRAFFIC, TrafficApp
from tests.compare import spark_rows


def _deliver(lines, landing, low, high):
    """Write the lines whose place in their log partition lies between two shares, and a few lines before them again."""
    ends = lines.groupBy("log_partition").agg(F.min("seq").alias("first"), (F.max("seq") + 1).alias("end"))
    share = (F.col("seq") - F.col("first")) / (F.col("end") - F.col("first"))
    part = lines.join(ends, "log_partition").where((share >= low - 0.02) & (share < high)).select(*lines.columns)
    part.write.parquet(f"{landing}/seg_{time.time_ns()}")


def test_chained_streams_equal_the_batch_jobs(spark, small_root):
    folder = new_run_dir(spark, "continuous_app")
    lines = feed.feed(spark, small_root)
    partitions = [r[0] for r in lines.select("log_partition").distinct().collect()]
    classes = class_rows(spark, small_root)

    def restarted():
        return TrafficApp(spark, f"{folder}/landing/seg_*", classes, folder, partitions)

    _deliver(lines, f"{folder}/landing", 0, 0.4)
    restarted().run_available()
    _deliver(lines, f"{folder}/landing", 0.4, 0.7)
    running = restarted()
    running.start("1 second")
    _deliver(lines, f"{folder}/landing", 0.7, 1)
    running.stop()
    last = restarted()
    last.finish()

    ingested = feed.feed_ingest(spark, small_root).withColumnRenamed("seq", "record_offset")
    assert spark_rows(last.topic(TRAFFIC).select(*ingested.columns)) == spark_rows(ingested)
    assert spark_rows(last.minute_counts()) == spark_rows(app.feed_minute_count(spark, small_root))
    assert spark_rows(last.averages()) == spark_rows(app.feed_averages(spark, small_root))
    enriched = app.feed_enrich(spark, small_root).withColumnRenamed("seq", "record_offset")
    assert spark_rows(last.topic(ENRICHED).select(*enriched.columns)) == spark_rows(enriched)
    summary = {(r.job, r.topic): r.records for r in last.summary().collect()}
    assert summary["ingest", "traffic"] == sum(n for (job, _), n in summary.items() if job == "dispatch") == ingested.count()
    assert last.topic(CLASSES).where(F.col("topic") != F.concat(F.lit("traffic-"), "swiss10Class")).count() == 0
    try:
        restarted().run_available()
    except RuntimeError:
        return
    raise AssertionError("an ended input must not be read again")
