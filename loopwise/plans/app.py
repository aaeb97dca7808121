"""The whole application from the raw feed: ingest, routing, counts, averages, enrichment.

Every stage publishes a topic table under one run folder, and the next stage
reads that table back, exactly as the chained jobs of a streaming deployment
hand records to each other through topics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import averages, lookup, routing, windows
from loopwise.plans.feed import feed, ingest_detections
from loopwise.plans.lookup import class_rows
from loopwise.plans.records import write_class_topics
from loopwise.schemas import PASSENGER_CAR_TOPIC, RECORD_COLUMNS
from loopwise.session import new_run_dir
from loopwise.sinks import store


def detections_as_records(detections: DataFrame) -> DataFrame:
    """Ingested detections in the detection-log layout: the feed position becomes the offset."""
    return detections.withColumnRenamed("seq", "record_offset").select(*RECORD_COLUMNS)


@dataclass
class AppRun:
    """Topic tables written by one run of the application."""

    folder: str

    def topic(self, spark: SparkSession, name: str) -> DataFrame:
        return store.read_committed(spark, f"{self.folder}/{name}").drop("batch_id")


def run_detections(spark: SparkSession, root: str, run: str) -> DataFrame:
    """Ingest the feed into the ``traffic`` topic and return it in record layout."""
    return detections_as_records(ingest_detections(spark, feed(spark, root), f"{run}/traffic"))


def route_to_class_topics(spark: SparkSession, traffic: DataFrame, run: str) -> DataFrame:
    """Route the detection topic to per-class topics and read the passenger-car topic back."""
    write_class_topics(routing.class_dispatch(traffic), f"{run}/classes")
    routed = store.read_committed(spark, f"{run}/classes").drop("batch_id")
    return routing.log_scan(routed, PASSENGER_CAR_TOPIC).select(*RECORD_COLUMNS)


def publish_minute_counts(spark: SparkSession, pw: DataFrame, run: str) -> DataFrame:
    store.append_once(windows.minute_count_final(pw), f"{run}/traffic-SWISS10_PW-minute-count", 0)
    return store.read_committed(spark, f"{run}/traffic-SWISS10_PW-minute-count").drop("batch_id")


def publish_averages(spark: SparkSession, pw: DataFrame, run: str) -> DataFrame:
    store.append_once(averages.keyed_averages(pw), f"{run}/traffic-SWISS10_PW_avg", 0)
    return store.read_committed(spark, f"{run}/traffic-SWISS10_PW_avg").drop("batch_id")


def publish_enriched(spark: SparkSession, root: str, traffic: DataFrame, run: str) -> DataFrame:
    store.append_once(lookup.latest_by_key(class_rows(spark, root)), f"{run}/traffic-swiss10-table", 0)
    labels = store.read_committed(spark, f"{run}/traffic-swiss10-table").drop("batch_id")
    store.append_once(lookup.lookup_replace(traffic, labels), f"{run}/traffic_replaced", 0)
    return store.read_committed(spark, f"{run}/traffic_replaced").drop("batch_id")


def feed_minute_count(spark: SparkSession, root: str) -> DataFrame:
    """Passenger cars per collector and minute straight from the raw feed (ingest,
    route, count with grace), as the chained jobs publish them."""
    run = new_run_dir(spark, "feed_minute_count")
    pw = route_to_class_topics(spark, run_detections(spark, root, run), run)
    return publish_minute_counts(spark, pw, run).select(
        "collector", "window_start_ms", "window_end_ms", "n", "message"
    )


def feed_averages(spark: SparkSession, root: str) -> DataFrame:
    """All-time passenger-car means per collector computed from the raw feed."""
    run = new_run_dir(spark, "feed_averages")
    traffic = run_detections(spark, root, run)
    pw = windows.passenger_cars(traffic).select(*RECORD_COLUMNS)
    return publish_averages(spark, pw, run).select("collector", "average_headway", "average_gap", "average_length")


def feed_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Accepted detections of the raw feed with the class code replaced by its current label."""
    run = new_run_dir(spark, "feed_enrich")
    traffic = run_detections(spark, root, run)
    out = publish_enriched(spark, root, traffic, run)
    return out.withColumnRenamed("record_offset", "seq").select(
        "log_partition", "seq", "collector", "ts", "headway", "gap", "length", "swiss10Class"
    )


def traffic_app_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole application from the raw feed and the class table.

    Writes the ``traffic`` topic, the per-class topics, the minute-count topic,
    the averages table and the enriched topic; returns one row per written
    table with its row count.
    """
    run = new_run_dir(spark, "traffic_app")
    traffic = run_detections(spark, root, run)
    pw = route_to_class_topics(spark, traffic, run)
    publish_minute_counts(spark, pw, run)
    publish_averages(spark, pw, run)
    publish_enriched(spark, root, traffic, run)
    app = AppRun(run)
    tables = ["traffic", "classes", "traffic-SWISS10_PW-minute-count", "traffic-SWISS10_PW_avg",
              "traffic-swiss10-table", "traffic_replaced"]
    counts = None
    for name in tables:
        part = app.topic(spark, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("topic"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    per_class = app.topic(spark, "classes").groupBy("topic").agg(F.count(F.lit(1)).alias("rows"))
    return counts.unionByName(per_class)
