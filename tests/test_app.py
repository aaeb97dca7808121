"""The raw-feed pipelines equal the same computations done directly on the ingested detections."""

from __future__ import annotations

from loopwise.operators import averages, lookup, windows
from loopwise.plans import app, feed
from loopwise.plans.lookup import class_rows
from tests.compare import spark_rows


def _detections(spark, root):
    return app.detections_as_records(feed.project_detection(spark, root))


def test_feed_minute_count(spark, odd_root):
    expected = windows.minute_count_final(_detections(spark, odd_root))
    assert spark_rows(app.feed_minute_count(spark, odd_root)) == spark_rows(expected)


def test_feed_averages(spark, odd_root):
    expected = averages.keyed_averages(windows.passenger_cars(_detections(spark, odd_root)))
    assert spark_rows(app.feed_averages(spark, odd_root)) == spark_rows(expected)


def test_feed_enrich(spark, small_root):
    labels = lookup.latest_by_key(class_rows(spark, small_root))
    expected = lookup.lookup_replace(feed.project_detection(spark, small_root), labels)
    assert spark_rows(app.feed_enrich(spark, small_root)) == spark_rows(expected)


def test_app_run_writes_every_topic(spark, small_root):
    counts = {r["topic"]: r["rows"] for r in app.traffic_app_run(spark, small_root).collect()}
    for name in ["traffic", "classes", "traffic-SWISS10_PW-minute-count", "traffic-SWISS10_PW_avg",
                 "traffic-swiss10-table", "traffic_replaced", "traffic-SWISS10_PW"]:
        assert name in counts
    per_class = sum(n for t, n in counts.items() if t.startswith("traffic-") and t not in (
        "traffic-SWISS10_PW-minute-count", "traffic-SWISS10_PW_avg", "traffic-swiss10-table"))
    assert per_class == counts["classes"] == counts["traffic"]
    assert counts["traffic"] == feed.project_detection(spark, small_root).count()
