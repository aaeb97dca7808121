"""Plan shapes that matter at scale: pruned scans, broadcasts, no Python in the hot path."""

from __future__ import annotations

from loopwise.operators import windows
from loopwise.plans import feed, lookup, records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_parse_reads_each_line_once(spark, small_root):
    plan = _plan(feed.project_detection(spark, small_root))
    # one full read of every line; a second, small read runs only for flagged lines
    assert plan.count("from_json(StructField(seqnum") == 1
    assert "Python" not in plan


def test_feed_parse_converts_each_field_once(spark, small_root):
    plan = _plan(feed.project_detection(spark, small_root))
    assert sum("_fp#" in line and "decimal(38,18)" in line for line in plan.splitlines()) == 1


def test_label_lookup_broadcasts_the_dimension(spark, small_root):
    plan = _plan(lookup.lookup_replace(spark, small_root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_counts_prune_columns(spark, small_root):
    plan = _plan(records.tumbling_count(spark, small_root))
    assert "ReadSchema: struct<record_offset:bigint,log_partition:int,collector:string,ts:timestamp" in plan
    assert "headway" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_flagship_shuffles_passenger_cars_once(spark, small_root):
    import re
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(windows.minute_count_final(records.records(spark, small_root)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    row_level = [e for e in exchanges if "record_offset" in e]
    assert row_level == [], exchanges
    assert sum("_ord_bucket" in e and "log_partition" in e for e in exchanges) >= 1
    assert "PushedFilters: [IsNotNull(swiss10Class), EqualTo(swiss10Class,SWISS10_PW)" in plan
