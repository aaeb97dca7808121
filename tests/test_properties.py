"""Laws that hold whatever the data: conservation, coverage and agreement between jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from loopwise.operators import averages, windows
from loopwise.plans import records
from tests.compare import spark_rows


def test_routing_conserves_records(spark, odd_root):
    routed = records.class_dispatch(spark, odd_root)
    assert routed.count() == records.record_dedup(spark, odd_root).count()
    per_topic = routed.groupBy("topic").count()
    assert per_topic.agg(F.sum("count")).first()[0] == routed.count()
    assert routed.where(F.col("topic") != F.concat(F.lit("traffic-"), F.col("swiss10Class"))).count() == 0


def test_counted_late_and_open_add_up(spark, odd_root):
    pw = windows.passenger_cars(records.records(spark, odd_root))
    split = windows.grace_split(pw)
    late = split.where("is_late").count()
    on_time = split.where("not is_late").count()
    published = windows.minute_count_final(records.records(spark, odd_root)).agg(F.sum("n")).first()[0]
    closing = windows.max_time_ms(pw)
    still_open = split.where(~F.col("is_late") & (F.col("window_end_ms") + 1000 > closing)).count()
    assert published + still_open == on_time
    assert on_time + late == pw.count()


def test_last_running_average_is_the_keyed_average(spark, small_root):
    running = records.running_averages(spark, small_root)
    pw = records.passenger_cars(spark, small_root)
    last = (running.join(pw.select("log_partition", "record_offset", "ts"), ["log_partition", "record_offset"])
            .groupBy("collector").agg(F.max_by(F.struct("average_headway", "average_gap", "average_length"),
                                               F.struct("ts", "log_partition", "record_offset")).alias("l"))
            .select("collector", "l.*"))
    assert spark_rows(last) == spark_rows(averages.keyed_averages(pw))


def test_running_average_example(spark):
    import datetime as dt
    rows = [(i, 0, "M1", dt.datetime(2026, 6, 1, 0, 0, i, tzinfo=dt.timezone.utc), h, g, ln, "SWISS10_PW")
            for i, (h, g, ln) in enumerate([(10, 5, 400), (21, 6, 500), (2, 1, 450)])]
    df = spark.createDataFrame(rows, "record_offset bigint, log_partition int, collector string, ts timestamp, "
                                     "headway int, gap int, length int, swiss10Class string")
    got = [tuple(r[3:]) for r in averages.running_averages(df).orderBy("record_offset").collect()]
    assert got == [(10.0, 5.0, 400.0), (15.5, 5.5, 450.0), (11.0, 4.0, 450.0)]
    big = spark.createDataFrame([(0, 0, "M", rows[0][3], 2147483647, 0, 1, "SWISS10_PW"),
                                 (1, 0, "M", rows[1][3], 2147483647, 0, 1, "SWISS10_PW")], df.schema)
    assert averages.keyed_averages(big).first()["average_headway"] == 2147483647.0


def test_topic_scan_reads_only_its_folder(spark, small_root):
    plan = records.log_scan(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "(topic_folder#" in partition_filters


def test_outages_short_and_long_thresholds(spark, small_root):
    import pyarrow.parquet as pq

    from loopwise.operators.quality import feed_outages
    from loopwise.plans import feed
    rows = pq.read_table(f"{small_root}/feed_lines.parquet").to_pylist()
    per = {}
    for r in rows:
        per.setdefault(r["collector"], []).append(int(r["ts"].timestamp() * 1000))
    for threshold in (30.0, 300.0, 1000.0):
        expected = set()
        for c, ts in per.items():
            s = sorted(ts)
            for a, b in zip(s, s[1:]):
                if b - a > threshold * 1000:
                    expected.add((c, a, b))
        got = {(r["collector"], int(r["outage_start"].timestamp() * 1000), int(r["outage_end"].timestamp() * 1000))
               for r in feed_outages(feed.feed(spark, small_root), threshold).collect()}
        assert got == expected, threshold
