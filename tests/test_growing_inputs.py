"""Jobs that run again on the same target after their input has grown (feed lines made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loopwise.operators.averages import keyed_averages
from loopwise.plans import feed, records
from loopwise.schemas import FEED_LINES, TRAFFIC_RECORDS
from loopwise.session import new_run_dir
from loopwise.sinks import store
from tests.compare import spark_rows

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _line(i, extra=""):
    return f'{{"headway":{i},"gap":{i},"length":450,"swiss10Class":"SWISS10_PW"{extra}}}'


def _write(spark, rows, schema, root, name):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_grown_feed_adds_its_new_lines(spark):
    root = new_run_dir(spark, "grown_feed")
    rows = [(i, i % 2, "M1", T0, _line(i)) for i in range(60)] + [(100, 0, "M1", T0, "no json")]
    _write(spark, rows[:30], FEED_LINES, root, "feed_lines")
    assert feed.feed_ingest(spark, root, f"{root}/out").count() == 30
    _write(spark, rows + rows[:5], FEED_LINES, root, "feed_lines")
    for _ in range(2):
        got = feed.feed_ingest(spark, root, f"{root}/out")
        assert sorted(r.seq for r in got.collect()) == list(range(60))
    rejects = store.read_committed(spark, f"{root}/out_rejects").where("reason = 'not_json'").orderBy("batch_id")
    assert [r.n for r in rejects.collect()] == [0, 1, 1]


def test_replay_recovers_lines_of_each_new_field(spark):
    root = new_run_dir(spark, "new_fields")
    rows = [(0, 0, "M1", T0, _line(0)), (1, 0, "M1", T0, _line(1, ',"speed":80')), (2, 0, "M1", T0, _line(2, ',"axles":2'))]
    _write(spark, rows, FEED_LINES, root, "feed_lines")
    seqs = lambda fields: sorted(r.seq for r in feed.reject_replay(spark, root, fields, f"{root}/out").collect())
    assert seqs(["speed"]) == [1] and seqs(["speed"]) == [1]
    assert seqs(["speed", "axles"]) == [1, 2]
    assert store.read_committed(spark, f"{root}/out/detections").count() == 3


def test_grown_log_adds_its_new_records_to_their_topics(spark):
    root = new_run_dir(spark, "grown_log")
    rows = [(i, i % 2, "M1", T0, i, i, 450, ["SWISS10_PW", "SWISS10_LKW"][i % 3 == 0]) for i in range(50)]
    for part in (rows[:20], rows + rows[:3], rows):
        _write(spark, part, TRAFFIC_RECORDS, root, "traffic_records")
        routed = records.class_dispatch(spark, root, f"{root}/topics")
        assert sorted(r.record_offset for r in routed.collect()) == list(range(len(part) if part == rows[:20] else 50))
    assert routed.where("topic = 'traffic-SWISS10_LKW'").count() == 17


def test_average_batches_read_only_new_records(spark):
    target = new_run_dir(spark, "average_batches")
    cars = spark.createDataFrame([(i, 0, f"M{i % 3}", T0, 2**31 - 1 - i, i, 450, "SWISS10_PW") for i in range(40)], TRAFFIC_RECORDS)
    for batch, part in enumerate(["record_offset < 10", "record_offset BETWEEN 10 AND 12", "record_offset > 12"]):
        for _ in range(2):
            records.publish_averages_batch(cars.where(part), target, batch)
    table = store.latest_rows(store.read_committed(spark, target), ["collector"], [])
    expected = keyed_averages(cars)
    assert spark_rows(table.select(*expected.columns)) == spark_rows(expected)
    assert table.agg(F.sum("n")).first()[0] == 40


def test_corrections_are_published_once(spark):
    root = new_run_dir(spark, "corrections")
    at = lambda s: T0 + dt.timedelta(seconds=s)
    car = lambda offset, s, name="M1": (offset, 0, name, at(s), 1, 1, 450, "SWISS10_PW")
    # Offsets 3 and 4 come after their minutes have closed; M2 has no other record in its minute.
    log = [car(0, 5), car(1, 10), car(2, 130), car(3, 20), car(4, 30, "M2"), car(5, 140)]
    start = int(T0.timestamp()) * 1000
    for rows, known in ((log, {("M1", 2, 3), ("M2", 0, 1)}), (log, {("M1", 2, 3), ("M2", 0, 1)}),
                        (log + [car(6, 40), car(7, 300)], {("M1", 3, 4), ("M2", 0, 1)})):
        _write(spark, rows, TRAFFIC_RECORDS, root, "traffic_records")
        got = records.minute_count_corrections(spark, root, f"{root}/out").collect()
        assert {(r.collector, r.published_n, r.n) for r in got} == known and {r.window_start_ms for r in got} == {start}
    topic = store.read_committed(spark, f"{root}/out/traffic-SWISS10_PW-minute-count")
    # Two counts in time, three corrections; the second run published nothing.
    assert [r["count"] for r in topic.groupBy("batch_id").count().orderBy("batch_id").collect()] == [3, 2]


def test_change_compares_hours_delivered_on_both_days(spark):
    root = new_run_dir(spark, "day_change")
    when = lambda day, hour: T0 + dt.timedelta(days=day, hours=hour)
    said = [(0, 1, _line(1)), (0, 1, _line(2)), (0, 2, _line(3)), (0, 3, None), (1, 1, _line(4)), (1, 3, _line(5)),
            (1, 4, _line(6)), (2, 3, "no json"), (3, 9, _line(7))]
    rows = [(i, 0, "M1", when(day, hour), line) for i, (day, hour, line) in enumerate(said)]
    _write(spark, rows + rows[:2], FEED_LINES, root, "feed_lines")
    got = {(r.day.day, r.comparable_hours, r.vehicles, r.vehicles_before, r.change)
           for r in feed.traffic_change_daily(spark, root).collect()}
    assert got == {(2, 2, 2, 2, 0.0), (3, 1, 0, 1, -1.0)}
