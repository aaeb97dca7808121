"""Topics, marks and streams across runs, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from loopwise.functions.avro import decode_body
from loopwise.operators import models, routing, stats, windows
from loopwise.plans import feed, lookup, records
from loopwise.schemas import TRAFFIC_RECORDS
from loopwise.sinks import store
from loopwise.streaming import jobs
from tests.compare import spark_rows

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def cars(partition: int, n: int, code: str = "SWISS10_PW") -> list[tuple]:
    return [(i, partition, "M1", T0 + dt.timedelta(seconds=10 * i), 3000, 2500, 450, code) for i in range(n)]


def test_class_topics_keep_log_order_and_take_any_class(spark, tmp_path):
    rows = cars(0, 400) + cars(1, 400) + [(i + 900, 0, "M1", T0, 1, 1, 1, "X" * 300) for i in range(3)]
    routed = routing.class_dispatch(spark.createDataFrame(rows, TRAFFIC_RECORDS).repartition(8))
    records.write_class_topics(routed, str(tmp_path / "topics"))
    stored = store.read_committed(spark, str(tmp_path / "topics"))
    assert routing.log_scan(stored, "traffic-" + "X" * 300).count() == 3
    for folder, _, names in os.walk(tmp_path / "topics"):
        last = {}
        for name in sorted(n for n in names if n.endswith(".parquet") and "_commits" not in folder):
            table = pq.ParquetFile(os.path.join(folder, name)).read(["log_partition", "record_offset"]).to_pylist()
            for row in table:
                assert row["record_offset"] > last.get(row["log_partition"], -1)
                last[row["log_partition"]] = row["record_offset"]


def test_second_runs_go_on_from_the_first(spark, small_root, tmp_path):
    first = lookup.class_dimension_load(spark, small_root, str(tmp_path / "classes"))
    assert first.count() > 0
    assert lookup.class_dimension_load(spark, small_root, str(tmp_path / "classes")).count() == 0
    target = str(tmp_path / "detections")
    once = feed.feed_ingest(spark, small_root, target).count()
    assert feed.feed_ingest(spark, small_root, target).count() == once > 0
    rejects = {r.reason: r.n for r in store.read_committed(spark, f"{target}_rejects").collect()}
    assert rejects["heartbeat"] > 0 and rejects["not_json"] > 0


def test_minute_counts_wait_for_silent_partitions(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    everything = spark.createDataFrame(cars(0, 60) + cars(1, 60), TRAFFIC_RECORDS)
    for partition in (0, 1):
        everything.where(f"log_partition = {partition}").coalesce(1).write.parquet(f"{landing}/seg_{partition}")
        jobs.minute_count_stream(spark, f"{landing}/seg_*", out, str(tmp_path / "checkpoint"), log_partitions=[0, 1])
        if partition == 0:
            assert jobs.published_minute_counts(spark, out).count() == 0
    jobs.drain_minute_counts(spark, out)
    expected = windows.minute_count_final(everything)
    assert spark_rows(jobs.published_minute_counts(spark, out).select(*expected.columns)) == spark_rows(expected)


def test_bands_and_scores_with_outliers(spark):
    lengths = [(v,) for base in (300, 900, 1800) for v in range(base, base + 50)] + [(2**31 - 1,)]
    wide = spark.createDataFrame(lengths, "length int")
    bands = sorted(map(tuple, stats.length_bands(spark, wide).collect()))
    assert [n for _, _, n in bands] == [50, 50, 50, 1] and abs(bands[0][1] - 324.5) < 4
    rows = [(i, 0, "M1", T0, 3000, 2500, 2000 if i == 9 else 450, "SWISS10_PW") for i in range(10)]
    scores = {r.record_offset: r.is_anomaly for r in models.anomaly_scores(spark.createDataFrame(rows, TRAFFIC_RECORDS)).collect()}
    assert scores[9] and not scores[0]


def test_numbers_beyond_64_bits_are_no_record():
    schema = '{"type":"record","name":"r","fields":[{"name":"headway","type":"long"}]}'
    assert decode_body(b"\xff" * 9 + b"\x01", schema) is not None
    assert decode_body(b"\xff" * 9 + b"\x7f", schema) is None
