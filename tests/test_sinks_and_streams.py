"""Exactly-once tables, resumable scans and restartable streams on hand-built data
(rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from loopwise.plans import records
from loopwise.schemas import TRAFFIC_RECORDS
from loopwise.session import work_dir
from loopwise.sinks import store
from loopwise.streaming import jobs
from tests.compare import spark_rows

T0 = 1780272000000
SCHEMA = ("record_offset bigint, log_partition int, collector string, ts timestamp, "
          "headway int, gap int, length int, swiss10Class string")


def _folder(spark, name):
    return f"{work_dir(spark)}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _records(spark, n=400, parts=2):
    rows = []
    for p in range(parts):
        for i in range(n):
            ms = T0 + i * 900 + p * 50 - (5000 if i % 37 == 5 else 0)
            ts = dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)
            cls = "SWISS10_PW" if i % 4 else "SWISS10_LKW"
            rows.append((1000 + i, p, f"M{i % 3}", ts, 1000 + i, 400 + i % 7, 420 + i % 50, cls))
    return spark.createDataFrame(rows, SCHEMA)


def test_append_once_ignores_reruns(spark):
    target = _folder(spark, "append")
    df = spark.range(5).withColumnRenamed("id", "v")
    assert store.append_once(df, target, 0)
    assert not store.append_once(df, target, 0)
    assert store.append_once(df, target, 1)
    assert store.read_committed(spark, target).count() == 10


def test_append_records_adds_each_position_once(spark):
    target = _folder(spark, "append_records")
    recs = _records(spark)
    first = recs.where(F.col("record_offset") < 1200)
    overlap = recs.where(F.col("record_offset") >= 1150)
    records.append_records(spark, first.unionByName(first), target, 0)
    records.append_records(spark, overlap, target, 1)
    records.append_records(spark, overlap, target, 1)
    table = store.read_committed(spark, target).drop("batch_id").select(*recs.columns)
    assert spark_rows(table) == spark_rows(recs)


def test_resume_scan_returns_only_new_records(spark, small_root):
    consumer = _folder(spark, "consumer")
    first = records.resume_scan(spark, small_root, consumer)
    assert first.count() == records.log(spark, small_root).count()
    assert records.resume_scan(spark, small_root, consumer).count() == 0


def test_resuming_skips_files_of_ranges_already_read(spark):
    root = _folder(spark, "growing_log")
    ranges = records.OFFSET_RANGE
    when = dt.datetime(2026, 6, 1)
    rows = [(r * ranges + i, p, "M1", when, i, i, 450, "SWISS10_PW") for r in range(3) for p in (0, 1) for i in range(20)]

    def deliver(part):
        spark.createDataFrame(part, TRAFFIC_RECORDS).write.mode("overwrite").parquet(f"{root}/traffic_records.parquet")
        records.append_to_log(spark, root, f"{root}/log")
        got = records.resume_scan(spark, root, f"{root}/consumer", f"{root}/log")
        return sorted((r.record_offset, r.log_partition) for r in got.collect())

    old = [r for r in rows if r[0] < 2 * ranges]
    assert deliver([]) == []
    assert deliver(old + old[:9]) == sorted(r[:2] for r in old)
    saved = records.saved_position(spark, f"{root}/consumer/position")
    assert saved == {0: ranges + 19, 1: ranges + 19}
    assert deliver(rows) == sorted(r[:2] for r in rows if r[0] >= 2 * ranges)

    new = records.records_after(store.read_committed(spark, f"{root}/log"), saved)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = new._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert f"{records.RANGE_FOLDER}#" in plan.split("PartitionFilters: [", 1)[1].split("PushedFilters", 1)[0]
    assert deliver(rows) == []


def _stage(df, landing, part_of):
    df.where(part_of).coalesce(1).write.mode("overwrite").parquet(f"{landing}/seg_{uuid.uuid4().hex[:6]}")


def test_minute_count_stream_equals_batch_after_restarts(spark):
    from loopwise.operators import windows
    folder = _folder(spark, "minute_stream")
    recs = _records(spark)
    landing = f"{folder}/landing"
    cut1, cut2 = 1130, 1290
    _stage(recs, landing, F.col("record_offset") < cut1)
    jobs.minute_count_stream(spark, f"{landing}/seg_*", folder, f"{folder}/ck")
    _stage(recs, landing, (F.col("record_offset") >= cut1) & (F.col("record_offset") < cut2))
    _stage(recs.where(F.col("record_offset") == cut2 - 1), landing, F.lit(True))  # a replayed copy
    jobs.minute_count_stream(spark, f"{landing}/seg_*", folder, f"{folder}/ck")
    _stage(recs, landing, F.col("record_offset") >= cut2)
    jobs.minute_count_stream(spark, f"{landing}/seg_*", folder, f"{folder}/ck")
    jobs.drain_minute_counts(spark, folder)
    got = jobs.published_minute_counts(spark, folder)
    assert spark_rows(got) == spark_rows(windows.minute_count_final(recs))


def test_running_average_stream_final_state(spark):
    from loopwise.operators import averages, windows
    folder = _folder(spark, "avg_stream")
    recs = _records(spark)
    landing = f"{folder}/landing"
    _stage(recs, landing, F.col("record_offset") < 1200)
    jobs.running_average_stream(spark, f"{landing}/seg_*", folder, f"{folder}/ck")
    _stage(recs, landing, F.col("record_offset") >= 1190)
    jobs.running_average_stream(spark, f"{landing}/seg_*", folder, f"{folder}/ck")
    expected = averages.keyed_averages(windows.passenger_cars(recs))
    assert spark_rows(jobs.averages_table(spark, folder)) == spark_rows(expected)


def test_feed_ingest_stream_equals_batch(spark, small_root):
    from loopwise.plans import feed
    folder = _folder(spark, "ingest_stream")
    lines = feed.feed(spark, small_root)
    landing = f"{folder}/landing"
    mid = lines.approxQuantile("seq", [0.5], 0.0)[0]
    _stage(lines, landing, F.col("seq") <= mid)
    jobs.feed_ingest_stream(spark, f"{landing}/seg_*", f"{folder}/out", f"{folder}/ck")
    _stage(lines, landing, F.col("seq") >= mid)
    jobs.feed_ingest_stream(spark, f"{landing}/seg_*", f"{folder}/out", f"{folder}/ck")
    got = store.read_committed(spark, f"{folder}/out").drop("batch_id")
    assert spark_rows(got) == spark_rows(feed.project_detection(spark, small_root))


def test_enrich_stream_sees_label_changes_between_batches(spark):
    folder = _folder(spark, "enrich_stream")
    classes = f"{folder}/class_rows"
    row = "id bigint, abrev string, full_text string, ts timestamp"
    first_ts = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(1, "SWISS10_PW", "Car", first_ts)], row).write.mode("append").parquet(classes)
    recs = _records(spark, n=40, parts=1).where(F.col("swiss10Class") == "SWISS10_PW")
    landing = f"{folder}/landing"
    _stage(recs, landing, F.col("record_offset") < 1020)
    jobs.class_label_enrich_stream(spark, f"{landing}/seg_*", classes, f"{folder}/out", f"{folder}/ck")
    later = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(2, "SWISS10_PW", "Passenger car", later)], row).write.mode("append").parquet(classes)
    _stage(recs, landing, F.col("record_offset") >= 1020)
    jobs.class_label_enrich_stream(spark, f"{landing}/seg_*", classes, f"{folder}/out", f"{folder}/ck")
    out = store.read_committed(spark, f"{folder}/out")
    labels = {(r["record_offset"] < 1020, r["swiss10Class"]) for r in out.collect()}
    assert labels == {(True, "Car"), (False, "Passenger car")}
    assert out.count() == recs.count()


def test_class_dispatch_stream_partitions_records(spark):
    folder = _folder(spark, "dispatch_stream")
    recs = _records(spark, n=60)
    landing = f"{folder}/landing"
    _stage(recs, landing, F.col("record_offset") < 1030)
    jobs.class_dispatch_stream(spark, f"{landing}/seg_*", f"{folder}/topics", f"{folder}/ck")
    _stage(recs, landing, F.col("record_offset") >= 1025)
    jobs.class_dispatch_stream(spark, f"{landing}/seg_*", f"{folder}/topics", f"{folder}/ck")
    routed = store.read_committed(spark, f"{folder}/topics").drop("batch_id")
    assert spark_rows(routed.drop("topic").select(*recs.columns)) == spark_rows(recs)
    pw = routed.where(F.col("topic") == "traffic-SWISS10_PW")
    assert pw.count() == recs.where(F.col("swiss10Class") == "SWISS10_PW").count()


def test_key_and_stamp_live_time(spark):
    from loopwise.operators.ingest import key_and_stamp
    df = spark.createDataFrame([(0, 5, "M1")], "log_partition int, seq bigint, collector string")
    row = key_and_stamp(df, time_col=None).first()
    assert row["record_key"] == "M1" and row["ts_ms"] > 1_700_000_000_000


def test_replayed_average_batch_counts_once(spark):
    from loopwise.operators import averages, windows
    folder = _folder(spark, "avg_replay")
    recs = _records(spark)
    for part in (F.col("record_offset") < 1200, F.col("record_offset") >= 1200):
        _stage(recs, f"{folder}/landing", part)
        jobs.running_average_stream(spark, f"{folder}/landing/seg_*", folder, f"{folder}/ck")
    # Without its last commit, as after a crash, the stream runs that batch again.
    commits = Path(f"{folder}/ck/commits".removeprefix("file:"))
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    jobs.running_average_stream(spark, f"{folder}/landing/seg_*", folder, f"{folder}/ck")
    expected = averages.keyed_averages(windows.passenger_cars(recs))
    assert spark_rows(jobs.averages_table(spark, folder)) == spark_rows(expected)
