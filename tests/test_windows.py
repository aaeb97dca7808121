"""Minute counts, grace and closing on small hand-built logs (rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loopwise.operators import windows

T0 = 1737981300000
SCHEMA = ("record_offset bigint, log_partition int, collector string, ts timestamp, "
          "headway int, gap int, length int, swiss10Class string")


def _log(spark, rows):
    """rows: (offset, collector, ms after T0, class[, log_partition])"""
    data = []
    for r in rows:
        offset, collector, dms, cls = r[:4]
        part = r[4] if len(r) > 4 else 0
        ts = dt.datetime.fromtimestamp((T0 + dms) / 1000, tz=dt.timezone.utc)
        data.append((offset, part, collector, ts, 1000, 500, 450, cls))
    return spark.createDataFrame(data, SCHEMA)


def test_sample_messages(spark):
    rows = [(0, "M1118", 100, "SWISS10_PW")] + [(i, "M3621", 1000 * i, "SWISS10_PW") for i in range(1, 13)]
    rows.append((13, "M3621", 61000, "SWISS10_PW"))
    got = sorted(r["message"] for r in windows.minute_count_final(_log(spark, rows)).collect())
    assert got == [
        "counted 1 objects in window Window{startMs=1737981300000, endMs=1737981360000} for collector M1118",
        "counted 12 objects in window Window{startMs=1737981300000, endMs=1737981360000} for collector M3621",
    ]


def test_closing_record_of_other_class_closes_nothing(spark):
    rows = [(0, "M1118", 100, "SWISS10_PW"), (1, "M1118", 61000, "SWISS10_LKW")]
    assert windows.minute_count_final(_log(spark, rows)).count() == 0


def test_window_edges_and_late_rows(spark):
    rows = [
        (0, "A", 0, "SWISS10_PW"),
        (1, "B", 59999, "SWISS10_PW"),
        (2, "A", 60000, "SWISS10_PW"),
        (3, "A", 60999, "SWISS10_PW"),
        (4, "B", 30000, "SWISS10_PW"),
        (5, "A", 61000, "SWISS10_PW"),
        (6, "B", 40000, "SWISS10_PW"),
        (7, "B", 50000, "SWISS10_PW"),
    ]
    log = _log(spark, rows)
    got = {(r["collector"], r["window_start_ms"]): r["n"] for r in windows.minute_count_final(log).collect()}
    assert got == {("A", T0): 1, ("B", T0): 2}
    late = windows.grace_split(windows.passenger_cars(log)).where("is_late").select("record_offset").collect()
    assert sorted(r[0] for r in late) == [6, 7]
    counts = windows.tumbling_count(windows.passenger_cars(log))
    assert counts.agg(F.sum("n")).first()[0] == 8


def test_lateness_is_per_log_partition(spark):
    # Partition 1 lags behind partition 0: its record is on time for its own clock.
    rows = [(0, "A", 0, "SWISS10_PW", 0), (1, "A", 120000, "SWISS10_PW", 0),
            (0, "A", 10000, "SWISS10_PW", 1), (1, "A", 20000, "SWISS10_PW", 1)]
    got = {r["window_start_ms"]: r["n"] for r in windows.minute_count_final(_log(spark, rows)).collect()}
    assert got == {T0: 3}


def test_copies_count_once_and_retries_count_again(spark):
    rows = [(0, "A", 0, "SWISS10_PW"), (0, "A", 0, "SWISS10_PW"), (1, "A", 0, "SWISS10_PW"),
            (2, "A", 70000, "SWISS10_PW")]
    got = {r["window_start_ms"]: r["n"] for r in windows.minute_count_final(_log(spark, rows)).collect()}
    assert got == {T0: 2}


def test_sliding_windows_hold_each_record_six_times(spark):
    rows = [(0, "A", 15000, "SWISS10_PW"), (1, "A", 15500, "SWISS10_PW")]
    got = sorted((r["window_start_ms"] - T0, r["n"]) for r in windows.sliding_count(_log(spark, rows)).collect())
    assert got == [(s, 2) for s in (-40000, -30000, -20000, -10000, 0, 10000)]
