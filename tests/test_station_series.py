"""The gapless minute series and the replay of rejected lines, on small made-up feeds."""

from __future__ import annotations

import datetime as dt

from loopwise.operators.ingest import recovered_rejects, reject_audit
from loopwise.operators.quality import minute_series

CAR = '{"headway": 1000, "gap": 900, "length": 450, "swiss10Class": "SWISS10_PW"}'
START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def feed_of(spark, rows):
    """A feed of (collector, second, line), one log position each."""
    return spark.createDataFrame(
        [(i, 0, collector, START + dt.timedelta(seconds=second), line) for i, (collector, second, line) in enumerate(rows)],
        "seq long, log_partition int, collector string, ts timestamp, line string")


def test_minutes_without_lines_are_unknown_and_without_cars_zero(spark):
    lines = feed_of(spark, [("a", 0, CAR), ("a", 59, CAR), ("a", 60, None), ("a", 245, CAR), ("b", 30, "{}")])
    first = int(START.timestamp()) * 1000
    got = {(r.collector, (r.minute_start_ms - first) // 60_000): r.n for r in minute_series(spark, lines.union(lines)).collect()}
    assert got == {("a", 0): 2, ("a", 1): 0, ("a", 2): None, ("a", 3): None, ("a", 4): 1, ("b", 0): 0}


def test_only_lines_with_no_other_fault_are_recovered(spark):
    speed = CAR.replace("{", '{"speed": [80], ')
    lines = feed_of(spark, [("a", i, line) for i, line in enumerate([
        CAR, speed, speed.replace("speed", "Speed"), speed.replace("450", '"long"'), speed.replace('"gap": 900, ', ""),
        speed.replace("{", '{"alive": 1, '), speed.replace("{", '{"colour": 1, '), None])])
    rejected = reject_audit(spark, lines.union(lines))
    assert [(r.seq, r.length) for r in recovered_rejects(spark, rejected, ["speed"]).collect()] == [(1, 450)]
    assert recovered_rejects(spark, rejected, []).count() == 0
