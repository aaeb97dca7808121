"""Bucketed running computations equal a plain sort over each key, also for a hot key."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from loopwise.operators.ordered import order_bucket, previous_value, running_max, running_sums


def _rows(seed=3, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 20)}"
        rows.append((key, i * 7 + rng.randint(0, 3), rng.randint(-50, 5000)))
    return rows


def test_running_max_exclusive_and_inclusive(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    for include in (False, True):
        out = running_max(df, ["k"], ["pos"], order_bucket(F.col("pos"), 97), "v", "m", include_current=include)
        got = {(r["k"], r["pos"]): r["m"] for r in out.collect()}
        best = defaultdict(lambda: None)
        for k, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
            before = best[k]
            now = v if before is None else max(before, v)
            assert got[(k, pos)] == (now if include else before)
            best[k] = now


def test_running_sums(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    out = running_sums(df, ["k"], ["pos"], order_bucket(F.col("pos"), 50), ["v"])
    got = {(r["k"], r["pos"]): (r["cum_v"], r["cum_n"]) for r in out.collect()}
    acc = defaultdict(lambda: (0, 0))
    for k, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        s, n = acc[k]
        acc[k] = (s + v, n + 1)
        assert got[(k, pos)] == (float(s + v), n + 1)


def test_previous_value_with_ties(spark):
    rows = [(k, pos // 3, v) for k, pos, v in _rows(7)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v int")
    out = previous_value(df, ["k"], "pos", order_bucket(F.col("pos"), 64), "prev")
    got = defaultdict(list)
    for r in out.collect():
        got[r["k"]].append((r["pos"], r["prev"]))
    for k, pairs in got.items():
        values = sorted(p for p, _ in pairs)
        expected = sorted(zip(values, [None] + values[:-1]), key=lambda t: (t[0], t[1] is not None, t[1] or 0))
        assert sorted(pairs, key=lambda t: (t[0], t[1] is not None, t[1] or 0)) == expected


def test_platoons_across_bucket_edges(spark):
    import datetime as dt

    from loopwise.operators.stats import platoons
    rng = random.Random(11)
    rows, expected = [], set()
    for collector in ("hot", "cold"):
        t, times = 1_780_000_000_000, []
        for _ in range(800 if collector == "hot" else 80):
            t += rng.choice([0, 300, 900, 1500, 2000, 2001, 2500, 7000])
            times.append(t)
        for t in times:
            rows.append((collector, dt.datetime.fromtimestamp(t / 1000, tz=dt.timezone.utc)))
        run = [times[0]]
        for a, b in zip(times, times[1:]):
            if b - a > 2000:
                if len(run) >= 3:
                    expected.add((collector, run[0], run[-1], len(run)))
                run = []
            run.append(b)
        if len(run) >= 3:
            expected.add((collector, run[0], run[-1], len(run)))
    df = spark.createDataFrame(rows, "collector string, ts timestamp")
    for width in (1_000, 3_000, 60_000):
        got = {(r["collector"], int(r["platoon_start"].timestamp() * 1000), int(r["platoon_end"].timestamp() * 1000),
                r["vehicles"]) for r in platoons(df, bucket_ms=width).collect()}
        assert got == expected, width
