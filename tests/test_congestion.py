"""Congestion episodes on traffic made up for the test, with breakdowns at known times."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loopwise.operators.congestion import congestion_episodes

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SCHEMA = "collector string, ts timestamp, occupancy int, headway int, gap int, length int"


def _traffic(collector, speed_at, per_interval=lambda i: 60 + i % 20, intervals=288):
    """Vehicles of two days in intervals of five minutes; ``speed_at`` gives km/h."""
    rng = random.Random(collector)
    rows = []
    for i in range(intervals):
        for _ in range(per_interval(i)):
            length = rng.randint(400, 500)
            covered = int(length * 36 / (speed_at(i) * rng.uniform(0.9, 1.1)))
            known = rng.random() < 0.5  # Half of the vehicles lack the occupancy.
            rows.append((collector, T0 + dt.timedelta(minutes=5 * i, seconds=rng.randint(0, 299)),
                         covered if known else None, 5000 + covered, 5000, length))
    return rows


def _minutes(row):
    start = row.start.replace(tzinfo=dt.timezone.utc) if row.start.tzinfo is None else row.start
    return (start - T0).total_seconds() / 60, (row.end - row.start).total_seconds() / 60


@pytest.fixture
def utc(monkeypatch):
    import time
    monkeypatch.setenv("TZ", "UTC")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_planted_breakdowns_are_found(spark, utc):
    # Between the two levels (60 and 80 % of 100 km/h) an episode goes on, but none starts.
    speeds = {**{i: 40 for i in range(100, 106)}, **{i: 70 for i in range(106, 110)}, **{i: 30 for i in range(110, 112)},
              **{i: 70 for i in range(200, 220)}}
    jams = lambda i: speeds.get(i, 100)
    got = congestion_episodes(spark.createDataFrame(_traffic("M1", jams) + _traffic("M2", lambda i: 100), SCHEMA)).collect()
    assert [(r.collector, *_minutes(r)) for r in got] == [("M1", 500, 60)]
    assert 25 < got[0].lowest_speed_kmh < 35 and 95 < got[0].normal_speed_kmh < 105


def test_quiet_nights_and_silence(spark, utc):
    # A few slow vehicles on an empty road are no congestion, and a dead station ends an episode.
    night = _traffic("M3", lambda i: 20 if i % 7 == 0 else 100, per_interval=lambda i: 8 if i % 7 == 0 else 12)
    dead = _traffic("M4", lambda i: 30 if i in (50, 51, 80) else 100, per_interval=lambda i: 0 if 51 < i < 80 else 70)
    got = congestion_episodes(spark.createDataFrame(night + dead, SCHEMA)).collect()
    assert sorted((r.collector, *_minutes(r)) for r in got) == [("M4", 250, 10), ("M4", 400, 5)]
    assert congestion_episodes(spark.createDataFrame([], SCHEMA)).count() == 0
