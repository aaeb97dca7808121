"""Anomaly scores and flow forecasts on hand-built logs (values made up for the test)."""

from __future__ import annotations

import datetime as dt
import math

from loopwise.operators import models

SCHEMA = ("record_offset bigint, log_partition int, collector string, ts timestamp, "
          "headway int, gap int, length int, swiss10Class string")
T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_anomaly_scores_flag_the_outlier(spark):
    lengths = [440, 450, 455, 460, 445, 452, 448, 2000]
    rows = [(i, 0, "M1", T0 + dt.timedelta(seconds=i), 3000, 2500, ln, "SWISS10_PW") for i, ln in enumerate(lengths)]
    out = {r["record_offset"]: r for r in models.anomaly_scores(spark.createDataFrame(rows, SCHEMA)).collect()}
    s = sorted(lengths)
    median = s[math.ceil(0.5 * len(s)) - 1]
    mad = sorted(abs(v - median) for v in lengths)[math.ceil(0.5 * len(s)) - 1]
    for i, ln in enumerate(lengths):
        assert abs(out[i]["length_z"] - (ln - median) / (1.4826 * mad)) < 1e-9
        assert out[i]["log_headway_z"] == 0.0
    assert [i for i, r in out.items() if r["is_anomaly"]] == [7]


def test_flow_forecast_constant_rate(spark):
    rows, offset = [], 0
    for minute in range(240):
        for k in range(3):
            ts = T0 + dt.timedelta(minutes=minute, seconds=10 * k)
            rows.append((offset, 0, "M1", ts, 1000, 500, 450, "SWISS10_PW"))
            offset += 1
    out = models.flow_forecast(spark.createDataFrame(rows, SCHEMA)).first()
    assert abs(out["predicted_count"] - 180.0) < 1e-6
    assert abs(out["backtest_predicted"] - 180.0) < 1e-6
    assert out["backtest_actual"] == 180
    assert int(out["forecast_start"].timestamp()) == int((T0 + dt.timedelta(minutes=240)).timestamp())
