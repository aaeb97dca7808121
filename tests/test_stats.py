"""Statistics without reference SQL: quantile rank error, length bands, class model accuracy."""

from __future__ import annotations

import bisect
import itertools

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loopwise.operators import models, stats
from loopwise.plans import models as model_jobs
from loopwise.plans import records


def _log_rows(root):
    rows = pq.read_table(f"{root}/traffic_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["log_partition"], r["record_offset"]), r)
    return list(seen.values())


def _rank_ok(values, v, p, err=0.01):
    s = sorted(values)
    below = bisect.bisect_left(s, v)
    upto = bisect.bisect_right(s, v)
    n = len(s)
    return v in values and below <= (p + err) * n and upto >= (p - err) * n


def test_headway_quantiles_within_rank_error(spark, small_root):
    per = {}
    for r in _log_rows(small_root):
        if r["swiss10Class"] == "SWISS10_PW":
            per.setdefault(r["collector"], []).append(r["headway"])
    got = records.headway_quantiles_approx(spark, small_root).collect()
    assert {r["collector"] for r in got} == set(per)
    for r in got:
        vals = per[r["collector"]]
        assert r["n"] == len(vals)
        for p, name in ((0.15, "q15"), (0.5, "q50"), (0.85, "q85")):
            assert _rank_ok(vals, r[name], p), (r, name)


def test_length_quantiles_within_rank_error(spark, odd_root):
    per = {}
    for r in _log_rows(odd_root):
        per.setdefault(r["swiss10Class"], []).append(r["length"])
    for r in records.length_quantiles_by_class_approx(spark, odd_root).collect():
        vals = per[r["swiss10Class"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["q50"], 0.5) and _rank_ok(vals, r["q85"], 0.85)


def _brute_bands(values, k):
    s = np.array(sorted(values), dtype=float)
    distinct = np.unique(s)
    best = None
    for cuts in itertools.combinations(range(1, len(distinct)), k - 1):
        edges = [distinct[0]] + [distinct[c] for c in cuts] + [np.inf]
        cost, centers = 0.0, []
        for lo, hi in zip(edges, edges[1:]):
            g = s[(s >= lo) & (s < hi)]
            centers.append(g.mean())
            cost += ((g - g.mean()) ** 2).sum()
        if best is None or cost < best[0]:
            best = (cost, centers)
    return best[1]


def test_length_bands_are_optimal(spark):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(180, 260, 40), rng.integers(380, 520, 120),
                             rng.integers(800, 1000, 25), rng.integers(1500, 1900, 15)]).tolist()
    values = [int(v) for v in values][:60] + [int(v) for v in values][-30:]
    df = spark.createDataFrame([(v,) for v in values] + [(0,), (-3,)], "length int")
    got = [r["center"] for r in stats.length_bands(spark, df, 4).orderBy("band").collect()]
    expected = _brute_bands(values, 4)
    assert np.allclose(got, expected, rtol=1e-9)


def test_length_clusters_job(spark, small_root):
    bands = records.length_clusters(spark, small_root).orderBy("band").collect()
    total = sum(1 for r in _log_rows(small_root) if r["length"] > 0)
    assert [r["band"] for r in bands] == [1, 2, 3, 4]
    assert sum(r["n"] for r in bands) == total
    centers = [r["center"] for r in bands]
    assert centers == sorted(centers)


def test_class_model_held_out_accuracy(spark, medium_root):
    labelled = models.labelled_records(records.log(spark, medium_root))
    train = labelled.where(F.pmod(F.hash("log_partition", "record_offset"), F.lit(5)) != 0)
    test = labelled.where(F.pmod(F.hash("log_partition", "record_offset"), F.lit(5)) == 0)
    model = models.fit_class_model(train)
    pred = models.predict_class(model, test)
    hit = (F.col("predicted") == F.col("swiss10Class")).cast("double")
    overall = pred.agg(F.avg(hit)).first()[0]
    others = pred.where(F.col("swiss10Class") != "SWISS10_PW").agg(F.avg(hit)).first()[0]
    assert overall >= 0.90 and others >= 0.65, (overall, others)


def test_class_model_job_covers_labelled_records(spark, small_root):
    out = model_jobs.vehicle_class_model(spark, small_root)
    labelled = models.labelled_records(records.log(spark, small_root)).count()
    assert out.count() == labelled
    assert out.where(F.col("predicted").isNull()).count() == 0


def test_speed_profile_counts_means_and_v85(spark, small_root):
    from collections import defaultdict

    from loopwise.plans import reports
    per = defaultdict(list)
    for r in _log_rows(small_root):
        occ = r["headway"] - r["gap"]
        if occ > 0 and r["length"] > 0:
            hour = int(r["ts"].timestamp()) // 3600
            per[(r["collector"], hour)].append(r["length"] / occ * 36.0)
    got = reports.speed_profile(spark, small_root).collect()
    assert len(got) == len(per)
    for r in got:
        vals = per[(r["collector"], int(r["hour_start"].timestamp()) // 3600)]
        assert r["n"] == len(vals)
        assert abs(r["avg_speed_kmh"] - sum(vals) / len(vals)) < 1e-6 * max(1.0, abs(r["avg_speed_kmh"]))
        assert _rank_ok(vals, r["v85_kmh"], 0.85)
