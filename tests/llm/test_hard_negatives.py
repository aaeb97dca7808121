"""Hard negatives against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from loopwise.llm.hard_negatives import hard_negatives, reaches_top, vertical_scan

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def brute_force(rows, step, scale=256):
    usable = [(i, np.floor(scale * np.array(v, np.float64)).astype(np.int64), label) for i, v, label, *_ in rows
              if None not in (i, label) and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, x, label in usable:
        if anchor % step:
            continue
        scored = sorted((-int(x @ v), i, other) for i, v, other in usable if i != anchor and len(v) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, i) for n, i, other in scored if other != label and -50 * p <= -100 * n <= -95 * p][:3]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(hard, 1)]
    return sorted(out)


def made_up_vectors(n=600, dims=20, seed=4):
    rng = np.random.default_rng(seed)
    rows = [(i, v.astype(np.float32).tolist(), i % 4, "x", "y") for i, v in enumerate(rng.normal(size=(n, dims)) / 4)]
    # Copies make ties, and a row of each odd kind takes no part.
    rows += [(n + i, rows[i % 3][1], i % 5, None, None) for i in range(150)]
    odd = [None, [], [float("nan")] * dims, [float("inf")] * dims, [None] + [1.0] * (dims - 1)]
    rows += [(10_000 + 50 * i, v, 1, None, None) for i, v in enumerate(odd)]
    return rows + [(None, rows[0][1], 1, None, None), (20_000, rows[0][1], None, None, None),
                   (20_050, [1.0, 2.0], 1, None, None), (20_051, [1.0, 1.9], 1, None, None),
                   (20_052, [0.5, 1.5], 2, None, None), (20_100, [0.0] * dims, 3, None, None)]


def test_hard_negatives_are_exact(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 50 == 0).collect()))
    assert got == brute_force(rows, 50) and got
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_scan_reads_few_columns_of_far_vectors():
    rng = np.random.default_rng(2)
    columns = rng.integers(-50, 50, (32, 5000))
    columns[:, :3] = 50
    query = np.sort(rng.integers(1, 100, 32))[::-1]
    left = []

    def counted(least, most):
        stays = reaches_top(3)(least, most)
        left.append(int(stays.sum()))
        return stays

    at, scores = vertical_scan(query, columns, columns.min(1), columns.max(1), np.arange(5000), counted)
    assert at.tolist() == [0, 1, 2] and (scores == query @ columns[:, 0]).all()
    assert left[1] < 500


def test_anchor_blocks_are_not_broadcast(spark):
    table = spark.createDataFrame(made_up_vectors(), SCHEMA)
    plan = hard_negatives(table, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row#" in plan
