"""Both vector searches against brute force."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from loopwise.llm.nearest import embedding_neighbours, nearest_neighbours
from loopwise.llm.topk import approximations, embedding_top_scores, possible_matches, top_inner_products

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def usable(rows):
    return [(i, np.array(v, np.float64)) for i, v, *_ in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]


def brute_scores(rows, step, k, scale=64):
    rows = [(i, np.floor(scale * v).astype(np.int64)) for i, v in usable(rows)]
    out = []
    for q, x in rows:
        if q % step == 0:
            scores = sorted((-int(x @ v), i) for i, v in rows if i != q and len(v) == len(x))[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def brute_cosines(rows, step, k):
    rows = [(i, v) for i, v in usable(rows) if v.any()]
    norm = lambda v: np.sqrt((v * v).sum())
    return {q: sorted((-(x * v).sum() / (norm(x) * norm(v)), i) for i, v in rows if i != q)[:k]
            for q, x in rows if q % step == 0}


def made_up_vectors(n=700, dims=8, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, v.astype(np.float32).tolist(), "x", "y") for i, v in enumerate(rng.normal(size=(n, dims)))]
    rows += [(n + i, rows[3][1], None, None) for i in range(120)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * dims, [inf] + [0.0] * (dims - 1), [None] + [1.0] * (dims - 1)]
    return rows + [(10_000 + 100 * i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[0][1], None, None)]


def test_top_scores_are_exact(spark):
    rows = [*made_up_vectors(), (20_000, [0.0] * 8, None, None), (20_001, [1.0, 2.0], None, None), (20_100, [3.0, -2.0], None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, top_inner_products(table, F.col("vec_id") % 20 == 0).collect()))
    assert got == brute_scores(rows, 20, 20)
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_top_scores_where_cells_are_coarse(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, top_inner_products(table, F.col("vec_id") % 20 == 0, 5, 100_000).collect()))
    assert got == brute_scores(rows, 20, 5, 100_000)


def test_few_exact_vectors_are_read(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(100_000 * rng.normal(size=(6000, 16)))
    rows = [(i, i, v.tolist()) for i, v in enumerate(vectors)]
    exact = spark.createDataFrame(rows, "row long, vec_id long, vector array<double>")
    queries = exact.where("vec_id < 100").select("vec_id", "vector")
    read = possible_matches(approximations(exact), queries, 20).collect()
    products = vectors[:100] @ vectors.T
    assert all(r.low <= products[r.query_id, r.row] <= r.high for r in read)
    assert 20 * 100 <= len(read) < 40 * 100


def test_stored_embeddings(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(small_root, "embeddings.parquet")).collect()]
    assert sorted(map(tuple, embedding_top_scores(spark, small_root).collect())) == brute_scores(rows, 20, 20)
    true = brute_cosines(rows, 50, 5)
    found = {(r.query_id, r.vec_id) for r in embedding_neighbours(spark, small_root).collect()}
    assert np.mean([(q, i) in found for q, near in true.items() for _, i in near]) >= 0.9


def test_neighbours(spark):
    rows = [*made_up_vectors(n=3000), (20_000, [0.0] * 8, None, None), (20_050, [1.0, 2.0], None, None)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    rows += [(30_000 + 25 * i, [float(i), 1.0, 0.5], None, None) for i in range(4)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert sorted((r.query_id, r.vec_id) for r in got if r.query_id >= 30_000) == [
        (q, 30_000 + 25 * i) for q in (30_000, 30_050) for i in range(4) if 30_000 + 25 * i != q]
    got = [r for r in got if r.query_id < 30_000]
    true = brute_cosines([r for r in rows if not r[1] or len(r[1]) == 8], 50, 5)
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert set(found) == set(true) and all(f == sorted(f) and len(f) == 5 for f in found.values())
    assert np.mean([near in [i for _, i in found[q]] for q, pairs in true.items() for _, near in pairs]) >= 0.9
    assert found[3000] == true[3000]
    few = spark.createDataFrame(rows[50:53], SCHEMA)
    assert nearest_neighbours(few, F.col("vec_id") % 50 == 0).count() == 2
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_outliers_among_tight_groups_have_all_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = [(i, centres[i // 100].tolist(), None, None) for i in range(4000)] + [
        (5000 + 50 * i, (8 * rng.normal(size=16)).tolist(), None, None) for i in range(20)]
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert {r["count"] for r in got.groupBy("query_id").count().collect()} == {5} and got.count() == 5 * 100


def test_query_blocks_are_not_broadcast(spark):
    table = spark.createDataFrame(made_up_vectors(), SCHEMA)
    plan = nearest_neighbours(table, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [cell#" in plan
