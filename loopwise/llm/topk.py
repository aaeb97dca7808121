"""Exact search for the highest inner products, through vector approximations.

Every vector has an approximation: one byte per component, the cell of a
lattice over the ranges of its block.  Scanning the approximations bounds each
score from both sides.  Exact vectors are then read only where the upper bound
reaches the kth greatest lower bound, so that no other can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table, saved
from loopwise.llm.vectors import BLOCK_ROWS, best, matrix, packed, unpacked, usable_vectors

K = 20
SCALE = 64
QUERY_STEP = 20
LEVELS = 256
# Queries and approximations meet in GRID x GRID groups of blocks; each side is sent GRID times.
GRID = 8
QUERY_ROWS = 512


class Approximation:
    """One byte per component of a matrix of whole numbers, and bounds on inner products with it."""

    def __init__(self, low: np.ndarray, step: np.ndarray, cells: np.ndarray):
        self.low, self.step, self.cells = low, step, cells

    @classmethod
    def of(cls, exact: np.ndarray) -> Approximation:
        low = exact.min(0)
        step = np.floor((exact.max(0) - low) / LEVELS) + 1
        return cls(low, step, np.minimum((exact - low) // step, LEVELS - 1).astype(np.uint8))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query (row) and vector (column), values between which the inner product lies."""
        near = (queries * self.step) @ self.cells.T.astype(np.float64) + (queries @ self.low)[:, None]
        # A cell holds the whole numbers up to step - 1 beyond its near side.
        room = queries * (self.step - 1)
        rounding = 1e-12 * (np.abs(queries) @ (np.abs(self.low) + LEVELS * self.step))
        return (near + (np.minimum(room, 0).sum(1) - rounding)[:, None],
                near + (np.maximum(room, 0).sum(1) + rounding)[:, None])


class Candidates:
    """The vectors that may be among the ``k`` best of each query of a block, over all approximations seen."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.certain = np.full(len(ids), -np.inf)
        # Place of the query, row of the vector, lower and upper bound.
        self.kept = [np.zeros(0, t) for t in (np.int64, np.int64, np.float64, np.float64)]

    def scan(self, rows: np.ndarray, ids: np.ndarray, approximation: Approximation) -> None:
        low, high = approximation.bounds(self.queries)
        own = self.ids[:, None] == ids
        low[own] = high[own] = -np.inf
        if len(rows) >= self.k:
            self.certain = np.maximum(self.certain, np.partition(low, -self.k, axis=1)[:, -self.k])
        query, row = np.nonzero((high >= self.certain[:, None]) & ~own)
        new = query, rows[row], low[query, row], high[query, row]
        self.kept = [np.concatenate(both) for both in zip(self.kept, new)]
        self._prune()

    def _prune(self) -> None:
        """Forget vectors whose upper bound is below the kth greatest lower bound of their query."""
        query, _, low, high = self.kept
        order = np.lexsort((-low, query))
        kth = np.searchsorted(query[order], np.arange(len(self.ids))) + self.k - 1
        full = np.flatnonzero(np.bincount(query, minlength=len(self.ids)) >= self.k)
        self.certain[full] = np.maximum(self.certain[full], low[order][kth[full]])
        self.kept = [column[high >= self.certain[query]] for column in self.kept]

    def batch(self) -> pa.RecordBatch:
        query, row, low, high = self.kept
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.ids[query], row, low, high)],
                                          names=["query_id", "row", "low", "high"])


def approximations(exact: DataFrame) -> DataFrame:
    """(dims, rows, ids, low, step, cells): blocks of ``exact(row, vec_id, vector)``, one byte per component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            out = []
            for dims in np.unique(lengths):
                places = np.flatnonzero(lengths == dims)
                for at in range(0, len(places), BLOCK_ROWS):
                    rows, ids, vectors = batch.take(pa.array(places[at:at + BLOCK_ROWS])).columns
                    block = Approximation.of(matrix(vectors))
                    out.append((dims, *(a.tobytes() for a in (rows.to_numpy(), ids.to_numpy(), block.low, block.step, block.cells))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], pa.binary() if i else pa.int32()) for i in range(6)],
                names=["dims", "rows", "ids", "low", "step", "cells"])

    return exact.select("row", "vec_id", "vector").mapInArrow(
        run, "dims int, rows binary, ids binary, low binary, step binary, cells binary")


def possible_matches(cells: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """(query_id, row, low, high): for each of ``queries(vec_id, vector)``, the rows whose exact vector must be read."""
    every = lambda name: F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias(name)
    blocks = cells.select(F.pmod(F.xxhash64("rows"), F.lit(GRID)).cast("int").alias("line"), every("column"), "*")
    asked = packed(queries, F.pmod(F.xxhash64("vec_id"), F.lit(GRID)), QUERY_ROWS).select(
        F.col("cell").alias("column"), every("line"), "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, None
        for batch in batches:
            for dims, query_ids, vectors, rows, ids, low, step, cells in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                # A merge join meets a block of queries with all its approximations in a row.
                if found is None or query_ids != last:
                    if found is not None:
                        yield found.batch()
                    last, found = query_ids, Candidates(*unpacked(query_ids, vectors, dims), k)
                of = lambda value, kind: np.frombuffer(value.as_buffer(), kind)
                found.scan(of(rows, np.int64), of(ids, np.int64), Approximation(
                    of(low, np.float64), of(step, np.float64), of(cells, np.uint8).reshape(-1, dims)))
        if found is not None:
            yield found.batch()

    pairs = asked.hint("merge").join(blocks, ["line", "column", "dims"]).select(
        "dims", "query_ids", "queries", "rows", "ids", "low", "step", "cells")
    found = pairs.mapInArrow(run, "query_id long, row long, low double, high double")
    of_query = Window.partitionBy("query_id")
    place = F.row_number().over(of_query.orderBy(F.desc("low")))
    certain = F.max(F.when(F.col("place") == k, F.col("low"))).over(of_query)
    return found.withColumn("place", place).withColumn("certain", certain).where(
        "certain is null or high >= certain").select("query_id", "row", "low", "high")


def _scored(pairs: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) of ``pairs(query_id, vec_id, query, vector)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                query, vector = (batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
                ends = np.cumsum(batch.column(2).value_lengths().to_numpy())
                scores = np.add.reduceat(query * vector, np.concatenate([[0], ends[:-1]]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], names=["query_id", "vec_id", "score"])

    return pairs.select("query_id", "vec_id", "query", "vector").mapInArrow(run, "query_id long, vec_id long, score long")


def top_inner_products(table: DataFrame, is_query: Column, k: int = K, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query row of ``table(vec_id, embedding)``.

    Components x count as floor(scale * x), so scores are whole numbers; equal
    scores go to the smaller vec_id.  A query never finds its own vec_id and
    meets only vectors of its length.  Rows that ``usable_vectors`` leaves out
    take no part, and other columns are ignored.
    """
    whole = usable_vectors(table).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    # Of equal vectors only the k + 1 with the smallest ids can be among the best, one of them being the query itself.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    distinct = whole.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    exact = saved(distinct.withColumn("row", F.monotonically_increasing_id()), "exact-vectors")
    queries = saved(whole.where(is_query).dropDuplicates(["vec_id"]), "query-vectors")

    read = possible_matches(saved(approximations(exact), "vector-cells"), queries, k).select("query_id", "row")
    pairs = read.join(exact, "row").join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
    return best(_scored(pairs), k)


def embedding_top_scores(spark: SparkSession, root: str) -> DataFrame:
    """Top scores in the table ``embeddings`` for every row whose vec_id is divisible by ``QUERY_STEP``."""
    return top_inner_products(corpus_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
