"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every vector by its leaf.  A
query walks the tree best bin first: a priority queue holds all branches seen,
nearest centre on top, and the leaves that surface are visited in turn.  How
many leaves to visit is calibrated: the count widens until the true neighbours
of a calibration sample, found among all vectors, are reached at the wanted rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table, saved
from loopwise.llm.vectors import best, matrix, packed, unpacked, usable_vectors

K = 5
QUERY_STEP = 50
# The tree is fitted on this many vectors, the visits on this many queries.
FIT_ROWS = 20_000
CALIBRATION_ROWS = 400
RECALL = 0.97
BRANCHES = 8
LEAF_ROWS = 100


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


class Tree:
    """k-means centres of each node's branches; a branch leads to another node or to a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.centres: list[np.ndarray] = []
        self.branches: list[list[tuple[bool, int]]] = []
        self.leaves = 0
        if len(sample):
            self._grow(sample, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        centres = np.unique(rows[rng.permutation(len(rows))[:BRANCHES]], axis=0)
        for _ in range(12):
            nearest = (rows @ centres.T - (centres * centres).sum(1) / 2).argmax(1)
            centres = np.stack([rows[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        nearest = (rows @ centres.T - (centres * centres).sum(1) / 2).argmax(1)
        node = len(self.centres)
        self.centres.append(centres)
        self.branches.append([])
        for i in range(len(centres)):
            inside = rows[nearest == i]
            if len(inside) > LEAF_ROWS and len(inside) < len(rows):
                self.branches[node].append((False, self._grow(inside, rng)))
            else:
                self.branches[node].append((True, self.leaves))
                self.leaves += 1
        return node

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: always the nearest branch."""
        out = np.zeros(len(vectors), np.int32)
        work = [(0, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            centres = self.centres[node]
            nearest = (vectors[rows] @ centres.T - (centres * centres).sum(1) / 2).argmax(1)
            for i, (is_leaf, to) in enumerate(self.branches[node]):
                inside = rows[nearest == i]
                if is_leaf:
                    out[inside] = to
                elif len(inside):
                    work.append((to, inside))
        return out

    def visits(self, query: np.ndarray, leaves: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``leaves`` leaves, best bin first, and more until they hold at least ``rows`` rows."""
        def branches(node: int) -> list[tuple[float, bool, int]]:
            gaps = ((self.centres[node] - query) ** 2).sum(1).tolist()
            return [(gap, *branch) for gap, branch in zip(gaps, self.branches[node])]

        queue, found, held = branches(0), [], 0
        heapify(queue)
        while queue and (len(found) < leaves or held < rows):
            _, is_leaf, to = heappop(queue)
            if is_leaf:
                found.append(to)
                held += int(sizes[to]) if sizes is not None else 0
            else:
                for branch in branches(to):
                    heappush(queue, branch)
        return found


def nearest_in(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    """Each query's ``k`` nearest rows of a block as (query_id, vec_id, score).

    A matrix product finds the candidates.  Their scores are then computed
    pair by pair, so that equal vectors score exactly alike.
    """
    norms, query_norms = (np.sqrt((x * x).sum(1)) for x in (vectors, queries))
    about = (queries / query_norms[:, None]) @ (vectors / norms[:, None]).T
    about[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(about, -k, axis=1)[:, -k] if about.shape[1] > k else np.full(len(queries), -2.0)
    q, v = np.nonzero(about >= np.maximum(least - 1e-9, -2)[:, None])
    scores = (queries[q] * vectors[v]).sum(1) / (query_norms[q] * norms[v])
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q[keep]]), pa.array(ids[v[keep]]), pa.array(scores[keep])],
                                      names=["query_id", "vec_id", "score"])


FOUND = "query_id long, vec_id long, score double"
RESULT = "query_id long, rank int, vec_id long, score double"


def _sample(rows: DataFrame, n: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of ``n`` rows in the order of a hash, on Spark's driver."""
    table = rows.orderBy(F.xxhash64("vec_id", F.lit(salt)), "vec_id").limit(n).toArrow()
    if not len(table):
        return np.zeros(0, np.int64), np.zeros((0, 1))
    table = table.combine_chunks()
    return table["vec_id"].to_numpy(), matrix(table["vector"].chunk(0))


def _visits_for(indexed: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Fewest leaves after which a sample's true neighbours are reached at the rate ``recall``."""
    query_ids, queries = _sample(indexed.select("vec_id", "vector").dropDuplicates(["vec_id"]), CALIBRATION_ROWS, 2)
    shared = indexed.sparkSession.sparkContext.broadcast((query_ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield nearest_in(batch.column(0).to_numpy(), matrix(batch.column(1)), *shared.value, k)

    true = best(indexed.select("vec_id", "vector").mapInArrow(run, FOUND), k).join(
        indexed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    place = {q: {leaf: i for i, leaf in enumerate(tree.visits(v, tree.leaves))} for q, v in zip(query_ids, unit(queries))}
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(true["query_id"], true["leaf"]))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = K, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` nearest rows of each query row of ``table(vec_id, embedding)``.

    ``score`` is the cosine in double precision; ties go to the smaller vec_id.
    A query never finds its own vec_id, and meets only vectors of its length:
    each length has a tree of its own.  Zero vectors and rows that
    ``usable_vectors`` leaves out take no part; other columns are ignored.
    With at most ``k`` candidates all are returned.
    """
    rows = usable_vectors(table).where(F.exists("vector", lambda x: x != 0))
    lengths = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    found = [_of_one_length(rows.where(F.size("vector") == n), is_query, k, recall) for n in lengths]
    return reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], RESULT)


def _of_one_length(rows: DataFrame, is_query: Column, k: int, recall: float) -> DataFrame:
    tree = Tree(unit(_sample(rows, FIT_ROWS, 1)[1]))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = shared.value.leaf_of(unit(matrix(batch.column(1)))) if len(batch) else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    indexed = saved(rows.mapInArrow(leaves, "vec_id long, vector array<double>, leaf int"), "vector-leaves")
    visits = max(_visits_for(indexed, tree, k, recall), 1)
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, n in indexed.groupBy("leaf").count().collect():
        sizes[leaf] = n

    def walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.visits(q, visits, sizes, k + 1) for q in unit(matrix(batch.column(1)))] if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             names=["vec_id", "vector", "leaves"])

    queries = (indexed.where(is_query).select("vec_id", "vector").dropDuplicates(["vec_id"])
               .mapInArrow(walks, "vec_id long, vector array<double>, leaves array<int>")
               .select("vec_id", "vector", F.explode("leaves").alias("leaf")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, *pair in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                yield nearest_in(*unpacked(*pair[:2], dims), *unpacked(*pair[2:], dims), k)

    # A query is repeated for every leaf it visits.  Spark's estimate doesn't see that, and would broadcast them all.
    pairs = packed(indexed, F.col("leaf")).hint("merge").join(packed(queries, F.col("leaf"), 512).select(
        "cell", "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), ["cell", "dims"])
    return best(pairs.select("dims", "ids", "vectors", "query_ids", "queries").mapInArrow(run, FOUND), k)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Nearest rows of the table ``embeddings`` for every row whose vec_id is divisible by ``QUERY_STEP``."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
