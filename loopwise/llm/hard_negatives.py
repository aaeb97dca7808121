"""Hard negatives for contrastive training: near vectors of another label, but not too near.

Each anchor has positives, the vectors of its label with the highest inner
product, and for each positive a window of scores in which negatives count as
hard.  Both searches scan blocks of vectors dimension by dimension, starting
with the dimensions where the anchor is largest.  The least and greatest value
of every unread dimension bound what a vector can still gain, so most vectors
leave the set of candidates early; those that stay have exact scores at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import saved
from loopwise.llm.vectors import matrix, usable_vectors

POSITIVES = 5
NEGATIVES = 3
SCALE = 256
# Hard negatives score between these percentages of the positive's score.
HARD = (50, 95)
BLOCK_ROWS = 8192
# Dimensions read before candidates are tested again.
STEP = 8
# Anchors and vectors meet in a square of cells, of this many pairs each; small tables have LEAST_GRID**2 cells.
CELL_PAIRS = 1 << 32
LEAST_GRID = 6


def vertical_scan(query: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, candidates: np.ndarray,
                  possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that stay possible to the end, and their exact inner products with ``query``.

    ``columns`` holds one row per dimension, ``low`` and ``high`` its least and
    greatest value.  ``possible`` gets bounds on the candidates' scores.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.sort(np.stack([query * low, query * high])[:, order], 0)
    # What the dimensions from each place on add at least and at most.
    rest = np.zeros((2, len(order) + 1), np.int64)
    rest[:, :-1] = ends[:, ::-1].cumsum(1)[:, ::-1]
    scores = np.zeros(len(candidates), np.int64)
    for start in range(0, len(order), STEP):
        for d in order[start:start + STEP]:
            scores += query[d] * columns[d][candidates]
        least, most = rest[:, min(start + STEP, len(order))]
        stays = possible(scores + least, scores + most)
        candidates, scores = candidates[stays], scores[stays]
    return candidates, scores


def reaches_top(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Test whether candidates can still be among the ``k`` highest."""
    def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -k)[-k] if len(least) > k else np.ones(len(least), bool)
    return possible


def reaches_window(lows: np.ndarray, highs: np.ndarray, k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Test whether candidates can still be among the ``k`` highest inside any of some windows."""
    def possible(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(least), bool)
        for low, high in zip(lows, highs):
            inside = least[(least >= low) & (most <= high)]
            enough = np.partition(inside, -k)[-k] if len(inside) >= k else low
            stays |= (most >= enough) & (least <= high)
        return stays
    return possible


def _blocks(rows: DataFrame, cell: str, other: str, grid: int, name: str) -> DataFrame:
    """(cell, other, dims, name): Arrow bytes of up to ``BLOCK_ROWS`` rows of one vector length, for every ``other``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(2)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            out = []
            for start, end in zip(cuts[:-1], cuts[1:]):
                for at in range(start, end, BLOCK_ROWS):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema) as stream:
                        stream.write_batch(batch.slice(at, min(BLOCK_ROWS, end - at)))
                    out.append((keys[0, at], keys[1, at], sink.getvalue().to_pybytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary()))],
                names=[cell, "dims", name])

    place = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(grid)).cast("int").alias(cell)
    keyed = rows.select(place, F.size("vector").alias("dims"), *rows.columns)
    return (keyed.repartition(cell).sortWithinPartitions(cell, "dims")
            .mapInArrow(run, f"{cell} int, dims int, {name} binary")
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))))


def _scanned(vectors: DataFrame, anchors: DataFrame, grid: int, schema: str,
             search: Callable[[dict, np.ndarray, np.ndarray, Callable], Iterator[tuple]]) -> DataFrame:
    """Run ``search`` for every anchor on every block of vectors of its length."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, some in zip(batch.column(0), batch.column(1)):
                block = pa.ipc.open_stream(block.as_buffer()).read_next_batch()
                columns = np.ascontiguousarray(matrix(block["vector"]).T)
                low, high = columns.min(1), columns.max(1)
                ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
                found = []
                for anchor in pa.ipc.open_stream(some.as_buffer()).read_next_batch().to_pylist():
                    query = np.array(anchor["vector"], np.int64)
                    scan = lambda start, possible: vertical_scan(query, columns, low, high, start, possible)
                    found += search(anchor, ids, labels, scan)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[i] for f in found], pa.int64()) for i in range(len(names))], names=names)

    # Anchors are repeated along the grid.  Spark's estimate doesn't see that, and would broadcast them all.
    pairs = _blocks(vectors, "row", "column", grid, "vectors").hint("merge").join(
        _blocks(anchors, "column", "row", grid, "anchors"), ["row", "column", "dims"])
    return pairs.select("vectors", "anchors").mapInArrow(run, schema)


def _highest(found: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   hard: tuple[int, int] = HARD, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the anchors of
    ``table(vec_id, embedding, label)``.

    A positive is one of the ``positives`` rows of the anchor's label with the
    highest inner product; its hard negatives are the ``negatives`` highest rows
    of other labels whose scores lie between the two percentages ``hard`` of its
    own.  Components x count as floor(scale * x), so scores are whole numbers,
    which must fit 64 bits; equal scores go to the smaller vec_id.  An anchor
    never meets its own vec_id, and only vectors of its length.  Anchors without
    positives, and positives without hard negatives, give no rows, and neither
    does an empty table.  Rows without a label or that ``usable_vectors`` leaves
    out take no part; of rows that repeat an anchor's vec_id one is the anchor.
    """
    rows = saved(usable_vectors(table.where(F.col("label").isNotNull()), F.col("label").cast("long").alias("label"))
                 .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale))), "vectors")
    # The condition may name any column of the table, so it is applied there.
    ids = table.where(is_anchor).select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    anchors = saved(rows.join(ids, "vec_id", "left_semi").dropDuplicates(["vec_id"]), "anchors")
    grid = max(LEAST_GRID, ceil(sqrt(rows.count() * anchors.count() / CELL_PAIRS)))

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scan: Callable) -> Iterator[tuple]:
        start = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        at, scores = scan(start, reaches_top(positives))
        for i in np.lexsort((ids[at], -scores))[:positives]:
            yield anchor["vec_id"], ids[at[i]], scores[i]

    near = _highest(_scanned(rows, anchors, grid, "anchor_id long, positive_id long, positive_score long", same_label),
                    ["anchor_id"], "positive_score", "positive_id", positives)
    # Negative scores have no window.
    near = saved(near.where("positive_score >= 0").select("anchor_id", "positive_id", "positive_score"), "positives")
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def other_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scan: Callable) -> Iterator[tuple]:
        own = np.array([p["positive_score"] for p in anchor["positives"]])
        lows, highs = -(-hard[0] * own // 100), hard[1] * own // 100
        at, scores = scan(np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"])),
                          reaches_window(lows, highs, negatives))
        order = np.lexsort((ids[at], -scores))
        at, scores = at[order], scores[order]
        for low, high, positive in zip(lows, highs, anchor["positives"]):
            for i in np.flatnonzero((scores >= low) & (scores <= high))[:negatives]:
                yield anchor["vec_id"], positive["positive_id"], positive["positive_score"], ids[at[i]], scores[i]

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _scanned(rows, anchors.join(wanted, "vec_id"), grid, schema, other_label)
    return _highest(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
