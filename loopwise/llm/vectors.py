"""Embedding tables packed into blocks of rows, and the best matches of each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048


def usable_vectors(table: DataFrame, *others: str) -> DataFrame:
    """(vec_id, vector) of ``table(vec_id, embedding)`` in double precision, and the columns ``others``.

    Rows without an id or a vector, and vectors that are empty or hold null or
    non-finite components, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return table.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *others)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed(rows: DataFrame, cell: Column, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(cell, dims, ids, vectors): ``rows(vec_id, vector)`` as blocks of one cell and length each.

    Range partitions split a large cell over tasks, and a block holds at most
    ``block_rows`` rows whatever the size of its cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cells, dims = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (dims[1:] != dims[:-1])) + 1
            out = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                for at in range(start, end, block_rows):
                    part = batch.slice(at, min(block_rows, end - at))
                    out.append((cells[at], dims[at], part.column(2).to_numpy().tobytes(), matrix(part.column(3)).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                names=["cell", "dims", "ids", "vectors"])

    keyed = rows.select(cell.cast("int").alias("cell"), F.size("vector").alias("dims"), "vec_id", "vector")
    return keyed.repartitionByRange("cell", "dims", "vec_id").sortWithinPartitions("cell", "dims", "vec_id").mapInArrow(
        run, "cell int, dims int, ids binary, vectors binary")


def unpacked(ids: pa.Scalar, vectors: pa.Scalar, dims: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(vectors.as_buffer(), np.float64).reshape(-1, dims)


def best(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
