"""Incremental copies of a relational table by an increasing id column.

Each run reads the rows whose id lies above the mark left by the previous run
(the bound is pushed into the database query), publishes them to a topic
table and saves the greatest id as the next mark.  Rows updated or deleted in
place are not seen, as with any id-incrementing copier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from loopwise.sinks import store


# Rows of one id range, read through one connection.
RANGE_ROWS = 1_000_000
# Connections that a copy opens at most.
CONNECTIONS = 16


def _reader(spark: SparkSession, url: str, table: str, options: dict[str, str] | None) -> DataFrameReader:
    return spark.read.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", table)


def new_ids(spark: SparkSession, url: str, table: str, id_col: str = "ID", after: int | None = None,
            options: dict[str, str] | None = None) -> tuple[int, int] | None:
    """The least and greatest id above ``after``, found by the database, or None without such rows."""
    above = "" if after is None else f" WHERE {id_col} > {after}"
    low, high = _reader(spark, url, f"(SELECT MIN({id_col}) AS low_id, MAX({id_col}) AS high_id FROM {table}{above}) ids",
                        options).load().first()
    return None if high is None else (int(low), int(high))


def read_incrementing(spark: SparkSession, url: str, table: str, id_col: str = "ID",
                      after: int | None = None, options: dict[str, str] | None = None,
                      ids: tuple[int, int] | None = None, connections: int = CONNECTIONS) -> DataFrame:
    """Rows of ``table`` with ``id_col`` above ``after`` (all when None).

    With ``ids``, the least and greatest id to read, they come as id ranges
    through several connections at once, and rows added later are left for the
    next read.  The id filters are pushed down to the database.
    """
    if ids is None:
        rows = _reader(spark, url, table, options).load()
        return rows if after is None else rows.where(F.col(id_col) > F.lit(after))
    low, high = ids
    ranges = min(connections, (high - low) // RANGE_ROWS + 1)
    reader = _reader(spark, url, table, options)
    if ranges > 1:
        reader = reader.options(partitionColumn=id_col, lowerBound=low, upperBound=high + 1, numPartitions=ranges)
    return reader.load().where(F.col(id_col).between(low, high))


def last_mark(spark: SparkSession, mark_folder: str) -> int | None:
    """The id mark saved by the latest committed run, or None before the first."""
    if not store.path_exists(spark, mark_folder):
        return None
    marks = store.read_committed(spark, mark_folder)
    latest = marks.orderBy(F.col("batch_id").desc()).select("next_after").first()
    return None if latest is None else latest[0]


def copy_increment(spark: SparkSession, url: str, table: str, topic: str, mark_folder: str,
                   id_col: str = "ID", options: dict[str, str] | None = None,
                   connections: int = CONNECTIONS) -> int:
    """Copy the rows above the saved mark into ``topic`` and advance the mark.

    The greatest id is fixed first, and the rows up to it are read in parallel;
    rows that are added meanwhile follow in the next run.

    The run number is the next batch of the mark table, so a run that failed
    before saving its mark is simply repeated (its topic batch is replaced).
    Returns the number of rows copied.
    """
    after = last_mark(spark, mark_folder)
    done = store.committed_ids(spark, mark_folder)
    run = max(done) + 1 if done else 0
    ids = new_ids(spark, url, table, id_col, after, options)
    if ids is None:
        return 0
    store.write_batch(read_incrementing(spark, url, table, id_col, after, options, ids, connections), topic, run)
    store.write_batch(spark.createDataFrame([(ids[1],)], "next_after bigint"), mark_folder, run)
    return store.read_committed(spark, topic).where(F.col("batch_id") == run).count()
