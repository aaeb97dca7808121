"""Batch-committed tables on a shared file system.

A table is a folder of ``batch_id=<n>`` sub-folders plus a ``_commits`` folder
with one marker per finished batch.  Writing a batch overwrites only its own
sub-folder, so rerunning a batch after a failure replaces rather than adds;
readers see committed batches only.  Together this gives append-only tables
that are written exactly once per batch, whatever restarts happen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p)


def committed_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed batches, from a listing of the commit markers (no job runs).

    A marker counts once its write has completed (its ``_SUCCESS`` file exists).
    """
    fs, p = _fs_path(spark, f"{root}/{COMMITS}")
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the committed batches of a table as a DataFrame (empty when none)."""
    return spark.createDataFrame([(i,) for i in committed_ids(spark, root)], "batch_id bigint")


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return batch_id in committed_ids(spark, root)


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None,
                before_commit: Callable[[], None] | None = None) -> None:
    """Write one batch (replacing an earlier attempt of the same batch) and commit it.

    ``before_commit`` runs in between: what it writes is there whenever the batch is.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")
    if before_commit:
        before_commit()
    marker = spark.createDataFrame([(batch_id,)], T.StructType([T.StructField("batch_id", T.LongType())]))
    marker.coalesce(1).write.mode("overwrite").parquet(f"{root}/{COMMITS}/batch_id={batch_id}")


def append_once(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> bool:
    """Append a batch unless that batch is already committed; True when written."""
    if is_committed(df.sparkSession, root, batch_id):
        return False
    write_batch(df, root, batch_id, partition_by)
    return True


def unseen_rows(batch: DataFrame, root: str, position: list[str], before: int | None = None,
                span: DataFrame | None = None) -> DataFrame:
    """One row of the batch for each position that is not yet in the table.

    Only batches committed below ``before`` count, so a replayed batch is
    compared with what preceded it, not with its own earlier attempt.  Only
    the offset range the batch covers in each log partition is read from the
    table (literal bounds, so the Parquet scan skips other row groups).  They
    come from ``span``, where rows with the same positions are cheaper to read.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(position)
    if not path_exists(spark, root):
        return fresh
    part, offset = position
    bounds = (span or fresh).groupBy(part).agg(F.min(offset).alias("lo"), F.max(offset).alias("hi")).collect()
    if not bounds:
        return fresh
    covered = reduce(or_, [(F.col(part) == row[part]) & F.col(offset).between(row["lo"], row["hi"]) for row in bounds])
    existing = read_committed(spark, root, before=before).where(covered).select(*position)
    return fresh.join(existing, position, "left_anti")


def append_unseen(rows: DataFrame, root: str, position: list[str], span: DataFrame | None = None,
                  partition_by: list[str] | None = None, arrange: Callable[[DataFrame], DataFrame] | None = None,
                  before_commit: Callable[[], None] | None = None) -> int:
    """Append the rows whose position is not yet in the table as its next batch, and return the batch's id.

    An input that has grown since the last run adds its new rows, an unchanged
    one adds an empty batch, and a run after a stop repeats the unfinished one.
    ``arrange`` lays out the new rows before they are written.
    """
    batch_id = max(committed_ids(rows.sparkSession, root), default=-1) + 1
    fresh = unseen_rows(rows, root, position, batch_id, span)
    write_batch(arrange(fresh) if arrange else fresh, root, batch_id, partition_by, before_commit)
    return batch_id


def read_committed(spark: SparkSession, root: str, schema: T.StructType | str | None = None,
                   before: int | None = None) -> DataFrame:
    """All committed batches of a table (only those below ``before`` when given),
    with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if not path_exists(spark, root):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    data = reader.option("basePath", root).parquet(root)
    ids = [i for i in committed_ids(spark, root) if before is None or i < before]
    return data.where(F.col("batch_id").isin(ids))


def latest_rows(table: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Fold a changelog: the last row per key by (batch_id, *order)."""
    cols = [c for c in table.columns if c not in key]
    ordering = F.struct("batch_id", *order)
    last = table.groupBy(*key).agg(F.max_by(F.struct(*cols), ordering).alias("_last"))
    return last.select(*key, *[F.col(f"_last.{c}").alias(c) for c in cols if c != "batch_id"])
