"""Reading corpus tables and saving intermediate ones in the shared work folder."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loopwise.session import new_run_dir
from loopwise.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def free_name(table: DataFrame, name: str) -> str:
    """``name``, longer if the table has such a column already."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def freeing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, giving memory back to the system at the end of each task.

    Python workers live on from task to task beside Spark's own memory, and
    would otherwise keep the most that any task needed.
    """
    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it.
        if trim:
            trim(0)

    return task


# Rows of texts and sets are wide, so Python steps take them in batches of this size.
BATCH_BYTES = "4m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let Python steps take rows in batches of ``BATCH_BYTES`` from now on, unless the session names a size.

    Spark reads the size when a step runs, so steps over whole texts that leave
    the writing to their caller set it for the session.  Spark's own size lets
    a batch hold thousands of texts, several times over in each task.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage: steps that read it several times compute it
    once, and a lost executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    usual = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        if usual is None:
            spark.conf.unset(_BATCH_SETTING)
        else:
            spark.conf.set(_BATCH_SETTING, usual)
    return spark.read.schema(df.schema).parquet(path)
