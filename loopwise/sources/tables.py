"""Read the stored tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopwise.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


# Session setting: number of tasks over which scans are dealt out before heavy parsing.
SCAN_TASKS = "loopwise.scan.tasks"


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Deal rows out to ``loopwise.scan.tasks`` tasks before heavy per-row work, if that is set.

    It is for inputs of one large row group, which Spark scans in one task.  By
    default nothing changes, as large inputs have many splits.
    """
    tasks = df.sparkSession.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df
