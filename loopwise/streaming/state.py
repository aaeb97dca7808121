"""Versioned state tables for ``foreachBatch`` streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopwise.sinks import store


class BatchState:
    """A small table whose version ``b`` is the state after micro-batch ``b``.

    ``load(b)`` returns the latest committed version before ``b`` (empty before
    the first), so a replayed batch starts from the same state as its first
    attempt.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def load(self, batch_id: int) -> DataFrame:
        earlier = [i for i in store.committed_ids(self.spark, self.folder) if i < batch_id]
        if earlier:
            return self.spark.read.schema(self.schema).parquet(f"{self.folder}/batch_id={max(earlier)}")
        return self.spark.createDataFrame([], self.schema)

    def save(self, df: DataFrame, batch_id: int) -> None:
        store.write_batch(df, self.folder, batch_id)
