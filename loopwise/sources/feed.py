"""Raw feed captures stored as text: one NDJSON file set per collector.

Captures are laid out as ``<root>/collector=<id>/*.ndjson``.  Reading a set
of collectors filters on the folder column, so only their folders are
listed and scanned.  Plain text carries no log position or ingestion time,
so they are taken from the payload (``seqnum`` and ``rcvTime``), and each
collector is its own log partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def collector_partition(collector: F.Column) -> F.Column:
    """A stable int log-partition number for a collector id."""
    return F.pmod(F.xxhash64(collector), F.lit(2 ** 31 - 1)).cast("int")


def read_text_captures(spark: SparkSession, root: str, collectors: list[str] | None = None) -> DataFrame:
    """Feed lines (seq, log_partition, collector, ts, line) from text captures."""
    lines = spark.read.schema("value string, collector string").option("basePath", root).text(root)
    if collectors is not None:
        lines = lines.where(F.col("collector").isin(list(collectors)))
    seq = F.get_json_object("value", "$.seqnum").try_cast("bigint")
    rcv = F.get_json_object("value", "$.rcvTime").try_cast("bigint")
    return lines.select(
        seq.alias("seq"),
        collector_partition(F.col("collector")).alias("log_partition"),
        F.col("collector").cast("string").alias("collector"),
        F.timestamp_millis(rcv).alias("ts"),
        F.col("value").alias("line"),
    )
