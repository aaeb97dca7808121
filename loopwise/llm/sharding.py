"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard scores every record key; the highest score wins.  Scores depend on
the key and the shard alone, so a new shard takes records only into itself,
and a shard receives records in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table, saved

SHARDS = 8
# Each shard's records are numbered in this many hash ranges, so no task numbers a whole shard.
RANGES = 4096


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard number (from 0) of ``key`` among shards with these weights.

    Records without a key count as one key.
    """
    def score(shard: int) -> Column:
        uniform = (F.xxhash64(key, F.lit(shard)) / F.lit(2.0**64) + 0.5 + 2.0**-54)
        return F.lit(float(weights[shard])) / -F.ln(F.least(uniform, F.lit(1 - 2.0**-53)))

    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")
    return F.array_max(F.array(*[F.struct(score(i).alias("score"), F.lit(i).alias("shard"))
                                 for i in range(len(weights))])).getField("shard")


def write_shards(docs: DataFrame, folder: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Store ``docs`` with one sub-folder per shard (``shard=0`` and on)."""
    placed = docs.withColumn("shard", shard_of(F.col(key), weights))
    placed.write.partitionBy("shard").parquet(folder)


def shard_manifest(docs: DataFrame, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """Where each row of ``docs(doc_id, text)`` belongs, and its place there.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law
    (``key``: the key and the shards alone decide), shard, slot (gapless from 0
    within the shard) and grown_shard (the shard after one of ``next_weight``
    joins).  A null text counts as empty.  Repeated rows take slots of their
    own, reruns give the same slots, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), weights).alias("shard"),
        shard_of(F.col("doc_id"), [*weights, next_weight]).alias("grown_shard"))
    # Equal rows travel as one row with their number.
    rows = saved(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn(
        "range", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(RANGES))), "shards")
    before = Window.partitionBy("shard").orderBy("range")
    ranges = rows.groupBy("shard", "range").agg(F.sum("copies").alias("n")).select(
        "shard", "range", (F.sum("n").over(before) - F.col("n")).alias("first"))
    inside = Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("upto", F.sum("copies").over(inside)).join(ranges, ["shard", "range"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        F.explode(F.sequence(F.col("first") + F.col("upto") - F.col("copies"),
                             F.col("first") + F.col("upto") - 1)).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard manifest of the table ``documents`` over equal shards."""
    return shard_manifest(corpus_table(spark, root, "documents"), [1.0] * SHARDS)
