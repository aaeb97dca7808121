"""The class dimension: changelog folding, label lookups and validity intervals.

Class codes match the detections' class text exactly: case, spaces and
Unicode form matter.  The planner broadcasts the dimension while it is small
and else shuffles, with adaptive execution splitting any skewed class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def rekey_dimension(class_rows: DataFrame, key: str = "abrev", value: str = "full_text") -> DataFrame:
    """Copied class rows as a changelog keyed by code: (id, ts, code, label).

    Rows without a code are dropped; a null label is kept (it deletes the code
    when folded).  Texts are not trimmed or case-folded.
    """
    return class_rows.where(F.col(key).isNotNull()).select(
        "id", "ts", F.col(key).cast("string").alias("code"), F.col(value).cast("string").alias("label"),
    )


def latest_by_key(class_rows: DataFrame, key: str = "abrev", value: str = "full_text",
                  order: tuple[str, ...] = ("ts", "id")) -> DataFrame:
    """Fold the changelog into a table: per code the last row by (ts, id) wins, and a
    null label deletes the code.  Output: ``key``, ``value``."""
    last = (
        class_rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(value).alias("v")), F.struct(*order)).alias("_last"))
    )
    return last.where(F.col("_last.v").isNotNull()).select(key, F.col("_last.v").alias(value))


def lookup_replace(records: DataFrame, labels: DataFrame, on: str = "swiss10Class",
                   key: str = "abrev", value: str = "full_text") -> DataFrame:
    """Inner lookup from each record's code to its label; the label overwrites the code.

    Records whose code has no label are dropped.  The label table is broadcast
    when small, so the records are not shuffled.
    """
    dim = labels.select(F.col(key).alias("_lk_code"), F.col(value).alias("_lk_label"))
    joined = records.join(dim, records[on] == dim["_lk_code"], "inner")
    return joined.select(*[F.col("_lk_label").alias(c) if c == on else F.col(c) for c in records.columns])


def class_label_history(class_rows: DataFrame, key: str = "abrev", value: str = "full_text") -> DataFrame:
    """Validity interval of every class row: [valid_from, valid_to) with valid_to the
    next row's time for the same code (null for the last).  A null label marks a deletion."""
    w = Window.partitionBy(key).orderBy("ts", "id")
    return class_rows.where(F.col(key).isNotNull()).select(
        key, "id",
        F.col("ts").alias("valid_from"),
        F.lead("ts").over(w).alias("valid_to"),
        F.col(value).alias("label"),
    )


def lookup_replace_asof(records: DataFrame, class_rows: DataFrame, on: str = "swiss10Class",
                        time_col: str = "ts", key: str = "abrev", value: str = "full_text") -> DataFrame:
    """Label each record with its code's label current at the record's time.

    The label is that of the code's last class row at or before the record time
    (on equal times the class row comes first).  Records with no such row, or
    whose row deletes the code, are dropped.  Each record matches at most one interval.
    """
    intervals = class_label_history(class_rows, key, value).where(F.col("label").isNotNull())
    dim = intervals.select(
        F.col(key).alias("_lk_code"), "valid_from", "valid_to", F.col("label").alias("_lk_label"),
    )
    t = F.col(time_col)
    cond = (
        (records[on] == dim["_lk_code"])
        & (t >= dim["valid_from"])
        & (dim["valid_to"].isNull() | (t < dim["valid_to"]))
    )
    joined = records.join(dim, cond, "inner")
    return joined.select(*[F.col("_lk_label").alias(c) if c == on else F.col(c) for c in records.columns])


def enrich_misses(records: DataFrame, labels: DataFrame, on: str = "swiss10Class", key: str = "abrev") -> DataFrame:
    """Records per class text that the label join drops, with their first time."""
    dim = labels.select(F.col(key).alias("_lk_code"))
    missed = records.join(dim, records[on] == dim["_lk_code"], "left_anti")
    return missed.groupBy(on).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"))


def incrementing_scan(class_rows: DataFrame, after: int | None = None, id_col: str = "id") -> DataFrame:
    """Rows with an id above ``after`` (all when None), as an id-incrementing copier sees them.

    The source holds one row per id: the first copy (smallest ts).  Updates
    and deletes in place are not seen.  ``next_after`` on every row is the
    greatest id returned, the mark for the following run.
    """
    source = class_rows.groupBy(id_col).agg(
        F.min_by(F.struct("abrev", "full_text"), F.col("ts")).alias("_row")
    )
    if after is not None:
        source = source.where(F.col(id_col) > F.lit(after))
    rows = source.select(id_col, F.col("_row.abrev").alias("abrev"), F.col("_row.full_text").alias("full_text"))
    return rows.withColumn("next_after", rows.agg(F.max(id_col)).scalar())
