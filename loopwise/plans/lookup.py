"""Jobs over the class dimension (``class_rows``) and label enrichment."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopwise.functions.timekeys import utc_hour_start
from loopwise.operators import lookup
from loopwise.plans.records import log
from loopwise.schemas import RECORD_COLUMNS
from loopwise.session import new_run_dir
from loopwise.sinks import store
from loopwise.sources.tables import read_table


def class_rows(spark: SparkSession, root: str) -> DataFrame:
    """The copied class table rows."""
    return read_table(spark, root, "class_rows")


def labels(spark: SparkSession, root: str) -> DataFrame:
    """Current label per class code after all class rows."""
    return lookup.latest_by_key(class_rows(spark, root))


def class_label_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Detections with the class code replaced by its current label, written to the
    ``traffic_replaced`` topic.  The class table is loaded (folded) before the join."""
    run = new_run_dir(spark, "class_label_enrich")
    store.append_once(labels(spark, root), f"{run}/class_table", 0)
    current = store.read_committed(spark, f"{run}/class_table").drop("batch_id")
    enriched = lookup.lookup_replace(log(spark, root), current)
    store.append_once(enriched, f"{run}/traffic_replaced", 0)
    return store.read_committed(spark, f"{run}/traffic_replaced").drop("batch_id").select(*RECORD_COLUMNS)


def lookup_replace(spark: SparkSession, root: str) -> DataFrame:
    """Inner lookup of each record's code in the folded code-to-label table."""
    return lookup.lookup_replace(log(spark, root), labels(spark, root))


def class_label_enrich_asof(spark: SparkSession, root: str) -> DataFrame:
    """Detections labelled with the label current at their own time."""
    return lookup.lookup_replace_asof(log(spark, root), class_rows(spark, root))


def class_dimension_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Class rows above the last copied id, published to ``traffic.swiss_10`` in ``target``.

    The greatest copied id is saved there as ``next_after``.  A later run on
    the same target goes on after it and returns only newer rows; without a
    target each run starts anew.
    """
    target = target or new_run_dir(spark, "class_dimension_load")
    done = store.committed_ids(spark, f"{target}/mark")
    run = max(done, default=-1) + 1
    after = store.read_committed(spark, f"{target}/mark").agg(F.max("next_after")).first()[0] if done else None
    store.append_once(lookup.incrementing_scan(class_rows(spark, root), after), f"{target}/traffic.swiss_10", run)
    out = store.read_committed(spark, f"{target}/traffic.swiss_10").where(F.col("batch_id") == run)
    store.write_batch(out.agg(F.max("next_after").alias("next_after")), f"{target}/mark", run)
    return out.select("id", "abrev", "full_text", "next_after")


def rekey_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Class rows as a changelog keyed by code."""
    return lookup.rekey_dimension(class_rows(spark, root))


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The class table: last label per code; a null label deletes the code."""
    return labels(spark, root)


def class_label_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each class label."""
    return lookup.class_label_history(class_rows(spark, root))


def enrich_misses(spark: SparkSession, root: str) -> DataFrame:
    """Detections per class text that the label join drops."""
    return lookup.enrich_misses(log(spark, root), labels(spark, root))


def labelled_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly detections per collector and class label."""
    enriched = lookup.lookup_replace(log(spark, root), labels(spark, root))
    return enriched.groupBy("collector", utc_hour_start("ts").alias("hour_start"),
                            F.col("swiss10Class").alias("label")).agg(F.count(F.lit(1)).alias("n"))


@F.pandas_udf(T.BooleanType())
def _differs_from_nfc(text: pd.Series) -> pd.Series:
    """True where the text is not in Unicode NFC form (Spark has no normalisation function)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s) != s)


def label_text_audit(spark: SparkSession, root: str) -> DataFrame:
    """Class rows whose code or label would silently break exact lookups."""
    rows = class_rows(spark, root)
    padded = r"(?U)^\s|\s$"
    code, label = F.col("abrev"), F.col("full_text")
    flags = rows.select(
        "id", "ts",
        code.isNull().alias("null_code"),
        F.coalesce(code.rlike(padded), F.lit(False)).alias("padded_code"),
        F.coalesce(code != F.upper(code), F.lit(False)).alias("lower_code"),
        label.isNull().alias("null_label"),
        F.coalesce(label.rlike(padded), F.lit(False)).alias("padded_label"),
        F.coalesce(_differs_from_nfc(label), F.lit(False)).alias("non_nfc_label"),
    )
    any_flag = F.col("null_code") | F.col("padded_code") | F.col("lower_code") | F.col("null_label") \
        | F.col("padded_label") | F.col("non_nfc_label")
    return flags.where(any_flag)
