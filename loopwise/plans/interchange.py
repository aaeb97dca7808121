"""Jobs over framed Avro topic dumps (``avro_frames``, ``schema_versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.operators import interchange
from loopwise.plans.records import log, records
from loopwise.session import new_run_dir
from loopwise.sinks import store
from loopwise.sources.tables import read_table


def frames(spark: SparkSession, root: str) -> DataFrame:
    """The dumped topic frames."""
    return read_table(spark, root, "avro_frames")


def registry(spark: SparkSession, root: str) -> DataFrame:
    """The writer schemas of the registry."""
    return read_table(spark, root, "schema_versions")


def avro_export(spark: SparkSession, root: str, schema_id: int = 1) -> DataFrame:
    """Detection records exported as keyed framed Avro values, written as a topic dump."""
    target = new_run_dir(spark, "avro_export") + "/traffic"
    encoded = interchange.avro_encode(log(spark, root), schema_id).select(
        "log_partition", "record_offset", F.col("collector").alias("record_key"), "value", "ts"
    )
    store.append_once(encoded, target, 0)
    return store.read_committed(spark, target).drop("batch_id")


def avro_encode(spark: SparkSession, root: str, schema_id: int = 1) -> DataFrame:
    """Framed Avro value of every detection row (repeated rows included)."""
    return interchange.avro_encode(records(spark, root), schema_id).select(
        "record_offset", "log_partition", "collector", "value"
    )


def avro_import(spark: SparkSession, root: str) -> DataFrame:
    """Typed detections from the dumped detection frames; undecodable frames are
    quarantined with a reason, decoded rows written as a table."""
    run = new_run_dir(spark, "avro_import")
    f, reg = frames(spark, root), registry(spark, root)
    store.append_once(interchange.frame_quarantine(f.where(F.col("topic") == "traffic"), reg), f"{run}/quarantine", 0)
    store.append_once(interchange.avro_import(f, reg), f"{run}/detections", 0)
    return store.read_committed(spark, f"{run}/detections").drop("batch_id")


def avro_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded fields of every decodable frame of both dumped topics."""
    return interchange.avro_decode(frames(spark, root), registry(spark, root))


def frame_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every dumped frame that cannot be decoded, with the first reason."""
    return interchange.frame_quarantine(frames(spark, root), registry(spark, root))


def schema_usage(spark: SparkSession, root: str) -> DataFrame:
    """Frames per topic and writer schema id."""
    return interchange.schema_usage(frames(spark, root))


def averages_changelog_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current averages table folded from the dumped averages changelog."""
    return interchange.averages_changelog_latest(frames(spark, root), registry(spark, root))
