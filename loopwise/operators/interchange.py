"""Bulk import and export of framed Avro topic dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.avro import (
    decode_bodies,
    frame,
    int_hex,
    schema_id_of,
    string_hex,
)
from loopwise.operators.dedup import log_records
from loopwise.schemas import FRAME_POSITION
from loopwise.sources.tables import spread_for_cpu

# Reasons a dumped frame cannot be decoded, in the order they are checked.
FRAME_REASONS = ["tombstone", "short", "bad_magic", "unknown_schema", "bad_body"]
DETECTION_SUBJECT = "traffic-value"


def detection_body_hex(df: DataFrame) -> F.Column:
    """Hex of the Avro body of (headway int, gap int, length int, swiss10Class string)."""
    return F.concat(int_hex(F.col("headway")), int_hex(F.col("gap")), int_hex(F.col("length")),
                    string_hex(F.col("swiss10Class")))


def avro_encode(df: DataFrame, schema_id: int = 1) -> DataFrame:
    """Add ``value``: the framed Avro value of each row's detection fields."""
    return df.withColumn("value", frame(schema_id, detection_body_hex(df)))


def checked_frames(frames: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """One row per dumped frame with ``schema_id``, the decoded fields and ``reason``
    (first failing check, null when the frame decodes).

    Only frames whose
    header is valid and whose schema is known are handed to the body decoder.
    """
    registry = schema_versions.select(
        F.col("schema_id").alias("_sv_id"), F.col("subject").alias("_sv_subject"),
        F.col("schema_text").alias("_sv_text"),
    )
    base = log_records(frames, FRAME_POSITION).withColumn("schema_id", schema_id_of(F.col("value")))
    joined = base.join(registry, base["schema_id"] == registry["_sv_id"], "left")
    size = F.octet_length("value")
    header_ok = F.col("value").isNotNull() & (size >= 5) & (F.substring("value", 1, 1) == F.unhex(F.lit("00")))
    body = F.when(header_ok & F.col("_sv_text").isNotNull(), F.expr("substring(value, 6)"))
    decoded = spread_for_cpu(joined).withColumn("_dec", decode_bodies(body, F.col("_sv_text")))
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(size < 5, F.lit("short"))
        .when(F.substring("value", 1, 1) != F.unhex(F.lit("00")), F.lit("bad_magic"))
        .when(F.col("_sv_text").isNull(), F.lit("unknown_schema"))
        .when(~F.coalesce(F.col("_dec.ok"), F.lit(False)), F.lit("bad_body"))
    )
    return decoded.withColumn("reason", reason).withColumnRenamed("_sv_subject", "subject")


def avro_decode(frames: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Decodable frames of any topic with detection and average fields (null where the
    writer schema lacks them)."""
    ok = checked_frames(frames, schema_versions).where(F.col("reason").isNull())
    return ok.select(
        "topic", "log_partition", "record_offset", "record_key", "schema_id",
        F.col("_dec.headway").alias("headway"), F.col("_dec.gap").alias("gap"),
        F.col("_dec.length").alias("length"), F.col("_dec.swiss10class").alias("swiss10Class"),
        F.col("_dec.direction").alias("direction"),
        F.col("_dec.average_headway").alias("average_headway"),
        F.col("_dec.average_gap").alias("average_gap"),
        F.col("_dec.average_length").alias("average_length"),
    )


def frame_quarantine(frames: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Frames that cannot be decoded, with the first failing reason."""
    bad = checked_frames(frames, schema_versions).where(F.col("reason").isNotNull())
    return bad.select("topic", "log_partition", "record_offset", "record_key", "schema_id", "reason")


def avro_import(frames: DataFrame, schema_versions: DataFrame, topic: str = "traffic",
                subject: str = DETECTION_SUBJECT) -> DataFrame:
    """Typed detection rows from the decodable frames of ``topic`` written with a
    detection schema; the key becomes the collector (null kept)."""
    ok = checked_frames(frames.where(F.col("topic") == topic), schema_versions)
    ok = ok.where(F.col("reason").isNull() & (F.col("subject") == subject))
    return ok.select(
        "log_partition", "record_offset", F.col("record_key").alias("collector"), "ts", "schema_id",
        F.col("_dec.headway").alias("headway"), F.col("_dec.gap").alias("gap"),
        F.col("_dec.length").alias("length"), F.col("_dec.swiss10class").alias("swiss10Class"),
        F.col("_dec.direction").alias("direction"),
    )


def schema_usage(frames: DataFrame) -> DataFrame:
    """Frames per topic and writer schema id (null for null or short values), with the latest time."""
    base = log_records(frames, FRAME_POSITION)
    return base.groupBy("topic", schema_id_of(F.col("value")).alias("schema_id")).agg(
        F.count(F.lit(1)).alias("n"), F.max("ts").alias("last_ts")
    )


def averages_changelog_latest(frames: DataFrame, schema_versions: DataFrame,
                              topic: str = "traffic-SWISS10_PW_avg") -> DataFrame:
    """Fold the averages changelog into the current table.

    Per key the latest decodable record (by ts, then partition, then offset)
    wins; a winning tombstone removes the key; undecodable records are skipped.
    """
    checked = checked_frames(frames.where((F.col("topic") == topic) & F.col("record_key").isNotNull()),
                             schema_versions)
    usable = checked.where(F.col("reason").isNull() | (F.col("reason") == "tombstone"))
    order = F.struct("ts", "log_partition", "record_offset")
    last = usable.groupBy("record_key").agg(
        F.max_by(F.struct(
            F.coalesce(F.col("reason") == "tombstone", F.lit(False)).alias("deleted"),
            F.col("_dec.average_headway").alias("average_headway"),
            F.col("_dec.average_gap").alias("average_gap"),
            F.col("_dec.average_length").alias("average_length"),
        ), order).alias("_last")
    )
    return last.where(~F.col("_last.deleted")).select(
        F.col("record_key").alias("collector"),
        "_last.average_headway", "_last.average_gap", "_last.average_length",
    )
