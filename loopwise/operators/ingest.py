"""Feed ingest: from raw captured feed lines to typed detection records.

All steps are narrow (per-row) except the de-duplication of replayed capture
rows, which shuffles only the small typed columns of accepted lines: lines are
parsed where they are read, and the long line text never crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.feedjson import with_feed_parse
from loopwise.schemas import (
    DETECTION_COLUMNS,
    FEED_POSITION,
    HEARTBEAT_MARKER,
    PARSED_FIELD_ORDER,
)
from loopwise.schemas import TRAFFIC_RECORDS


def feed_scan(lines: DataFrame, collectors: list[str] | None = None) -> DataFrame:
    """Feed lines of the chosen collectors (exact id match); all when ``collectors`` is None."""
    if collectors is None:
        return lines
    return lines.where(F.col("collector").isin(list(collectors)))


def drop_heartbeats(lines: DataFrame, marker: str = HEARTBEAT_MARKER, line_col: str = "line") -> DataFrame:
    """Drop lines containing ``marker`` anywhere (case-sensitive), before any parsing.

    Null lines are dropped as well.  The test is a plain substring test, so a
    detection that carries ``keepalive`` in a text field is dropped too.
    """
    line = F.col(line_col)
    return lines.where(line.isNotNull() & ~line.contains(marker))


def distinct_positions(df: DataFrame, position: list[str] = FEED_POSITION) -> DataFrame:
    """One row per log position.  Rows sharing a position are identical copies, so
    any one is kept; map-side partial aggregation collapses copies before the shuffle."""
    return df.dropDuplicates(position)


def with_feed_checks(spark: SparkSession, lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, list[str]]:
    """Add ``reason`` (first failing check or null), ``well_formed``, the typed flat
    fields and ``uid_id`` to each feed row; also return the field column names."""
    return with_feed_parse(spark, lines, line_col), PARSED_FIELD_ORDER + ["uid_id"]


def accepted_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Feed rows that make a complete, valid detection, with their typed fields."""
    checked, _ = with_feed_checks(spark, lines)
    return checked.where(F.col("reason").isNull())


def skip_invalid(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The accepted input rows, unchanged, one per log position."""
    out = accepted_lines(spark, lines).select(*lines.columns)
    return distinct_positions(out)


def parse_detections(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Typed fields of every well-formed line, one row per log position.

    No heartbeat test and no required-field test here: absent fields are null.
    A heartbeat still fails, because ``alive`` is not a detection field.
    """
    checked, names = with_feed_checks(spark, lines)
    out = checked.where(F.col("well_formed")).select("log_partition", "seq", "collector", *names)
    return distinct_positions(out)


def project_detection(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Accepted detections reduced to the four kept fields and the log envelope.

    No unit conversion; status and direction do not filter.  One row per position.
    """
    out = accepted_lines(spark, lines).select(*DETECTION_COLUMNS)
    return distinct_positions(out)


def key_and_stamp(detections: DataFrame, key_col: str = "collector", time_col: str | None = "ts") -> DataFrame:
    """Key each detection by the configured collector and stamp it with its
    ingestion time in epoch milliseconds; the payload's own id and times are ignored.

    With ``time_col`` None the records are stamped with the current time, as a
    live capture would; replays pass the stored ingestion time instead.
    """
    stamp = F.current_timestamp() if time_col is None else F.col(time_col)
    return detections.select(
        "log_partition", "seq",
        F.col(key_col).alias("record_key"),
        F.unix_millis(stamp).alias("ts_ms"),
    )


def identified_lines(checked: DataFrame) -> DataFrame:
    """Parsed lines of text captures, whose only identity is their text: ``line_digest`` stands for it,
    and ``ts`` is the payload's receive time."""
    received = F.when(F.col("rcvTime").rlike(r"\A[0-9]{1,14}\z"), F.col("rcvTime").try_cast("bigint"))
    return checked.select("collector", "seqnum", F.timestamp_millis(received).alias("ts"), "headway", "gap", "length",
                          "swiss10Class", F.unhex(F.sha2("line", 256)).alias("line_digest"), "reason")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of per-collector detection feeds by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), feeds)


def reject_audit(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every feed position the ingest does not accept, with its line and first failing reason."""
    checked, _ = with_feed_checks(spark, lines)
    out = checked.where(F.col("reason").isNotNull()).select(
        "log_partition", "seq", "collector", "ts", "line", "reason"
    )
    return distinct_positions(out)


def recovered_rejects(spark: SparkSession, quarantine: DataFrame, new_fields: Sequence[str]) -> DataFrame:
    """Detections from quarantined lines that were rejected only for having ``new_fields``."""
    unknown = quarantine.where(F.col("reason") == "unknown_field").drop("reason")
    checked = with_feed_parse(spark, unknown, ignored_fields=new_fields)
    return distinct_positions(checked.where(F.col("reason").isNull()).select(*DETECTION_COLUMNS))


def line_flags(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per feed row: position, collector, ts, whether it is a heartbeat and whether
    it is an accepted detection (small columns, ready for counting)."""
    checked, _ = with_feed_checks(spark, lines)
    heartbeat: Column = F.coalesce(F.col("line").contains(HEARTBEAT_MARKER), F.lit(False))
    return checked.select(
        "log_partition", "seq", "collector", "ts",
        heartbeat.alias("is_heartbeat"),
        F.col("reason").isNull().alias("is_detection"),
    )


def merge_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every per-collector feed stored as ``folder/collector=<id>/`` in one scan.

    Reading the folder is the union of all feeds, with the collector restored
    from the folder name; duplicates are kept.
    """
    return spark.read.schema(TRAFFIC_RECORDS).option("basePath", folder).parquet(folder)
