"""Routing detections to per-class topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.operators.dedup import log_records
from loopwise.schemas import PASSENGER_CAR_TOPIC, TOPIC_PREFIX


def route_by_class(records: DataFrame, by: str = "swiss10Class", prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Tag every row, unchanged, with ``topic`` = prefix + class text exactly as sent."""
    return records.withColumn("topic", F.concat(F.lit(prefix), F.col(by)))


def class_dispatch(records: DataFrame, by: str = "swiss10Class", prefix: str = TOPIC_PREFIX) -> DataFrame:
    """One row per log record with the topic of its class; the topics partition the records."""
    return route_by_class(log_records(records), by, prefix)


# Topics are stored in folders named by a hash, as class texts can be of any length.
TOPIC_FOLDER = "topic_folder"


def in_topic_order(routed: DataFrame) -> DataFrame:
    """Routed records ready to be written by ``TOPIC_FOLDER``, sorted across all files."""
    order = [TOPIC_FOLDER, "log_partition", "record_offset"]
    return routed.withColumn(TOPIC_FOLDER, F.md5("topic")).repartitionByRange(*order).sortWithinPartitions(*order)


def log_scan(routed: DataFrame, topic: str = PASSENGER_CAR_TOPIC) -> DataFrame:
    """Records of one routed topic; in a store with ``TOPIC_FOLDER`` only its folder is read."""
    if TOPIC_FOLDER in routed.columns:
        routed = routed.where(F.col(TOPIC_FOLDER) == F.md5(F.lit(topic))).drop(TOPIC_FOLDER)
    return routed.where(F.col("topic") == topic).drop("topic")
