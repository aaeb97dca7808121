"""Declared schemas and fixed vocabularies of the detection data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Integer fields of a raw detection object.
DETECTION_INT_FIELDS = [
    "seqnum", "occupancy", "headway", "gap", "length", "status", "clockID", "srcTimeUtcOffset",
]
# Epoch-millisecond times that a raw detection carries as text.
DETECTION_TIME_FIELDS = ["effectiveTime", "rcvTime", "srcTime"]
# Text fields of a raw detection object (class code, direction, protocol, qualifiers).
DETECTION_TEXT_FIELDS = [
    "swiss10Class", "direction", "protType", "subMsDiscriminator",
    "classType", "seqnumType", "occupancyType", "headwayType", "gapType",
    "lengthType", "statusType", "directionType",
]
# The nested station id {id, sub {id, ...}}.
DETECTION_UID_FIELD = "uID"

# All 24 top-level keys a detection line may carry.
DETECTION_FIELDS = (
    DETECTION_TIME_FIELDS[:1]
    + DETECTION_INT_FIELDS
    + DETECTION_TIME_FIELDS[1:]
    + DETECTION_TEXT_FIELDS
    + [DETECTION_UID_FIELD]
)

# Fields an accepted detection must carry with a non-null value.
REQUIRED_FIELDS = ["headway", "gap", "length", "swiss10Class"]

# Order of the flat columns produced by parse_detections.
PARSED_FIELD_ORDER = (
    ["seqnum", "occupancy", "headway", "gap", "length", "status", "clockID", "srcTimeUtcOffset"]
    + ["effectiveTime", "rcvTime", "srcTime"]
    + DETECTION_TEXT_FIELDS
)

# The ten vehicle class codes of the 10-class scheme; PW is the passenger car.
CLASS_CODES = [
    "SWISS10_BUS", "SWISS10_MR", "SWISS10_PW", "SWISS10_PWA", "SWISS10_LFW",
    "SWISS10_LFWA", "SWISS10_LFWAL", "SWISS10_LKW", "SWISS10_LZ", "SWISS10_SZ",
]
PASSENGER_CAR = "SWISS10_PW"
HEAVY_CLASSES = ["SWISS10_BUS", "SWISS10_LKW", "SWISS10_LZ", "SWISS10_SZ"]
TOPIC_PREFIX = "traffic-"
PASSENGER_CAR_TOPIC = TOPIC_PREFIX + PASSENGER_CAR
HEARTBEAT_MARKER = "alive"

FEED_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("collector", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TRAFFIC_RECORDS = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("collector", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("headway", T.IntegerType()),
    T.StructField("gap", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("swiss10Class", T.StringType()),
])

AVRO_FRAMES = T.StructType([
    T.StructField("record_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

CLASS_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("abrev", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

SCHEMA_VERSIONS = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_text", T.StringType()),
])

# Files that delivered the records of a range of offsets, both ends included.
RECORD_SEGMENTS = T.StructType([
    T.StructField("segment_id", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "feed_lines": FEED_LINES,
    "traffic_records": TRAFFIC_RECORDS,
    "avro_frames": AVRO_FRAMES,
    "class_rows": CLASS_ROWS,
    "schema_versions": SCHEMA_VERSIONS,
    "record_segments": RECORD_SEGMENTS,
}

# Position columns that identify one log record; rows equal in them are copies.
FEED_POSITION = ["log_partition", "seq"]
RECORD_POSITION = ["log_partition", "record_offset"]
FRAME_POSITION = ["topic", "log_partition", "record_offset"]

DETECTION_COLUMNS = ["log_partition", "seq", "collector", "ts", "headway", "gap", "length", "swiss10Class"]
RECORD_COLUMNS = [
    "log_partition", "record_offset", "collector", "ts", "headway", "gap", "length", "swiss10Class",
]
