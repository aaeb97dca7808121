"""Avro framing: golden bodies, decode-after-encode round trips and frame reasons."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from loopwise.functions.avro import decode_body
from loopwise.operators import interchange

DETECTION_V1 = ('{"type": "record", "name": "Detection", "fields": [{"name": "headway", "type": "int"}, '
                '{"name": "gap", "type": "int"}, {"name": "length", "type": "int"}, '
                '{"name": "swiss10Class", "type": "string"}]}')
AVERAGES = ('{"type": "record", "name": "Averages", "fields": ['
            '{"name": "AVERAGE_HEADWAY", "type": ["null", "double"], "default": null}, '
            '{"name": "AVERAGE_GAP", "type": ["null", "double"], "default": null}, '
            '{"name": "AVERAGE_LENGTH", "type": ["null", "double"], "default": null}]}')
REGISTRY = [(1, "traffic-value", 1, DETECTION_V1), (4, "traffic-SWISS10_PW_avg-value", 1, AVERAGES)]
REGISTRY_SCHEMA = "schema_id int, subject string, version int, schema_text string"

# Body hex of known detections (values made up for the test).
GOLDEN = [
    ((16, 13, 621, "SWISS10_PW"), "201ada0914535749535331305f5057"),
    ((0, -1, 64, ""), "0001800100"),
    ((2147483647, -2147483648, 63, "Anhänger"), "feffffff0fffffffff0f7e12416e68c3a46e676572"),
]


def _detections(spark, values):
    return spark.createDataFrame(values, "headway int, gap int, length int, swiss10Class string")


def test_golden_bodies(spark):
    df = interchange.avro_encode(_detections(spark, [v for v, _ in GOLDEN]), schema_id=1)
    got = {(r["headway"], r["gap"], r["length"], r["swiss10Class"]): bytes(r["value"]).hex()
           for r in df.collect()}
    for values, body in GOLDEN:
        assert got[values] == "0000000001" + body


def test_round_trip(spark):
    values = [(i * 7919 - 50000, -i, i % 3000, f"SWISS10_{i % 11}é") for i in range(500)]
    values += [(2147483647, -2147483648, 0, ""), (-1, 1, 63, "x" * 300)]
    encoded = interchange.avro_encode(_detections(spark, values), schema_id=1)
    for row in encoded.collect():
        rec = decode_body(bytes(row["value"])[5:], DETECTION_V1)
        assert (rec["headway"], rec["gap"], rec["length"], rec["swiss10class"]) == tuple(row[:4])


def test_frame_reasons(spark):
    good = bytes.fromhex("0000000001201ada0914535749535331305f5057")
    # averages record: headway present (union branch 1, double 1.5), gap and length null
    avg = bytes.fromhex("0000000004") + b"\x02" + struct.pack("<d", 1.5) + b"\x00\x00"
    frames = [
        ("traffic", 0, 1, "A", good),
        ("traffic", 0, 2, "A", None),
        ("traffic", 0, 3, "A", b"\x00\x00"),
        ("traffic", 0, 4, "A", b"\x01" + good[1:]),
        ("traffic", 0, 5, "A", bytes.fromhex("0000000007") + good[5:]),
        ("traffic", 0, 6, "A", good[:-2]),
        ("traffic", 0, 7, "A", good + b"\x00"),
        ("traffic-SWISS10_PW_avg", 0, 8, "A", avg),
        ("traffic", 0, 1, "A", good),
    ]
    df = spark.createDataFrame(
        [(t, p, o, k, v, None) for t, p, o, k, v in frames],
        "topic string, log_partition int, record_offset bigint, record_key string, value binary, ts timestamp",
    )
    reg = spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA)
    bad = {r["record_offset"]: (r["reason"], r["schema_id"])
           for r in interchange.frame_quarantine(df, reg).collect()}
    assert bad == {2: ("tombstone", None), 3: ("short", None), 4: ("bad_magic", 1),
                   5: ("unknown_schema", 7), 6: ("bad_body", 1), 7: ("bad_body", 1)}
    ok = {r["record_offset"]: r for r in interchange.avro_decode(df, reg).collect()}
    assert sorted(ok) == [1, 8]
    assert (ok[1]["headway"], ok[1]["gap"], ok[1]["length"], ok[1]["swiss10Class"]) == (16, 13, 621, "SWISS10_PW")
    assert (ok[8]["average_headway"], ok[8]["average_gap"], ok[8]["average_length"]) == (1.5, None, None)
    usage = {(r["topic"], r["schema_id"]): r["n"] for r in interchange.schema_usage(df).collect()}
    assert usage[("traffic", 1)] == 4 and usage[("traffic", None)] == 2


def test_values_that_no_column_holds_are_bad_bodies(spark):
    wide = '{"type": "record", "name": "Wide", "fields": [{"name": "headway", "type": ["long", "string"]}]}'
    # Bodies made up for the test: 16, 2**31 - 1, 2**31 and the text "16".
    bodies = {1: "0020", 2: "00feffffff0f", 3: "008080808010", 4: "02043136"}
    df = spark.createDataFrame([("traffic", 0, o, "A", bytes.fromhex("0000000009" + b), None) for o, b in bodies.items()],
                               "topic string, log_partition int, record_offset bigint, record_key string, value binary, ts timestamp")
    reg = spark.createDataFrame([(9, "traffic-value", 1, wide)], REGISTRY_SCHEMA)
    assert {r["record_offset"]: r["headway"] for r in interchange.avro_decode(df, reg).collect()} == {1: 16, 2: 2 ** 31 - 1}
    assert {(r["record_offset"], r["reason"]) for r in interchange.frame_quarantine(df, reg).collect()} == {
        (3, "bad_body"), (4, "bad_body")}


def test_dumped_frames_decode_or_are_quarantined_once(spark, small_root):
    from loopwise.plans import interchange as jobs
    frames = jobs.frames(spark, small_root).dropDuplicates(["topic", "log_partition", "record_offset"]).count()
    assert jobs.avro_decode(spark, small_root).count() + jobs.frame_quarantine(spark, small_root).count() == frames
    decoded = jobs.avro_decode(spark, small_root).where(F.col("topic") == "traffic")
    assert decoded.where(F.col("headway").isNull()).count() == 0
