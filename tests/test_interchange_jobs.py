"""Import jobs over the dumped frames against a plain-Python decoding of the same frames."""

from __future__ import annotations

import struct

import pyarrow.parquet as pq
import pytest

from loopwise.functions.avro import decode_body
from loopwise.plans import interchange
from tests.compare import spark_rows


def _frames(root):
    registry = {r["schema_id"]: r for r in pq.read_table(f"{root}/schema_versions.parquet").to_pylist()}
    seen = {}
    for r in pq.read_table(f"{root}/avro_frames.parquet").to_pylist():
        seen.setdefault((r["topic"], r["log_partition"], r["record_offset"]), r)
    out = []
    for r in seen.values():
        v = r["value"]
        rec, sid = None, None
        if v is not None and len(v) >= 5:
            sid = struct.unpack(">i", v[1:5])[0]
            if v[0] == 0 and sid in registry:
                rec = decode_body(v[5:], registry[sid]["schema_text"])
        out.append(dict(r, rec=rec, sid=sid, subject=registry[sid]["subject"] if sid in registry else None))
    return out


@pytest.fixture(scope="module", params=["small_root", "odd_root"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, _frames(root)


def test_avro_import_matches_python(spark, case):
    root, frames = case
    expected = {
        (f["log_partition"], f["record_offset"]): (f["record_key"], f["sid"], f["rec"]["headway"], f["rec"]["gap"],
                                                   f["rec"]["length"], f["rec"]["swiss10class"], f["rec"].get("direction"))
        for f in frames if f["topic"] == "traffic" and f["rec"] is not None and f["subject"] == "traffic-value"
    }
    got = {(r["log_partition"], r["record_offset"]): (r["collector"], r["schema_id"], r["headway"], r["gap"],
                                                      r["length"], r["swiss10Class"], r["direction"])
           for r in interchange.avro_import(spark, root).collect()}
    assert got == expected


def test_averages_changelog_latest_matches_python(spark, case):
    root, frames = case
    best = {}
    for f in frames:
        if f["topic"] != "traffic-SWISS10_PW_avg" or f["record_key"] is None:
            continue
        if f["value"] is not None and f["rec"] is None:
            continue  # undecodable: skipped
        order = (f["ts"], f["log_partition"], f["record_offset"])
        if f["record_key"] not in best or order > best[f["record_key"]][0]:
            best[f["record_key"]] = (order, f)
    expected = {}
    for key, (_, f) in best.items():
        if f["value"] is None:
            continue
        rec = f["rec"]
        expected[key] = (rec.get("average_headway"), rec.get("average_gap"), rec.get("average_length"))
    got = {r["collector"]: (r["average_headway"], r["average_gap"], r["average_length"])
           for r in interchange.averages_changelog_latest(spark, root).collect()}
    assert got == expected


def test_export_decodes_back_to_the_records(spark, small_root):
    from loopwise.plans import records
    exported = interchange.avro_export(spark, small_root)
    text = pq.read_table(f"{small_root}/schema_versions.parquet").to_pylist()[0]["schema_text"]
    decoded = []
    for r in exported.collect():
        rec = decode_body(bytes(r["value"])[5:], text)
        decoded.append((r["log_partition"], r["record_offset"], rec["headway"], rec["gap"], rec["length"],
                        rec["swiss10class"]))
    expected = records.log(spark, small_root).select(
        "log_partition", "record_offset", "headway", "gap", "length", "swiss10Class")
    from collections import Counter
    assert Counter(decoded) == spark_rows(expected)
