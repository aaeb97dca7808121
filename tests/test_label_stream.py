"""The label stream against a plain-Python lookup, however its two inputs arrive.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from loopwise.schemas import CLASS_ROWS, TRAFFIC_RECORDS
from loopwise.streaming.labels import finish_labels, label_stream, published_labels


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


CLASSES = [
    (1, "CAR", "Car", at(2)), (2, "VAN", "Van", at(2)), (3, "CAR", "Automobile", at(20)), (4, "CAR", "Saloon", at(20)),
    (5, None, "No code", at(21)), (6, "VAN", None, at(30)), (7, "VAN", "Delivery van", at(40)), (8, "car", "Lower case", at(50)),
]
RECORDS = [(offset, part, "S1", at(hour), 1, 2, offset, code) for offset, (part, hour, code) in enumerate(
    (part, hour, code) for part in (0, 1) for hour in (1, 2, 19.9, 20, 25, 30, 35, 40, 49, 50, 60) for code in ("CAR", "VAN", "BUS", None))]
RECORDS.append((900, 0, "S1", None, 1, 2, 3, "CAR"))


def labelled(records):
    out = []
    for r in records:
        rows = [c for c in CLASSES if r[3] and c[1] is not None and c[1] == r[7] and c[3] <= r[3]]
        label = max(rows, key=lambda c: (c[3], c[0]))[2] if rows else None
        if label is not None:
            out.append((r[1], r[0], label))
    return sorted(out)


@pytest.mark.parametrize("order", ["records first", "classes first", "mixed"])
def test_labels_do_not_depend_on_arrival(spark, tmp_path, order):
    folder = str(tmp_path)
    records = [RECORDS[i::3] + RECORDS[:5] for i in range(3)]  # Some arrive three times.
    deliveries = {
        "records first": [(records[0] + records[1], []), (records[2], CLASSES[:4]), ([], CLASSES[4:])],
        "classes first": [([], CLASSES), (records[2], []), (records[0] + records[1], [])],
        "mixed": [(records[1], CLASSES[:2]), (records[0], CLASSES[2:6]), (records[2], CLASSES[6:])],
    }[order]
    for name, schema in (("records", TRAFFIC_RECORDS), ("classes", CLASS_ROWS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}")
    seen, earlier = [], set()
    for new, classes in deliveries:
        for name, rows, schema in (("records", new, TRAFFIC_RECORDS), ("classes", classes, CLASS_ROWS)):
            if rows:
                spark.createDataFrame(rows, schema).select(*schema.fieldNames()).write.mode("append").parquet(f"{folder}/{name}")
        # Each run starts anew from the checkpoint.
        label_stream(spark, f"{folder}/records", f"{folder}/classes", f"{folder}/out", f"{folder}/checkpoint")
        seen += classes
        now = max((c[3] for c in seen), default=at(0))
        rows = {tuple(r) for r in published_labels(spark, f"{folder}/out").collect()}
        assert earlier <= rows and all(r[3].astimezone(dt.timezone.utc) < now for r in rows)
        earlier = rows
    finish_labels(spark, f"{folder}/out")
    finish_labels(spark, f"{folder}/out")
    got = published_labels(spark, f"{folder}/out").select("log_partition", "record_offset", "swiss10Class")
    assert sorted(map(tuple, got.collect())) == labelled(RECORDS)
