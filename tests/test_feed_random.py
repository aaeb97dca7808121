"""Randomly generated feed lines (made up for the test): the Spark parser and the
plain-Python reader agree on every line."""

from __future__ import annotations

import json
import random

import pytest

from loopwise.operators import ingest
from loopwise.schemas import DETECTION_INT_FIELDS, DETECTION_TEXT_FIELDS, DETECTION_TIME_FIELDS
from tests.feed_reference import read_line

FIELDS = ["seqnum", "headway", "gap", "length", "status"]


def _value(rng: random.Random, kind: str):
    pick = rng.random()
    if kind == "int":
        choices = [
            lambda: rng.randint(-5000, 50000),
            lambda: str(rng.randint(0, 9999)),
            lambda: round(rng.uniform(-100, 10000), rng.randint(1, 3)),
            lambda: rng.choice([2147483647, -2147483648, 2147483648, 3000000000, -2147483649]),
            lambda: rng.choice(["x", "", "12a", "1e3", " 7 "]),
            lambda: rng.choice([True, False]),
            lambda: None,
            lambda: {"v": 1},
            lambda: [1, 2],
        ]
        weights = [40, 10, 8, 5, 5, 3, 5, 2, 2]
    else:
        choices = [
            lambda: rng.choice(["SWISS10_PW", "SWISS10_LKW", "swiss10_pw", " SWISS10_PW", "", "OTHER"]),
            lambda: rng.randint(0, 99),
            lambda: None,
            lambda: {"id": "M1"},
            lambda: ["a"],
            lambda: rng.choice(["{not an object", "[x]", "éé́", "quote\"inside"]),
            lambda: rng.choice([True, 1.5]),
        ]
        weights = [50, 5, 8, 3, 3, 5, 3]
    del pick
    return rng.choices(choices, weights)[0]()


def _line(rng: random.Random) -> str | None:
    if rng.random() < 0.02:
        return None
    pairs = []
    for name in DETECTION_INT_FIELDS:
        if name in FIELDS and rng.random() < 0.9 or rng.random() < 0.2:
            pairs.append((name, _value(rng, "int")))
    for name in DETECTION_TIME_FIELDS + DETECTION_TEXT_FIELDS:
        if name == "swiss10Class" and rng.random() < 0.92 or rng.random() < 0.15:
            pairs.append((name, _value(rng, "text")))
    if rng.random() < 0.2:
        pairs.append(("uID", rng.choice([{"id": "M0418"}, {"id": "M9", "sub": {"id": "x"}}, "M1", None,
                                         {"id": {"deep": 1}}, {"id": "M2", "sub": "y"}])))
    if rng.random() < 0.05:
        pairs.append((rng.choice(["speed", "alive", "Headway"]), 1))
    if rng.random() < 0.1 and pairs:
        name, _ = rng.choice(pairs)
        pairs.append((name, _value(rng, "int" if name in DETECTION_INT_FIELDS else "text")))
    rng.shuffle(pairs)
    body = "{" + ",".join(json.dumps(k) + rng.choice([":", " : "]) + json.dumps(v, ensure_ascii=rng.random() < 0.5)
                          for k, v in pairs) + "}"
    r = rng.random()
    if r < 0.03:
        body = body[: rng.randint(0, max(0, len(body) - 1))]
    elif r < 0.05:
        body = body.replace('"', "'")
    elif r < 0.07:
        body = body + rng.choice([" x", "{}", "]", ",", "\r\n", "  "])
    elif r < 0.09:
        body = rng.choice([" ", "\t"]) + body
    return body


@pytest.mark.parametrize("seed", [20260601, 7, 4242])
def test_random_lines_agree_with_reference(spark, seed):
    rng = random.Random(seed)
    lines = [_line(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, 0, "M0418", None, line) for i, line in enumerate(lines)],
                               "seq bigint, log_partition int, collector string, ts timestamp, line string")
    checked, _ = ingest.with_feed_checks(spark, df)
    got = {r["seq"]: r for r in checked.collect()}
    mismatches = []
    for i, line in enumerate(lines):
        reason, fields = read_line(line)
        row = got[i]
        if row["reason"] != reason:
            mismatches.append((line, reason, row["reason"]))
        elif reason is None:
            for name in ("headway", "gap", "length", "seqnum", "status", "swiss10Class", "direction", "uid_id"):
                if row[name] != fields[name]:
                    mismatches.append((line, name, fields[name], row[name]))
    assert not mismatches, mismatches[:5]
