"""Feed jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loopwise.functions.feedjson import with_feed_parse
from loopwise.operators import ingest
from loopwise.plans import feed
from tests.compare import spark_rows
from tests.feed_reference import read_line

HOUR_US = 3_600_000_000


def _positions(root):
    """Distinct feed positions (first copy) with the Python reading of their line."""
    table = pq.read_table(f"{root}/feed_lines.parquet").to_pylist()
    seen = {}
    for row in table:
        key = (row["log_partition"], row["seq"])
        if key not in seen:
            reason, fields = read_line(row["line"])
            seen[key] = dict(row, reason=reason, fields=fields)
    return seen


def _us(ts):
    return int(ts.timestamp() * 1_000_000)


@pytest.fixture(scope="module", params=["small_root", "odd_root"])
def case(request):
    root = request.getfixturevalue(request.param)
    return root, _positions(root)


def test_project_detection_matches_python(spark, case):
    root, pos = case
    expected = Counter(
        (p["log_partition"], k[1], p["collector"], _us(p["ts"]), p["fields"]["headway"], p["fields"]["gap"],
         p["fields"]["length"], p["fields"]["swiss10Class"])
        for k, p in pos.items() if p["reason"] is None
    )
    assert spark_rows(feed.project_detection(spark, root)) == expected


def test_reject_audit_reasons_match_python(spark, case):
    root, pos = case
    expected = Counter((k[0], k[1], p["reason"]) for k, p in pos.items() if p["reason"] is not None)
    got = feed.feed_reject_audit(spark, root).select("log_partition", "seq", "reason")
    assert spark_rows(got) == expected


def test_accepted_plus_rejected_cover_every_position(spark, case):
    root, pos = case
    accepted = feed.skip_invalid(spark, root).count()
    rejected = feed.feed_reject_counts(spark, root).agg(F.sum("n")).first()[0]
    assert accepted + rejected == len(pos)


def test_parse_detections_matches_python(spark, case):
    root, pos = case
    names = ["seqnum", "headway", "gap", "length", "status", "rcvTime", "swiss10Class", "direction", "uid_id"]
    expected = Counter()
    for k, p in pos.items():
        line = p["line"]
        if line is None:
            continue
        reason, fields = read_line(line, heartbeat_rule=False)
        if reason in (None, "missing"):
            expected[(k[0], k[1], *[fields[n] for n in names])] += 1
    got = feed.parse_detections(spark, root).select("log_partition", "seq", *names)
    assert spark_rows(got) == expected


def test_heartbeat_liveness_matches_python(spark, case):
    root, pos = case
    agg = defaultdict(lambda: [0, 0, 0])
    for p in pos.values():
        hour = _us(p["ts"]) // HOUR_US * HOUR_US
        a = agg[(p["collector"], hour)]
        a[0] += 1
        a[1] += int(p["line"] is not None and "alive" in p["line"])
        a[2] += int(p["reason"] is None)
    expected = Counter((c, h, *v) for (c, h), v in agg.items())
    assert spark_rows(feed.heartbeat_liveness(spark, root)) == expected


def test_uid_status_direction_skew_match_python(spark, case):
    root, pos = case
    acc = [p for p in pos.values() if p["reason"] is None]
    uid = Counter((p["log_partition"], p["seq"], p["collector"], p["fields"]["uid_id"]) for p in acc
                  if p["fields"]["uid_id"] is not None and p["fields"]["uid_id"] != p["collector"])
    assert spark_rows(feed.uid_mismatch(spark, root)) == uid
    direction = Counter((p["collector"], p["fields"]["direction"]) for p in acc)
    got = Counter({(c, d): n for (c, d, n) in spark_rows(feed.direction_split(spark, root))})
    assert got == direction
    flagged = defaultdict(lambda: [0, 0])
    for p in acc:
        f = flagged[p["collector"]]
        f[0] += 1
        f[1] += int(p["fields"]["status"] not in (None, 0))
    got = {r[0]: (r[1], r[2]) for r in spark_rows(feed.status_flag_share(spark, root))}
    assert got == {c: tuple(v) for c, v in flagged.items()}
    lags = defaultdict(list)
    for p in acc:
        rcv = p["fields"]["rcvTime"]
        if rcv is not None and rcv.lstrip("-").isdigit():
            lags[p["collector"]].append(_us(p["ts"]) // 1000 - int(rcv))
    got = {r[0]: r[1:4] for r in spark_rows(feed.clock_skew_stats(spark, root))}
    assert got == {c: (len(v), min(v), max(v)) for c, v in lags.items()}


def test_seqnum_gaps_match_python(spark, case):
    root, pos = case
    per = defaultdict(set)
    for p in pos.values():
        if p["reason"] is None and p["fields"]["seqnum"] is not None:
            per[p["collector"]].add(p["fields"]["seqnum"])
    expected = Counter()
    for c, values in per.items():
        s = sorted(values)
        for a, b in zip(s, s[1:]):
            if b - a > 1:
                expected[(c, a, b, b - a - 1)] += 1
    assert spark_rows(feed.seqnum_gaps(spark, root)) == expected


# Hand-made lines: variations of one detection (values made up for the test).
BASE = '{"headway":16,"gap":13,"length":621,"swiss10Class":"SWISS10_PW"'
EDGE_LINES = [
    (BASE + "}", None),
    ('{"headway":"16","gap":13,"length":621,"swiss10Class":"SWISS10_PW"}', None),
    ('{"headway":16.7,"gap":13,"length":621,"swiss10Class":"SWISS10_PW"}', None),
    (BASE + ',"status":1}', None),
    (BASE + ',"direction":"NEGATIVE"}', None),
    (BASE.replace("SWISS10_PW", "OTHER") + "}", None),
    ('{"alive":1}', "heartbeat"),
    ('{ "alive" : 1 }', "heartbeat"),
    (BASE + ',"protType":"keepalive"}', "heartbeat"),
    (BASE[:25], "not_json"),
    ("", "not_json"),
    ("   ", "not_json"),
    ("null", "not_json"),
    (BASE.replace('"', "'") + "}", "not_json"),
    (BASE + "} trailing", "not_json"),
    (BASE + "}" + BASE + "}", "not_json"),
    (BASE + "}]", "not_json"),
    (BASE + "}]}", "not_json"),
    (BASE + "},0]", "not_json"),
    (BASE + "}, {}", "not_json"),
    (BASE + "}\r", None),
    ("  " + BASE + "}  ", None),
    ('{"headway":16,"length":621,"swiss10Class":"SWISS10_PW"}', "missing"),
    ('{"headway":16,"gap":null,"length":621,"swiss10Class":"SWISS10_PW"}', "missing"),
    ('{"headway":16,"gap":13,"length":621}', "missing"),
    (BASE + ',"speed":50}', "unknown_field"),
    ('{"headway":3000000000,"gap":13,"length":621,"swiss10Class":"SWISS10_PW"}', "bad_value"),
    (BASE + ',"seqnum":"x"}', "bad_value"),
    (BASE + ',"seqnum":true}', "bad_value"),
    (BASE + ',"direction":{"a":1}}', "bad_value"),
    (BASE + ',"uID":"M1"}', "bad_value"),
    (BASE + ',"uID":{"id":"M1","sub":{"id":"x"}}}', None),
    ('{"headway":1,"headway":16,"gap":13,"length":621,"swiss10Class":"SWISS10_PW"}', None),
    (BASE + ',"direction":"[not a list]"}', None),
    (None, "null"),
]


def test_edge_lines(spark):
    rows = [(i, 0, "M0001", None, line) for i, (line, _) in enumerate(EDGE_LINES)]
    df = spark.createDataFrame(rows, "seq bigint, log_partition int, collector string, ts timestamp, line string")
    checked, _ = ingest.with_feed_checks(spark, df)
    got = {r["seq"]: (r["reason"], r["headway"]) for r in checked.select("seq", "reason", "headway").collect()}
    for i, (line, reason) in enumerate(EDGE_LINES):
        assert got[i][0] == reason, (line, got[i])
        assert read_line(line)[0] == reason, line
        if reason is None:
            assert got[i][1] == 16, line


def test_text_after_the_object_is_found_behind_any_station_id(spark):
    # Lines made up for the test.
    whole = ['{"uID":{"sub":{"id":"1"}}}', '{"uID":{"sub":{}}} ', '{"uID":{"sub":"}"}}', '{"uID":{"sub":{}},"uID":{"sub":{}}}', "{}"]
    more = ['{"gap":1}}}', '{"uID":{"sub":"{"}}}', r'{"uID":{"sub":"\u007d"}}}', '{"uID":{"sub":{}}}}', '{"uID":{"sub":{}}}{']
    lines = spark.createDataFrame([(line,) for line in whole + more], "line string")
    reasons = {r["line"]: r["reason"] for r in with_feed_parse(spark, lines).collect()}
    assert {line for line, reason in reasons.items() if reason == "not_json"} == set(more)


def test_drop_heartbeats_keeps_the_rest(spark, small_root):
    lines = feed.feed(spark, small_root)
    kept = feed.drop_heartbeats(spark, small_root)
    dropped = lines.where(F.col("line").isNull() | F.col("line").contains("alive"))
    assert kept.count() + dropped.count() == lines.count()


def test_text_captures_by_collector(spark, tmp_path):
    from loopwise.sources.feed import read_text_captures
    # Capture lines made up for the test.
    for collector, lines in {"M1": [BASE + ',"seqnum":1,"rcvTime":"1000"}', '{"alive":1}'],
                             "M2": [BASE + ',"seqnum":7,"rcvTime":"2000"}']}.items():
        folder = tmp_path / f"collector={collector}"
        folder.mkdir()
        (folder / "part.ndjson").write_text("\n".join(lines) + "\n")
    df = read_text_captures(spark, str(tmp_path), ["M1"])
    rows = sorted(df.collect(), key=lambda r: r["line"])
    assert [r["collector"] for r in rows] == ["M1", "M1"]
    assert [r["seq"] for r in rows] == [None, 1]
    assert "PartitionFilters: [isnotnull(collector" in df._jdf.queryExecution().executedPlan().toString()
    accepted = ingest.project_detection(spark, df)
    assert accepted.count() == 1


def test_key_and_stamp_matches_python(spark, case):
    root, pos = case
    expected = Counter((k[0], k[1], p["collector"], _us(p["ts"]) // 1000) for k, p in pos.items() if p["reason"] is None)
    assert spark_rows(feed.key_and_stamp(spark, root)) == expected
