"""Text captures against a plain-Python reading of the same lines."""

from __future__ import annotations

import re
import time

import pyarrow.parquet as pq
import pytest

from loopwise.operators.ingest import identified_lines
from loopwise.plans.feed import _accepted_and_rejects, ingest_text_captures
from loopwise.sinks import store
from loopwise.sources.feed import read_text_captures
from loopwise.sources.tables import SCAN_TASKS
from loopwise.streaming.jobs import text_capture_stream
from tests.compare import spark_rows
from tests.feed_reference import read_line


@pytest.mark.parametrize("root_name", ["small_root", "odd_root"])
def test_captures_are_ingested_once_however_they_are_divided(spark, tmp_path, request, root_name):
    root, target = request.getfixturevalue(root_name), str(tmp_path / "detections")
    table = pq.read_table(f"{root}/feed_lines.parquet", columns=["collector", "line"]).to_pylist()
    lines = {(r["collector"], part) for r in table if r["line"] is not None for part in re.split(r"\r\n|\r|\n", r["line"])}
    accepted = [(c, fields) for c, (reason, fields) in ((c, read_line(line)) for c, line in lines) if reason is None]

    feed = spark.read.parquet(f"{root}/feed_lines.parquet").where("line is not null").select("collector", "line")
    for files in (1, 3):
        folder = str(tmp_path / f"captures-{files}")
        feed.repartition(files).write.partitionBy("collector").text(folder)
        got = ingest_text_captures(spark, folder, target)
        assert got.count() == len(accepted) > 0
    columns = ["headway", "gap", "length", "swiss10Class", "seqnum"]
    expected = sorted(repr((c, *[f[k] for k in columns])) for c, f in accepted)
    assert sorted(repr(tuple(r)) for r in got.select("collector", *columns).collect()) == expected
    counts = store.read_committed(spark, f"{target}_rejects").where("batch_id = 0")
    assert counts.where("reason = 'heartbeat'").first()["n"] > 0


def test_station_ids_keep_leading_zeros(spark, tmp_path):
    folder = tmp_path / "captures" / "collector=0418"
    folder.mkdir(parents=True)
    # Made up for the test: a heartbeat and a line that is no JSON.
    (folder / "a.ndjson").write_text('{"alive": 1}\nnot json\n')
    assert spark_rows(read_text_captures(spark, str(folder.parent)).select("collector").distinct()) == {("0418",): 1}
    assert ingest_text_captures(spark, str(folder.parent), str(tmp_path / "out")).count() == 0


def test_captures_delivered_again_add_nothing_to_the_stream(spark, small_root, tmp_path):
    feed = spark.read.parquet(f"{small_root}/feed_lines.parquet").where("line is not null").select("collector", "line")
    folder, target = str(tmp_path / "captures"), str(tmp_path / "stream")
    halves = feed.randomSplit([0.5, 0.5], seed=5)
    for delivery in (halves[0], halves[0].union(halves[1].limit(50)), halves[1]):
        delivery.repartition(2).write.mode("append").partitionBy("collector").text(folder)
        query = text_capture_stream(spark, folder, target, str(tmp_path / "checkpoint"))
    got = store.read_committed(spark, target).drop("batch_id")
    assert spark_rows(got) == spark_rows(ingest_text_captures(spark, folder, str(tmp_path / "batch")))
    # Each invalid line counts once, too.
    invalid = {(c, line) for c, line in feed.collect() for line in [line] if read_line(line)[0] not in (None, "heartbeat")}
    assert store.read_committed(spark, f"{target}_rejects").agg({"n": "sum"}).first()[0] == len(invalid) > 0
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] > 0


def test_stream_forgets_lines_once_their_time_is_over(spark, tmp_path):
    folder = tmp_path / "captures" / "collector=M1"
    folder.mkdir(parents=True)
    for i in range(4):
        # Made up for the test.
        (folder / f"{i}.ndjson").write_text(f'{{"headway":{i},"gap":1,"length":450,"swiss10Class":"SWISS10_PW"}}\n')
        query = text_capture_stream(spark, str(folder.parent), str(tmp_path / "out"), str(tmp_path / "checkpoint"), "1 second")
        time.sleep(1.2)
    assert store.read_committed(spark, str(tmp_path / "out")).count() == 4
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 4


def test_captures_shuffle_only_typed_fields(spark, small_root, tmp_path):
    folder = str(tmp_path / "captures")
    spark.read.parquet(f"{small_root}/feed_lines.parquet").where("line is not null").select(
        "collector", "line").write.partitionBy("collector").text(folder)
    spark.conf.set(SCAN_TASKS, "4")
    try:
        accepted, _ = _accepted_and_rejects(spark, read_text_captures(spark, folder), spread=False)
        assert "Exchange" not in accepted._jdf.queryExecution().executedPlan().toString()
        assert dict(identified_lines(accepted).dtypes)["line_digest"] == "binary"
    finally:
        spark.conf.unset(SCAN_TASKS)


def test_stream_runs_no_batch_without_lines(spark, small_root, tmp_path):
    feed = spark.read.parquet(f"{small_root}/feed_lines.parquet").where("line is not null").select("collector", "line")
    folder, target = str(tmp_path / "captures"), str(tmp_path / "stream")
    for part in feed.randomSplit([0.5, 0.5], seed=5):
        part.write.mode("append").partitionBy("collector").text(folder)
        text_capture_stream(spark, folder, target, str(tmp_path / "checkpoint"))
    assert store.committed_ids(spark, target) == [0, 1]
