"""Incremental copies from a relational table (an in-memory embedded Derby database,
rows made up for the test)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from loopwise.session import work_dir
from loopwise.sinks import store
from loopwise.sources import jdbc
from loopwise.sources.jdbc import copy_increment, read_incrementing

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_copy_only_new_ids(spark):
    db = f"jdbc:derby:memory:classes{uuid.uuid4().hex[:6]};create=true"
    rows = [(1, "SWISS10_PW", "Car"), (2, "SWISS10_LKW", "Truck")]
    df = spark.createDataFrame(rows, "ID bigint, abrev string, full_text string")
    df.write.option("createTableColumnTypes", "abrev VARCHAR(64), full_text VARCHAR(128)").options(**DRIVER) \
        .jdbc(db, "SWISS_10", mode="overwrite")
    folder = f"{work_dir(spark)}/tests/jdbc-{uuid.uuid4().hex[:6]}"
    assert copy_increment(spark, db, "SWISS_10", f"{folder}/topic", f"{folder}/mark", options=DRIVER) == 2
    more = spark.createDataFrame([(3, "SWISS10_PW", "Passenger car")], "ID bigint, abrev string, full_text string")
    more.write.options(**DRIVER).jdbc(db, "SWISS_10", mode="append")
    assert copy_increment(spark, db, "SWISS_10", f"{folder}/topic", f"{folder}/mark", options=DRIVER) == 1
    assert copy_increment(spark, db, "SWISS_10", f"{folder}/topic", f"{folder}/mark", options=DRIVER) == 0
    topic = store.read_committed(spark, f"{folder}/topic")
    assert sorted(r["ID"] for r in topic.collect()) == [1, 2, 3]
    scan = read_incrementing(spark, db, "SWISS_10", after=2, options=DRIVER)
    assert "GreaterThan(ID,2)" in scan._jdf.queryExecution().executedPlan().toString()
    assert scan.select(F.col("ID")).collect()[0][0] == 3


def test_id_ranges_are_read_in_parallel_while_rows_are_added(spark, monkeypatch):
    db = f"jdbc:derby:memory:counts{uuid.uuid4().hex[:6]};create=true"
    ids = lambda low, high: spark.range(low, high).select(F.col("id").alias("ID"), (F.col("id") * 2).alias("twice"))
    ids(-50, 1000).write.options(**DRIVER).jdbc(db, "COUNTS", mode="overwrite")
    folder = f"{work_dir(spark)}/tests/jdbc-{uuid.uuid4().hex[:6]}"
    monkeypatch.setattr(jdbc, "RANGE_ROWS", 100)
    assert read_incrementing(spark, db, "COUNTS", options=DRIVER, ids=(-50, 999)).rdd.getNumPartitions() == 11
    assert read_incrementing(spark, db, "COUNTS", options=DRIVER, ids=(-50, 999), connections=4).rdd.getNumPartitions() == 4

    fixed, late = jdbc.new_ids, iter([ids(1000, 1300), ids(1300, 1301)])

    def then_rows_arrive(*args):
        found = fixed(*args)
        rows = next(late, None)
        if rows is not None:
            rows.write.options(**DRIVER).jdbc(db, "COUNTS", mode="append")
        return found

    monkeypatch.setattr(jdbc, "new_ids", then_rows_arrive)
    copied = [copy_increment(spark, db, "COUNTS", f"{folder}/topic", f"{folder}/mark", options=DRIVER) for _ in range(4)]
    assert copied == [1050, 300, 1, 0]
    topic = store.read_committed(spark, f"{folder}/topic")
    assert sorted(map(tuple, topic.select("ID", "twice").collect())) == [(i, 2 * i) for i in range(-50, 1301)]
