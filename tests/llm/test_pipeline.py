"""The corpus pipeline: what each stage keeps, and odd tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

import corpus_pipeline
from loopwise.llm.tables import saved


def test_stages_keep_clean_documents(spark, small_root):
    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, small_root), "pipeline-test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[1] >= 0.95 * counts[0] and counts[2] >= 0.95 * counts[1] and 0 < counts[3] <= counts[2]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small_root)
    assert tokens.count() == docs.count() and tokens.where("octet_length(ids) % 4 <> 0").count() == 0


def test_texts_in_no_known_language_go(spark):
    # Made-up words in two languages, a stray foreign word among them, and texts in a script that neither uses.
    rows = [(i, f"{word} " * 40 + "中" * (i == 0), lang, "a", 1) for i in range(40) for word, lang in ((f"kalo{i}mi", "aa"), (f"streng{i}oth", "bb"))]
    rows += [(100, "这是中文" * 20, None, "a", 1), (101, "这是中文" * 20 + " kalomi", None, "a", 1), (102, "kalo kalomi", None, "a", 1), (103, "12 !", "aa", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert {r.doc_id for r in kept} == {*range(40), 102} and {r.lang for r in kept if r.doc_id == 102} == {"aa"}


def test_near_duplicates_leave_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(4, text, "en", "a", 1), (2, text + " end", "en", "b", 1), (9, "another text", "en", "a", 1), (None, "no id", None, None, None),
            (7, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {2, 9, 7, None}


def test_odd_and_empty_tables(spark, odd_root):
    docs = spark.read.parquet(os.path.join(odd_root, "documents.parquet"))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            table = saved(stage(spark, table, odd_root), "pipeline-test")
        table.count()


@pytest.mark.parametrize("stage", [corpus_pipeline.identify_languages, corpus_pipeline.encode_texts])
def test_long_texts_reach_python_in_small_batches(spark, stage):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    # 48 MB of made-up text, which Spark's own batch size takes at once.
    docs = spark.range(0, 400, 1, 1).selectExpr(
        "id as doc_id", "repeat('ab ', 40000) as text", "'en' as lang", "'a' as source", "120000L as n_chars")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, docs.limit(2), "")
    saved(docs.limit(1), "pipeline-test")
    found = [r.size for r in docs.select("text").mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 48_000_000 and max(found) < 5_000_000
