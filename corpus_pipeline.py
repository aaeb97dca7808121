"""Prepare a text corpus for training, in stages over the table ``documents``.

Each stage reads all documents that its predecessor kept and returns documents
again; the last returns their token ids.  ``run`` saves every stage as Parquet
under the shared work folder, so a stage that fails can start from the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.boilerplate import drop_shared_lines
from loopwise.llm.byte_bpe import encode_documents
from loopwise.llm.jaccard import near_duplicates
from loopwise.llm.languages import UNKNOWN, predicted_languages
from loopwise.llm.mixing import mix_sources, repeated
from loopwise.llm.tables import corpus_table, saved

# A text of which no language has this share of the letters is in none; foreign texts often hold a few Latin names.
KNOWN_SHARE = 0.2


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language, and fill in the language of the others where it is missing."""
    labelled = predicted_languages(docs).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= KNOWN_SHARE))
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of lines that many sources share, and documents of which nothing is left."""
    cleaned = drop_shared_lines(docs)
    return (cleaned.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows with the same id count as one document, and rows without an id stay.
    """
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return repeated(mix_sources(docs)).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, as little-endian 32-bit integers."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("identify languages", identify_languages),
    ("remove shared lines", remove_shared_lines),
    ("keep one of each near-duplicate group", keep_one_of_each_group),
    ("mix sources to weights", mix_to_weights),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of folder ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "corpus")
    return docs
