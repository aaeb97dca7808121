"""Byte-level BPE: whole texts to token ids and back to their raw bytes, with tiktoken."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.tables import bound_batches, corpus_table, freeing

# How the rank files' vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are encoded in pieces of about this many characters.
PIECE = 1 << 16
# No match of SPLIT goes on from a printable ASCII character to a space or line
# feed, and every match up to there is the same without what follows.
_SAFE = re.compile(r"(?<=[!-~])(?=[ \n])")
# Runs of white space this long overflow the library's pattern matcher.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE)


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        boundary = _SAFE.search(text, start + size)
        if boundary is None:
            break
        yield text[start:boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """Encode and decode with the ranks of one file's content."""

    def __init__(self, ranks: bytes):
        self.table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=self.table, special_tokens={})

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        """For a text that is one match of SPLIT; few texts need it, and it takes as much memory as the other."""
        return tiktoken.Encoding("ranks-unsplit", pat_str=r"[\s\S]+", mergeable_ranks=self.table, special_tokens={})

    def encode(self, text: str, size: int = PIECE) -> list[int]:
        ids, start = [], 0
        for space in _LONG_SPACE.finditer(text):
            # All of a run is one match, but for the last character if text follows.
            end = space.end() - (space.end() < len(text))
            ids += self._encode(text[start:space.start()], size) + self.unsplit.encode_ordinary(text[space.start():end])
            start = end
        return ids + self._encode(text[start:], size)

    def _encode(self, text: str, size: int) -> list[int]:
        return [i for piece in pieces(text, size) for i in self.encoding.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens, which may end inside a character."""
        return self.encoding.decode_bytes(ids)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, ids) of each whole text, ids as little-endian 32-bit integers.

    A null text is empty and has no ids; repeated rows each get a row; other
    columns are ignored.
    """
    bound_batches(docs.sparkSession)
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = [np.array(codec.encode(t.as_py() or ""), "<u4").tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        freeing(run), "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the column ``decoded``, the tokens' raw bytes."""
    with open(rank_file, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            decoded = [codec.decode(np.frombuffer(ids.as_buffer(), "<u4").tolist()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(freeing(run), "doc_id long, ids binary, decoded binary")


def round_trip_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, encoded and decoded again."""
    return decode_documents(encode_documents(docs, rank_file), rank_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip digests of the table ``documents``."""
    return round_trip_digests(corpus_table(spark, root, "documents"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
