"""Token ids of a corpus as compact files: frequency ranks in variable-length bytes.

A corpus is stored as a folder holding two Parquet tables:

* ``ranks``: the token ids by falling frequency; an id's position is its rank.
* ``tokens``: one row per document in ascending doc_id order, with the number
  of tokens, the control bytes (two bits a token: its length in bytes less one)
  and the data bytes (each rank in 1 to 4 little-endian bytes).

Frequent tokens take one byte.  Control and data bytes are separate, so numpy
decodes a document by looking up every control byte in one table.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table, saved
from loopwise.session import new_run_dir

END_ID = 1
ID = np.dtype("<u4")
# Distinct words each Python worker remembers; a full memory starts afresh.
REMEMBERED_WORDS = 500_000
# Row c tells which of the 16 bytes of four padded ranks control byte c says are stored.
_STORED = np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]
_STORED = _STORED.reshape(256, 16)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a run of ranks."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, ID)
    padded[:len(ranks)] = ranks
    more = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``pack`` stored."""
    out = np.zeros((len(control), 16), np.uint8)
    out[_STORED[np.frombuffer(control, np.uint8)]] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view(ID)[:n]


class WordEncoder(dict):
    """Encode texts with a tokenizer that lower-cases and drops white space.

    Such a tokenizer never joins characters across a space, nor letters with
    punctuation, so every piece is encoded once and remembered, as its ids'
    bytes.  Texts in common Latin characters are split into letters, digits and
    punctuation here; all others only at spaces, and their words pass through
    the whole pipeline.  Text that spells a special token gets that token's id,
    as the library does by default.
    """

    _COMMON = re.compile("[\t-\r -~À-ÖØ-öø-ÿŒœ‐-…€]*")
    _LETTERS = "a-zß-öø-ÿœ"
    _PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[^\s0-9{_LETTERS}]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and piece.islower() and self._COMMON.fullmatch(piece):
            text = piece if piece.isascii() else self.as_bytes.pre_tokenize_str(piece)[0][0]
            ids = [token.id for token in self.model.tokenize(text)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = out = array("I", ids).tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if self._COMMON.fullmatch(text) and not any(token in text for token in self.special):
            return b"".join(map(self.__getitem__, self._PIECES.findall(text.lower())))
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def encode_all(self, texts: Iterable[str | None], end: bytes) -> list[bytes]:
        """Ids of every text, each followed by ``end``; a null text is empty."""
        # Nothing here makes reference cycles, and searching the memory for some takes a third of the time.
        gc.disable()
        try:
            return [self.encode(text or "") + end for text in texts]
        finally:
            gc.enable()


_encoders: dict[int, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids) with the 32-bit ids of each whole text and the end id; a null text is empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = encoder.encode_all(part.column(1).to_pylist(), end)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids binary")


def _ranked(tokens: DataFrame) -> DataFrame:
    """(id, rank) by falling frequency over all documents; one row per id that occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                new = np.bincount(np.frombuffer(raw.as_buffer(), ID), minlength=len(counts))
                new[:len(counts)] += counts
                counts = new
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts[ids])], names=["id", "n"])

    total = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # The vocabulary bounds this table, so one window over it is small.
    return total.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` and store the ids under ``folder``.

    Repeated rows are stored again, null doc_ids come first, and an empty
    table gives empty files.  Other columns are ignored.
    """
    tokens = saved(token_ids(docs, tokenizer_file, end_id), "token-ids")
    _ranked(tokens).write.parquet(f"{folder}/ranks")
    ranks = docs.sparkSession.read.parquet(f"{folder}/ranks").toPandas()
    table = np.zeros(int(ranks["id"].max() + 1) if len(ranks) else 0, ID)
    table[ranks["id"]] = ranks["rank"]
    rank_of = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(raw.as_buffer(), ID) for raw in batch.column(1)]
            packed = [pack(rank_of.value[i]) for i in ids]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                pa.array([p[0] for p in packed], pa.binary()), pa.array([p[1] for p in packed], pa.binary()),
            ], names=["doc_id", "n_tokens", "control", "data"])

    # A range partitioning would pack all documents once more to sample their ids; these bounds come from the ids alone.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    bounds = sorted(set(tokens.agg(F.percentile_approx("doc_id", shares)).first()[0] or [0]))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < F.col("doc_id")))
    (tokens.mapInArrow(run, "doc_id long, n_tokens long, control binary, data binary")
     .withColumn("part", part).repartitionById(parts, "part").sortWithinPartitions("part", "doc_id").write.parquet(f"{folder}/tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, part, n_tokens, ids) of the stored documents; ``ids`` are little-endian 32-bit."""
    ranks = spark.read.parquet(f"{folder}/ranks").toPandas().sort_values("rank")
    id_of = spark.sparkContext.broadcast(ranks["id"].to_numpy().astype(ID))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [id_of.value[unpack(c.as_py(), d.as_py(), n)].tobytes()
                   for n, c, d in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())],
                                             names=["doc_id", "part", "n_tokens", "ids"])

    return spark.read.parquet(f"{folder}/tokens").select("doc_id", "part", "n_tokens", "control", "data").mapInArrow(
        run, "doc_id long, part int, n_tokens long, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): where each stored document begins, and its checksum.

    ``start`` counts the ids of all documents before it in the files' order.
    """
    rows = saved(read_token_files(spark, folder).select(
        "doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-index")
    # One row per file part, so this window is small.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("upto", F.sum("n_tokens").over(inside)).join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("upto") - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, root: str) -> DataFrame:
    """Store the ids of the table ``documents`` and return their index, read back from the files."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), folder,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_index(spark, folder)
