"""Pack token ids into training sequences of one window each, without padding.

Documents are cut at whole windows, and the remainders are combined.  Every task
collects a pool of remainders and enumerates the shallow combinations of lengths
that fill a window.  How often to repeat each combination is a non-negative
least squares problem against the pool's histogram of lengths; its rounded
solution places most remainders whole.  The residual ones are packed greedily:
whole where they fit a gap, else cut.  What is left at the end of a task makes
full windows and a few sequences whose lengths are powers of two.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table
from loopwise.llm.token_files import END_ID, ID, word_encoder

WINDOW = 2048
# Lengths count in units of a 64th of the window, rounded up; a combination has up to PARTS pieces.
UNITS = 64
PARTS = 4
POOL_PIECES = 4096
_OUT_BYTES = 1 << 23

# A piece of a document: its number in the pool, its start there and its length.
Piece = tuple[int, int, int]


@cache
def filling_combinations(units: int, parts: int) -> np.ndarray:
    """One column per way to write ``units`` as a sum of up to ``parts`` lengths; row l - 1 counts length l."""
    def sums(rest: int, longest: int, left: int) -> Iterator[list[int]]:
        if not rest:
            yield []
        elif left:
            for length in range(min(rest, longest), (rest - 1) // left, -1):
                for more in sums(rest - length, length, left - 1):
                    yield [length, *more]

    return np.stack([np.bincount(s, minlength=units + 1)[1:] for s in sums(units, units, parts)], 1).astype(np.float64)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings a @ x close to b, with at most as many positive entries as rows (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * len(b)):
        gain = np.where(active, 0, a.T @ (b - a @ x))
        if gain.max() < 1e-6 * (1 + b.max()):
            break
        active[gain.argmax()] = True
        while active.any():
            solved = np.zeros(len(x))
            solved[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (solved <= 1e-12)
            if not low.any():
                x = solved
                break
            # Go as far towards the solution as no entry turns negative, and drop those that reach zero.
            x = x + (x[low] / np.maximum(x[low] - solved[low], 1e-300)).min() * (solved - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


def _combined(lengths: np.ndarray, window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences by the solved repeat counts, and the pieces left over."""
    classes = -(-lengths * UNITS // window)
    stock = [np.flatnonzero(classes == c + 1).tolist() for c in range(UNITS)]
    ways = filling_combinations(UNITS, PARTS)
    repeats = nonnegative_least_squares(ways, np.array([len(s) for s in stock], np.float64))
    sequences = []
    for way in np.argsort(-repeats, kind="stable"):
        if repeats[way] < 0.5:
            break
        needed = [(c, int(ways[c, way])) for c in np.flatnonzero(ways[:, way])]
        for _ in range(min(round(repeats[way]), *(len(stock[c]) // n for c, n in needed))):
            taken = [stock[c].pop() for c, n in needed for _ in range(n)]
            sequences.append([(i, 0, int(lengths[i])) for i in taken])
    return sequences, [(i, 0, int(lengths[i])) for left in stock for i in left]


def pack(lengths: np.ndarray, window: int = WINDOW) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences made of pieces of ``lengths``, each below ``window``, and the pieces left over."""
    sequences, left = _combined(lengths, window)
    size = lambda piece: piece[2]
    left.sort(key=size)
    open_ones = [s for s in sequences if sum(map(size, s)) < window]
    full = [s for s in sequences if sum(map(size, s)) == window]
    while open_ones:
        sequence = open_ones.pop()
        gap = window - sum(map(size, sequence))
        while gap:
            if not left:
                # Nothing is left to fill gaps with, so another open sequence is taken apart.
                left = sorted(open_ones.pop() if open_ones else sequence, key=size)
                if left[0] in sequence:
                    return full, left
            fits = bisect_right(left, gap, key=size)
            i, start, length = left.pop(fits - 1 if fits else -1)
            if length > gap:
                insort(left, (i, start + gap, length - gap), key=size)
                length = gap
            sequence.append((i, start, length))
            gap -= length
        full.append(sequence)
    return full, left


def in_a_row(left: list[Piece], window: int = WINDOW, last: bool = False) -> tuple[list[list[Piece]], list[Piece]]:
    """Pieces in a row, cut into full windows, and what remains; the ``last`` ones go on in lengths that are powers of two."""
    total, out = sum(p[2] for p in left), []
    rest = left[::-1]
    while total >= window or last and total:
        size = gap = min(window, 1 << total.bit_length() - 1)
        out.append([])
        while gap:
            i, start, length = rest.pop()
            if length > gap:
                rest.append((i, start + gap, length - gap))
                length = gap
            out[-1].append((i, start, length))
            gap -= length
        total -= size
    return out, rest


class _Pool:
    """Remainders of documents waiting to be packed, and the rows of packed sequences."""

    def __init__(self, window: int):
        self.window = window
        self.held: list[tuple[int | None, int, int, bytes]] = []
        self.rows: list[tuple] = []
        self.size = 0
        self.sequence = TaskContext.get().partitionId() << 32

    def write(self, pieces: list[tuple[int | None, int, int, bytes]]) -> None:
        offset = 0
        for doc_id, start, tokens, ids in pieces:
            length = len(ids) // ID.itemsize
            self.rows.append((doc_id, start, length, tokens, self.sequence, offset, ids))
            offset += length
            self.size += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        tokens, step = len(ids) // ID.itemsize, self.window * ID.itemsize
        for at in range(0, len(ids), step):
            piece = doc_id, at // ID.itemsize, tokens, ids[at:at + step]
            if len(piece[3]) == step:
                self.write([piece])
            else:
                self.held.append(piece)

    def pack(self, last: bool) -> None:
        sequences, left = pack(np.array([len(p[3]) // ID.itemsize for p in self.held], np.int64), self.window)
        # Lengths that combine badly must not fill the pool.
        if last or len(left) > POOL_PIECES // 2:
            more, left = in_a_row(left, self.window, last)
            sequences += more

        def cut(piece: Piece) -> tuple[int | None, int, int, bytes]:
            i, at, length = piece
            doc_id, start, tokens, ids = self.held[i]
            return doc_id, start + at, tokens, ids[at * ID.itemsize:(at + length) * ID.itemsize]

        for sequence in sequences:
            self.write([cut(p) for p in sequence])
        self.held = [cut(p) for p in left]

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 7
        types = [pa.int64()] * 6 + [pa.binary()]
        self.rows, self.size = [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=_COLUMNS)


_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def packed_sequences(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """(doc_id, start, length, doc_tokens, sequence_id, offset, ids): the pieces of ``docs(doc_id, text)``.

    A document is the ids of its whole text and the end id; a null text is
    empty.  Each id lies in one piece: ``start`` is its place in the document
    of ``doc_tokens`` ids, ``offset`` its place in the sequence.  Sequences hold
    ``window`` ids, a power of two, except for up to log2(window) shorter ones
    of each task, whose lengths are powers of two.  Repeated rows and null
    doc_ids are packed like others, other columns are ignored, and an empty
    table gives no sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], ID).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = word_encoder(definition.value), _Pool(window)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode_all(part.column(1).to_pylist(), end)):
                    pool.add(doc_id, ids)
                    if len(pool.held) >= POOL_PIECES:
                        pool.pack(last=False)
                    if pool.size >= _OUT_BYTES:
                        yield pool.batch()
        pool.pack(last=True)
        yield pool.batch()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of the table ``documents`` lies in the packed sequences, with its ids' checksum."""
    pieces = packed_sequences(corpus_table(spark, root, "documents"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
