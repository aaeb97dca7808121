"""Packed sequences: every id once, no padding, and few documents cut."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from loopwise.llm import packing

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_least_squares_finds_a_nonnegative_solution():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 3, (12, 60)).astype(float)
    x = np.where(rng.random(60) < 0.1, rng.integers(1, 50, 60), 0)
    found = packing.nonnegative_least_squares(a, a @ x)
    assert (found >= 0).all() and np.abs(a @ found - a @ x).max() < 1e-3
    # The only solution of this one is negative, so the nearest allowed one is zero.
    assert packing.nonnegative_least_squares(np.array([[1.0]]), np.array([-2.0])).tolist() == [0.0]


def test_combinations_fill_the_window():
    ways = packing.filling_combinations(16, 4)
    assert ((np.arange(1, 17) @ ways) == 16).all() and ways.sum(0).max() == 4
    assert ways.shape[1] == 64  # Partitions of 16 into at most 4 parts.


def test_most_pieces_stay_whole():
    lengths = np.random.default_rng(1).integers(1, 2048, 4096)
    sequences, left = packing.pack(lengths)
    assert all(sum(p[2] for p in s) == 2048 for s in sequences)
    pieces = [p for s in sequences for p in s] + left
    assert sum(p[2] for p in pieces) == lengths.sum()
    whole = sum(length == lengths[i] for i, _, length in pieces)
    # Cutting a plain row of pieces at every window would cut half of them.
    assert whole > 0.9 * len(lengths)


def test_rows_of_pieces():
    pieces = [(i, 0, 1500) for i in range(5)]
    full, rest = packing.in_a_row(pieces)
    assert [sum(p[2] for p in s) for s in full] == [2048] * 3 and sum(p[2] for p in rest) == 1356
    full, rest = packing.in_a_row(pieces, last=True)
    assert [sum(p[2] for p in s) for s in full] == [2048] * 3 + [1024, 256, 64, 8, 4] and not rest
    # No combination holds two of these, so the pool goes on in rows.
    assert len(packing.pack(np.full(100, 1500))[1]) == 100


def test_documents_are_packed_once(spark):
    rng = np.random.default_rng(8)
    # Made-up texts: empty, short, some windows long, and exact copies.
    texts = [None, "", "one", "word " * 2047, "word " * 9000, *(" ".join(["a", "bc", "def"][i] for i in rng.integers(0, 3, n))
                                                             for n in rng.integers(1, 3000, 300))]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "y", 2), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)
    tokenizer = Tokenizer.from_file(WORDS)
    expected = sorted(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for _, t, *_ in rows)
    got = packing.packed_sequences(docs, WORDS).collect()
    sequences, documents = {}, {}
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append((r.start, bytes(r.ids), r.doc_tokens))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0, *[n for _, n in pieces]])[:-1].tolist()
        total = sum(n for _, n in pieces)
        assert total <= 2048 and total & (total - 1) == 0
    assert sum(sum(n for _, n in s) < 2048 for s in sequences.values()) <= 33
    twice = documents.pop(7)
    assert sum(len(ids) for _, ids, _ in twice) == 8 * twice[0][2]
    rebuilt = []
    for pieces in documents.values():
        pieces.sort()
        assert [s for s, *_ in pieces] == (np.cumsum([0, *[len(ids) for _, ids, _ in pieces]])[:-1] // 4).tolist()
        rebuilt.append(b"".join(ids for _, ids, _ in pieces))
        assert len(rebuilt[-1]) == 4 * pieces[0][2]
    copy = np.array([*tokenizer.encode(texts[7], add_special_tokens=False).ids, 1], "<u4").tobytes()
    assert sorted([*rebuilt, copy, copy]) == expected
    assert packing.packed_sequences(docs.limit(0), WORDS).count() == 0
