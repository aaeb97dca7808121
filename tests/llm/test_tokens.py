"""Token files and byte-level BPE against the tokenizer libraries on whole texts."""

from __future__ import annotations

import base64
import os
import random
import zlib
from hashlib import sha256

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from loopwise.llm import byte_bpe, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, ids string, n_tokens int"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Random mixtures of letters, marks, white space and scripts, made up for the test."""
    rng = random.Random(seed)
    parts = ["The", "cat's", "sat,", "on", "ẞtraße.", "ÉCOLE", "éa", "é", "..,", "don't", "I'LL", "x9y", "1234", "<|endoftext|>",
             "ΣΑΣ", "İi", "日本語", "ไทย", "👩‍👩‍👧", " ", "\x1c", "\x85", " ", "'S", "a.b", "ß,", "ǅ", "½", "́", "ſs", "Å", "ŉ"]
    glue = [" ", " ", " ", "\n", "  ", "\t", "\r\n", "", " \n \n"]
    return [None, "", " ", "\n\n", "a" * 70_000, *("".join(rng.choice(parts) + rng.choice(glue) for _ in range(rng.randint(1, 60)))
                                                  for _ in range(300))]


def test_pack_round_trips():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 2**32, n, dtype=np.uint64) >> rng.integers(0, 32, n, dtype=np.uint64)).astype(np.uint32)
        assert (token_files.unpack(*token_files.pack(ranks), n) == ranks).all()
    assert token_files.pack(np.array([5, 300, 70_000, 2**31], np.uint32))[0] == bytes([0b11100100])


def test_word_encoder_equals_whole_text_encoding():
    tokenizer = Tokenizer.from_file(WORDS)
    encoder = token_files.WordEncoder(tokenizer.to_str())
    latin = ["Don't STOP, ÉCOLE's œuvre... (l'été)_x; 12,5 € – 'TIS", "a<|endoftext|>b", "rock'n'roll 'S'll ''d\x0b\x0c?"]
    for text in [*made_up_texts(), *latin]:
        ids = np.frombuffer(encoder.encode(text or ""), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_hold_all_ids_in_order(spark, tmp_path):
    texts = made_up_texts(8)
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)] + [(6, texts[7], "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "a"), WORDS)
    tokenizer = Tokenizer.from_file(WORDS)
    got = sorted(token_files.token_index(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    start = 0
    expected = {}
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    for r in got:
        assert r.start == start
        expected[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        start += r.n_tokens
    token_files.write_token_files(docs.limit(0), str(tmp_path / "b"), WORDS)
    assert token_files.token_index(spark, str(tmp_path / "b")).count() == 0


def test_pieces_encode_like_whole_texts(spark):
    with open(RANKS, "rb") as file:
        content = file.read()
    codec = byte_bpe.Codec(content)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = made_up_texts(11)
    for text in texts:
        for size in (1, 7, 50):
            assert codec.encode(text or "", size) == library.encode_ordinary(text or "")
    # Runs of white space of the length that is handled apart, within what the library can match.
    for text in ("a" + " \n" * 50_000 + "b", "\t" * 70_000, " " * 70_000 + "é\n" + "\n" * 70_000):
        assert codec.encode(text) == library.encode_ordinary(text)
    assert codec.decode(codec.encode("\n" * 2_000_000 + "a")) == b"\n" * 2_000_000 + b"a"
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    for r in byte_bpe.round_trip_digests(docs, RANKS).collect():
        text = texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == sha256(text.encode()).hexdigest()
    assert byte_bpe.round_trip_digests(docs.limit(0), RANKS).count() == 0
