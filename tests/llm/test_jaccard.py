"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from loopwise.llm import jaccard
from loopwise.llm.jaccard import near_duplicates

SCHEMA = "doc_id long, text string, n long, set_id string"


def expected(rows, percent=80, width=5):
    """The same groups by brute force over all pairs."""
    sets = {}
    for doc_id, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        runs = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        sets[doc_id] = runs or ({tuple(words)} if words else set())
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            group[y] = x
    return {d: (len(s), root(d)) for d, s in sets.items()}


def made_up_documents(seed: int, copies: int = 60) -> list[tuple[int, str | None]]:
    """Texts of random letters' names, with edited copies and a passage that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=40))
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "one two three four", "ONE two\tthree  four", "É a b c d", "é a b c d"]
    for length in (6, 9, 12, 17, 25, 60, 200):
        for _ in range(4):
            base = rng.choices(words, k=length)
            texts.append(" ".join(base))
            for _ in range(4):
                edited = list(base)
                for _ in range(rng.randint(0, 1 + length // 40)):
                    at = rng.randrange(len(edited))
                    edited[at:at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 2))
                texts.append(" ".join(edited))
    base = rng.choices(words, k=120)
    for _ in range(copies):
        edited = list(base)
        edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
        texts.append(passage + " " + " ".join(rng.choices(words, k=rng.randint(3, 60))))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,growth", [(1, 16), (2, 4), (3, 16)])
def test_groups_equal_brute_force(spark, monkeypatch, seed, growth):
    monkeypatch.setattr(jaccard, "GROWTH", growth)
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None), (9, None), (3, "z" * 3_000_000)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 0, None), (9, 0, 9), (3, 1, 3)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_boundary_weighs_subsets_against_lists():
    assert jaccard.subset_count(9, 80) == 10
    assert 0 < jaccard.size_boundary({5: 10, 8: 100, 12: 10}, 80) < 12
    assert jaccard.size_boundary({}, 80) == 0
