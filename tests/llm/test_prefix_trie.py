"""The prefix trie against one built turn by turn, over made-up conversations."""

from __future__ import annotations

import random
from hashlib import sha256

from loopwise.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, id string"


def brute_force(rows, everyone):
    said = {c: [] for c in everyone if c is not None}
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id in said:
            said[conv_id].append((role or "", text or ""))
    members = {}
    for conv_id, turns in said.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in convs if len(said[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below), sum(not any(m[:-1] == n and m for m in members) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def check(spark, rows, everyone):
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c, "x") for c in everyone], "conv_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, everyone)


def test_trie_of_branching_conversations(spark):
    rng = random.Random(6)
    paths = [[]]
    for conv_id in range(1, 150):
        begun = rng.choice(paths)
        paths.append(begun[:rng.randint(0, len(begun))] + [(rng.choice(["user", "assistant", None]), rng.choice(["é", "yes", "", None, "no"]))
                                                          for _ in range(rng.choice([0, 1, 2, 20]))])
    rows = [(c, None if not t else t, *said, 1, "y") for c, path in enumerate(paths) for t, said in enumerate(path)]
    # Exact copies, one conversation of thousands of turn numbers, rows without an id, and ids without turns.
    rows += [(1000 + i, t, "user", f"same {t}", None, None) for i in range(40) for t in range(9)]
    rows += [(2000, 700 * t, "user", f"same {t}", None, None) for t in range(30)]
    rows += [(None, 1, "user", "nobody", None, None)]
    check(spark, rows, [*range(150), *range(1000, 1040), 2000, 2001, 2001, None])


def test_small_tries(spark):
    check(spark, [(5, None, "b", "x", None, None), (5, None, "a", "x", None, None)], [5])
    check(spark, [], [7, 3])
    assert prefix_trie(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0
