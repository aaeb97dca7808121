"""Sharding, mixing and shared-line removal against plain Python on small made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from loopwise.llm import boilerplate, mixing, sharding
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size string, shard string"


def made_up_rows(n: int = 600, seed: int = 3):
    rng = random.Random(seed)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 3, 10, 50])), rng.choice(["a", "a", "a", "b", "C", "é", None]), "x", "y")
            for i in range(n)]
    return rows + [rows[5]] * 40 + [(None, "no id", "b", None, None), (None, None, None, None, None), (n, None, "a", None, None)]


def test_shards_are_stable_and_numbered(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shard_manifest(docs, [1.0] * 8).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    more = {r.doc_id: r.shard for r in sharding.shard_manifest(docs, [1.0] * 9).collect()}
    assert all(more[r.doc_id] == r.grown_shard for r in got)
    assert sharding.shard_manifest(docs.limit(0), [1.0]).count() == 0


def test_shards_follow_weights(spark):
    counts = dict(map(tuple, spark.range(40_000).groupBy(
        sharding.shard_of(F.col("id"), [1.0, 2.0, 5.0])).count().collect()))
    assert [round(counts[i] / 5000) for i in range(3)] == [1, 2, 5]
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [1.0, 0.0])


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, passes=2):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > passes * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in free}
            break
        target |= {s: passes * sizes[s] for s in full}
        left -= sum(passes * sizes[s] for s in full)
        free -= full
    return target


def test_mix_meets_every_target(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    target = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 41 for s in sizes)
    clashing = docs.withColumns({c: F.lit(1) for c in ("passes", "cut", "plan", "of_source")})
    assert mixing.mix_sources(clashing).agg(F.sum("taken")).first()[0] == sum(taken.values())
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert Counter(map(str, again)) == Counter(map(str, got))
    copies = Counter(r.doc_id for r in mixing.repeated(mixing.mix_sources(docs)).collect())
    assert all(copies[r.doc_id] == -(-r.taken // r.size) for r in got if r.size and r.doc_id not in (None, 5))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shared_lines_stay_only_at_their_first_place(spark):
    common = "this line stands on many of the sites"
    rare = "this line stands on some of the sites"
    rows = [(i, f"own line number {i} of this site\n{common}\nend", f"s{i % 12}", None, None) for i in range(5, 40)]
    rows += [(i + 100, f"{rare}\n{i}", f"s{i}", None, None) for i in range(9)]
    rows += [(3, common, "s1", None, None), (4, f"  {common}", None, None, None), (1, None, "s1", None, None), (None, common, None, None, None)]
    rows += [rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = Counter((r.doc_id, r.text, r.lines_removed) for r in boilerplate.drop_shared_lines(docs).collect())
    expected = Counter()
    for doc_id, text, *_ in rows:
        gone = doc_id is not None and text is not None and common in text
        if gone:
            text = "\n".join(line for line in text.split("\n") if common not in line)
        expected[(doc_id, text, int(gone))] += 1
    assert got == expected
    near = boilerplate.drop_shared_lines(docs, sites=9)
    assert near.where(F.col("text").contains(rare)).count() == 1
    clashing = docs.withColumns({c: F.lit(1) for c in ("positions", "removed", "of_doc", "line")})
    assert boilerplate.drop_shared_lines(clashing).columns == [*clashing.columns, "lines_removed"]
    assert boilerplate.drop_shared_lines(docs.limit(0)).count() == 0


def test_longer_lines_need_fewer_sites(spark):
    line = lambda name, words: " ".join(f"{name}{i}" for i in range(words))
    # (line, sites of the documents that carry it, whether its repeats go)
    cases = [(line("passage", 50), ["a", "b"], True), (line("onesite", 60), ["a", "a", "a"], True), (line("nosite", 50), [None, "a"], True),
             ("字" * 400, ["a", "b"], True), (line("single", 80), ["a"], False), (line("middle", 25), list("abcd"), True),
             (line("few", 25), list("abc"), False), (line("short", 9), list("abcdefghi"), False)]
    rows = [(100 * c + i, f"{text}\nown {c} {i}", site, None, None) for c, (text, sites, _) in enumerate(cases) for i, site in enumerate(sites)]
    # A line of four characters takes 50 sites.
    menu = [("menu", [f"s{i}" for i in range(50)], True), ("news", [f"s{i}" for i in range(49)], False)]
    rows += [(100 * c + i, f"{text}\nown {c} {i}", site, None, None) for c, (text, sites, _) in enumerate(menu, len(cases)) for i, site in enumerate(sites)]
    cases += menu
    got = {r.doc_id: r.lines_removed for r in boilerplate.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {100 * c + i: int(goes and i > 0) for c, (_, sites, goes) in enumerate(cases) for i in range(len(sites))}


def test_texts_of_many_lines_are_cleaned_fast(spark):
    shared = [f"line {i} that many of the sites carry" for i in range(20_000)]
    rows = [(site, "\n".join(x for i in range(0, 20_000, 2) for x in (shared[i], f"{site}-{i}")), f"s{site}", None, None) for site in range(12)]
    got = boilerplate.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).where("doc_id > 0").collect()
    assert all(r.lines_removed == 10_000 and r.text == "\n".join(f"{r.doc_id}-{i}" for i in range(0, 20_000, 2)) for r in got)
