"""The trie of conversation prefixes, for sharing computed prefixes between conversations.

A prefix is named by 128 bits: the exclusive or of a hash of each turn with its
depth, so names of long prefixes come from those of their parts.  Conversations
are first grouped by whole blocks of ``BLOCK`` turns.  Where all conversations
with a prefix go on with the same block, the turns inside it are nodes as they
are; only where blocks diverge are their turns grouped one by one.

Sums over subtrees need no walk along the trie.  A node belongs to its smallest
member, and the nodes of a conversation are the last part of its path.  The
bytes before that part, summed over a node's members, give what sharing saves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import saved
from loopwise.operators.ordered import running_sums

BLOCK = 8
# A conversation is numbered in pieces of so many turn numbers.
NUMBERED_TURNS = 1024
NODE = ["depth", "id"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the turns of each conversation in order, from place 0.

    Turns without a number come first, and equal numbers go by role, then text;
    a null role or text is empty.  Rows without conv_id are left out.
    """
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    piece = F.coalesce(F.floor(F.col("turn") / NUMBERED_TURNS), F.lit(-2**62))
    return running_sums(clean, ["conv_id"], ["turn", "role", "text"], piece, [], count_col="place").select(
        "conv_id", (F.col("place") - 1).alias("place"), "role", "text")


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, before, bytes_before, after, turns): each conversation in blocks.

    ``turns`` holds for every turn its depth, the prefixes up to it and before
    it, the bytes before it and its own.
    """
    hashed = turns.select(
        "conv_id", F.floor(F.col("place") / BLOCK).alias("block"), (F.col("place") + 1).alias("depth"),
        *[F.xxhash64(F.lit(seed), "place", "role", "text").alias(seed) for seed in "ab"],
        F.octet_length("text").cast("long").alias("size"))
    whole = hashed.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "size"))).alias("said"),
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = whole.select(
        "conv_id", "block", "said", "a", "b",
        F.struct(*[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in "ab"]).alias("before"),
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("bytes_before"))

    def upto(n):
        """Prefix and bytes up to the first ``n`` turns of the block."""
        start = F.struct(F.col("before.a").alias("a"), F.col("before.b").alias("b"), F.col("bytes_before").alias("size"))
        return F.aggregate(F.slice("said", 1, n), start, lambda p, t: F.struct(
            p["a"].bitwiseXOR(t["a"]).alias("a"), p["b"].bitwiseXOR(t["b"]).alias("b"), (p["size"] + t["size"]).alias("size")))

    prefix = lambda p: F.struct(p["a"].alias("a"), p["b"].alias("b"))
    states = placed.withColumn("states", F.transform(F.sequence(F.lit(0), F.size("said")), upto))
    return states.select(
        "conv_id", "block", "before", prefix(F.element_at("states", -1)).alias("after"),
        F.transform("said", lambda t, i: F.struct(
            t["depth"].alias("depth"), prefix(F.get("states", i + 1)).alias("id"), prefix(F.get("states", i)).alias("parent"),
            F.get("states", i)["size"].alias("bytes_before"), t["size"].alias("size"))).alias("turns"))


def _with_parents(children: DataFrame, parents: DataFrame, on: list[str], n_children: str) -> DataFrame:
    """Join children with their parents, of which one may have most of the children.

    Parents of more than a thousandth of all children, so fewer than a thousand,
    are sent to every task.
    """
    many = F.col(n_children) > children.count() / 1000
    return children.join(parents.where(~many), on).unionByName(children.join(F.broadcast(parents.where(many)), on))


def _nodes(blocks: DataFrame, facts: dict[str, str]) -> DataFrame:
    """(depth, id, parent, bytes_before, size) of every node, with ``facts`` (column: aggregate) over its members."""
    combined = [F.expr(f"{how}({name})").alias(name) for name, how in facts.items()]
    groups = saved(blocks.groupBy("block", "before", "after").agg(F.any_value("turns").alias("turns"), *combined), "trie-blocks")
    siblings = groups.groupBy("block", "before").agg(F.count("*").alias("siblings"))
    turns = _with_parents(groups, siblings, ["block", "before"], "siblings").select(
        (F.col("siblings") > 1).alias("diverges"), F.inline("turns"), *facts)
    same = [F.any_value(c).alias(c) for c in ("parent", "bytes_before", "size")]
    return turns.where("not diverges").drop("diverges").unionByName(
        turns.where("diverges").groupBy(*NODE).agg(*same, *combined))


def _ids_digests(ends: DataFrame) -> DataFrame:
    """(depth, id, ends_sha256): SHA-256 of the ascending conv_ids of each node, joined by commas.

    Ids are joined in many tasks first, so the one that hashes a large node
    reads few rows, and none holds all its ids.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int]]:
        keys = list(zip(*(c.to_pylist() for c in batch.columns[:3])))
        start = 0
        for end in range(1, len(keys) + 1):
            if end == len(keys) or keys[end] != keys[start]:
                yield keys[start], start, end
                start = end

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3).to_pylist()
            rows = [(*key, ids[a], ",".join(map(str, ids[a:b]))) for key, a, b in runs(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                [pa.int64()] * 4 + [pa.string()])], names=["depth", "a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        done: list[tuple] = []
        for batch in batches:
            texts = batch.column(4)
            for key, a, b in runs(batch):
                if key != now:
                    if now:
                        done.append((*now, sha.hexdigest()))
                    now, sha = key, sha256()
                else:
                    sha.update(b",")
                sha.update(",".join(texts.slice(a, b - a).to_pylist()).encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate(types)], names=names)
            done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*now, sha.hexdigest()), types)], names=names)

    names, types = ["depth", "a", "b", "ends_sha256"], [pa.int64()] * 3 + [pa.string()]
    order = ["depth", "a", "b"]
    flat = ends.select("depth", "id.a", "id.b", "conv_id")
    joined = flat.repartitionByRange(*flat.columns).sortWithinPartitions(*flat.columns).mapInArrow(
        join, "depth long, a long, b long, first long, ids string")
    return joined.repartition(*order).sortWithinPartitions(*order, "first").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string").select("depth", F.struct("a", "b").alias("id"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns(conv_id, turn, role, text)`` is read as by ``numbered_turns``;
    ``conversations(conv_id)`` names all conversations, also those without
    turns, which belong to the root alone.  Columns: ``conv_id``, the smallest
    member, i.e. conversation that starts with the prefix; ``depth`` in turns;
    ``parent_conv_id`` (null for the root); ``n_convs`` members; ``n_children``;
    ``n_leaves``, nodes without children in the subtree; ``saved_tokens``, the
    bytes of the subtree's turns that need no second computation; and
    ``ends_sha256`` of the members that end here.  Repeated conv_ids in
    ``conversations`` count once, null ones not at all.  Without conversations
    there are no nodes.
    """
    everyone = saved(conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id")).distinct(), "trie-conversations")
    blocks = saved(_blocks(numbered_turns(turns).join(everyone, "conv_id", "left_semi")), "trie-blocks")
    root = F.struct(*[F.lit(0).cast("long").alias(c) for c in "ab"])
    nothing = F.lit(0).cast("long")
    top = everyone.agg(F.min("conv_id").alias("conv_id")).where("conv_id IS NOT NULL").select(
        nothing.alias("depth"), root.alias("id"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        nothing.alias("bytes_before"), nothing.alias("size"), "conv_id")
    found = saved(_nodes(blocks, {"conv_id": "min"}).unionByName(top), "trie-nodes")
    children = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("id")).agg(
        F.count("*").alias("n_children"))
    nodes = saved(found.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # Where each conversation ends, and the bytes before the first node that is its own.
    last = blocks.groupBy("conv_id").agg(F.max_by(F.element_at("turns", -1), "block").alias("end"))
    own = nodes.groupBy("conv_id").agg(F.min("bytes_before").alias("shared"), F.max_by("n_children", "depth").alias("goes_on"))
    ends = saved(everyone.join(last, "conv_id", "left").join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("end.depth", nothing).alias("depth"), F.coalesce("end.id", root).alias("id"),
        F.coalesce("shared", F.col("end.bytes_before") + F.col("end.size"), nothing).alias("shared"),
        F.coalesce(F.col("goes_on") == 0, F.lit(False)).cast("long").alias("n_leaves")),
        "trie-ends")
    facts = {"n_convs": "sum", "n_leaves": "sum", "shared": "sum", "least": "min"}
    weights = ends.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.min(F.struct("conv_id", "shared")).alias("least"), F.sum("shared").alias("shared"))
    weights = saved(weights, "trie-ends")
    sums = _nodes(blocks.join(weights.drop(*NODE), "conv_id"), facts).select(*NODE, *facts).unionByName(
        weights.agg(*[F.expr(f"{how}({name})").alias(name) for name, how in facts.items()]).where("n_convs > 0").select(
            nothing.alias("depth"), root.alias("id"), *facts))
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
        F.col("n_children").alias("siblings"))
    placed = _with_parents(nodes.where("depth > 0"), parents, ["depth", "parent"], "siblings").drop("siblings").unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return placed.join(sums, NODE).join(_ids_digests(ends), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - F.col("least.shared") - (F.col("n_convs") - 1) * F.col("bytes_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
