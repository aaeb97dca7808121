"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Documents link when the Jaccard similarity of their shingle sets is at least
``THRESHOLD`` percent.  The join treats set sizes differently:

* **Small sets** are enumerated: each lists its subsets that leave out as many
  shingles as a link allows.  Two small sets link exactly when they share a
  subset large enough for both, so no pair is ever compared; everyone holding a
  subset links to its smallest holder.
* **Large sets** are found by scanning inverted lists.  Linked sets share one of
  their first shingles in a global order, so only those are listed.  Frequent
  shingles come last in the order, which keeps the lists short.  A pair is taken
  up at the first shingle it shares, and only if enough shingles follow there
  for a link; texts that share just a common passage fall out at this point.

The size between the two is the one with the least total cost over the sizes
that occur.  Documents with equal sets are one node throughout.  A long list is
worked off in rounds: a few members are compared with the rest, linked sets
become one component, and only members of different components are compared
later.  A group of copies therefore costs a multiple of its size, not its
square, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.components import components
from loopwise.llm.shingles import WIDTH, mix, shingle_sets
from loopwise.llm.tables import corpus_table, freeing, saved

THRESHOLD = 80
# One listed shingle costs about as much as this many subsets: it is sorted,
# joined and its partners are compared, while a shared subset proves a link.
LISTING_COST = 8
MAX_ENUMERATED = 24
# Shingles whose frequency is remembered to order them; the others count as rare.
FREQUENT_SHINGLES = 1 << 18
_COUNT_CHUNK = 1 << 20
# Lists up to this length are compared in full at once.
SHORT_LIST = 8
# Members compared with a longer list in the first round, about, and the growth per round.
LEADERS = 2
GROWTH = 16
_BITS_PER_SHINGLE = 2
_SIEVE = 1 << 20


def least_overlap(n: int, percent: int) -> int:
    """Fewest shingles a set of size ``n`` shares with any set it links to."""
    return -(-percent * n // 100)


def subset_count(n: int, percent: int) -> int:
    return sum(comb(n, r) for r in range(n - least_overlap(n, percent) + 1))


def size_boundary(sizes: dict[int, int], percent: int) -> int:
    """Largest set size to enumerate, by least total cost; ``sizes`` counts sets by size."""
    def cost(limit: int) -> int:
        enumerated = sum(c * subset_count(n, percent) for n, c in sizes.items() if n <= limit)
        listed = sum(c * (n - least_overlap(n, percent) + 1) for n, c in sizes.items()
                     if n >= least_overlap(limit + 1, percent))
        return enumerated + LISTING_COST * listed

    return min(range(MAX_ENUMERATED + 1), key=cost)


def parity_bits(shingles: np.ndarray) -> bytes:
    """Parity of the number of shingles in each of 2**k cells, about two cells a shingle.

    Halves of a longer map fold onto a shorter one by exclusive or, so maps of
    any two sets compare; differing cells never outnumber differing shingles.
    """
    width = 1 << max(6, int(_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(a: bytes, b: bytes, n_a: int, n_b: int, percent: int) -> bool:
    """False only if the parity maps prove that two sets differ too much."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    differing = int(np.bitwise_count(x ^ y).sum())
    # |A - B| + |B - A| = d and |A| + |B| = s give a similarity of (s - d) / (s + d).
    return 100 * (n_a + n_b - differing) >= percent * (n_a + n_b + differing)


def _documents_as_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, set_id, bits, shingles) per document; ``set_id`` is null for empty sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = list(shingle_sets(part.column(1), width))
                ids = [int(mix(np.array([mix(s).sum(dtype=np.uint64)]))[0].view(np.int64)) if len(s) else None
                       for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                    pa.array([parity_bits(s) for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ], names=["doc_id", "n", "set_id", "bits", "shingles"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        freeing(run), "doc_id long, n long, set_id long, bits binary, shingles binary")


def _frequent(sets: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarest first.

    Every chunk of sets reports the shingles it holds at least three times.
    The result orders shingles and is bounded; which ones it holds changes the
    length of the lists, never the links found.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            shingles = np.concatenate(held)
            held.clear()
            shingles.sort()
            # A shingle held n times equals the one two places on n - 2 times.
            values, n = np.unique(shingles[:-2][shingles[:-2] == shingles[2:]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n + 2)], names=["shingle", "n"])

        for batch in batches:
            for raw in batch.column(0):
                held.append(np.frombuffer(raw.as_buffer(), np.uint64))
            if sum(map(len, held)) > _COUNT_CHUNK:
                yield counted()
        if held:
            yield counted()

    counts = saved(sets.where("n > 0").select("shingles").mapInArrow(freeing(run), "shingle long, n long"), "jaccard-frequent")
    top = (counts.groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas())
    return top["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64)


def _subsets(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """(subset, size, set_id, n): what each small set keeps when it leaves out
    as many shingles as a link allows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, int]] = []
            for n, set_id, raw in zip(*(c.to_pylist() for c in batch.columns)):
                values = [int(v) for v in mix(np.frombuffer(raw, np.uint64))]
                total = sum(values)
                for left_out in range(n - least_overlap(n, percent) + 1):
                    for gone in combinations(values, left_out):
                        key = (total - sum(gone)) % 2**64
                        out.append((key - 2**63, n - left_out, set_id, n))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["subset", "size", "set_id", "n"])

    return sets.where(F.col("n").between(1, boundary)).select("n", "set_id", "shingles").mapInArrow(
        freeing(run), "subset long, size long, set_id long, n long")


def _links_of_small(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    held = _subsets(sets, boundary, percent)
    least = held.groupBy("subset", "size").agg(F.min(F.struct("n", "set_id")).alias("least"))
    return (held.join(least, ["subset", "size"])
            .where(F.col("set_id") != F.col("least.set_id"))
            .where(100 * F.col("size") >= percent * (F.col("n") + F.col("least.n") - F.col("size")))
            .select(F.col("set_id").alias("a"), F.col("least.set_id").alias("b")).distinct())


def _lists(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """(shingle, set_id, rest) of the inverted lists that hold more than one set;
    ``rest`` counts the set's shingles from this one on, in the global order."""
    frequent = _frequent(sets)
    order = np.argsort(frequent, kind="stable")
    shared = sets.sparkSession.sparkContext.broadcast((frequent[order], order))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = shared.value
        for batch in batches:
            keys, ids, sizes, rest = [], [], [], []
            for set_id, raw in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = np.frombuffer(raw.as_buffer(), np.uint64)
                n = len(shingles)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rank = np.where(known[at] == shingles, place[at] + 1, 0)
                    shingles = shingles[np.argsort(rank, kind="stable")]
                keys.append(shingles[:n - least_overlap(n, percent) + 1])
                ids.append(set_id)
                sizes.append(len(keys[-1]))
                rest.append(n - np.arange(sizes[-1]))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), sizes)),
                     pa.array(np.concatenate(rest))], names=["shingle", "set_id", "rest"])

    def shared_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive sorted.  A batch's first and last rows stay, as their lists may go on outside it.
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns], 1)
            rows = rows[np.concatenate(([True], (rows[1:] != rows[:-1]).any(1)))[:len(rows)]]
            same = rows[1:, 0] == rows[:-1, 0]
            kept = rows[np.concatenate(([True], same))[:len(rows)] | np.concatenate((same, [True]))[:len(rows)]]
            yield pa.RecordBatch.from_arrays([pa.array(kept[:, i].copy()) for i in range(3)],
                                             names=["shingle", "set_id", "rest"])

    large = sets.where(F.col("n") >= max(1, least_overlap(boundary + 1, percent)))
    listed = large.select("set_id", "shingles").mapInArrow(freeing(first_shingles), "shingle long, set_id long, rest long")
    kept = (listed.repartitionByRange("shingle", "set_id").sortWithinPartitions("shingle", "set_id")
            .mapInArrow(freeing(shared_only), "shingle long, set_id long, rest long"))
    return saved(kept, "jaccard-lists")


def _may_link(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that their parity maps don't rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [may_link(*row, percent) for row in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: nodes.select(F.col("set_id").alias(name), F.col("bits").alias(f"bits_{name}"),
                                     F.col("n").alias(f"n_{name}"))
    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "bits_a", "bits_b", "n_a", "n_b").mapInArrow(freeing(run), "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose shingle sets are similar enough, from the sets themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = saved(pairs, "jaccard-pairs")
    # Whole sets move only for these pairs: a table of at most _SIEVE hash cells picks them in the scan.
    cells = (pairs.select(F.explode(F.array("a", "b")).alias("id"))
             .select(F.pmod("id", F.lit(_SIEVE)).alias("cell")).distinct())
    needed = (sets.join(F.broadcast(cells), F.pmod("set_id", F.lit(_SIEVE)) == F.col("cell"), "left_semi")
              .groupBy("set_id").agg(F.any_value("shingles").alias("shingles")))
    side = lambda name: needed.select(F.col("set_id").alias(name), F.col("shingles").alias(f"s_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "s_a", "s_b").mapInArrow(
        freeing(run), "a long, b long")


def _set_components(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """(node, component) of every set that links to another set."""
    nodes = saved(sets.where("n > 0").groupBy("set_id").agg(
        F.any_value("n").alias("n"), F.any_value("bits").alias("bits")), "jaccard-nodes")
    lists = _lists(sets, boundary, percent)
    members = lists.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1")
    # Set ids are hashes, so they also place the members of a list in random order.
    lists = saved(lists.join(members, "shingle").join(nodes.select("set_id", "n"), "set_id").withColumn(
        "place", F.when(F.col("members") > SHORT_LIST, (F.col("set_id") / F.lit(2.0**64) + 0.5) * F.col("members"))
        .otherwise(0.0)), "jaccard-lists")
    longest = lists.agg(F.max("members")).first()[0] or 0
    links = saved(_links_of_small(sets, boundary, percent), "jaccard-links")
    named, done, leaders = lists.withColumn("component", F.col("set_id")), 0, LEADERS
    while done < longest:
        first = named.where((F.col("place") >= done) & (F.col("place") < leaders)).select(
            "shingle", F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a"),
            F.col("component").alias("component_a"))
        pairs = (first.join(named, "shingle")
                 .where((F.col("a") < F.col("set_id")) & (F.col("component_a") != F.col("component")))
                 # No more than the shorter rest is shared, if this is the first shingle that both have.
                 .where((100 + percent) * F.least("rest", "rest_a") >= percent * (F.col("n") + F.col("n_a")))
                 .where(F.greatest("n", "n_a") > boundary)
                 .select("a", F.col("set_id").alias("b")).distinct())
        new = _linked(_may_link(pairs, nodes, percent), sets, percent)
        links = saved(links.union(new), "jaccard-links")
        done, leaders = leaders, leaders * GROWTH
        if longest <= max(done, SHORT_LIST):
            break
        found = components(links)
        # Only long lists go on, and of these only the ones that still hold several components.
        named = lists.where((F.col("members") > SHORT_LIST) & (F.col("members") > done)).join(
            found.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
            "component", F.coalesce("component", "set_id"))
        mixed = named.groupBy("shingle").agg((F.min("component") < F.max("component")).alias("mixed"))
        named = saved(named.join(mixed.where("mixed"), "shingle", "left_semi"), "jaccard-lists")
        longest = named.agg(F.max("members")).first()[0] or 0
    return components(links)


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included.  A document without words or text links with nothing, and a
    null doc_id never names a component that has another id.  Repeated rows
    each get a row; other columns are ignored.  An empty table gives an empty
    result.
    """
    sets = saved(_documents_as_sets(docs, width), "jaccard-sets")
    small = sets.where(F.col("n").between(1, MAX_ENUMERATED)).groupBy("n").agg(F.countDistinct("set_id"))
    boundary = size_boundary(dict(map(tuple, small.collect())), percent)
    found = _set_components(sets, boundary, percent).withColumnRenamed("node", "set_id")
    least = (sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    named = least.select("set_id", "component").join(
        least.groupBy("component").agg(F.min("least").alias("component_id")), "component").drop("component")
    return sets.select("doc_id", "n", "set_id").join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicates(corpus_table(spark, root, "documents"))
