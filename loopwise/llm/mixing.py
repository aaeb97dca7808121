"""Mix the sources of a corpus to target weights, to the word.

Each source's documents stand in a random order given by a hash.  Prefix sums
of their sizes tell where the source's budget ends; documents before that point
are taken, and whole passes come first when a budget exceeds its source.  Only
one cut per source is needed to apply a mix, so texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table, free_name, saved

# Sources in code-point order weigh these in turn.
WEIGHTS = (3, 1, 2)
# Size of the mix relative to the corpus, and the most passes over one source.
SHARE = 1.5
PASSES = 2
SEED = 20260601
# Hash ranges per source whose sums are taken first; the cut is then sought in one of them.
RANGES = 4096


def words(text: Column) -> Column:
    """Number of words: runs of characters other than space and 0x09-0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """``sizes(source, source_size)`` with ``target``: the budget shared by weight, none above ``passes`` sizes.

    This table has one row per source, so windows over all of it are small.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)).withColumn(
        "most", F.col("source_size") * float(passes))
    # Sources reach their limit in order of limit per weight; the level is what the others get per unit of weight.
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    later = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
             ) / F.sum("weight").over(later)
    levels = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
    return levels.select("source", "source_size", F.coalesce(
        F.least("most", F.col("level") * F.col("weight")), F.col("most")).alias("target"))


def _order(source_seed: int) -> Column:
    return F.struct(F.xxhash64("doc_id", "size", F.lit(source_seed)).alias("key"), F.col("doc_id"), F.col("size"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: int = PASSES,
             seed: int = SEED) -> DataFrame:
    """One row per source: source_size, target, passes, and where the last pass ends (``cut``, ``cut_words``)."""
    sized = saved(docs.select("source", "doc_id", words(F.col("text")).alias("size")).groupBy("source", "doc_id", "size")
                  .agg(F.count("*").alias("copies")).withColumn("place", _order(seed))
                  .withColumn("range", F.shiftrightunsigned("place.key", 52).bitwiseXOR(F.lit(RANGES // 2)))
                  .withColumn("total", F.col("size") * F.col("copies")), "mix-sizes")
    plan = _targets(sized.groupBy("source").agg(F.sum("total").alias("source_size")), weights, share, passes)
    plan = saved(plan.withColumn("budget", F.round("target").cast("long"))
                 .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size")))
                             .otherwise(0).cast("long"))
                 .withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size"))
                 .withColumn("id", F.xxhash64("source", F.col("source").isNull())), "mix-plan")

    def holding(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in which its ``rest`` ends; ``rest`` becomes what is left for it."""
        run = Window.partitionBy("id").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        upto = rows.withColumn("upto", F.sum("total").over(run))
        return upto.where((F.col("upto") - F.col("total") <= F.col("rest")) & (F.col("rest") < F.col("upto"))).withColumn(
            "rest", F.col("rest") - F.col("upto") + F.col("total"))

    sized = sized.withColumn("id", F.xxhash64("source", F.col("source").isNull()))
    ranges = sized.groupBy("id", "range").agg(F.sum("total").alias("total"))
    found = holding(ranges.join(plan.select("id", "rest"), "id"), "range").select("id", "range", "rest")
    cuts = holding(sized.join(found, ["id", "range"]), "place").select(
        "id", F.col("place").alias("cut"), F.floor(F.col("rest") / F.col("copies")).alias("cut_words"))
    return plan.join(cuts, "id", "left").select(
        F.col("source").alias("of_source"), "source_size", "target", "passes", "cut", "cut_words")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, passes: int = PASSES,
                seed: int = SEED) -> DataFrame:
    """``docs(doc_id, text, source, ...)`` with size, source_size, target and taken.

    ``taken`` is the number of the document's words in the mix, repeats
    counted: a multiple of its size, except for the document at which the
    source's budget ends.  A null text has no words, and rows without a source
    form one.  Equal rows are taken alike.  Reruns agree.  Columns with the
    names of the new ones are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    kept = docs.drop(*new)
    plan = mix_plan(docs, weights, share, passes, seed)
    name = free_name(kept, "plan")
    found = lambda column: F.col(f"{name}.{column}")
    placed = kept.withColumn("size", words(F.col("text"))).join(
        plan.select(F.struct("*").alias(name)), F.col("source").eqNullSafe(found("of_source")), "left")
    last = F.when(_order(seed) < found("cut"), F.col("size")).when(_order(seed) == found("cut"), found("cut_words")).otherwise(0)
    return placed.select(
        *[F.col(f"`{c}`") for c in kept.columns], "size", found("source_size").alias("source_size"), found("target").alias("target"),
        (found("passes") * F.col("size") + last).cast("long").alias("taken"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken; the one at a budget's end stays whole."""
    times = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return mixed.withColumn("taken", F.explode(F.array_repeat(F.lit(1), times))).drop(
        "size", "source_size", "target", "taken")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each row of the table ``documents`` the mix takes."""
    return mix_sources(corpus_table(spark, root, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "taken")
