"""Remove lines that many sites share, keeping the first place of each.

A line's spread is the number of distinct sites that carry it.  HyperLogLog
sketches per line, merged while aggregating, estimate it; lines near their
threshold are counted exactly.  The longer a line, the less likely it is to
recur by chance, so the fewer sites it takes.  A separate step finds long
passages, which are removed as soon as two documents have them, even of one
site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.tables import corpus_table, free_name, saved

# Lines of up to SHORT_WORDS words on at least this many sites are boilerplate; longer ones take fewer in proportion.
SITES = 10
SHORT_WORDS = 10
# Lines with fewer characters take more sites in proportion: little text recurs by chance.
SHORT_CHARS = 20
# Lines of at least this many words are passages, which two documents suffice to share.
LONG_WORDS = 50
# Scripts without spaces count a word for this many characters.
WORD_CHARS = 8
SKETCH_BITS = 10
# Three standard errors of a sketch with 2**SKETCH_BITS registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """(site, line, words, chars, place) of every line with text; ``place`` tells document and position."""
    text = F.col("text")
    lines = docs.where(text.isNotNull()).select(
        F.col(site).cast("string").alias("site"), F.col("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.split(text, "\n")).alias("position", "content"))
    content = F.trim("content")
    words = F.greatest(F.size(F.split(content, r"\s+")), F.floor(F.length(content) / WORD_CHARS).cast("int"))
    return lines.where(content != "").select(
        "site", F.xxhash64(content).alias("line"), words.alias("words"), F.length(content).alias("chars"),
        F.struct("doc_id", "text_hash", "position").alias("place"))


def shared_lines(lines: DataFrame, sites: int) -> DataFrame:
    """(line, first) of the lines on enough sites for their length, with their first place."""
    about, needed = F.col("about"), F.col("needed")
    length = F.least(F.lit(1.0), SHORT_WORDS / F.col("words")) * F.greatest(F.lit(1.0), SHORT_CHARS / F.col("chars"))
    spread = saved(lines.groupBy("line", "words", "chars").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("about"), F.min("place").alias("first")
    ).withColumn("needed", F.ceil(sites * length)).where(about >= needed * (1 - MARGIN) - 1), "line-spread")
    near = spread.where(about <= needed * (1 + MARGIN) + 1)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact")))
    return spread.where(about > needed * (1 + MARGIN) + 1).select("line", "first").union(
        near.join(exact, "line").where(F.col("exact") >= needed).select("line", "first"))


def repeated_passages(lines: DataFrame) -> DataFrame:
    """(line, first) of the lines that more than one document has, with their first place."""
    document = lambda place: F.struct(f"{place}.doc_id", f"{place}.text_hash")
    return lines.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last")).where(
        document("first") != document("last")).select("line", "first")


def drop_shared_lines(docs: DataFrame, site: str = "source", sites: int = SITES) -> DataFrame:
    """``docs(doc_id, text, ...)`` without repeats of shared lines and passages.

    Lines of usual length are shared from ``sites`` sites on, longer ones from
    fewer and very short ones from more, and passages of ``LONG_WORDS`` words
    from two documents on.

    The first place of such a line (smallest doc_id) keeps it, so no text
    leaves the corpus.  The new column ``lines_removed`` counts a document's
    removed lines; a document that loses all of its lines has an empty text.
    Null texts stay null, a null site is no site, repeated rows are treated
    alike, and all other columns are kept.
    """
    lines = saved(_lines(docs, site), "lines")
    passage = F.col("words") >= LONG_WORDS
    shared = shared_lines(lines.where(~passage), sites).union(repeated_passages(lines.where(passage)))
    kept = docs.drop("lines_removed")
    name = free_name(kept, "removed")
    found = lambda column: F.col(f"{name}.{column}")
    removed = (lines.join(shared, "line").where(F.col("place") != F.col("first"))
               .select("place").distinct().groupBy("place.doc_id", "place.text_hash")
               .agg(F.collect_list("place.position").alias("positions")).select(F.struct("*").alias(name)))
    joined = kept.join(removed, F.col("doc_id").eqNullSafe(found("doc_id")) & (F.xxhash64("text") == found("text_hash")), "left")
    # The outer transform names the split text, so that it is split once.
    rest = F.transform(F.array(F.split("text", "\n")), lambda parts: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), found("positions")), lambda i: F.get(parts, i)), "\n"))[0]
    text = F.when(found("positions").isNull(), F.col("text")).otherwise(rest).alias("text")
    return joined.select(*[text if c == "text" else F.col(f"`{c}`") for c in kept.columns],
                         F.coalesce(F.size(found("positions")), F.lit(0)).alias("lines_removed"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` without lines that many sources share."""
    return drop_shared_lines(corpus_table(spark, root, "documents"))
