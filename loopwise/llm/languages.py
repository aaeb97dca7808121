"""Languages of whole texts, with the spans of mixed ones.

Each word is scored for every language by the frequencies of its letter
trigrams.  The word's script narrows the candidates first: a language never
written in it is out.  Viterbi then labels the words, where changing the
language costs a fixed penalty, so single borrowed words don't end a span.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.llm.tables import bound_batches, corpus_table, freeing

UNKNOWN = "und"
# About this many documents of each language, chosen by a hash, fit the model.
FIT_DOCUMENTS = 1000
# Commonest trigrams that the model keeps of each language.
TRIGRAMS = 50_000
PENALTY = 12.0
_OUT = -50.0
REMEMBERED_WORDS = 400_000
# First code point of each Unicode range and the script of its letters.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Odia"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD800, "Other"),
    (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han"),
]
_STARTS = [start for start, _ in SCRIPTS]
_LETTERS = re.compile(r"[^\W\d_]+")


@cache
def script_of(letter: str) -> str:
    return SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def letter_runs(text: str) -> list[str]:
    """Runs of letters; signs such as \u00bd and \u2460 are none, though they match as such."""
    if text.isalpha():
        return [text]
    runs = _LETTERS.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return [part for run in runs for part in "".join(c if c.isalpha() else " " for c in run).split()]


def trigrams(letters: str) -> list[str]:
    padded = f" {letters} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


class LanguageModel:
    """Scores of words by language, from trigram counts, and the best labelling of a text."""

    def __init__(self, counts: dict[tuple[str, str], int], penalty: float = PENALTY):
        self.languages = sorted({language for language, _ in counts})
        self.penalty = penalty
        place = {language: i for i, language in enumerate(self.languages)}
        self.row = {gram: i for i, gram in enumerate(sorted({gram for _, gram in counts}))}
        table = np.full((len(self.row) + 1, len(place)), 0.5)
        written: dict[str, np.ndarray] = {}
        for (language, gram), n in counts.items():
            table[self.row[gram], place[language]] += n
            script = script_of(gram[1])
            written.setdefault(script, np.zeros(len(place)))[place[language]] += n
        self.scores = np.log(table / table.sum(0)) if place else table
        total = sum(written.values()) if written else 0
        # Scripts that only stray words of each language use are not learned.
        out = {script: np.where(n >= 0.01 * total, 0.0, _OUT) for script, n in written.items() if (n >= 0.01 * total).any()}
        # Rows after those of the trigrams rule out the languages that don't use a script.
        self.script_row = {script: i for i, script in enumerate(out, len(self.scores))}
        self.scores = np.concatenate([self.scores, *[row[None] for row in out.values()]])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.word_scores = np.zeros((1024, len(self.languages)), np.float32)
        self.letters = np.zeros(1024, np.int64)
        self.scored = np.zeros(1024, bool)

    def _learn(self, words: list[str]) -> None:
        start = len(self.known)
        while start + len(words) > len(self.letters):
            self.word_scores = np.concatenate([self.word_scores, np.zeros_like(self.word_scores)])
            self.letters = np.concatenate([self.letters, np.zeros_like(self.letters)])
            self.scored = np.concatenate([self.scored, np.zeros_like(self.scored)])
        row, unseen = self.row.get, len(self.row)
        rows, scored, first, letters = [], [], [], []
        for i, word in enumerate(words, start):
            self.known[word] = i
            runs, before = letter_runs(word), len(rows)
            letters.append(sum(map(len, runs)))
            for run in runs:
                script = self.script_row.get(script_of(run[0]))
                if script is not None:
                    rows.append(script)
                    rows += [row(gram, unseen) for gram in trigrams(run.lower())]
            if len(rows) > before:
                scored.append(i)
                first.append(before)
        end = start + len(words)
        self.letters[start:end], self.scored[start:end], self.word_scores[start:end] = letters, False, 0
        if rows:
            self.scored[scored] = True
            self.word_scores[scored] = np.add.reduceat(self.scores[rows], first, axis=0)

    def label(self, text: str) -> tuple[str, float, list[tuple[str, int, int]]]:
        """Main language, its share of the letters, and (language, first word, words) of each span."""
        words = text.split()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.forget()
                new = list(dict.fromkeys(words))
            self._learn(new)
        ids = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        letters = self.letters[ids]
        if not self.languages or not letters.any():
            return UNKNOWN, 0.0, []
        path = self._path(self.word_scores[ids].astype(np.float64))
        share = np.bincount(path, letters * self.scored[ids], len(self.languages)) / letters.sum()
        best = int(share.argmax())
        cuts = [0, *(np.flatnonzero(path[1:] != path[:-1]) + 1).tolist(), len(path)]
        return self.languages[best], float(share[best]), [
            (self.languages[path[a]], a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]

    def _path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word under the penalty for changes."""
        main = int(scores.sum(0).argmax())
        gains = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, main:main + 1], 0)])
        ends = gains.max() + (gains[-1] - gains).max()
        if max(ends, (gains - np.minimum.accumulate(gains, 0)).max()) <= self.penalty:
            # Each stretch between the first and the last adds a change and gains no more than that costs, and the
            # first and last together don't gain the price of the change left, so one language is best throughout.
            return np.full(len(scores), main)
        # Best value of each language before each word and after the last.
        values = np.zeros((len(scores) + 1, scores.shape[1]))
        changed = 0.0
        for value, row, after in zip(values, scores, values[1:]):
            np.maximum(value, changed, out=after)
            after += row
            changed = after[after.argmax()] - self.penalty
        came = values.argmax(1)
        kept = values >= values.max(1, keepdims=True) - self.penalty
        value = values[-1]
        path = np.zeros(len(scores), np.int64)
        now = int(value.argmax())
        for i in range(len(scores) - 1, -1, -1):
            path[i] = now
            if not kept[i, now]:
                now = int(came[i])
        return path


def fit_languages(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """A model from ``labelled(doc_id, text, lang)``; rows without text or lang don't count.

    A hash of doc_id and text picks about ``documents`` texts of each language;
    Spark counts their trigrams and keeps each language's ``TRIGRAMS`` commonest.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, documents / n)])
    sample = rows.where(F.xxhash64("doc_id", F.length("text")) / F.lit(2.0**64) + 0.5 < share[F.col("lang")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.setdefault(lang, Counter()).update(letter_runs(text.as_py().lower()))
        for lang, words in counts.items():
            grams = Counter()
            for word, n in words.items():
                for gram in trigrams(word):
                    grams[gram] += n
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(list(grams), pa.string()),
                                              pa.array(list(grams.values()), pa.int64())], names=["lang", "gram", "n"])

    counts = (sample.select("lang", "text").mapInArrow(freeing(run), "lang string, gram string, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
              .where(F.col("place") <= TRIGRAMS))
    return LanguageModel({(r.lang, r.gram): r.n for r in counts.collect()})


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs(text, ...)`` with lang_pred, lang_score and lang_spans.

    ``lang_score`` is the main language's share of the letters, and a span
    holds its language, first word and number of words.  Null texts and texts
    without letters are ``und`` with score 0.  Columns with the names of the
    new ones are replaced; all others are kept.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = "lang_pred string, lang_score double, lang_spans array<struct<lang:string,first:int,words:int>>"
    names = ["lang_pred", "lang_score", "lang_spans"]
    kept = docs.drop(*names)
    spans = pa.list_(pa.struct([("lang", pa.string()), ("first", pa.int32()), ("words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [shared.value.label(t.as_py() or "") for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                    pa.array([[dict(zip(("lang", "first", "words"), s)) for s in f[2]] for f in found], spans),
                ], names=[*part.schema.names, *names])
        # Workers live on, so they don't keep the words of a task.
        shared.value.forget()

    schema = kept.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (x.split(" ", 1) for x in re.split(r", (?=lang_)", new))]).schema
    return kept.mapInArrow(freeing(run), schema)


def is_held_out(key: str = "doc_id") -> Column:
    """A quarter of the documents, by their id, that fitting leaves out; rows without an id are not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, lang, ...)`` labelled by a model fitted on those not held out."""
    model = fit_languages(docs.where(~is_held_out() & F.col("doc_id").isNotNull()))
    return label_languages(docs, model)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, spans) of the table ``documents``."""
    docs = corpus_table(spark, root, "documents")
    model = fit_languages(docs.where(~is_held_out() & F.col("doc_id").isNotNull()))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_spans").alias("spans"))
