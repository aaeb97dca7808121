"""Language labels and transcript roles: held-out accuracy, exact paths and odd rows."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from loopwise.llm import chat, languages


def test_held_out_accuracy(spark, medium_root):
    got = languages.document_languages(spark, medium_root)
    docs = spark.read.parquet(os.path.join(medium_root, "documents.parquet")).select("doc_id", "lang", "text")
    rows = got.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    assert rows.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert got.where("score < 0 or score > 1").count() == 0 and got.count() == docs.count()


def test_spans_and_odd_rows(spark):
    # Two made-up languages and one in another script.
    rng = random.Random(2)
    made = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    a, b, c = ["ka", "lo", "mi"], ["str", "eng", "oth"], ["да", "не", "ко"]
    rows = [(i, made(x, 80), name, 1) for i in range(60) for x, name in ((a, "aa"), (b, "bb"), (c, "cc"))]
    model = languages.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred int"))
    mixed = f"{made(a, 30)} {made(b, 40)} strengoth, {made(c, 20)}"
    texts = [mixed, None, "", "123 !?", "中文", made(a, 200_000), "kalomi"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred int")
    got = {r.doc_id: r for r in languages.label_languages(docs, model).collect()}
    assert [tuple(s) for s in got[0].lang_spans] == [("aa", 0, 30), ("bb", 30, 41), ("cc", 71, 20)]
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert got[4].lang_pred in model.languages and got[4].lang_score == 0
    assert got[5].lang_pred == got[6].lang_pred == "aa" and got[6].lang_score == 1
    assert languages.label_languages(docs.limit(0), model).count() == 0
    assert languages.fit_languages(docs.withColumn("lang", F.lit(None).cast("string"))).label("abc")[0] == "und"


def test_path_is_the_best_of_all():
    rng = np.random.default_rng(4)
    model = languages.LanguageModel({("a", " x "): 1, ("b", " x "): 1, ("c", " x "): 1}, penalty=2.0)
    # Neither half gains more than the penalty, but both together do.
    assert model._path(np.array([[1.5, -10, 0], [-10, 1.5, 0]])).tolist() == [0, 1]
    for _ in range(60):
        scores = rng.normal(size=(6, 3)) * rng.choice([0.3, 2, 4])
        value = lambda path: sum(scores[i, s] for i, s in enumerate(path)) - 2 * sum(x != y for x, y in zip(path, path[1:]))
        assert np.isclose(value(model._path(scores)), max(map(value, product(range(3), repeat=6))))


def made_up_transcripts(n: int, seed: int):
    """Short invented chats with known states; some markers are missing."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        marks = rng.choice([("User: ", "Assistant: "), ("Q: ", "A: "), ("Mia: ", "Tom: "), ("**Human:** ", "**AI:** ")])
        lines, states = [], []
        for turn in range(rng.randint(2, 8)):
            role = ("user", "assistant")[turn % 2]
            text = "what is this about?" if role == "user" else "it is about " + "many things " * rng.randint(6, 30)
            lines.append((marks[turn % 2] if rng.random() > 0.1 else "") + text)
            states.append(role + "+")
            for _ in range(rng.randint(0, 2) * (role == "assistant")):
                lines.append("and " + "more of it " * 10)
                states.append(role)
        rows.append((i, "\n".join(lines), states, "x"))
    return rows


def test_roles_of_held_out_transcripts(spark):
    schema = "id long, text string, states array<string>, turns string"
    model = chat.fit_roles(spark.createDataFrame(made_up_transcripts(200, 1), schema))
    right = [got == true for _, text, states, _ in made_up_transcripts(200, 2)
             for got, true in zip(model.states(text.split("\n")), states)]
    assert np.mean(right) > 0.95
    docs = spark.createDataFrame([(1, "Q: hi <|end|>?\nA: hello\n\nthere", None, "x"), (2, None, None, None), (3, " \n", None, None)], schema)
    got = {r.id: r for r in chat.format_transcripts(docs, model).collect()}
    assert got[1].chat == "<|user|>\nhi <\\|end|>?\n<|end|>\n<|assistant|>\nhello\n\nthere\n<|end|>\n"
    assert got[2].turns == got[3].turns == [] and got[2].chat == ""
    assert chat.format_transcripts(docs.limit(0), model).count() == 0
    empty = chat.fit_roles(docs.limit(0))
    assert empty.turns("User: a")[0][1] == "a"


def test_states_are_the_likeliest_of_all(spark):
    model = chat.fit_roles(spark.createDataFrame(made_up_transcripts(50, 3), "id long, text string, states array<string>, turns string"))
    places = range(len(chat.STATES))
    for text in ("User: hi?\nhello\nand more\nQ: what?", "Mia: so\n\nTom: no\nwhy?", "\n\n \nAssistant:"):
        lines = text.split("\n")
        shown = [sum(model.shown[str(i)].get(f, model.unseen[str(i)]) for i, f in enumerate(features)) for features in chat.observed(lines)]
        value = lambda path: (model.first[path[0]] + sum(s[x] for s, x in zip(shown, path))
                              + sum(model.change[x, y] for x, y in zip(path, path[1:])))
        found = [chat.STATES.index(state) for state in model.states(lines)]
        assert np.isclose(value(found), max(map(value, product(places, repeat=len(lines)))))


def test_number_signs_are_no_letters():
    model = languages.LanguageModel({("en", " a "): 5})
    assert all(model.label(text)[:2] == (languages.UNKNOWN, 0.0) for text in ("² ½", "①", "12 _", ""))
    assert model.label("① a")[0] == "en"
