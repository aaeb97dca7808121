"""Recover the turns of plain-text transcripts and render them in one form.

A hidden Markov model reads a transcript line by line.  Its states are a role
and whether the line opens a turn; a line shows its speaker marker, if any, and
a few features of its text.  Viterbi finds the likeliest roles, so turns with a
missing or unknown marker still get theirs from the lines around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# A state is a role, opening a turn (+) or going on in it.
STATES = [role + mark for role in ROLES for mark in ("+", "")]
# Speaker markers in common use, by the role they name.
MARKERS = {
    "system": ["system", "context", "developer"],
    "user": ["user", "human", "q", "question", "customer", "prompt", "instruction", "you"],
    "assistant": ["assistant", "ai", "bot", "a", "answer", "response", "model", "agent"],
}
_ROLE_OF = {word: role for role, words in MARKERS.items() for word in words}
_MARKER = re.compile(r"\s*(?:[#>*\[(<|]+\s*)?([^\W\d_][\w'-]{0,23}(?: [\w'-]{1,16})?)\s*(?:[\])>|*]+:?|:[*]*)(?=\s|$)\s*")


def marked(line: str) -> tuple[str | None, str]:
    """A line's speaker marker in lower case, if it has one, and the rest of the line."""
    match = _MARKER.match(line)
    return (match[1].lower(), line[match.end():]) if match else (None, line)


def observed(lines: list[str]) -> list[tuple[str, ...]]:
    """What each line shows the model: one value per feature."""
    names: dict[str, int] = {}
    out, before = [], "start"
    for line in lines:
        name, rest = marked(line)
        if name is None:
            speaker = "none"
        elif name in _ROLE_OF:
            speaker = _ROLE_OF[name]
        else:
            # Unknown names count in the order in which they first speak.
            speaker = f"name {names.setdefault(name, len(names)) % 2}"
        length = len(rest)
        text = "empty" if not length else "short" if length < 60 else "medium" if length < 300 else "long"
        out.append((speaker, before, text, "asks" if rest.rstrip().endswith("?") else "tells"))
        before = "blank" if not line.strip() else "text"
    return out


class RoleModel:
    """Log probabilities of starts, transitions and features, from counts of labelled lines."""

    def __init__(self, counts: dict[tuple[str, str, str], int]):
        """``counts``: how often (kind, value, state) occurs; kind is a feature's number or ``after``."""
        place = {state: i for i, state in enumerate(STATES)}
        tables: dict[str, dict[str, np.ndarray]] = {}
        for (kind, value, state), n in counts.items():
            tables.setdefault(kind, {}).setdefault(value, np.full(len(STATES), 0.1))[place[state]] += n
        after = tables.pop("after", {})
        rare = np.full(len(STATES), 0.1)
        self.change = np.log(np.stack([row / row.sum() for row in (after.get(s, rare) for s in STATES)]))
        first = after.get("start", rare)
        self.first = np.log(first / first.sum())
        never = np.array([not any(s == state for _, _, s in counts) for state in STATES]) & bool(counts)
        self.first[never] = self.change[:, never] = -1e3
        self.shown = {kind: {value: np.log(n / (sum(values.values()) + rare)) for value, n in values.items()}
                      for kind, values in tables.items()}
        self.unseen = {kind: np.log(rare / (sum(values.values()) + rare)) for kind, values in tables.items()}

    def states(self, lines: list[str]) -> list[str]:
        """The likeliest state of each line, by Viterbi."""
        nothing = np.zeros(len(STATES))
        value, came = None, []
        for features in observed(lines):
            shown = sum(self.shown.get(str(i), {}).get(f, self.unseen.get(str(i), nothing)) for i, f in enumerate(features))
            if value is None:
                value = self.first + shown
            else:
                paths = value[:, None] + self.change
                came.append(paths.argmax(0))
                value = paths.max(0) + shown
        path = [int(value.argmax())] if value is not None else []
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        return [STATES[i] for i in reversed(path)]

    def turns(self, text: str) -> list[tuple[str, str]]:
        """(role, text) of each turn, without speaker markers."""
        lines = text.split("\n")
        turns: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines)):
            role = state.rstrip("+")
            if state.endswith("+") or not turns or turns[-1][0] != role:
                turns.append((role, []))
                line = marked(line)[1]
            turns[-1][1].append(line)
        return [(role, content) for role, kept in turns if (content := "\n".join(kept).strip())]


def rendered(turns: list[tuple[str, str]]) -> str:
    """Turns in canonical form.  A backslash keeps text that looks like markup apart from it."""
    return "".join(f"<|{role}|>\n" + text.replace("<|", "<\\|") + "\n<|end|>\n" for role, text in turns)


def fit_roles(labelled: DataFrame) -> RoleModel:
    """A model from ``labelled(text, states)``: transcripts with the state of every line.

    Spark counts the features; only counts per state reach its driver.  Rows
    with nulls, or with another number of states than lines, don't count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, states in zip(*(c.to_pylist() for c in batch.columns)):
                lines = text.split("\n")
                if len(lines) != len(states) or not set(states) <= set(STATES):
                    continue
                counts.update(("after", before, state) for before, state in zip(["start", *states], states))
                for features, state in zip(observed(lines), states):
                    counts.update((str(i), value, state) for i, value in enumerate(features))
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64() if i == 3 else pa.string())
                                          for i in range(4)], names=["kind", "value", "state", "n"])

    counts = labelled.where("text is not null and states is not null").select("text", "states").mapInArrow(
        run, "kind string, value string, state string, n long").groupBy("kind", "value", "state").agg(F.sum("n").alias("n"))
    return RoleModel({(r.kind, r.value, r.state): r.n for r in counts.collect()})


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """``transcripts(text, ...)`` with ``turns`` (role and text of each) and ``chat``, their canonical form.

    A null or blank transcript has no turns and an empty form.  Columns with
    the names of the new ones are replaced; all others are kept.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    kept = transcripts.drop("turns", "chat")
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [shared.value.turns(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array([[{"role": r, "text": t} for r, t in x] for x in turns], kind),
                pa.array([rendered(x) for x in turns], pa.string())], names=[*batch.schema.names, "turns", "chat"])

    schema = kept.select("*", F.lit(None).cast("array<struct<role:string,text:string>>").alias("turns"),
                         F.lit(None).cast("string").alias("chat")).schema
    return kept.mapInArrow(run, schema)
