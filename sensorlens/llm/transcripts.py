"""Recovers the turns of raw chat transcripts and renders them in one form.

A transcript is text: speakers are marked in many ways, or not at all, and a turn may
span lines.  A hidden Markov model reads it line by line.  Its states are who speaks
and whether the line begins a turn or continues one.  It sees only features of the
line: the kind of speaker marker, question marks, length, how it begins and whether a
blank line came before.  The most likely path of states (Viterbi) gives the roles of all
lines at once, so a line without a marker gets its role from its surroundings.

The model is fitted by counting on transcripts whose roles are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: (role, line begins a turn).
STATES = [(role, begins) for role in ROLES for begins in (True, False)]
#: Names that transcripts use for each role.
NAMES = {
    "system": ["system", "sys", "instructions", "context"],
    "user": ["user", "human", "customer", "client", "question", "q", "you", "me"],
    "assistant": ["assistant", "ai", "bot", "agent", "model", "answer", "a", "support"],
}
#: A marker is a name in any brackets or stars, then a colon, an angle or the end of the line.
_MARKER = re.compile(r"^[\s>#*\[(<|]*([A-Za-z]+)[\s*\])|]*(?::|>|$)[\s*]*")
_ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
#: Values that each feature can take.
FEATURES = {"marker": 5, "question": 2, "length": 4, "start": 3, "gap": 2}
#: Count added to each outcome when fitting.
SMOOTHING = 0.5
TURNS = "array<struct<role: string, text: string>>"


def _marker(line: str) -> tuple[int, str]:
    """Kind of marker (none, one per role, an unknown name before a colon) and the line without it."""
    found = _MARKER.match(line)
    if not found:
        return 0, line
    role = _ROLE_OF.get(found[1].lower())
    if role:
        return 1 + ROLES.index(role), line[found.end() :]
    return (4, line) if ":" in found[0] else (0, line)


def _observe(lines: list[str], gaps: list[bool]) -> np.ndarray:
    rows = []
    for line, gap in zip(lines, gaps):
        marker, rest = _marker(line)
        length = min(3, len(rest) // 60)
        first = rest[:1]
        start = 0 if first.isupper() else 1 if first.isalpha() else 2
        rows.append((marker, int("?" in rest), length, start, int(gap)))
    return np.array(rows, np.int64).reshape(-1, len(FEATURES))


def _lines(text: str) -> tuple[list[str], list[bool]]:
    """Lines that hold something, and whether a blank line came before each."""
    lines, gaps, gap = [], [], False
    for line in text.split("\n"):
        if line.strip():
            lines.append(line)
            gaps.append(gap)
            gap = False
        else:
            gap = True
    return lines, gaps


class Model:
    """Log probabilities of the first state, of state changes, and of each feature's values in each state."""

    def __init__(self, first: np.ndarray, change: np.ndarray, seen: dict[str, np.ndarray]):
        smooth = lambda counts: np.log((counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=-1, keepdims=True))
        # A transcript begins with a turn, and a turn goes on in its own role.
        begins = np.array([b for _, b in STATES])
        role = np.array([r for r, _ in STATES])
        self.first = np.where(begins, smooth(first), -np.inf)
        self.change = np.where(begins[None, :] | (role[:, None] == role[None, :]), smooth(change), -np.inf)
        self.seen = [smooth(seen[name]) for name in FEATURES]

    def states(self, observed: np.ndarray) -> list[int]:
        """The most likely states, by Viterbi; of equal ones, the first in the list of states."""
        if not len(observed):
            return []
        fits = sum(table[:, observed[:, f]].T for f, table in enumerate(self.seen))
        best, back = self.first + fits[0], np.zeros(fits.shape, np.int8)
        for i in range(1, len(fits)):
            ways = best[:, None] + self.change
            back[i] = ways.argmax(axis=0)
            best = ways.max(axis=0) + fits[i]
        path = [int(best.argmax())]
        for i in range(len(fits) - 1, 0, -1):
            path.append(int(back[i][path[-1]]))
        return path[::-1]


def fit(known: DataFrame, text: str = "text", turns: str = "turns") -> Model:
    """Counts states and features over transcripts with known turns.

    ``turns`` lists role and text of each turn in order; the turns' lines must be those of
    the transcript, markers aside.  Transcripts where they aren't teach nothing, nor do turns without
    a role or with another one.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[tuple, int] = {}
        for batch in batches:
            for body, own in zip(batch["text"], batch["turns"]):
                lines, gaps = _lines(body or "")
                states = []
                for turn in own if own is not None else []:
                    inner = len(_lines(turn["text"] or "")[0])
                    if turn["role"] not in ROLES:
                        states += [None] * inner
                    elif inner:
                        begin = 2 * ROLES.index(turn["role"])
                        states += [begin] + [begin + 1] * (inner - 1)
                if not states or len(states) != len(lines):
                    continue
                keys = [("first", 0, states[0]), *(("change", a, b) for a, b in zip(states, states[1:]))]
                for state, values in zip(states, _observe(lines, gaps)):
                    keys += [(name, state, int(v)) for name, v in zip(FEATURES, values)]
                for key in keys:
                    if None not in key:
                        counts[key] = counts.get(key, 0) + 1
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["what", "state", "value", "n"])

    columns = known.select(known[f"`{text}`"].alias("text"), known[f"`{turns}`"].alias("turns"))
    counted = columns.mapInPandas(count, "what string, state int, value int, n long")
    size = len(STATES)
    tables = {"first": np.zeros((1, size)), "change": np.zeros((size, size))}
    tables |= {name: np.zeros((size, values)) for name, values in FEATURES.items()}
    for what, state, value, n in counted.groupBy("what", "state", "value").agg(F.sum("n")).collect():
        tables[what][state, value] = n
    return Model(tables["first"][0], tables["change"], tables)


def recovered_turns(text: str | Column, model: Model) -> Column:
    """The turns of each transcript, as :data:`TURNS`.  A null or blank text has none."""

    @F.pandas_udf(TURNS)
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            results = []
            for body in batch:
                lines, gaps = _lines(body or "")
                turns: list[dict] = []
                for line, state in zip(lines, model.states(_observe(lines, gaps))):
                    role, begins = STATES[state]
                    spoken = _marker(line)[1] if begins else line
                    if begins:
                        turns.append({"role": role, "text": spoken})
                    else:
                        turns[-1]["text"] += ("\n" if turns[-1]["text"] else "") + spoken
                results.append(turns)
            yield pd.Series(results, dtype="object")

    return parse.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def rendered(turns: Column) -> Column:
    """The canonical form: each turn as ``<|role|>``, a line break, its text and ``<|end|>``."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), F.trim(t["text"]), F.lit("<|end|>"))), "\n"
    )


def format_transcripts(transcripts: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``doc`` (the transcript's own columns), ``turns`` and ``chat``, the rendered form."""
    doc = F.struct(*[transcripts[f"`{c}`"] for c in transcripts.columns]).alias("doc")
    parsed = transcripts.select(doc, recovered_turns(transcripts[f"`{text}`"], model).alias("turns"))
    return parsed.select("doc", "turns", rendered(F.col("turns")).alias("chat"))
