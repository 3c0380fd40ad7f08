"""Finds every periodic run in the words of a text.

A run is a longest stretch of words that repeats itself at a fixed distance, its
period, at least twice in full.  Short periods are found by comparing the text with
itself, shifted.  Longer ones are found at scales that double.  At each scale a hash
selects positions by the words around them only, so equal surroundings have the same
positions selected: a string synchronising set.  Two selected positions with equal
surroundings propose their distance as a period.

Where the text already repeats at a much shorter period, no position is selected.
Such regions are known from the smaller scales; where two of them with the same
content meet out of step, they propose the periods that bridge the break.

Blocks of words are compared by exact numbers, never by hash, so no run is invented
and none is missed.  Words that a text holds only once drop out first, and a text
without a repeated phrase is done after a few steps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlens.llm.text import as_bytes, blocks

#: Words from which a run counts.
MIN_RUN = 12
#: Smallest scale; shorter periods than three times this are found by shifting the text.
FIRST_SCALE = 4
#: Texts that are searched together, in bytes; it bounds a task's memory unless one text is longer.
BLOCK_BYTES = 1 << 20

RUNS = "runs array<struct<start: long, length: long, period: long>>, collapsed binary"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _numbered(size: int, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each position, a number that equal keys share; -1 where a key occurs once or not at all."""
    numbers = np.full(size, -1, np.int64)
    codes, _ = pd.factorize(keys)
    repeated = np.bincount(codes)[codes] > 1 if len(codes) else np.zeros(0, bool)
    numbers[at[repeated]] = codes[repeated]
    return numbers


def _doubled(names: np.ndarray, size: int) -> np.ndarray:
    """Names of the blocks of ``2 * size`` words from those of ``size`` words."""
    if len(names) <= size:
        return np.full(len(names), -1, np.int64)
    at = np.flatnonzero((names[:-size] >= 0) & (names[size:] >= 0))
    return _numbered(len(names), at, names[at] * (int(names.max()) + 1) + names[at + size])


class _Runs:
    """Runs found so far, as rows of start, end and period; of one stretch's periods, only the smallest stays."""

    def __init__(self) -> None:
        self.found: dict[tuple[int, int], int] = {}

    def add(self, start: int, end: int, period: int) -> None:
        self.found[start, end] = min(period, self.found.get((start, end), period))

    def rows(self) -> np.ndarray:
        rows = np.array([(p, s, e) for (s, e), p in self.found.items()], np.int64).reshape(-1, 3)
        return rows[np.lexsort(rows.T[::-1])]


def _shifted(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs that repeat at ``period``."""
    same = (words[:-period] == words[period:]) & (words[:-period] >= 0)
    edges = np.flatnonzero(np.diff(np.r_[False, same, False]))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= period
    return starts[long], ends[long] + period


def _selected(names: np.ndarray, contexts: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set: positions whose surroundings of ``2 * scale`` words select them.

    A position is selected if the block of ``scale`` words at it, or at the far end of its
    surroundings, has the smallest hash of all blocks in them.  Periodic blocks don't take part.
    """
    hashes = (names + 1).astype(np.uint64) * _MIX
    hashes[periodic] = _NONE
    least, width = hashes.copy(), 1
    while width < scale:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    at = np.flatnonzero(contexts >= 0)
    smallest = np.minimum(least[at], hashes[at + scale])
    return at[((hashes[at] == smallest) | (hashes[at + scale] == smallest)) & (smallest != _NONE)]


def _proposed(selected: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[np.ndarray]:
    """(period, position) for selected positions with equal surroundings, for periods of this scale.

    Equal surroundings of selected positions lie over a third of the scale apart, so each has few partners.
    """
    names = contexts[selected]
    order = np.argsort(names, kind="stable")
    names, at = names[order], selected[order]
    for lag in range(1, len(at)):
        gap = at[lag:] - at[:-lag]
        near = (names[lag:] == names[:-lag]) & (gap < 6 * scale)
        if not near.any():
            return
        wanted = near & (gap >= 3 * scale)
        yield np.stack([gap[wanted], at[:-lag][wanted]], axis=1)


def _bridges(words: np.ndarray, runs: np.ndarray, scale: int) -> Iterator[np.ndarray]:
    """(period, position) for periods of this scale that join two runs of one much smaller period."""
    runs = runs[runs[:, 2] - runs[:, 1] >= 3 * scale]
    for (period, start, end), (other, begin, stop) in zip(runs[:-1], runs[1:]):
        if period != other or begin > end or 3 * period > scale:
            continue
        # Where in the first run the content of the second one begins.
        around, root = words[start : start + 2 * period - 1].tobytes(), words[begin : begin + period].tobytes()
        place = around.find(root)
        while place >= 0 and place % words.itemsize:
            place = around.find(root, place + 1)
        if place >= 0:
            shift = begin - start - place // words.itemsize
            first = 3 * scale + (shift - 3 * scale) % period
            periods = np.arange(first, min(6 * scale, end - start + 1, stop - begin + 1), period)
            yield np.stack([periods, np.maximum(start, begin - periods)], axis=1)


def _matched(names: list[np.ndarray], proposed: np.ndarray) -> np.ndarray:
    """The proposals around which the text repeats for at least one period."""
    period, at = proposed.T
    right, left = at.copy(), at.copy()
    top = len(names) - 1
    for level in [top] * 3 + list(range(top - 1, -1, -1)):
        size, own = 1 << level, names[level]
        right += size * ((own[right] >= 0) & (own[right] == own[right + period]))
        before = np.maximum(left - size, 0)
        left -= size * ((left >= size) & (own[before] >= 0) & (own[before] == own[before + period]))
    return proposed[right - left >= period]


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal those one period later."""
    reached, width = 0, 64
    while True:
        a = at + step * reached
        if step > 0:
            one, two = words[a : a + width], words[a + period : a + period + width]
        else:
            low = max(0, a - width + 1)
            one, two = words[low : a + 1][::-1], words[low + period : a + period + 1][::-1]
        size = min(len(one), len(two))
        different = np.flatnonzero((one[:size] != two[:size]) | (one[:size] < 0))
        if len(different):
            return reached + int(different[0])
        reached += size
        if size < width:
            return reached
        width *= 2


def _extend(words: np.ndarray, matched: np.ndarray, runs: _Runs) -> None:
    """Adds the whole runs around the matched positions, each run once."""
    matched = matched[np.lexsort((matched[:, 1], matched[:, 0]))]
    edges = np.flatnonzero(np.diff(np.r_[0, matched[:, 0], 0]))
    for low, high in zip(edges[:-1], edges[1:]):
        period, places, i = int(matched[low, 0]), matched[low:high, 1], 0
        while i < len(places):
            at = int(places[i])
            end = at + _reach(words, at, period, 1)
            runs.add(at - _reach(words, at - 1, period, -1) if at else at, end + period, period)
            i = max(i + 1, int(np.searchsorted(places, end)))


def find_runs(texts: list[np.ndarray], shortest: int = MIN_RUN) -> np.ndarray:
    """All runs of at least ``shortest`` words, as rows of text, start, length and smallest period.

    ``texts`` hold word numbers.  Rows come by text, start and period.
    """
    none = np.zeros((0, 4), np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    if not sizes.sum():
        return none
    # One position without a word follows each text, so that no block of words reaches into the next one.
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    last = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(text), bool)
    inside[last] = False
    at, all_words = np.flatnonzero(inside), np.concatenate(texts).astype(np.int64)
    words = _numbered(len(text), at, text[at] * (int(all_words.max()) + 1) + all_words)
    phrases = _doubled(_doubled(words, 1), 2)

    # Every run holds a phrase of four words twice; other texts are done.
    kept = np.zeros(len(texts), bool)
    kept[text[phrases >= 0]] = True
    if not kept.any():
        return none
    words, text = words[kept[text]], text[kept[text]]
    first = np.searchsorted(text, np.arange(len(texts)))

    runs = _Runs()
    for period in range(1, min(3 * FIRST_SCALE, len(words))):
        for start, end in zip(*_shifted(words, period)):
            runs.add(int(start), int(end), period)
    names = [words]
    while 1 << (len(names) - 1) < FIRST_SCALE:
        names.append(_doubled(names[-1], 1 << (len(names) - 1)))
    scale = FIRST_SCALE
    while True:
        names.append(_doubled(names[-1], scale))
        if names[-1].max() < 0:
            break
        known = runs.rows()
        small = known[(3 * known[:, 0] <= scale) & (known[:, 2] - known[:, 1] >= scale)]
        edges = np.bincount(small[:, 1], minlength=len(words) + 1)
        edges -= np.bincount(small[:, 2] - scale + 1, minlength=len(words) + 1)
        selected = _selected(names[-2], names[-1], scale, np.cumsum(edges[:-1]) > 0)
        proposed = [*_proposed(selected, names[-1], scale), *_bridges(words, known, scale)]
        if proposed:
            _extend(words, _matched(names, np.concatenate(proposed)), runs)
        scale *= 2
    period, start, end = runs.rows().T
    long = end - start >= np.maximum(shortest, 2 * period)
    owner = text[start]
    rows = np.stack([owner, start - first[owner], end - start, period], axis=1)[long]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def _searched(texts: list[bytes], shortest: int) -> Iterator[tuple[list[dict], bytes]]:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    found = find_runs([np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)) for own in split], shortest)
    bounds = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
    for words, low, high in zip(split, bounds[:-1], bounds[1:]):
        if low == high:
            yield [], b" ".join(words)
        else:
            own = found[low:high, 1:]
            yield [dict(zip(("start", "length", "period"), row)) for row in own.tolist()], _collapsed(words, own)


def periodic_runs(text: str | Column, shortest: int = MIN_RUN) -> Column:
    """``runs`` (by start, then period; places count words from 0) and ``collapsed`` of each text.

    ``collapsed`` has the words that no run holds after its first period, joined by single
    spaces, in UTF-8.  A null or blank text has no runs and collapses to nothing.
    """

    @F.pandas_udf(RUNS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for block in blocks(batch, BLOCK_BYTES) for row in _searched(block, shortest)]
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search.asNondeterministic()(as_bytes(text))
