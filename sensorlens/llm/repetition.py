"""Quality rules on what a document repeats within itself.

The words of a document form a suffix array.  Where neighbouring suffixes share
a prefix, the interval of suffixes that share it is one repeated substring, and
the longest prefix that a suffix shares with a neighbour is the longest repeat
that starts at its word.  The spans of all maximal repeats are united, and a
document fails when they cover too much of it or when a single one is too long.
Shorter phrases count too, beyond what one sentence said twice covers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.text import as_bytes, blocks

#: Words from which a repeated substring counts as repetition; a sentence quoted twice is ordinary.
MIN_REPEAT = 16
#: Largest share of a document's words that repeats may cover.
MAX_COVERED = 0.2
#: Words from which a repeated phrase counts, and the largest share of words that such phrases may
#: cover, without those of one sentence and its copy: in a short text these alone are half of the words.
MIN_PHRASE = 5
MAX_PHRASES = 0.15
#: Longest repeat, in words, that a document may hold.
MAX_REPEAT = 100
#: Documents need this many words, and at most this percentage of words in repeated windows.
MIN_WORDS = 50
MAX_WINDOW_PERCENT = 50
#: Words in a window of the plain repetition count.
WINDOW = 3
#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
#: Texts that share one suffix array, in bytes; it bounds a task's memory unless one text is longer.
BLOCK_BYTES = 1 << 20

PROFILE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "phrase_words long, covered_words long, longest_repeat long, repeats array<struct<start: long, length: long>>"
)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def longest_repeats(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest substring from there that its document holds again.

    ``words`` are word numbers of several documents in a row, ``lengths`` their
    sizes.  Prefix doubling sorts the suffixes; only those that still share a
    prefix with another are sorted again, so ordinary text settles in few steps.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    ends = np.repeat(np.cumsum(lengths), lengths)
    key = np.repeat(np.arange(len(lengths)), lengths) * (int(words.max()) + 1) + words
    suffixes = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    slots, step, ranks = np.arange(n), 1, []
    ordered = key[suffixes]
    while True:
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        first = np.maximum.accumulate(np.where(new, slots, 0))
        rank[suffixes[slots]] = first
        ranks.append(rank.astype(np.int32))
        shared = ~new | np.r_[~new[1:], False]
        slots = slots[shared]
        if not len(slots):
            break
        at = suffixes[slots]
        after = np.where(at + step < ends[at], rank[np.minimum(at + step, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + after
        order = np.argsort(key, kind="stable")
        suffixes[slots], ordered = at[order], key[order]
        step *= 2
    # Common prefixes of neighbours, from the longest power of two down.
    left, right = suffixes[:-1], suffixes[1:]
    near = np.flatnonzero(ranks[0][left] == ranks[0][right])
    left, right = left[near], right[near]
    common = np.zeros(len(near), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.flatnonzero((a < ends[left]) & (b < ends[right]))
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        common[same] += 1 << level
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _covered(starts: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + sizes, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def _profile(texts: list[bytes], min_repeat: int) -> dict[str, list]:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words, lengths, repeated_lines, characters = [], [], [], []
    for text in texts:
        own = text.split()
        words.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)))
        lengths.append(len(own))
        lines = [line for line in text.split(b"\n") if line.strip()]
        repeated_lines.append(len(lines) - len(set(lines)))
        codes = np.frombuffer(text, np.uint8)
        begins = (codes & 0xC0) != 0x80
        characters.append((int(begins.sum() - _SPACE[codes].sum()), int(_SYMBOL[codes].sum())))
    sizes = np.array(lengths, np.int64)
    bounds = np.r_[0, np.cumsum(sizes)]
    n = int(bounds[-1])
    longest = longest_repeats(np.concatenate(words) if words else np.zeros(0, np.int64), sizes)
    windows = np.flatnonzero(longest >= WINDOW)
    in_window = _covered(windows, np.full(len(windows), WINDOW), n)
    phrases = np.flatnonzero(longest >= MIN_PHRASE)
    in_phrase = _covered(phrases, longest[phrases], n)
    starts = np.flatnonzero(longest >= min_repeat)
    in_repeat = _covered(starts, longest[starts], n)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return sums[bounds[1:]] - sums[bounds[:-1]]

    covered = per_text(in_repeat)
    spans, most = [], []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        most.append(int(longest[a:b].max()) if b > a else 0)
        if covered[i]:
            edges = np.flatnonzero(np.diff(np.r_[False, in_repeat[a:b], False]))
            spans.append([{"start": int(x), "length": int(y - x)} for x, y in zip(edges[::2], edges[1::2])])
        else:
            spans.append([])
    return {
        "n_words": sizes,
        "word_chars": [c[0] for c in characters],
        "n_symbols": [c[1] for c in characters],
        "n_dup_lines": repeated_lines,
        "n_repeat_words": per_text(in_window),
        "phrase_words": per_text(in_phrase),
        "covered_words": covered,
        "longest_repeat": most,
        "repeats": spans,
    }


def repetition_profile(text: str | Column, min_repeat: int = MIN_REPEAT) -> Column:
    """A struct of :data:`PROFILE` for each text.

    ``repeats`` are the united spans of repeated substrings of ``min_repeat``
    words or more, in words from the start.  A null or empty text has zeros and
    no spans.  A text of any length is profiled whole.
    """

    @F.pandas_udf(PROFILE)
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [pd.DataFrame(_profile(block, min_repeat)) for block in blocks(batch, BLOCK_BYTES)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(_profile([], min_repeat))

    # Marked as nondeterministic so that a filter on the profile doesn't make Spark compute it twice.
    return profile.asNondeterministic()(as_bytes(text))


def base_failed(profile: Column) -> Column:
    """Too few words, or too many of them in windows that the text repeats."""
    n = profile["n_words"]
    return (n < MIN_WORDS) | (100 * profile["n_repeat_words"] > MAX_WINDOW_PERCENT * n)


def passes_rules(profile: Column, max_covered: float = MAX_COVERED, max_repeat: int = MAX_REPEAT) -> Column:
    """Whether a text has enough words and repeats itself little enough."""
    return (
        ~base_failed(profile)
        & (profile["covered_words"] <= max_covered * profile["n_words"])
        & (profile["phrase_words"] - 2 * MIN_REPEAT <= MAX_PHRASES * profile["n_words"])
        & (profile["longest_repeat"] <= max_repeat)
    )


def keep_unrepetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass the rules, with their own columns.

    Null and empty texts fail for lack of words; equal rows share one verdict.
    """
    profiled = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                           repetition_profile(docs[f"`{text}`"]).alias("profile"))
    return profiled.where(passes_rules(F.col("profile"))).select("doc.*")
