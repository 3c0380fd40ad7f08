"""The probability of a text under a subword model, summed over all its segmentations.

The model is a list of pieces with one probability each.  A word can be cut into
pieces in many ways; the ways form a lattice, and the word's probability is the sum
over all paths through it.  A forward pass in log space computes it without listing
the paths.  Pieces that end a word are told from those that don't, so the pieces of a
text determine its words.

The pieces come from an existing vocabulary, ordered from frequent to rare, which
gives first scores.  Expectation maximisation then fits the scores to the corpus:
each word hands its count to the pieces of its segmentations, by their probability.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Multiplier of the rolling hash that finds pieces in words.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = -np.inf


def _piece_bytes() -> dict[str, int]:
    """Byte of each character in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_pieces(path: str, end: str = "</w>") -> Pieces:
    """The pieces of a tokenizer file, in the order of their ids; ``end`` marks those that end a word."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    code, pieces = _piece_bytes(), []
    for piece, _ in sorted(vocabulary.items(), key=lambda item: item[1]):
        final = piece.endswith(end)
        characters = piece[: -len(end)] if final else piece
        if characters and all(c in code for c in characters):
            pieces.append((bytes(code[c] for c in characters), final))
    return Pieces(pieces)


class Pieces:
    """A vocabulary as hashes, quick to send to a task and to look up there."""

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        self.count = len(pieces)
        self.lengths = sorted({len(p) for p, _ in pieces})
        self.hashes = {}
        for final in (False, True):
            own = [(i, p) for i, (p, f) in enumerate(pieces) if f == final]
            values = np.array([_hash(p) for _, p in own], np.uint64)
            self.hashes[final] = (values, np.array([*(i for i, _ in own), -1]))

    def tables(self) -> dict[bool, tuple[pd.Index, np.ndarray]]:
        """Hash index of the pieces that end a word and of the others, and their numbers; -1 if missing."""
        return {final: (pd.Index(values), numbers) for final, (values, numbers) in self.hashes.items()}


def _hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * int(_BASE) + byte + 1) % (1 << 64)
    return value


def first_scores(pieces: Pieces) -> np.ndarray:
    """Log probabilities that fall with a piece's place in the vocabulary, and one of the end of a text."""
    weights = 1.0 / (np.arange(pieces.count + 1) + 10.0)
    return np.log(weights / weights.sum())


def _log_sum(ways: list[np.ndarray]) -> np.ndarray:
    """Logarithm of the sum of numbers given by their logarithms, much faster than ``np.logaddexp``."""
    if len(ways) == 1:
        return ways[0]
    stacked = np.stack(ways)
    most = stacked.max(axis=0)
    base = np.where(most == _EMPTY, 0.0, most)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(stacked - base).sum(axis=0)) + base


class Lattice:
    """Scores words with given pieces; the last score is that of the end of a text."""

    def __init__(self, pieces: Pieces, scores: np.ndarray):
        self.scores = np.append(scores, _EMPTY)  # at -1: no such piece
        self.lengths = pieces.lengths
        self.found = pieces.tables()

    def _edges(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, pieces that start at each place, pieces that end the word) for words of equal length."""
        n = words.shape[1]
        hashes = np.zeros((len(words), n + 1), np.uint64)
        length = 0
        for wanted in self.lengths:
            if wanted > n:
                break
            while length < wanted:
                length += 1
                hashes = hashes[:, : n - length + 1] * _BASE + (words[:, length - 1 :].astype(np.uint64) + np.uint64(1))
            index, numbers = self.found[False]
            inner = numbers[index.get_indexer(hashes[:, :-1].ravel())].reshape(len(words), -1)
            index, numbers = self.found[True]
            yield wanted, inner, numbers[index.get_indexer(hashes[:, -1])]

    def _forward(self, edges: list, rows: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each beginning of the words, and of the whole words."""
        before = np.full((rows, n), _EMPTY)
        before[:, 0] = 0.0
        for at in range(1, n):
            ways = [before[:, at - k] + self.scores[inner[:, at - k]] for k, inner, _ in edges if k <= at]
            before[:, at] = _log_sum(ways)
        total = _log_sum([before[:, n - k] + self.scores[last] for k, _, last in edges])
        return before, total

    def _equal_lengths(self, words: list[bytes], cells: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(sizes):
            places = np.flatnonzero(sizes == n)
            for part in np.array_split(places, -(-len(places) * int(n) // cells)):
                yield part, np.frombuffer(b"".join([words[i] for i in part]), np.uint8).reshape(len(part), n)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, over all its segmentations."""
        scores = np.zeros(len(words))
        for places, letters in self._equal_lengths(words):
            scores[places] = self._forward(list(self._edges(letters)), *letters.shape)[1]
        return scores

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece occurs in words with these counts, over all segmentations."""
        expected = np.zeros(len(self.scores))
        for places, letters in self._equal_lengths(words):
            rows, n = letters.shape
            edges = list(self._edges(letters))
            before, total = self._forward(edges, rows, n)
            weight = np.log(counts[places]) - total
            after = np.full((rows, n), _EMPTY)
            for k, _, last in edges:
                after[:, n - k] = self.scores[last]
            for at in range(n - 1, -1, -1):
                ways = [after[:, at]]
                ways += [self.scores[inner[:, at]] + after[:, at + k] for k, inner, _ in edges if at + k < n]
                after[:, at] = _log_sum(ways)
            for k, inner, last in edges:
                share = np.exp(before[:, n - k] + self.scores[last] + weight)
                expected += _sums(last, share, len(expected))
                if k < n:
                    starts = inner[:, : n - k]
                    share = np.exp(before[:, : n - k] + self.scores[starts] + after[:, k:] + weight[:, None])
                    expected += _sums(starts.ravel(), share.ravel(), len(expected))
        return expected[:-1]


def _sums(numbers: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    known = numbers >= 0
    return np.bincount(numbers[known], values[known], size)


def fitted_scores(expected: np.ndarray, texts: int, floor: float = 0.1) -> np.ndarray:
    """Log probabilities from expected counts; ``floor`` is added to each, so no piece is impossible."""
    weights = expected + floor
    weights[-1] = texts + floor
    return np.log(weights / weights.sum())
