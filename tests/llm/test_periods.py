"""Periodic runs against a search of all stretches and periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sensorlens.llm.periods import find_runs, periodic_runs


def brute_force(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs, from every period on its own."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items() if n >= shortest)


def _samples(rng: random.Random) -> list[list[int]]:
    texts = [[], [3], [1] * 40, [1, 2] * 30, [1, 1, 2] * 12 + [1, 2, 1] * 13, [1, 2] * 20 + [2, 1] * 20 + [1, 2] * 20]
    for _ in range(60):
        kinds, text = rng.choice([2, 3, 5, 40]), []
        while len(text) < rng.choice([20, 90, 300]):
            root = [rng.randrange(kinds) for _ in range(rng.choice([1, 2, 3, 5, 9, 14, 31, 64]))]
            text += (root * rng.randint(1, 6))[: rng.randint(1, 150)]
        texts.append(text)
    # Strings full of runs: Fibonacci words, and roots that meet out of step.
    a, b = [0], [0, 1]
    for _ in range(10):
        a, b = b, b + a
    texts.append(b)
    for root in ([1, 2], [1, 1, 2], [1, 2, 3, 4, 5], [1, 2, 2, 1, 3, 1, 2]):
        for cut in range(1, len(root)):
            texts.append(root * 30 + (root * 40)[cut : 35 * len(root)])
    return texts


def test_runs_match_brute_force():
    texts = _samples(random.Random(5))
    found = find_runs([np.array(t, np.int64) for t in texts])
    for i, text in enumerate(texts):
        assert [tuple(r) for r in found[found[:, 0] == i][:, 1:].tolist()] == brute_force(text, 12), text


def test_long_period_in_a_long_text():
    rng = random.Random(6)
    root = [rng.randrange(1000) for _ in range(7001)]
    text = [rng.randrange(1000) for _ in range(5000)] + [-1 + 2000] + root * 2 + root[:500] + [2001]
    found = find_runs([np.array(text), np.array([1] * 200_000)])
    assert found.tolist() == [[0, 5001, 14502, 7001], [1, 0, 200_000, 1]]


@pytest.mark.parametrize("rows", [0, 1])
def test_texts_with_odd_rows(spark, rows):
    line = "one two three four five six seven"
    texts = [None, "", " \n\t", line, f"{line}\n{line}\t {line} one two", "ha " * 30, "naïve\u00a0word " * 12]
    docs = spark.createDataFrame([(t, "x") for t in texts * rows], "text string, runs string")
    found = docs.select(periodic_runs("text").alias("r")).select("r.*").collect()
    runs = [[tuple(x) for x in r["runs"]] for r in found]
    expected = [[], [], [], [], [(0, 23, 7)], [(0, 30, 1)], [(0, 12, 1)]]
    collapsed = ["", "", "", line, line, "ha", "naïve\u00a0word"]
    assert runs == expected * rows
    assert [bytes(r["collapsed"]).decode() for r in found] == collapsed * rows
