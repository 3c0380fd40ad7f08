"""The methods behind the corpus operators, against brute force on small inputs."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from sensorlens.llm import lattice, licences, packing, repetition, sharding, simhash, transcripts


def _words(rng: random.Random, n: int, kinds: int) -> list[int]:
    return [rng.randrange(kinds) for _ in range(n)]


def test_longest_repeats_match_brute_force():
    rng = random.Random(1)
    docs = [_words(rng, n, 3) for n in (0, 1, 2, 30, 45)] + [[7] * 20]
    found = repetition.longest_repeats(np.array(sum(docs, [])), np.array([len(d) for d in docs]))
    expected = []
    for doc in docs:
        for i in range(len(doc)):
            common = [next((k for k in range(len(doc)) if max(i, j) + k == len(doc) or doc[i + k] != doc[j + k]), 0)
                      for j in range(len(doc)) if j != i]
            expected.append(max(common, default=0))
    assert found.tolist() == expected


def test_lattice_sums_over_all_segmentations():
    pieces = [(b"a", False), (b"b", False), (b"ab", False), (b"a", True), (b"b", True), (b"ab", True), (b"bab", True)]
    scores = np.log(np.array([0.1, 0.1, 0.15, 0.1, 0.1, 0.15, 0.2, 0.1]))
    model = lattice.Lattice(lattice.Pieces(pieces), scores)
    known = dict(zip(pieces, np.exp(scores)))

    def total(word: bytes) -> float:
        sums = 0.0
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
            parts = [word[a:b] for a, b in zip(edges, edges[1:])]
            sums += math.prod(known.get((p, i == len(parts) - 1), 0.0) for i, p in enumerate(parts))
        return sums

    words = [b"a", b"ab", b"bab", b"abab", b"bbaab"]
    assert np.exp(model.word_scores(words)) == pytest.approx([total(w) for w in words])
    # Each word holds one final piece in every segmentation.
    assert model.expected_counts(words, np.ones(5))[3:7].sum() == pytest.approx(5)


def test_communication_matrix_has_exact_sums_and_the_right_mean():
    blocks, draws = [5, 0, 40, 17], []
    for seed in range(400):
        matrix = np.array(sharding.communication_matrix(blocks, 3, seed))
        assert matrix.sum(axis=1).tolist() == blocks
        assert sorted(matrix.sum(axis=0)) == [20, 21, 21]
        draws.append(matrix[2, 0])
    assert np.mean(draws) == pytest.approx(40 * 21 / 62, abs=0.4)


def test_windows_hold_every_token_once_without_padding():
    rng = np.random.default_rng(5)
    pieces = [rng.integers(0, 50, n).astype("<u4") for n in rng.integers(1, 64, 80)]
    parts = packing.fill_windows(pieces, np.ones(50), 64)
    taken, sizes = Counter(), Counter()
    for piece, start, length, sequence, offset in parts:
        assert start == taken[piece] and offset == sizes[sequence]
        taken[piece] += length
        sizes[sequence] += length
    assert [taken[i] for i in range(80)] == [len(p) for p in pieces]
    assert all(n & (n - 1) == 0 and n <= 64 for n in sizes.values())


def test_encoder_gives_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = packing.Encoder(path)
    for text in ["", " The end.\n", "it's é. (so). x <|endoftext|> 12.5%, Ünḯ!?", "A" * 500]:
        assert encode(text.encode()).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_known_sentence_mentions_an_anchor_and_every_rule_is_known():
    assert all(any(a in licences.normalised(s) for a in licences.ANCHORS) for s in licences.SENTENCES.values())
    assert {i for _, rule in licences.RULES for i in rule} == set(licences.SENTENCES)


def test_unmarked_lines_get_their_role_from_the_turn_around_them():
    size = len(transcripts.STATES)
    tables = {name: np.ones((size, n)) for name, n in transcripts.FEATURES.items()}
    for state, (role, begins) in enumerate(transcripts.STATES):
        tables["marker"][state, 1 + transcripts.ROLES.index(role) if begins else 0] = 100
    model = transcripts.Model(np.ones(size), np.ones((size, size)), tables)
    # Made-up chat lines.
    lines = ["User: hello", "are you there", "Assistant: yes"]
    states = model.states(transcripts._observe(lines, [False] * 3))
    assert [transcripts.STATES[s] for s in states] == [("user", True), ("user", False), ("assistant", True)]


def test_fingerprint_of_edge_texts():
    assert simhash._fingerprint(b" \n", 4) == 0
    assert simhash._fingerprint(b"A b", 4) == simhash._fingerprint(b"a\tB", 4) != 0
