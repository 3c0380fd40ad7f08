"""Packs documents into training sequences so that neighbours in a window share vocabulary.

Documents become token ids and are cut into pieces of at most one window; a full
piece is a sequence by itself.  The other pieces are laid out so that similar ones
are close, and this order is cut into shards of a bounded number of tokens.  Each
shard has an inverted index with BM25 weights.  A piece that no window holds yet
becomes the seed of the next one.  The index returns the unused pieces most like it,
and they fill the window greedily; the last one is cut where the window ends, and
its rest stays available.  So only the end of a shard leaves a window unfilled, and
that end is cut into sequences whose lengths are powers of two, which need no padding.

Weights use document frequencies over all pieces, one figure per vocabulary entry.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlens.llm.text import as_bytes
from sensorlens.session import run_dir

WINDOW = 2048
#: Token that ends each document.
END = 1
#: Tokens that share one index, which bounds its memory: about 60 bytes each.
SHARD_TOKENS = 1 << 19
#: BM25: how soon a repeated term stops to count, and how much long pieces are held back.
K1, B = 1.2, 0.75
#: Distinct words whose ids a task remembers for good and for a while, about 200 bytes each.
REMEMBERED, RECENT = 700_000, 100_000
#: Runs of the letters a-z and ß-ÿ in UTF-8, single digits, and runs of ASCII marks without the apostrophe.
PARTS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+|[0-9]|[!-&(-/:-@[-`{-~]+")
#: How byte-level vocabularies write the bytes that are no visible Latin-1 characters: from U+0100 on, in order.
BYTE_NAMES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: What the first pass stores of each piece.
PIECES = "doc_id {kind}, start long, length long, doc_tokens long, near long, tokens binary"


class Encoder(dict):
    """Token ids of whole texts; the ids of most words are remembered here, so few are encoded twice.

    Frequent words come up early, so the first ones stay.  Later words share a smaller place, which is
    emptied when it is full.

    It suits vocabularies that ignore case, drop white space and split letters, digits and
    marks from each other: a text's ids are those of its words in order.  Words made of plain
    parts skip the tokenizer's normalising and splitting and go straight to its merges.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.recent: dict[bytes, bytes] = {}

    def __call__(self, text: bytes) -> np.ndarray:
        # Special tokens, which are written with this sign, keep their case.
        words = (text if b"<|" in text else text.lower()).split()
        return np.frombuffer(b"".join([self[w] for w in words]), "<u4")

    def __missing__(self, word: bytes) -> bytes:
        if word in self.recent:
            return self.recent[word]
        text = word.decode("utf-8", "replace")
        name = word if text.isascii() else text.lower().encode()
        parts = PARTS.findall(name)
        if b"<|" in word or sum(map(len, parts)) < len(name):
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        elif parts == [word]:
            written = text if text.isascii() else word.decode("latin-1").translate(BYTE_NAMES)
            ids = array("I", [t.id for t in self.model.tokenize(written)]).tobytes()
        else:
            ids = b"".join([self[p] for p in parts])
        if len(self) < REMEMBERED:
            self[word] = ids
        else:
            if len(self.recent) >= RECENT:
                self.recent.clear()
            self.recent[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks that a worker process runs, until another step of packing frees it."""
    return Encoder(path)


def _pieces(batches: Iterator[pd.DataFrame], path: str, window: int, end: int) -> Iterator[pd.DataFrame]:
    encode = _encoder(path)
    columns = ["doc_id", "start", "length", "doc_tokens", "near", "tokens"]
    rows, held = [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"]):
            ids = np.append(encode(text), np.uint32(end)).astype("<u4")
            for start in range(0, len(ids), window):
                piece = ids[start : start + window]
                # Texts that share much vocabulary often share the smallest hash of their ids.
                near = int((piece * np.uint32(2654435761)).min()) if len(piece) < window else 0
                rows.append((key, start, len(piece), len(ids), near, piece.tobytes()))
            held += len(ids)
            if held > SHARD_TOKENS:
                yield pd.DataFrame(rows, columns=columns)
                rows, held = [], 0
    yield pd.DataFrame(rows, columns=columns)


class Index:
    """An inverted index over the pieces of one shard."""

    def __init__(self, pieces: list[np.ndarray], weights: np.ndarray):
        self.terms, counts = zip(*(np.unique(p, return_counts=True) for p in pieces))
        sizes = np.array([len(p) for p in pieces], float)
        owners = np.repeat(np.arange(len(pieces)), [len(t) for t in self.terms])
        terms, tf = np.concatenate(self.terms), np.concatenate(counts)
        score = weights[terms] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[owners] / sizes.mean()))
        useful = np.flatnonzero(score > 0)
        order = useful[np.argsort(terms[useful], kind="stable")]
        self.owners, self.scores = owners[order], score[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(weights) + 1))
        self.size = len(pieces)

    def scores_for(self, seed: int) -> np.ndarray:
        """BM25 score of every piece for the vocabulary of one of them."""
        terms = self.terms[seed]
        starts, sizes = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        return np.bincount(self.owners[at], self.scores[at], self.size)


def fill_windows(pieces: list[np.ndarray], weights: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """(piece, start in it, length, sequence, offset) for all parts; sequences are numbered from 0."""
    index = Index(pieces, weights)
    used = np.zeros(len(pieces), np.int64)
    sizes = np.array([len(p) for p in pieces])
    open_ = np.ones(len(pieces), bool)
    left, parts, sequence = int(sizes.sum()), [], 0
    seed = 0
    while left:
        while not open_[seed]:
            seed += 1
        # At the end of the shard, the largest power of two that can still be filled.
        room = window if left >= window else 1 << (left.bit_length() - 1)
        offset, candidate, order, at = 0, seed, None, 0
        while offset < room:
            take = min(int(sizes[candidate] - used[candidate]), room - offset)
            parts.append((candidate, int(used[candidate]), take, sequence, offset))
            used[candidate] += take
            open_[candidate] = used[candidate] < sizes[candidate]
            offset += take
            if offset < room:
                if order is None:
                    unused = np.flatnonzero(open_)
                    scores = index.scores_for(seed)[unused]
                    order = unused[np.argsort(-scores, kind="stable")]
                candidate, at = int(order[at]), at + 1
        left -= room
        sequence += 1
    return parts


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", window: int = WINDOW, end: int = END
) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``tokens``, ``sequence_id``, ``offset``.

    ``tokens`` are little-endian unsigned 32-bit ids; ``start`` counts the document's ids
    before the piece, ``offset`` the sequence's.  A null or empty text is just its end
    token.  Rows with equal keys are packed each.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "packing")
    kind = docs.schema[key].dataType.simpleString()
    named = docs.select(docs[f"`{key}`"].alias("key"), as_bytes(docs[f"`{text}`"]).alias("text"))
    cut = named.mapInPandas(lambda batches: _pieces(batches, tokenizer, window, end), PIECES.format(kind=kind))
    # Stored with its number, a piece keeps it whatever is computed again.  Sixteen sequences can start with one piece.
    cut.withColumn("sequence_id", F.monotonically_increasing_id() * 16).write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    full = stored.where(F.col("length") == window).withColumn("offset", F.lit(0).cast("long")).drop("near")
    open_ = stored.where(F.col("length") < window)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _encoder.cache_clear()
        counts = np.zeros(0, np.int64)
        for batch in batches:
            terms = np.concatenate([np.unique(np.frombuffer(t, "<u4")) for t in batch["tokens"]])
            own = np.bincount(terms, minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"term": found, "n": counts[found]})

    found = open_.select("tokens").mapInPandas(frequencies, "term long, n long")
    found = found.groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    count = open_.count()
    weights = np.zeros(int(found["term"].max()) + 1 if len(found) else 1)
    weights[found["term"]] = np.maximum(0, np.log((count - found["n"] + 0.5) / (found["n"] + 0.5)))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _encoder.cache_clear()
        waiting, held = [], 0
        for batch in batches:
            # Where each shard ends: after the piece with which it reaches its number of tokens.
            shard = (held + batch["length"].cumsum() - 1) // SHARD_TOKENS
            for number, part in batch.groupby(shard, sort=True):
                if number and waiting:
                    yield _filled(pd.concat(waiting, ignore_index=True), weights, window)
                    waiting, held = [], 0
                waiting.append(part)
                held += int(part["length"].sum())
        if waiting:
            yield _filled(pd.concat(waiting, ignore_index=True), weights, window)

    columns = f"doc_id {kind}, start long, length long, doc_tokens long, tokens binary, sequence_id long, offset long"
    # Ordered by ``near`` and number, a value that many pieces share still spreads over tasks.
    ordered = open_.repartitionByRange("near", "sequence_id").sortWithinPartitions("near", "sequence_id")
    return full.unionByName(ordered.mapInPandas(fill, columns))


def _filled(pieces: pd.DataFrame, weights: np.ndarray, window: int) -> pd.DataFrame:
    tokens = [np.frombuffer(t, "<u4") for t in pieces["tokens"]]
    parts = fill_windows(tokens, weights, window)
    piece, start, length, sequence, offset = np.array(parts, np.int64).T
    # A sequence is named after the piece that it starts with; those of a shard's end may start with the same one.
    first = np.flatnonzero(offset == 0)
    repeats = pd.Series(piece[first]).groupby(piece[first]).cumcount().to_numpy()
    names = pieces["sequence_id"].to_numpy()[piece[first]] + repeats
    return pd.DataFrame({
        "doc_id": pieces["doc_id"].to_numpy()[piece], "start": pieces["start"].to_numpy()[piece] + start,
        "length": length, "doc_tokens": pieces["doc_tokens"].to_numpy()[piece],
        "tokens": [tokens[p][s : s + n].tobytes() for p, s, n in zip(piece, start, length)],
        "sequence_id": names[sequence], "offset": offset,
    })
