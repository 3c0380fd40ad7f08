"""Scores documents by their probability under a subword lattice model.

A word's probability is the sum over all ways through its lattice: each cut into subwords
(:mod:`sensorlens.llm.lattice`), and for a known word one more way, the word as a whole.  That
one has the word's discounted share of the training text in the text's language.  What the
discount leaves goes to the cuts, which all languages share, so no text is impossible.

Words are counted over all documents.  Words frequent enough that only a fixed
number of them can exist are scored inside the scan.  The others meet their scores
in a join, which no hot word can unbalance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import broadcast_computed
from sensorlens.llm.lattice import Lattice, Pieces, first_scores, fitted_scores, read_pieces
from sensorlens.llm.text import as_bytes, blocks
from sensorlens.session import run_dir

#: Count that every known word gives up for the lattice.
DISCOUNT = 0.6
#: Rounds of fitting the scores of the pieces.
ROUNDS = 3
#: A word is scored inside the scan if it makes up at least this part of all words, so there are no more of them.
FREQUENT = 1 << 18
#: Longer words are always joined, which bounds the bytes of the frequent ones.
FREQUENT_BYTES = 64
#: Texts scanned before their results leave a task, in bytes.
SCANNED_BYTES = 4 << 20
#: Distinct words that a task counts before it hands them on.
COUNTED_AT_ONCE = 300_000


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[tuple[str, bool], Counter] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for (language, learn), own in counts.items():
            n = list(own.values())
            yield pd.DataFrame({"word": list(own), "language": language, "learned": n if learn else 0, "n": n})
        counts.clear()

    for batch in batches:
        for language, learn, text in zip(batch["language"], batch["learn"], batch["text"]):
            counts.setdefault((language, learn), Counter()).update(text.lower().split())
            if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
                yield from rows()
    yield from rows()


def _fit(words: DataFrame, pieces: Pieces, rounds: int) -> np.ndarray:
    """Scores of the pieces, fitted to the distinct words of all languages."""
    scores = first_scores(pieces)
    learned = words.where("own > 0").select("word")
    for _ in range(rounds):
        current = scores

        def expect(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            model, sums = Lattice(pieces, current), np.zeros(pieces.count + 1)
            for batch in batches:
                sums += model.expected_counts(list(batch["word"]), np.ones(len(batch)))
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"piece": used, "value": sums[used]})

        summed = learned.mapInPandas(expect, "piece long, value double").groupBy("piece").agg(F.sum("value").alias("value")).toPandas()
        values = np.zeros(pieces.count + 1)
        values[summed["piece"]] = summed["value"]
        scores = fitted_scores(values, 0)
    return scores


def score(
    docs: DataFrame, tokenizer: str, learn: Column, key: str = "doc_id", text: str = "text", language: str = "lang",
    rounds: int = ROUNDS,
) -> DataFrame:
    """One row per document with its log10 probability.

    ``tokenizer`` is the path of a vocabulary file, ``learn`` tells the documents to
    learn from.  Returns ``key``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score``.  A null text is an empty one: just its end.
    A null language is one of its own.  Repeated rows are scored each.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "text_scores")
    named = docs.select(
        docs[f"`{key}`"].alias("key"), as_bytes(docs[f"`{text}`"]).alias("text"),
        F.coalesce(docs[f"`{language}`"].cast("string"), F.lit("")).alias("language"),
        F.coalesce(learn, F.lit(True)).alias("learn"),
    )
    ends = named.agg(F.count_if("learn")).first()[0]

    counted = named.select("language", "learn", "text").mapInPandas(
        _count_words, "word binary, language string, learned long, n long"
    )
    together = Window.partitionBy("word")
    (
        counted.repartition("word").groupBy("word", "language").agg(F.sum("learned").alias("own"), F.sum("n").alias("n"))
        .withColumn("c", F.sum("own").over(together))
        .withColumn("first", F.row_number().over(together.orderBy("language")) == 1)
        .write.parquet(f"{folder}/words")
    )
    words = spark.read.parquet(f"{folder}/words")
    total = words.agg(F.sum("own"), F.sum("n"), F.count_if(F.col("first") & (F.col("c") > 0))).first()
    train_tokens = (total[0] or 0) + ends
    divisor = train_tokens + 0.5 * (total[2] + (ends > 0) + 1)
    end_share = (ends + 0.5) / (train_tokens + 1)

    pieces = read_pieces(tokenizer)
    fitted = _fit(words, pieces, rounds)

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Lattice(pieces, fitted)
        for batch in batches:
            own, tokens, types = (batch[c].to_numpy(float) for c in ("own", "tokens", "types"))
            with np.errstate(divide="ignore"):
                # Without training text, the lattice has all of the probability.
                left = np.log(np.where(types > 0, DISCOUNT * types / np.maximum(tokens, 1), 1.0))
                seen = np.log(np.maximum(own - DISCOUNT, 0) / np.maximum(tokens, 1))
                scores = np.logaddexp(seen, left + model.word_scores(list(batch["word"]))) + math.log1p(-end_share)
            yield pd.DataFrame({
                "word": batch["word"], "language": batch["language"], "n": batch["n"], "known": batch["c"] > 0,
                "base": np.log10((batch["c"] + 0.5) / divisor), "value": scores / math.log(10),
            })

    sizes = words.groupBy("language").agg(F.sum("own").alias("tokens"), F.count_if(F.col("own") > 0).alias("types"))
    values = "word binary, language string, n long, known boolean, base double, value double"
    sized = words.join(broadcast_computed(sizes), "language").select("word", "language", "own", "n", "c", "tokens", "types")
    sized.mapInPandas(value, values).write.parquet(f"{folder}/values")
    valued = spark.read.parquet(f"{folder}/values")

    least = (total[1] or 0) / FREQUENT
    is_frequent = (F.col("n") >= least) & (F.octet_length("word") <= FREQUENT_BYTES)
    frequent = valued.where(is_frequent).toPandas()
    numbers: dict[str, dict[bytes, int]] = {}
    for i, (name, word) in enumerate(zip(frequent["language"], frequent["word"])):
        numbers.setdefault(name, {})[bytes(word)] = i
    table = np.vstack([frequent[["known", "base", "value"]].to_numpy(float), np.zeros((1, 3))])
    shared = spark.sparkContext.broadcast((numbers, table))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, table = shared.value
        for batch in batches:
            done = 0
            for block in blocks(batch["text"], SCANNED_BYTES):
                part = batch.iloc[done : done + len(block)]
                done += len(block)
                sums, sizes, rare, times = [], [], [], []
                for name, text in zip(part["language"], block):
                    own = text.lower().split()
                    get = numbers.get(name, {}).get
                    found = np.fromiter((get(w, -1) for w in own), np.int64, len(own))
                    sums.append(table[found].sum(axis=0))
                    sizes.append(len(own))
                    others = Counter(own[i] for i in np.flatnonzero(found < 0))
                    rare.append(list(others))
                    times.append(np.fromiter(others.values(), np.int64, len(others)))
                known, base, value = np.array(sums).reshape(-1, 3).T
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "learn": part["learn"].to_numpy(), "language": part["language"].to_numpy(),
                    "words": sizes, "known": known.astype("int64"), "base": base, "value": value, "rare": rare, "times": times,
                })

    kind = docs.schema[key].dataType.simpleString()
    scanned = named.mapInPandas(
        scan,
        f"key {kind}, learn boolean, language string, words long, known long, base double, value double, "
        "rare array<binary>, times array<long>",
    )
    scanned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    stored = spark.read.parquet(f"{folder}/texts")
    times = F.col("times")
    rest = (
        stored.select("row", "language", F.explode(F.arrays_zip(F.col("rare").alias("word"), "times")).alias("r"))
        .select("row", "language", "r.*")
        .join(valued.where(~is_frequent).drop("n"), ["language", "word"])
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("known"), times).otherwise(0)).alias("more_known"),
            F.sum(times * F.col("base")).alias("more_base"), F.sum(times * F.col("value")).alias("more_value"),
        )
    )
    end_base = math.log10((ends + 0.5) / divisor)
    return stored.drop("rare", "times").join(rest, "row", "left").select(
        F.col("key").alias(key),
        (~F.col("learn")).alias("held_out"),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + end_base).alias("base_score"),
        (F.col("value") + F.coalesce("more_value", F.lit(0.0)) + math.log10(end_share)).alias("score"),
    )
