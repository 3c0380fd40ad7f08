"""Selects text that looks like a target by importance resampling.

Words and word pairs are hashed into buckets.  One model of the buckets comes from
documents known to be good, another from all raw text.  A document's importance is
the ratio of its probabilities under both.  Gumbel noise on its logarithm and a
cut after the ``k`` highest values sample ``k`` documents without replacement, in
proportion to their importance.

Importance is compared at equal length, so that no document is chosen or rejected for
its size.  ``k`` follows the data: as many documents as score no lower than nearly all
good documents that the model hasn't seen.  Only the model is fitted on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.text import as_bytes
from sensorlens.session import run_dir

#: Buckets for words, and as many for pairs.
BUCKETS = 1 << 16
#: Most good documents that fit the target model, at most about half of all; the others set ``k``.
FIT_DOCUMENTS = 10_000
#: Length, in words and pairs, at which documents are compared, and the neutral part added to short ones.
LENGTH = 1_000
NEUTRAL = 50
#: Count added to each bucket, less to those that are rare in the raw text.
SMOOTHING = 5.0
#: Share of unseen good documents that may score below the cut.
MISSED = 0.001
#: How much further below the median that share lies than the lowest tenth does, in a normal distribution.
TAIL = 2.41
SEED = 42


def _buckets(text: bytes) -> np.ndarray:
    words = text.split()
    codes = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    one = codes * np.uint64(0x9E3779B97F4A7C15)
    two = (one[:-1] + codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.r_[(one >> shift).astype(np.int64), (two >> shift).astype(np.int64) + BUCKETS]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    raw, target = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"]):
            own = np.bincount(_buckets(text))
            raw[: len(own)] += own
            if good:
                target[: len(own)] += own
    used = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of target to raw probability for each bucket; 0 where a model has no text at all."""
    if not raw.sum() or not target.sum():
        return np.zeros(len(raw))
    prior = (raw + 1.0) / (raw + 1.0).sum()
    lean = SMOOTHING * np.minimum(1.0, prior / prior.mean())
    smooth_target = (target + lean) / (target + lean).sum()
    smooth_raw = (raw + lean * raw.sum() / target.sum()) / (raw + lean * raw.sum() / target.sum()).sum()
    return np.log(smooth_target) - np.log(smooth_raw)


def lowest_of_top(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest number in the only column of ``values``, found by narrowing counts down."""
    column = values.columns[0]
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0
    while True:
        own = values.where(F.col(column).between(low, high))
        step = (high - low) / 1000
        if low + step == low or own.limit(few + 1).count() <= few:
            for value, n in sorted(own.groupBy(column).count().collect(), reverse=True):
                above += n
                if above >= k:
                    return value
            return low
        place = F.least(F.lit(999), F.floor((F.col(column) - low) / step)).cast("int")
        bins = own.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column), F.max(column)).collect()
        for _, n, least, most in sorted(bins, reverse=True):
            if above + n >= k:
                low, high = least, most
                break
            above += n


def lowest_good(unseen: DataFrame) -> float:
    """The importance that nearly all good documents reach, from that of the good documents in ``unseen``.

    At least one of them may lie lower.  A few documents don't show how far the rare ones
    reach, so the bound is no higher than the spread of the bulk suggests.
    """
    n = unseen.count()
    reached = lowest_of_top(unseen, max(1, n - max(1, round(n * MISSED))))
    median, tenth = (lowest_of_top(unseen, max(1, round(n * share))) for share in (0.5, 0.9))
    return min(reached, median - TAIL * (median - tenth))


def resample(
    docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED
) -> DataFrame:
    """``doc`` (the document's own columns), ``importance`` (its logarithm), ``sampled_at`` (with noise) and ``kept``.

    ``good`` has one column, the keys of good documents.  Without any among ``docs``, all are
    kept.  A null or empty text has importance 0.  Equal rows share one fate, so a few more
    than ``k`` may stay.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "importance")
    name = good.columns[0]
    labelled = good.where(F.col(name).isNotNull()).select(F.col(name).alias("good_key")).distinct()
    few = labelled.where(F.xxhash64(F.lit(seed + 1), "good_key") % 2 == 0)
    few = few.orderBy(F.xxhash64(F.lit(seed), "good_key"), "good_key").limit(FIT_DOCUMENTS)
    few = few.withColumn("fits", F.lit(True)).checkpoint()
    known = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        docs[f"`{key}`"].alias("key"), as_bytes(docs[f"`{text}`"]).alias("text"),
    ).join(F.broadcast(few), F.col("key") == F.col("good_key"), "left")

    counts = known.select("text", F.coalesce("fits", F.lit(False)).alias("good")).mapInPandas(
        _count, "bucket long, raw long, target long"
    )
    summed = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    raw[summed["bucket"]], target[summed["bucket"]] = summed["raw"], summed["target"]
    ratios = log_ratios(raw, target)

    @F.pandas_udf("double")
    def importance(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [_buckets(t) for t in batch]
            yield pd.Series([LENGTH * ratios[b].sum() / (len(b) + NEUTRAL) for b in found], dtype="float64")

    uniform = (F.xxhash64(F.lit(seed + 2), "key").cast("double") + 2.0**63 + 1) / (2.0**64 + 4096)
    scored = known.select("doc", "key", "fits", importance.asNondeterministic()("text").alias("importance"))
    scored = scored.withColumn("sampled_at", F.col("importance") - F.log(-F.log(uniform)))
    scored.select("key", "importance", "sampled_at", "fits").write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    others = values.where("fits is null").join(labelled, F.col("key") == F.col("good_key"), "left_semi")
    unseen = others.select("importance").checkpoint()
    cut = float("-inf")
    if target.any() and not unseen.isEmpty():
        floor = lowest_good(unseen)
        cut = lowest_of_top(values.select("sampled_at"), values.where(F.col("importance") >= floor).count())
    return scored.select("doc", "importance", "sampled_at", (F.col("sampled_at") >= cut).alias("kept"))
