"""Near-duplicate documents by SimHash, found with the pigeonring principle.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles.  Texts whose fingerprints differ in few bits are near-duplicates.

Cut two fingerprints into segments that lie on a ring.  If they differ in at
most ``t`` bits over ``m`` segments, then from some segment on, every chain of
``l`` consecutive segments differs in at most ``l * t / m`` bits.  With more
segments than bits, that chain starts with an equal segment, and the next one
differs in one bit at most.  So both segments together, with and without one bit
flipped in the second, are the join key: much longer than one equal segment, and
still complete.  The longer chains prune the candidates before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.components import components
from sensorlens.llm.text import as_bytes
from sensorlens.session import run_dir

BITS = 64
SEED = 42
#: Words per shingle and the largest distance, in bits, of near-duplicates.
SHINGLE = 4
MAX_DISTANCE = 4


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle: int = SHINGLE) -> Column:
    """The SimHash of a text as a signed 64-bit number.

    A bit is set if more than half of the shingles, repeats included, have it in
    their XXH64 hash.  A text shorter than a shingle is one shingle; a text
    without words, or null, has fingerprint 0.
    """

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_fingerprint(t, shingle) for t in batch], dtype="int64")

    return compute.asNondeterministic()(as_bytes(text))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments: one more than bits may differ."""
    edges = np.linspace(0, BITS, distance + 2).round().astype(int)
    return [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:])]


def _cut(value: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _keys(value: Column, distance: int, flipped: bool) -> Column:
    """Join keys of a fingerprint: (segment number, that segment, the next one), hashed into a long.

    Two values one bit apart have different parity, so only values of even
    parity are flipped, and each such pair meets once.
    """
    parts = _segments(distance)
    keys = []
    for i, part in enumerate(parts):
        follower = parts[(i + 1) % len(parts)]
        following = _cut(value, follower)
        head = F.shiftleft(_cut(value, part), BITS // 2 - 4) + F.lit(i << (BITS - 6)).cast("long")
        if flipped:
            flips = [head + following.bitwiseXOR(F.lit(1 << b).cast("long")) for b in range(follower[1])]
            keys.append(F.when(F.bit_count(following) % 2 == 0, F.array(*flips)).otherwise(F.array().cast("array<long>")))
        else:
            keys.append(F.array(head + following))
    return F.concat(*keys)


def _on_ring(difference: Column, distance: int) -> Column:
    """Whether from some segment on, every chain keeps within its share of the distance."""
    parts = _segments(distance)
    counts = [F.bit_count(_cut(difference, part)) for part in parts]
    starts = None
    for i in range(len(parts)):
        total, within = F.lit(0), F.lit(True)
        for length in range(1, len(parts)):
            total = total + counts[(i + length - 1) % len(parts)]
            within = within & (total <= length * distance // len(parts))
        starts = within if starts is None else starts | within
    return starts


def near_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct longs in column ``fp`` that differ in at most ``distance`` bits.

    A pair may come more than once.  The result is complete for any data.
    """
    exact = fingerprints.select(F.col("fp").alias("a"), F.explode(_keys(F.col("fp"), distance, False)).alias("key"))
    flipped = fingerprints.select(F.col("fp").alias("b"), F.explode(_keys(F.col("fp"), distance, True)).alias("key"))
    same = exact.withColumnRenamed("a", "b").withColumn("equal", F.lit(True))
    other = flipped.withColumn("equal", F.lit(False)).unionByName(same)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    near = (
        (~F.col("equal") | (F.col("a") < F.col("b")))
        & _on_ring(difference, distance)
        & (F.bit_count(difference) <= distance)
    )
    return exact.join(other, "key").where(near).select("a", "b")


def _named_groups(hashed: DataFrame, name: Column, distance: int) -> DataFrame:
    """``fp`` and ``component``, the smallest ``name`` reachable over near fingerprints, for each fingerprint of ``hashed``."""
    smallest = hashed.groupBy("fp").agg(F.min(name).alias("first")).checkpoint()
    linked = components(near_fingerprints(smallest.select("fp"), distance))
    # Fingerprints have their own order, so a component takes the smallest name of its members afterwards.
    member = smallest.join(linked, smallest["fp"] == linked["id"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("group")
    )
    member = member.checkpoint()
    names = member.groupBy("group").agg(F.min("first").alias("component")).checkpoint()
    return member.join(names, "group").select("fp", "component").checkpoint()


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``id``, fingerprint ``fp`` and ``component``, the smallest id reachable over near fingerprints.

    Equal fingerprints are compared once, however many documents share them.
    Repeated rows return as often as they come.
    """
    path = f"{run_dir(docs.sparkSession, 'fingerprints')}"
    docs.select(docs[f"`{key}`"].alias("id"), fingerprint(docs[f"`{text}`"], shingle).alias("fp")).write.parquet(path)
    hashed = docs.sparkSession.read.parquet(path)
    return hashed.join(_named_groups(hashed, F.col("id"), distance), "fp").select("id", "fp", "component")


def keep_one_of_each(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents without their near-duplicates: of each group, the row with the smallest id stays.

    Ids may be null, which come last, or repeat; of equal ids, the first row stays.
    """
    path = f"{run_dir(docs.sparkSession, 'numbered')}"
    # Stored, because row numbers may change when they are computed again.
    docs.select(
        F.monotonically_increasing_id().alias("row"), docs[f"`{key}`"].alias("id"),
        fingerprint(docs[f"`{text}`"], shingle).alias("fp"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
    ).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    first = _named_groups(numbered.select("row", "id", "fp"), place, distance).select("component.row").distinct()
    return numbered.join(first, "row", "left_semi").select("doc.*")
