"""A uniform shuffle into shards of exact size.

Rows fall into blocks by a hash.  How many rows of each block go to each shard is
drawn first: dealing the blocks out one after another from the places that are
left gives exactly the counts that a uniform random permutation of all rows
would have (a multivariate hypergeometric law).  Then each block deals its own
rows in random order by these counts, the rows are exchanged, and each shard
orders what it received at random again.  Only the counts meet on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.llm.ordering import BUCKET_ROWS, buckets_for, random_bucket, running_total

SHARDS = 24
SEED = 42
#: Most blocks, which bounds the table of counts.  Beyond it, blocks hold more rows.
MAX_BLOCKS = 50_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` places, drawn without replacement, are among the ``good`` ones.

    Numpy's own version stops at a billion places.  The probabilities come from
    the ratios of neighbours, within twelve deviations of the mean.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    deviation = (mean * (bad / total) * (total - draws) / max(1, total - 1)) ** 0.5
    low, high = max(low, int(mean - 12 * deviation - 12)), min(high, int(mean + 12 * deviation + 12))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    log_p = np.r_[0.0, np.cumsum(steps)]
    cumulative = np.cumsum(np.exp(log_p - log_p.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right"))


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    rows = sum(blocks)
    free = [rows // shards + (s < rows % shards) for s in range(shards)]
    matrix = []
    for size in blocks:
        counts, places = [], sum(free)
        for s in range(shards):
            places -= free[s]
            drawn = hypergeometric(rng, free[s], places, size)
            counts.append(drawn)
            size -= drawn
        free = [f - c for f, c in zip(free, counts)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shards: int = SHARDS, seed: int = SEED
) -> DataFrame:
    """Returns ``doc`` (the document's own columns), ``shard`` and ``slot``.

    Every assignment with these shard sizes is equally likely.  Slots count from 0
    in each shard without gaps.  With fewer rows than shards, some shards are empty.

    Places follow from ``keys``, so they don't change when a lost part is computed again.  The keys must tell
    rows apart: where ids repeat, add a column with each row's position in its file, for instance.
    """
    rows = docs.count()
    own = [docs[f"`{key}`"] for key in keys]
    blocks = min(MAX_BLOCKS, buckets_for(rows, 4 * BUCKET_ROWS))
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        F.pmod(F.xxhash64(F.lit(seed), *own), F.lit(blocks)).alias("block"),
        F.xxhash64(F.lit(seed + 1), *own).alias("deal"),
        F.xxhash64(F.lit(seed + 2), *own).alias("order"),
    )
    sizes = {r["block"]: r["count"] for r in keyed.groupBy("block").count().collect()}
    matrix = communication_matrix([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    # The counts go back as one text value: a line for each block, with its last place in each shard.
    lines = "\n".join(",".join(map(str, np.cumsum(counts).tolist())) for counts in matrix)
    ends = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(lines), "\n")).alias("block", "line"))
    ends = ends.select(F.col("block").cast("long"), F.split("line", ",").cast("array<long>").alias("ends"))
    place = F.row_number().over(Window.partitionBy("block").orderBy("deal"))
    dealt = keyed.withColumn("place", place).join(F.broadcast(ends), "block")
    shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
    sharded = dealt.select(
        "doc", "order", shard.alias("shard"), random_bucket(F.col("order"), buckets_for(rows // shards)).alias("bucket")
    )
    placed = running_total(sharded, ["shard"], "bucket", ["order"], F.lit(1).cast("long"), "slot")
    return placed.select("doc", "shard", "slot")
