"""Mixing sources to target weights, with a cap on how often a source repeats.

Each source gets a share of the budget by its weight.  A source that would have
to repeat more often than allowed is held at its cap, and what it leaves is
shared among the others by weight, until no source is above its cap.  Filling
all sources to one common level gives the same targets directly: sorted by the
level at which they reach their caps, the full ones come first.

A source then takes its documents as often as its target allows in full, and the
rest from a seeded random order of them, down to the last word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.llm.ordering import buckets_for, random_bucket, running_total
from sensorlens.llm.text import word_count

#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words, and the most repetitions of a source.
BUDGET = 1.5
MAX_EPOCHS = 2.0
SEED = 42


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources weigh by their place in code-point order, null last.  An empty source
    has target 0.  If even the caps don't reach the budget, every source is at its cap.
    """
    # One row per source, so a single ordered window is enough.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weighed = (
        sizes.withColumn("weight", F.get(listed, (place % len(weights)).cast("int")))
        .withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = weighed.withColumn("level", left / open_weight)
    # The first source that the common level doesn't fill sets the level of all that follow.
    level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.when(level.isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), F.col("weight") * level))
    return levels.withColumn("target", target).select("source", "source_size", "target")


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc`` (the document's own columns), ``size`` in words, ``source_size``,
    ``target`` and ``taken``.  A source's ``taken`` sum to its target, rounded.  A
    document without words takes none.  Repeated rows are taken as rows of their own.
    """
    sized = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        docs[f"`{source}`"].cast("string").alias("source"),
        word_count(docs[f"`{text}`"]).alias("size"),
        F.xxhash64(F.lit(seed), docs[f"`{key}`"]).alias("order"),
    )
    # Counting words is the costly part, so one pass gives the sums of buckets and of sources.
    bucketed = sized.withColumn("bucket", random_bucket(F.col("order"), buckets_for(docs.count())))
    totals = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("total")).checkpoint()
    sources = totals.groupBy("source").agg(F.sum("total").alias("source_size"))
    targets = source_targets(sources, weights, budget, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "rest", F.round("target").cast("long") - F.col("epochs") * F.col("source_size")
    )
    targets = maybe_broadcast(targets.checkpoint())
    placed = running_total(bucketed, ["source"], "bucket", ["order", "size"], F.col("size"), "before", totals)
    joined = placed.join(targets, placed["source"].eqNullSafe(targets["source"])).drop("source")
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    taken = F.col("epochs") * F.col("size") + extra
    return joined.select("doc", "size", "source_size", "target", taken.alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to its ``n``-th word, its inner white space unchanged."""
    space = "[ \\t\\n\\x0B\\f\\r]+"
    start = F.regexp_replace(text, "^" + space, "")
    rest = F.get(F.split(start, space, (n + 1).cast("int")), n.cast("int"))
    return F.when(n <= 0, "").otherwise(
        F.substring(start, F.lit(1), F.length(start) - F.coalesce(F.length(rest), F.lit(0)))
    )


def repeated_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents as the mix takes them: one row per whole repetition, and one for a part."""
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    part = F.col("taken") - whole * F.col("size")
    copies = F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole),
        F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<long>")),
    )
    taken = mixed.withColumn("words", F.explode(copies))
    cut = F.when(F.col("words") > 0, first_words(F.col("doc")[text], F.col("words"))).otherwise(F.col("doc")[text])
    names = mixed.schema["doc"].dataType.names
    return taken.select(*[cut.alias(c) if c == text else F.col("doc")[c].alias(c) for c in names])
