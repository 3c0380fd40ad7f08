"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``u``, stored, so that a join with it can split a hub's links."""
    return links.groupBy("u").agg(F.min("v").alias("m")).checkpoint()


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every linked id but the smallest ones.

    ``links`` has two columns of the same ordered type, in either direction;
    repeated links and links to itself do no harm.  Ids that are missing from
    the result are their own component.

    Each round ties the larger neighbours of a node to its smallest neighbour,
    then the smaller ones.  Components shrink to stars in a number of rounds that
    grows with the logarithm of their size, and no round adds links.
    """
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_smallest(both), "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
            .checkpoint()
        )
        pair = F.struct(F.col("u").alias("u"), F.col("m").alias("v"))
        moved = F.struct(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = (
            larger.join(_smallest(larger), "u")
            .select(F.explode(F.array(pair, moved)).alias("e"))
            .select("e.*")
            .where("u != v")
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
