"""The tree of shared conversation beginnings, and what caching them would save.

Every distinct beginning of a conversation is a node; conversations that start alike meet
in one.  Turns are replaced by their numbers in a dictionary, so a conversation is a short
list of numbers, and the sorted lists are cut into shards.  Each shard builds a ternary
search tree, with the middle list first, then the middles of both halves, which keeps it
balanced.  One pass from the last node to the first adds up members, leaves and savings.

Only beginnings of a shard's first and last list can also occur in other shards.  These few
boundary nodes are merged afterwards.  In sorted order, all that lies below a boundary node
comes in one stretch, so running totals over the boundaries complete their sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.joins import maybe_broadcast
from sensorlens.llm.text import word_count
from sensorlens.session import run_dir

#: Turns in a shard, which bounds the tree that a task holds.
SHARD_TURNS = 200_000

#: What a shard reports of each node.  ``node`` and ``parent`` name boundary nodes, else they are null;
#: ``low`` and ``high`` tell which of the shards' first and last lists begin with the node.
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, words long, node binary, parent binary, low long, high long, shard long, ends array<long>"
)


class TernaryTree:
    """Sequences of numbers; node 0 is the empty beginning.

    Nodes that continue the same beginning form a binary search tree by ``low`` and ``high``, which starts
    at their parent's ``next``.  A parent always comes before its children.
    """

    def __init__(self) -> None:
        self.value, self.low, self.high, self.next, self.parent, self.depth = [0], [-1], [-1], [-1], [-1], [0]

    def _add(self, value: int, parent: int) -> int:
        for column, cell in ((self.value, value), (self.low, -1), (self.high, -1), (self.next, -1), (self.parent, parent)):
            column.append(cell)
        self.depth.append(self.depth[parent] + 1)
        return len(self.value) - 1

    def insert(self, sequence: tuple[int, ...]) -> list[int]:
        """Adds a sequence and returns its nodes, the root included."""
        path = [0]
        for value in sequence:
            parent = path[-1]
            branch, at = self.next, parent
            while (found := branch[at]) >= 0 and self.value[found] != value:
                branch, at = (self.low if value < self.value[found] else self.high), found
            if found < 0:
                found = branch[at] = self._add(value, parent)
            path.append(found)
        return path


def _middles(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle one first, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _digest(keys: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, keys)).encode()).hexdigest()


def _nodes(sequences: list[tuple], words: list[tuple], keys: list[list[int]], shard: int) -> pd.DataFrame:
    """The nodes of one shard, from its distinct sequences in ascending order and the conversations of each."""
    tree, paths = TernaryTree(), {}
    for i in _middles(len(sequences)):
        paths[i] = tree.insert(sequences[i])
    size = len(tree.value)
    members, first, ends, tokens = [0] * size, [None] * size, [()] * size, [0] * size
    for i, path in paths.items():
        last = path[-1]
        ends[last], members[last], first[last] = keys[i], len(keys[i]), min(keys[i])
        for node, own in zip(path[1:], words[i]):
            tokens[node] = own
    edge = [0] * size
    node_name, low, high = [None] * size, [None] * size, [None] * size
    for place, i in enumerate((0, len(sequences) - 1)):
        name = b""
        for node, value in zip(paths[i], (0, *sequences[i])):
            name = hashlib.blake2b(name + value.to_bytes(8, "little"), digest_size=16).digest()
            edge[node], node_name[node], high[node] = 1, name, 2 * shard + place
            low[node] = 2 * shard + place if low[node] is None else low[node]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        if not edge[node]:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * tokens[node]
        above = tree.parent[node]
        if above >= 0:
            members[above] += members[node]
            first[above] = first[node] if first[above] is None else min(first[above], first[node])
            if not edge[node]:
                # What boundary nodes hold is only known after merging, so their parents leave it out here.
                children[above] += 1
                leaves[above] += leaves[node]
                saved[above] += saved[node]
    inner = lambda node: node >= 0 and not edge[node]
    return pd.DataFrame({
        "conv_id": first, "depth": tree.depth,
        "parent_conv_id": pd.array([first[p] if inner(p) else None for p in tree.parent], "Int64"),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": [None if e else _digest(k) for e, k in zip(edge, ends)], "words": tokens, "node": node_name,
        "parent": [None if p < 0 else node_name[p] for p in tree.parent],
        "low": pd.array(low, "Int64"), "high": pd.array(high, "Int64"), "shard": shard,
        "ends": [list(k) if e and k else None for e, k in zip(edge, ends)],
    })


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sequences, words, keys, shard = [], [], [], 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            own = tuple(map(int, row.turns))
            if not sequences or own != sequences[-1]:
                sequences.append(own)
                words.append(tuple(map(int, row.words)))
                keys.append([])
            keys[-1].append(int(row.key))
            shard = int(row.shard)
    if sequences:
        yield _nodes(sequences, words, keys, shard)


def _hashed_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each node's conversations, whose lists come in order; only one list is held at a time."""
    node, digest = None, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            text = ",".join(map(str, row.ends)).encode()
            if row.node == node:
                digest.update(b"," + text)
                continue
            if node is not None:
                yield pd.DataFrame({"node": [node], "hashed": [digest.hexdigest()]})
            node, digest = row.node, hashlib.sha256(text)
    if node is not None:
        yield pd.DataFrame({"node": [node], "hashed": [digest.hexdigest()]})


def _merged(boundary: DataFrame, shards: int) -> DataFrame:
    """One row per boundary node, with sums over all that lies below it."""
    hashed = (
        boundary.where("ends is not null").repartition("node").sortWithinPartitions("node", "shard")
        .select("node", "ends").mapInPandas(_hashed_ends, "node binary, hashed string")
    )
    nodes = boundary.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.first("words").alias("words"), F.min("low").alias("low"), F.max("high").alias("high"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ).checkpoint()
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = (
        nodes.join(below, "node", "left").join(hashed, "node", "left").join(parents, "parent", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"))
        .checkpoint()
    )
    # The sum below a node: the deeper nodes that begin at the same list, and all that begin at later lists up to its last.
    sums = ["n_leaves", "saved_tokens"]
    deeper = Window.partitionBy("low").orderBy(F.desc("depth"))
    totals = nodes.groupBy(F.col("low").alias("at")).agg(*[F.sum(c).alias(c) for c in sums])
    upto = (
        nodes.sparkSession.range(2 * shards).select(F.col("id").alias("at")).join(totals, "at", "left")
        .select("at", *[F.coalesce(F.sum(c).over(Window.orderBy("at")), F.lit(0)).alias(c) for c in sums]).checkpoint()
    )
    side = lambda name: upto.select(F.col("at").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in sums])
    return (
        nodes.select("*", *[F.sum(c).over(deeper).alias(f"own_{c}") for c in sums]).drop(*sums)
        .join(side("low"), "low").join(side("high"), "high")
        .select("*", *[(F.col(f"own_{c}") + F.col(f"{c}_high") - F.col(f"{c}_low")).alias(c) for c in sums])
        .withColumn("ends_sha256", F.coalesce("hashed", F.lit(_digest([]))))
    )


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", place: str = "turn", role: str = "role",
    text: str = "text", shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (conversations
    that begin so), ``n_children``, ``n_leaves`` (of the nodes from here down, those without children),
    ``saved_tokens`` (words of turns that need no second reading, from here down) and ``ends_sha256``, a
    digest of the ids of those that end here, in ascending order.

    Turns are ordered by ``place``, null first; turns at one place come in a fixed order.  A null role or
    text is an empty one, repeated rows are turns of their own, and turns without a key are left out.
    ``conversations`` may name ids without turns.  Without any conversation there are no nodes.  Keys are
    whole numbers.  A conversation's turns are held together as numbers, never as texts.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix_tree")
    who, what = (F.coalesce(turns[f"`{c}`"].cast("string"), F.lit("")) for c in (role, text))
    named = turns.where(turns[f"`{key}`"].isNotNull()).select(
        turns[f"`{key}`"].cast("long").alias("key"), turns[f"`{place}`"].alias("place"),
        F.unhex(F.md5(F.concat(F.octet_length(who).cast("string"), F.lit(":"), who, what))).alias("digest"),
        word_count(what).alias("words"),
    )
    named.write.parquet(f"{folder}/turns")
    named = spark.read.parquet(f"{folder}/turns")
    dictionary = named.groupBy("digest").agg(F.first("words").alias("words")).select("*", F.monotonically_increasing_id().alias("id"))
    dictionary.write.parquet(f"{folder}/dictionary")
    encoded = named.drop("words").join(spark.read.parquet(f"{folder}/dictionary"), "digest").select(
        "key", F.struct("place", "digest", "id", "words").alias("turn")
    )
    if conversations is not None:
        ids = conversations.select(conversations[f"`{key}`"].cast("long").alias("key")).where("key is not null").distinct()
        encoded = encoded.unionByName(ids.withColumn("turn", F.lit(None).cast(encoded.schema["turn"].dataType)))
    sequences = encoded.groupBy("key").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    sequences.select("key", F.col("t.id").alias("turns"), F.col("t.words").alias("words")).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")

    total = sequences.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-total // shard_turns))
    # The key takes part in the order, so that conversations with equal turns spread over shards.
    placed = sequences.repartitionByRange(shards, "turns", "key").sortWithinPartitions("turns", "key")
    placed.withColumn("shard", F.spark_partition_id()).mapInPandas(_shards, NODES).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    last = nodes.agg(F.max("shard")).first()[0]
    merged = _merged(nodes.where("node is not null"), (last or 0) + 1).checkpoint()
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where("node is null").join(maybe_broadcast(parents), "parent", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return inner.select(*result).unionByName(merged.select(*result))
