"""Corpus operators on small tables with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from sensorlens.llm import importance, licences, mixing, packing, repetition, scoring, sharding, simhash
from sensorlens.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, size long, shard string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PROSE = " ".join(f"word{i}" for i in range(80))
ROWS = [
    (1, PROSE, "en", "a", 1, "x"), (1, PROSE, "en", "a", 1, "x"), (2, None, None, None, None, None),
    (3, "", "en", "b", 0, ""), (4, PROSE + " more", "en", "b", 5, "y"), (5, " ".join(["spam"] * 90), "de", "c", 5, "y"),
    (6, PROSE[::-1] + "\nReleased under the MIT License.", "fr", "a", 5, "y"), (7, "x" * 30_000, "fr", None, 5, "y"),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ROWS if request.param == "odd" else [], SCHEMA)


def test_all_operators_return_every_row(spark, docs):
    n = docs.count()
    sharded = sharding.shuffle_into_shards(docs, shards=3).groupBy("shard").agg(F.sort_array(F.collect_list("slot"))).collect()
    assert sum(len(r[1]) for r in sharded) == n and all(r[1] == list(range(len(r[1]))) for r in sharded)
    assert licences.scan(docs).count() == n
    assert simhash.near_duplicate_groups(docs).count() == n
    assert importance.resample(docs, docs.select("doc_id").limit(0)).where("kept").count() == n
    assert scoring.score(docs, VOCABULARY, F.col("doc_id") != 4, rounds=1).where("score < 0").count() == n
    packed = packing.pack(docs, VOCABULARY).groupBy("doc_id").agg(F.sum("length"), F.first("doc_tokens")).collect()
    assert {r[0]: r[1] for r in packed} == {r[0]: r[2] * (2 if r[0] == 1 else 1) for r in packed}
    mixed = mixing.mix(docs)
    assert mixed.count() == n and mixed.where("taken > 2 * size").count() == 0
    assert mixing.repeated_documents(mixed).columns == docs.columns


def test_rules_groups_and_licences(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(r["doc_id"] for r in repetition.keep_unrepetitive(docs).collect()) == [1, 1, 4, 6]
    groups = {r["id"]: r["component"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[2] == groups[3] == 2
    assert simhash.keep_one_of_each(docs).where("doc_id = 1").count() == 1
    found = {r[0]: r[1] for r in licences.scan(docs).select("doc.doc_id", "licences").collect()}
    assert found[6] == ["MIT"] and not found[1] and not found[2]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    other, third = PROSE[::-1], " ".join(f"term{i}" for i in range(80))
    rows = [(None, PROSE), (None, PROSE), (None, other), (7, third), (7, "quite another text"), (8, third)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, PROSE), (None, other), (7, third), (7, "quite another text")], key=str)


def test_one_odd_good_document_does_not_let_all_others_pass(spark):
    rng = random.Random(4)
    prose = lambda kind: " ".join(f"{kind}{rng.randrange(50)}" for _ in range(300))
    # The odd document is one that the model isn't fitted on.
    odd = spark.range(1000, 1100).where(F.xxhash64(F.lit(importance.SEED + 1), "id") % 2 != 0).first()[0]
    rows = [(i, prose("good")) for i in range(80)] + [(i, prose("junk")) for i in range(1000, 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in [*range(80), odd]], "doc_id long")
    kept = {r[0] for r in importance.resample(docs, good).where("kept").select("doc.doc_id").collect()}
    assert len(kept & set(range(80))) >= 78 and len(kept - set(range(80))) <= 2


def test_near_fingerprints_match_brute_force(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for flips in (1, 3, 4, 5):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"))
    near = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert {frozenset(r) for r in found.collect()} == near


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(2, 21)} | {i: 100 for i in range(101, 130)}


def test_targets_stop_at_the_cap_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 50), (None, 1000)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # Weights 3, 1, 2, 3: a and c are full at 20 and 100; the others share 3090 - 120 as 1 to 3 until null is full.
    assert found == pytest.approx({"a": 20, "c": 100, None: 2000, "b": 3090 - 2120})
    assert math.isclose(sum(found.values()), 1.5 * 2060)
