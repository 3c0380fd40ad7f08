"""Ready-to-run jobs over a folder with the tables ``documents``, ``labels``, ``embeddings`` and others."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.llm import covertree, importance, licences, mixing, packing, repetition, scoring, sharding, simhash, warc
from sensorlens.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def uniform_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place after a uniform shuffle into 24 shards of equal row counts."""
    # Where a row lies in its file tells rows of one id apart, however the files are split.
    position = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("position")
    docs = _table(spark, folder, "documents").select("doc_id", "text", position)
    sharded = sharding.shuffle_into_shards(docs, ["doc_id", "position"])
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return sharded.select(
        "doc.doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document, named by its smallest id."""
    grouped = simhash.near_duplicate_groups(_table(spark, folder, "documents").select("doc_id", "text"))
    text = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return grouped.select(F.col("id").alias("doc_id"), text, F.col("component").alias("component_id"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """What each document repeats within itself, and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents")
    profiled = docs.select("doc_id", repetition.repetition_profile("text").alias("profile"))
    profile = F.col("profile")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return profiled.select(
        "doc_id",
        *[profile[c].alias(c) for c in names],
        repetition.base_failed(profile).alias("base_failed"),
        repetition.passes_rules(profile).alias("kept"),
        profile["covered_words"].alias("covered_words"),
        profile["longest_repeat"].alias("longest_repeat"),
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, with the sentences that show them."""
    scanned = licences.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    return scanned.select("doc.doc_id", "licences", "sentence_ids")


def _vocabulary(folder: str | None) -> str:
    """The vocabulary with word ends, in the folder of vocabulary files, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The log10 probability of each document under a model learned from four fifths of them."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1
    return scoring.score(_table(spark, folder, "documents"), _vocabulary(tokenizers), learn)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each part of each document lies in training sequences of 2048 tokens, with a digest of its ids."""
    packed = packing.pack(_table(spark, folder, "documents").select("doc_id", "text"), _vocabulary(tokenizers))
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding, how many others reach a cosine of 0.95 with it, and its group's smallest id."""
    near = covertree.near_vectors(_table(spark, folder, "embeddings"))
    return near.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document resembles labelled good text than raw text, and whether it is selected."""
    sampled = importance.resample(_table(spark, folder, "documents").select("doc_id", "text"), good_documents(spark, folder))
    return sampled.select("doc.doc_id", "importance", "sampled_at", "kept")


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What each page's payload is after all pages were stored in WARC archives and read back.

    ``refers_to`` is the page that a revisit takes its payload from.
    """
    path = run_dir(spark, "page_archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    payload = F.col("payload")
    found = warc.read_archives(spark, path).select(
        "record_id", "type", "refers_to", F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload, 256).alias("digest")
    ).checkpoint()
    own = found.where("type = 'response'").select(F.col("record_id").alias("source"), "bytes", "digest").distinct()
    page = lambda record: F.substring_index(record, ":", -1).cast("long")
    # Only the ids of revisits travel here; the join can split those of a payload that very many pages share.
    resolved = found.select("record_id", "type", "refers_to", F.coalesce("refers_to", "record_id").alias("source")).join(own, "source", "left")
    return resolved.select(
        page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
    )
