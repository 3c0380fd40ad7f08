"""Ready-to-run corpus jobs over small tables, against plain computations."""

from __future__ import annotations

import hashlib

from sensorlens.llm import jobs


def test_archived_pages_state_every_payload(spark, tmp_path):
    long = "page " * 5000
    rows = [(7, "u", long), (2, "u", long), (9, None, long), (1, "u", None), (3, "u", ""), (4, "u", "é" * 50), (6, "u", "é" * 50)]
    rows += [(10, "u", "same"), (11, "u", "same")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        first = min(p for p, _, h in rows if h == html)
        revisit = len(data) >= 100 and page != first
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    assert sorted(map(tuple, jobs.archived_pages(spark, str(tmp_path)).collect())) == sorted(expected)


def test_rows_of_one_id_spread_and_keep_their_places(spark, tmp_path):
    rows = spark.range(30_000).selectExpr("7L as doc_id", "if(id % 2 = 0, cast(id as string), 'same') as text")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    def places():
        return jobs.uniform_shards(spark, str(tmp_path)).select("text_crc32", "shard", "slot").toPandas().sort_values(["shard", "slot"])

    first, before = places(), spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        again = places()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert first["text_crc32"].tolist() == again["text_crc32"].tolist()
    assert first.groupby("shard").size().tolist() == [1250] * 24
    assert not first.duplicated(["shard", "slot"]).any()
    same = first["text_crc32"] == first["text_crc32"].mode()[0]
    # Half of the rows share a text; each shard gets about half of them.
    assert same.groupby(first["shard"]).mean().between(0.4, 0.6).all()
