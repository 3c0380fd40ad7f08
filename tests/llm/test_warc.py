"""Archives: an exact round trip, and records whose parts are missing, mixed up or damaged."""

from __future__ import annotations

import gzip
import io
import random

import pytest

from sensorlens.llm import warc

LONG = "".join(chr(random.Random(3).randrange(32, 0x2FFF)) for _ in range(3000))
PAGES = [
    (5, "http://a.example/", LONG, "x"), (3, "http://b.example/", LONG, "x"), (4, None, LONG, "x"), (7, "http://c.example/", None, "x"),
    (8, "http://c.example/", "", "x"), (9, "u", "short", "x"), (10, "u", "short", "x"), (11, "u", "WARC/1.1\r\n\r\n" * 900, "x"),
    (12, "line\r\nbreak", "y" * 99, "x"), (13, "u", "y" * 99, "x"), (14, "u", "z" * 100, "x"), (14, "u", "z" * 100, "x"),
    (15, "u", "z" * 100, "x"), (16, "u", "one" * 2000, "x"), (16, "u", "two" * 2000, "x"), (16, "u", "two" * 2000, "x"), (None, "u", LONG, "x"),
]


@pytest.mark.parametrize("rows", [PAGES, []])
def test_pages_come_back_unchanged(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, type string").repartition(3)
    warc.write_archives(pages, f"{tmp_path}/archives", segment_bytes=1000)
    found = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    assert not [r for r in found if r["problem"]]
    key = lambda name: int(name.rpartition(":")[2] or -1)
    payloads = {r["record_id"]: bytes(r["payload"]) for r in found if r["type"] == "response"}
    got = [(key(r["record_id"]), (r["payload"] or payloads.get(r["refers_to"])), r["refers_to"] and key(r["refers_to"])) for r in found]
    first = {5: 3, 4: 3, None: 3, 15: 14}
    expected = [(-1 if k is None else k, (html or "").encode(), first.get(k)) for k, _, html, _ in rows]
    assert sorted((k, bytes(p or b""), f or 0) for k, p, f in got) == sorted((k, p, f or 0) for k, p, f in expected)


def _archive(records: list[bytes]) -> bytes:
    return b"".join(r + b"\r\n\r\n" for r in records)


def test_segments_from_several_archives(spark, tmp_path):
    make = lambda name: list(warc._records(name, "u", name.encode() * 700, None, "2025-01-01T00:00:00Z", 500))
    whole, lost, late, damaged, again = (make(n) for n in ("whole", "lost", "late", "damaged", "again"))
    wrong = [r.replace(b"Total-Length: ", b"Total-Length: 1") for r in make("wrong")]
    changed = [r.replace(b"again" * 9, b"agaim" * 9) for r in again]
    damaged[0] = damaged[0].replace(b"damaged" * 5, b"damages" * 5)
    first = _archive([*whole[::2], *lost[:-1], *late[1:], *wrong, *damaged, again[1]])
    second = _archive([*whole[1::2][::-1], *again]) + b"junk between records\r\n" + _archive([changed[1]]) + whole[0][:-40]
    (tmp_path / "one.warc").write_bytes(first)
    # Each record may be compressed by itself.
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, (second[:5000], second[5000:]))))
    found = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    problems = {name: r["problem"] for name, r in found.items()}
    assert problems == {
        "whole": None, "lost": "missing segment", "late": "missing segment", "wrong": "wrong length",
        "damaged": "wrong digest", "again": "conflicting segments",
    }
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a.warc").write_bytes(_archive(whole[::2]))
    (tmp_path / "sub" / "b.warc").write_bytes(_archive(whole[1::2][::-1]))
    (row,) = warc.read_archives(spark, f"{tmp_path}/sub").collect()
    assert (row["record_id"], row["type"], bytes(row["payload"]), row["problem"]) == ("whole", "response", b"whole" * 700, None)


def test_chunks_with_extensions_trailers_and_damage():
    head = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    assert warc.message_body(head + b"3;note=x\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n") == b"abc0123456789"
    assert warc.message_body(b"HTTP/1.1 200 OK\r\n\r\nplain\r\n\r\nbody") == b"plain\r\n\r\nbody"
    for damaged in (b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\nabc\r\n0\r\n\r\n"):
        with pytest.raises(ValueError):
            warc.message_body(head + damaged)


def test_archives_end_anywhere():
    record = warc._record({"WARC-Type": "metadata"}, b"content")
    read = lambda data: [(content, complete) for _, content, complete in warc.archived_records(io.BytesIO(data))]
    assert read(record + b"\r\n\r\n" + record[:-3]) == [(b"content", True), (b"cont", False)]
    assert read(b"") == read(b"\r\n\r\n") == []
