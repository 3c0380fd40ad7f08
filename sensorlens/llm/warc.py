"""Writes web pages to WARC archives and reads archives back, records in several parts included.

A long record may be stored in segments: the first one names the record, and continuation
records name it as their origin, each with its number; the last one states the total length.
Segments can lie anywhere, in other archives too.  Reading groups them by their origin, puts
them in order, checks that none is missing and that the length is right, and only then decodes
the HTTP message inside, which may be cut into chunks of its own.

A page whose payload was stored before becomes a revisit record, which refers to the first one.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.joins import broadcast_computed
from sensorlens.llm.text import as_bytes, blocks
from sensorlens.session import run_dir

#: Content of a record, in bytes, beyond which it is stored in segments.
SEGMENT_BYTES = 16 * 1024
#: Bytes in one chunk of an HTTP message.
CHUNK_BYTES = 4096
#: Shorter payloads are stored again rather than referred to.
MIN_REVISITED = 100
#: Records that leave a task at once, in bytes.
BATCH_BYTES = 8 << 20

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
#: The profile that marks a revisit of an unchanged payload.
UNCHANGED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARSED = (
    "record_id string, type string, uri string, refers_to string, digest string, number int, total long, http boolean, "
    "content binary, problem string"
)
DECODED = "payload binary, problem string"


def _record(headers: dict[str, object], content: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}", "", ""]).encode() + content


def _records(
    record_id: str, uri: str | None, payload: bytes, first: str | None, date: str, segment_bytes: int
) -> Iterator[bytes]:
    """The records that store one page; ``first`` is the record that already has its payload."""
    headers = {
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": " ".join(uri.split()) if uri else None, "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
    }
    if first:
        yield _record(headers | {"WARC-Refers-To": f"<{first}>", "WARC-Profile": UNCHANGED}, HTTP)
        return
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    content = HTTP + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])
    if len(content) <= segment_bytes:
        yield _record(headers, content)
        return
    for number, at in enumerate(range(0, len(content), segment_bytes), 1):
        if number > 1:
            headers = {
                "WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Date": date,
                "WARC-Segment-Origin-ID": f"<{record_id}>",
            }
        total = len(content) if at + segment_bytes >= len(content) else None
        own = {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}
        yield _record(headers | own, content[at : at + segment_bytes])


def write_archives(
    pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    segment_bytes: int = SEGMENT_BYTES, date: str | None = None,
) -> None:
    """Stores each page as a response or revisit record in compressed archives in the new folder ``path``.

    Of pages with equal payloads of :data:`MIN_REVISITED` bytes or more, that with the smallest key
    is the response.  A record's id ends in the key and a part of the payload's digest, so different
    pages of one key stay apart.  A null payload is an empty one; pages without a key refer to others only.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = as_bytes(pages[f"`{payload}`"])
    rows = pages.select(
        pages[f"`{key}`"].alias("key"), pages[f"`{url}`"].cast("string").alias("uri"), body.alias("payload"),
        F.sha2(body, 256).alias("digest"),
    )
    firsts = (
        rows.where(F.octet_length("payload") >= MIN_REVISITED)
        .groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Few repeated payloads are broadcast, and the pages stay where they are.  Otherwise the join can split the pages of a
    # payload that very many share, since that is one row on the right.
    joined = rows.join(broadcast_computed(firsts), "digest", "left")
    name = lambda c: F.concat(F.lit("urn:page:"), F.substring("digest", 1, 16), F.lit(":"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("key"))
    named = joined.select(name("key").alias("record_id"), "uri", "payload", F.when(again, name("first")).alias("first"))

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            record for batch in batches for row in batch.itertuples(index=False)
            for record in _records(row.record_id, row.uri, row.payload, row.first, date, segment_bytes)
        )
        for block in blocks(records, BATCH_BYTES):
            yield pd.DataFrame({"record": block})

    records = named.mapInPandas(store, "record binary").select(F.col("record").cast("string"))
    records.write.mode("errorifexists").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def archived_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """Headers (names in lower case), content and whether it is complete, for each record of an archive."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"]) if headers.get("content-length", "").isdigit() else 0
        content = archive.read(length)
        yield headers, content, len(content) == length


def message_body(message: bytes) -> bytes:
    """The body of an HTTP message, put together from its chunks if it was sent in chunks."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = dict(line.lower().partition(b":")[::2] for line in head.split(b"\r\n")[1:])
    if b"chunked" not in fields.get(b"transfer-encoding", b""):
        return body
    chunks, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        chunks.append(body[end + 2 : at])
        at += 2


def _decoded(content: bytes, http: bool, digest: str | None) -> tuple[bytes | None, str | None]:
    """A record's payload, or what is wrong with it."""
    try:
        payload = message_body(content) if http else content
    except ValueError:
        return None, "damaged chunks"
    method, _, value = (digest or "").partition(":")
    if method == "sha256" and value.lower() != hashlib.sha256(payload).hexdigest():
        return None, "wrong digest"
    return payload, None


def _parsed(archive: io.BufferedIOBase) -> Iterator[tuple]:
    bare = lambda value: value.strip("<>") if value else None
    for headers, content, complete in archived_records(archive):
        number = headers.get("warc-segment-number", "")
        total = headers.get("warc-segment-total-length", "")
        kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest")
        http = headers.get("content-type", "").startswith("application/http")
        problem = None if complete else "cut off"
        if kind == "revisit" or problem:
            content = None
        elif not number:
            content, problem = _decoded(content, http, digest)
        yield (
            bare(headers.get("warc-segment-origin-id") or headers.get("warc-record-id")), kind, headers.get("warc-target-uri"),
            bare(headers.get("warc-refers-to")), digest, int(number) if number.isdigit() else None,
            int(total) if total.isdigit() else None, http, content, problem,
        )


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in PARSED.split(", ")]
    rows, size = [], 0
    for batch in batches:
        for data in batch["content"]:
            packed = io.BytesIO(data)
            for row in _parsed(gzip.GzipFile(fileobj=packed) if data[:2] == b"\x1f\x8b" else packed):
                rows.append(row)
                size += len(row[8] or b"")
                if size > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
    yield pd.DataFrame(rows, columns=names)


def _assembled(segments: pd.Series) -> pd.DataFrame:
    results = []
    for stored in segments:
        parts = [p for p in stored if not p["problem"]]
        numbers = [p["number"] for p in parts]
        content = b"".join(p["content"] or b"" for p in parts)
        if len(set(numbers)) < len(numbers):
            results.append((None, "conflicting segments"))
        elif not numbers or numbers != list(range(1, len(numbers) + 1)) or parts[-1]["total"] is None:
            results.append((None, "cut off" if len(parts) < len(stored) else "missing segment"))
        elif parts[-1]["total"] != len(content):
            results.append((None, "wrong length"))
        else:
            results.append(_decoded(content, parts[0]["http"], parts[0]["digest"]))
    return pd.DataFrame(results, columns=["payload", "problem"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record_id``, ``type``, ``uri``, ``refers_to``, ``payload`` and ``problem``.

    Reads all archives in ``path``, compressed or not, each in one task.  A record in segments
    comes out once, as a whole.  Where segments are missing, cut off or don't fit the stated length or
    digest, ``payload`` is null and ``problem`` says why; a damaged copy of an intact segment does no harm.
    Revisits have no payload of their own.  Records stored several times come out as often.
    """
    folder = run_dir(spark, "archived_records")
    files = spark.read.format("binaryFile").load(path).select("content")
    files.mapInPandas(_parse, PARSED).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    result = ["record_id", "type", "uri", "refers_to", "payload", "problem"]
    whole = parsed.where("number is null").withColumnRenamed("content", "payload").select(*result)
    fields = ["number", "type", "uri", "digest", "total", "http", "problem", "content"]
    segments = (
        # Copies of a segment are counted before they meet, however many there are.
        parsed.where("number is not null").groupBy("record_id", *fields).agg(F.count("*").alias("copies"))
        .groupBy("record_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("parts"), F.min("copies").alias("copies"))
    )
    assemble = F.pandas_udf(_assembled, DECODED).asNondeterministic()
    joined = segments.select("record_id", "parts", "copies", assemble("parts").alias("found")).select(
        "record_id", F.when(F.col("parts")[0]["number"] == 1, F.col("parts")[0]["type"]).alias("type"), F.col("parts")[0]["uri"].alias("uri"),
        F.lit(None).cast("string").alias("refers_to"), "found.payload", "found.problem",
        F.explode(F.sequence(F.lit(1), "copies")),
    )
    return whole.unionByName(joined.select(*result))
