"""Words and batches, as every text operator of this package sees them.

Texts travel to Python as bytes: ``bytes.split()`` cuts exactly at the six ASCII
white-space characters and ``bytes.lower()`` changes A-Z only, whatever else a
text holds, so malformed UTF-8 cannot stop a job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def as_bytes(text: str | Column) -> Column:
    """The UTF-8 bytes of a text column; a null text is an empty one."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("binary"), F.lit(b""))


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 for null, computed without leaving the JVM."""
    column = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(F.coalesce(column, F.lit("")), F.lit(WORD)).cast("long")


def blocks(texts: Iterable[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``max_bytes``; a longer text comes alone."""
    block: list[bytes] = []
    size = 0
    for text in texts:
        if block and size + len(text) > max_bytes:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block
