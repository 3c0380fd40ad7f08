"""Repeated short lines fail a text; one sentence said twice doesn't."""

from __future__ import annotations

from sensorlens.llm import repetition


def test_short_lines_that_cover_nearly_half_of_a_text_fail(spark):
    words = [f"word{i}" for i in range(400)]
    line = " ".join(words[:10])
    lines = [" ".join(words[i : i + 12]) for i in range(10, 130, 12)]
    often = "\n".join(part for own in lines for part in (own, line))
    twice = " ".join([*words[:13], *words[20:47], *words[:13]])
    docs = spark.createDataFrame([("often", often), ("twice", twice), ("never", " ".join(words))], "name string, text string")
    assert {r["name"] for r in repetition.keep_unrepetitive(docs).collect()} == {"twice", "never"}
