"""Benchmark passages in documents against a search for every window at every word."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, prose, rows
from tidewater.llm.decontaminate import covered, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(documents, benchmark):
    """Words, hit words and items of every document."""
    windows = {}
    for item, text in benchmark:
        words = words_of(text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    sizes = {len(w) for w in windows}
    for doc_id, text in documents:
        words, hit, items = words_of(text), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                found = windows.get(tuple(words[i : i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        yield doc_id, len(words), len(hit), sorted(i for i in items if i is not None)


@pytest.mark.parametrize("batch_words", [1_000_000, 150])
def test_passages_match_brute_force(spark, odd_documents, batch_words):
    long = prose(1, 400)
    items = [("a", long), ("b", prose(2, 60)), ("a", prose(3, 12)), ("copy", prose(2, 60)), (None, prose(4, 15)), ("none", None), ("dots", "...")]
    items += [("two", "One, two"), ("scripts", "Straße ÉCOLE ß"), ("one", "qqq")]
    benchmark = spark.createDataFrame(items, "item_id string, text string").withColumn("words", F.lit("x"))
    near = prose(2, 60).split()
    texts = [long.upper(), f"x {prose(2, 60)} y {prose(4, 15)}", " ".join(near[:9]), "; ".join(near[5:15]), "one two qqq one", prose(9, 30) + " ".join(near[:25])]
    documents = odd_documents.select("doc_id", "text", "words").union(
        spark.createDataFrame(rows(*texts, start=900), SCHEMA).selectExpr("doc_id", "text", "'x'")
    )
    found = find_passages(documents, benchmark, batch_words).select("doc_id", "n_words", covered(F.col("spans")), "items")
    got = sorted(((*r[:3], sorted(r[3])) for r in found.collect()), key=str)
    assert got == sorted(expected([(r.doc_id, r.text) for r in documents.collect()], items), key=str)
    assert sum(hit > 0 for _, _, hit, _ in got) >= 8


def test_nothing_to_find(spark, no_documents, odd_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(no_documents, nothing).collect() == []
    found = find_passages(odd_documents, nothing)
    assert found.count() == odd_documents.count() and found.where("size(spans) > 0 or size(items) > 0").isEmpty()


def test_one_very_long_text(spark):
    passage = prose(5, 30)
    text = prose(6, 300_000) + passage + prose(7, 1000)
    documents = spark.createDataFrame(rows(text), SCHEMA)
    found = find_passages(documents, spark.createDataFrame([("p", passage)], "item_id string, text string")).first()
    start = len(words_of(prose(6, 300_000)))
    assert [list(span) for span in found.spans] == [[start, start + 30]] and found["items"] == ["p"]
