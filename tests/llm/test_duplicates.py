"""Exact, near and line deduplication against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.conftest import SCHEMA, prose, rows
from tidewater.llm import components, digest_index, line_dedup, simhash
from tidewater.llm.components import connected_components
from tidewater.llm.shared import stage

SPACE = " \t\n\r\x0b\x0c"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return [w for w in (text or "").translate(str.maketrans(SPACE, " " * 6)).split(" ") if w]


def fingerprint(text):
    words = words_of((text or "").translate(LOWER))
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxh64_intdigest(" ".join(s), 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_documents):
    base = prose(1, 300)
    near = rows(*[base.replace(" ", f" w{i} ", 1) for i in range(30)], base, start=500)
    docs = odd_documents.select("doc_id", "text", "print").union(spark.createDataFrame(near, SCHEMA).selectExpr("doc_id", "text", "'x'"))
    table = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = {p: p for _, p in table}
    find = lambda p: p if group[p] == p else find(group[p])
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2:
                group[find(a)] = find(b)
    first = defaultdict(list)
    for doc_id, p in table:
        if doc_id is not None:
            first[find(p)].append(doc_id)
    expected = sorted(((d, f"{p:016x}", min(first[find(p)], default=None)) for d, p in table), key=str)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect()), key=str) == expected
    assert len({c for d, _, c in expected if d and d >= 500}) < 20


def test_links_find_every_close_pair(spark):
    prints = [0, 1, 3, 7, -1, -2, 1 << 62, (1 << 62) + 1, 0x0101010101010101, 0x0101010101010100, 12345678901234]
    got = simhash.links(spark.createDataFrame([(p,) for p in prints], "print long"))
    close = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert {tuple(r) for r in got.collect()} == close


def test_proposed_pairs_are_never_broadcast(spark):
    """Every fingerprint is proposed under 28 keys, so even a small table of fingerprints gives many rows."""
    pairs = simhash.links(spark.range(1000).select(F.xxhash64("id").alias("print")))
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_grouping_sends_no_table_through_the_driver(spark, monkeypatch):
    """Groups and labels grow with the documents, however small their files are."""
    plans = []

    def recorded(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, label)

    monkeypatch.setattr(simhash, "stage", recorded)
    monkeypatch.setattr(components, "stage", recorded)
    monkeypatch.setattr(components, "BROADCAST_NODES", 0)
    base = prose(1, 300)
    near = rows(*[base.replace(" ", f" w{i} ", 1) for i in range(30)], base)
    recorded(simhash.near_duplicates(spark.createDataFrame(near, SCHEMA)), "result")
    assert sum("SortMergeJoin" in plan for plan in plans) >= 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def test_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(chain).collect()} == {(i, 0) for i in range(301)} | {(1000, 1000), (1001, 1000)}


def test_exact_duplicates_keep_the_largest_id(odd_documents):
    docs = odd_documents.where("doc_id is not null")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    expected = sorted(
        (d, max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for d in ids
    )
    assert sorted(map(tuple, digest_index.deduplicate_into_new_index(docs).collect())) == expected
    assert digest_index.unique_documents(docs).columns == docs.columns
    assert {r.doc_id for r in digest_index.unique_documents(docs).collect()} == {max(ids) for ids in groups.values()}


def test_other_texts_of_a_dropped_id_stay(spark):
    a, b = prose(1, 100), prose(2, 100)
    docs = lambda *pairs: spark.createDataFrame([(i, t, "en", "a", 0) for i, t in pairs], SCHEMA)
    unique = digest_index.unique_documents(docs((1, a), (1, b), (2, a)))
    assert {(r.doc_id, r.text) for r in unique.collect()} == {(1, b), (2, a)}
    first = simhash.group_representatives(docs((2, a), (2, b), (1, a)))
    assert {(r.doc_id, r.text) for r in first.collect()} == {(2, b), (1, a)}


def test_index_remembers_earlier_batches(spark, folder):
    index = digest_index.open_index(spark, "digests_under_test", folder(), buckets=3)
    first = spark.createDataFrame(rows("a", "b", "b"), SCHEMA)
    second = spark.createDataFrame(rows("b", "c", None, start=10), SCHEMA)
    keep = lambda docs: {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(docs, index, 3).collect()}
    assert keep(first) == {0: (0, True), 1: (2, False), 2: (2, True)}
    assert keep(second) == {10: (2, False), 11: (11, True), 12: (12, True)}
    assert keep(second) == {10: (2, False), 11: (11, True), 12: (12, True)}
    assert spark.table(index).count() == 4


def cut(docs):
    """doc_id, lines before, lines dropped and kept text, by looking at every line of every document."""
    holders = defaultdict(set)
    split = [(d, t, (t or "").split("\n")) for d, t in docs]
    key = lambda line: line.strip(SPACE).translate(LOWER)
    for d, _, lines in split:
        for line in lines:
            holders[key(line)].add(d)
    keep = lambda d, line: len(key(line)) < 10 or min(holders[key(line)]) == d
    return sorted((d, len(x), sum(not keep(d, y) for y in x), "\n".join(y for y in x if keep(d, y))) for d, _, x in split)


def test_shared_lines_stay_in_the_first_document(spark, odd_documents):
    common = ["A line that everybody has", "another common line", "short", "Ünïcödé l"]
    many = rows(*["\n".join([common[i % 2], f"line number {i // 3}", *common[:: 1 + i % 2], ""]) for i in range(400)], start=1000)
    docs = odd_documents.where("doc_id is not null").select("doc_id", "text", "keep").union(
        spark.createDataFrame(many, SCHEMA).selectExpr("doc_id", "text", "'x'")
    ).repartition(7)
    result = line_dedup.cut_lines(docs, stage(line_dedup.keep_bitmaps(docs), "bitmaps"))
    assert sorted(map(tuple, result.collect())) == cut([(r.doc_id, r.text) for r in docs.collect()])


def test_duplicates_of_nothing(no_documents):
    assert simhash.near_duplicates(no_documents).collect() == []
    assert digest_index.deduplicate_into_new_index(no_documents).collect() == []
    assert line_dedup.cut_lines(no_documents, line_dedup.keep_bitmaps(no_documents)).collect() == []


def test_documents_without_id_take_part(odd_documents):
    lines = line_dedup.cut_lines(odd_documents, line_dedup.keep_bitmaps(odd_documents))
    for result in (lines, simhash.near_duplicates(odd_documents), digest_index.deduplicate_into_new_index(odd_documents)):
        assert result.where("doc_id is null").count() == 2
        assert result.count() == odd_documents.count()
