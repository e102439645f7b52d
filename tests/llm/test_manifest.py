"""The manifest's root and proofs against a tree built level by level in memory."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, rows
from tidewater.llm import merkle_manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.source, row.lang, row.n_chars, text)))


def grow(nodes):
    """Top of a tree, and for every node the digests left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, at, strict=True):
            run = runs[i // 8]
            path.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        at, nodes = [i // 8 for i in at], [digest(*run) for run in runs]
    return nodes[0], paths


def expected(table):
    """All columns of an audit, by brute force."""
    trees = defaultdict(list)
    for row in table:
        trees[row.lang].append(row)
    languages = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = []
    for lang in languages:
        trees[lang].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)))
        grown.append(grow([leaf_of(r, r.text) for r in trees[lang]]))
    root, above = grow([top for top, _ in grown])
    for lang, (top, paths), rest in zip(languages, grown, above, strict=True):
        for row, path in zip(trees[lang], paths, strict=True):
            proof, folded = path + rest, leaf_of(row, row.received)
            for left, right in proof:
                folded = digest(left, folded, right)
            yield row.doc_id, leaf_of(row, row.text), top, root, digest(*(a + b for a, b in proof)), folded, folded == root


def same(documents):
    """Check an audit, in which some texts arrive changed."""
    received = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    documents = documents.withColumn("received", received)
    got = sorted(map(tuple, merkle_manifest.audit(documents, "received").collect()), key=str)
    assert got == sorted(expected(documents.collect()), key=str)
    return got


def test_odd_documents_match_brute_force(odd_documents):
    got = same(odd_documents)
    assert {r[-1] for r in got} == {True, False}


@pytest.mark.parametrize("count", [1, 8, 9, 4097])
def test_trees_of_any_height(spark, count):
    """4097 leaves need a second block, whose only leaf is hashed level by level; every language is a tree."""
    texts = [f"Text {i}" for i in range(count)]
    documents = spark.createDataFrame(rows(*texts), SCHEMA)
    many = documents.limit(count).where("doc_id < 20").withColumn("lang", F.concat(F.lit("l"), F.col("doc_id")))
    same(documents.union(many))


def test_no_documents_have_no_root(no_documents):
    assert merkle_manifest.build_manifest(no_documents).root is None
    assert merkle_manifest.audit(no_documents, "text").collect() == []
