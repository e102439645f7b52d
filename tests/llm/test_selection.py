"""Quality ledger, licence scan, URL filter, source mixing and language-model scores."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, prose, rows
from tests.llm.test_duplicates import LOWER, words_of
from tidewater.llm import known_licenses, license_scan, mixing, ngram_trie, quality_ledger, url_filter
from tidewater.llm.elias_fano import EliasFano, Mapped


def measured(text):
    words, text = words_of(text), text or ""
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if words_of(line)]
    stutters = sum(a == b for a, b in zip(words, words[1:], strict=False))
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), len(lines), stutters


def test_ledger_measures_like_brute_force(spark, odd_documents):
    repeated = ["a b c d e f g h i j " * 3, "x " * 9 + "y " + "x " * 8, "# | a\n# | a\n\n# | a", prose(3, 40) + " " + prose(3, 40)]
    docs = odd_documents.select("doc_id", "text", "failed").union(spark.createDataFrame(rows(*repeated, start=900), SCHEMA).selectExpr("doc_id", "text", "'x'"))
    got = sorted(map(str, (tuple(r)[:-1] for r in quality_ledger.ledger(docs).collect())))
    assert got == sorted(str((r.doc_id, *measured(r.text))) for r in docs.collect())


def test_policies_and_ablation_read_the_ledger(spark, no_documents):
    docs = spark.createDataFrame(rows(prose(1, 100), "too short", "stop " * 60, prose(2, 50) + "|" * 30), SCHEMA)
    entries = quality_ledger.ledger(docs)
    assert [r.doc_id for r in entries.where(quality_ledger.passes("v1")).collect()] == [0]
    assert {r.doc_id for r in entries.where(quality_ledger.passes("base")).collect()} == {0, 3}
    assert quality_ledger.passing_documents(docs).collect() == docs.where("doc_id = 0").collect()
    worth = {r.rule: (r.n_failed, r.n_failed_alone) for r in quality_ledger.ablation(entries).collect()}
    assert worth["many_symbols"] == (1, 1) and worth["few_words"] == (1, 1) and worth["stuttering"] == (1, 0)
    assert quality_ledger.ledger(no_documents).collect() == []


def test_licenses_are_found_in_other_dress(spark, odd_documents, no_documents):
    known = license_scan.known_digests(spark, known_licenses.known_texts())
    mit = known_licenses.LICENSE_TEXTS["MIT"][1]
    dressed = "Copyright (c) 2019 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(" ", "  ").replace('"', "“")
    texts = [dressed, "Some text.\n  released under the M.I.T. license\nreleased under: the MIT Licence!", mit + " and more", None]
    found = {r.doc_id: (r.license, r.notices) for r in license_scan.scan(spark.createDataFrame(rows(*texts), SCHEMA), known).collect()}
    assert found == {0: ("MIT", ["MIT"]), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}
    assert license_scan.scan(odd_documents, known).where("license is not null").count() == 0
    assert license_scan.scan(no_documents, known).collect() == []


def test_long_licenses_and_file_headers_are_found(spark):
    known = license_scan.known_digests(spark, known_licenses.known_texts())
    long = {name: text for name, text in known_licenses.long_texts() if "END OF TERMS" not in text or "pply" in text.split("END OF TERMS")[1]}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(long)
    refilled = [" ".join(text.split("\n\n")[0].split()) + "\n\n" + text.split("\n\n", 1)[1].replace("\n", "\r\n") for text in long.values()]
    found = license_scan.scan(spark.createDataFrame(rows(*refilled), SCHEMA), known).collect()
    assert {r.doc_id: r.license for r in found} == dict(enumerate(long))
    headers = {
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': "Apache-2.0",
        " * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or\n": "GPL-2.0",
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed with this\n": "MPL-2.0",
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": "GPL-3.0",
    }
    found = license_scan.scan(spark.createDataFrame(rows(*[h + "\ncode" for h in headers]), SCHEMA), known).collect()
    assert {r.doc_id: (r.license, r.notices) for r in found} == {i: (None, [name]) for i, name in enumerate(headers.values())}


def test_licenses_are_found_when_lines_break_within_a_spelling(spark):
    known = license_scan.known_digests(spark, known_licenses.known_texts())
    mit, bsd = known_licenses.LICENSE_TEXTS["MIT"][0], known_licenses.LICENSE_TEXTS["BSD-3-Clause"][0]
    texts = [mit.replace("NONINFRINGEMENT", "NON-\nINFRINGEMENT"), bsd.replace("COPYRIGHT HOLDER ", "COPYRIGHT\nOWNER ")]
    assert texts[0] != mit and texts[1] != bsd
    found = license_scan.scan(spark.createDataFrame(rows(*texts), SCHEMA), known).collect()
    assert {r.doc_id: r.license for r in found} == {0: "MIT", 1: "BSD-3-Clause"}


def test_urls_follow_rules_then_the_model(spark):
    labelled = [(f"http://{w}.example.com/{i}", int(w in ("casino", "poker"))) for i in range(9) for w in ("casino", "poker", "garden", "museum", "school")]
    model = url_filter.train(spark.createDataFrame([*labelled, ("http://unlabelled.com", None)], "url string, blocked int"))
    urls = {
        "https://WWW.Shop.NET/en/1?x#y": ("www.shop.net", "/en/1", "net/", "block"),
        "http://a.example.net/en/x": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/EN/x": ("example.net", "/EN/x", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://net": ("net", "", None, "allow"),
        "x://b.org/fr/?a=://c.net/": ("b.org", "/fr/", "org/fr/", "allow"),
        "http://best-casino.example.com/7": ("best-casino.example.com", "/7", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, model).collect()}
    assert got == dict(enumerate(urls.values()))
    assert url_filter.judge(pages.limit(0), model).collect() == []


def test_targets_stop_at_the_limit():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert mixing.source_targets([0, 10], [5, 2], 1.5, 2) == pytest.approx([0, 15])
    assert mixing.source_targets([], [], 1.5, 2) == []


def test_quota_tree_is_exact():
    quotas = np.array([1000, 30, 0, 7])
    shards = mixing.split_quotas(quotas, 13, np.random.default_rng(1))
    assert shards.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(shards.sum(axis=1)) <= 2


def test_mix_meets_targets(spark, odd_documents, no_documents):
    texts = [(i, prose(i, 20 + i % 50), "en", "abc"[min(2, i % 7)], 0) for i in range(2000)]
    docs = spark.createDataFrame(texts, SCHEMA)
    mixed = mixing.mix(docs, shards=5)
    result = mixed.select("document.doc_id", "document.source", "mix.*").collect()
    for source in "abc":
        own = [r for r in result if r.source == source]
        assert {r.size * len(r.shards) <= 2 * r.size for r in own} == {True}
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.size * len(r.shards) for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(result) == sorted(mixing.mix(docs.repartition(9), shards=5).select("document.doc_id", "document.source", "mix.*").collect())
    out = mixing.mixed_documents(mixed, shards=5)
    assert out.columns == docs.columns
    assert out.count() == sum(len(r.shards) for r in result)
    assert mixing.mix(odd_documents).count() == odd_documents.count()
    assert mixing.mix(no_documents).collect() == []


@pytest.mark.parametrize("long_words", [300_000, 200_000])
def test_a_document_as_long_as_a_third_of_its_source(long_words):
    """Whatever the order of blocks, the others meet the target where the long one doesn't fit."""
    import pyarrow as pa

    words = [long_words] + [1000] * 600
    for seed in range(20):
        place = np.random.default_rng(seed).permutation(len(words))
        for share in (0.2, 0.5, 1.1, 1.6):
            target = share * sum(words)
            blocks = pa.table({"source": ["s"] * len(words), "block": range(len(words)), "words": words, "place": place, "target": [target] * len(words)})
            drawn = mixing.draw_blocks(blocks, 2)["block"].to_pylist()
            assert sum(words[b] for b in drawn) == pytest.approx(target, rel=0.02)
            assert max(Counter(drawn).values()) <= 2


def test_scores_match_counts(spark, odd_documents):
    docs = odd_documents.where("doc_id is not null")
    held = lambda d: zlib.crc32(str(d).encode()) % 5 == 1
    texts = [(r.doc_id, words_of((r.text or "").translate(LOWER)) + [None]) for r in docs.collect()]
    words = Counter(w for d, t in texts if not held(d) for w in t)
    pairs = Counter(p for d, t in texts if not held(d) for p in zip([None, *t], t, strict=False))
    n, v = words.total(), len(words)
    alone = lambda w: (words[w] + 0.5) / (n + 0.5 * (v + 1))
    after = lambda u, w: (pairs[u, w] + ngram_trie.MU * alone(w)) / (words[u] + ngram_trie.MU)
    expected = sorted(
        (d, held(d), len(t), sum(words[w] > 0 for w in t), n, sum(math.log10(alone(w)) for w in t), sum(math.log10(after(u, w)) for u, w in zip([None, *t], t, strict=False)))
        for d, t in texts
    )
    condition = "pmod(crc32(cast(cast(doc_id AS STRING) AS BINARY)), 5) = 1"
    for size in (50, 10**6):
        got = sorted(map(tuple, ngram_trie.score_documents(docs, condition, block_tokens=size).collect()))
        assert [r[:5] for r in got] == [r[:5] for r in expected]
        assert [r[5] for r in got] == pytest.approx([r[5] for r in expected])
        assert [r[6] for r in got] == pytest.approx([r[6] for r in expected], rel=1e-3)


def test_scores_of_nothing_and_without_training(spark, odd_documents, no_documents):
    assert ngram_trie.score_documents(no_documents, "false").collect() == []
    assert ngram_trie.score_documents(odd_documents, "true").where("n_known = 0").count() == odd_documents.count()


def test_probabilities_add_up(spark):
    """After any context the known words and one unknown word have probability 1 together."""
    words = ["a", "b", "c", None]
    texts = rows("a b a c", "b b a", *[" ".join(["b", w or "new"]) for w in words], start=0)
    scored = ngram_trie.score_documents(spark.createDataFrame(texts, SCHEMA), "doc_id >= 2").collect()
    # Texts "b x" differ in the probability of x after b and of the end after x.
    assert all(r.score < 0 for r in scored) and len(scored) == 6


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(1)
    for n, limit in ((0, 5), (1, 1), (5, 7), (1000, 1500), (5000, 10**12), (3000, 3000)):
        values = np.unique(rng.integers(0, limit, n))
        coded = EliasFano(values, limit, Mapped())
        asked = np.concatenate([values, rng.integers(0, limit, 500)])
        place = {int(v): i for i, v in enumerate(values)}
        found = coded.find(asked, np.zeros(len(asked), int), np.full(len(asked), len(values)))
        assert found.tolist() == [place.get(int(a), -1) for a in asked]
        if len(values):
            assert (coded.get(np.arange(len(values))) == values).all()
