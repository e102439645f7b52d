"""The corpus pipeline on odd rows and on nothing."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.conftest import SCHEMA, prose, rows


def test_pipeline_keeps_one_copy_of_clean_documents(spark, no_documents):
    clean = [prose(i, 150) for i in range(40)]
    docs = spark.createDataFrame(rows(*clean, clean[0], clean[1] + "\n", "bad", None, "spam " * 90), SCHEMA)
    for i, (_, function) in enumerate(corpus_pipeline.STAGES):
        docs = function(spark, docs, "")
        no_documents = function(spark, no_documents, "")
        if i < 4:
            assert docs.schema.names == no_documents.schema.names == SCHEMA.replace(",", "").split()[::2]
        if i == 2:
            assert docs.count() == 40
    kept = {r.decoded_sha256 for r in docs.collect()}
    assert kept <= {hashlib.sha256(t.encode()).hexdigest() for t in [*clean, clean[1] + "\n"]} and len(kept) >= 35
    assert no_documents.collect() == []


def test_stages_take_odd_rows(spark, odd_documents):
    for _, function in corpus_pipeline.STAGES:
        function(spark, odd_documents, "").write.format("noop").mode("overwrite").save()


def test_copies_of_a_document_differ_in_pieces_and_keep_their_order(spark):
    texts = [prose(i, 100) for i in range(20)]
    docs = spark.createDataFrame(rows(*texts) + rows(*texts)[::-1], SCHEMA).coalesce(1)
    encoded = corpus_pipeline.encode_pieces(spark, docs, "").collect()
    assert [r.doc_id for r in encoded] == [*range(20), *reversed(range(20))]
    for one, other in zip(encoded[:20], encoded[:19:-1], strict=True):
        assert one.decoded_sha256 == other.decoded_sha256 and one.pieces != other.pieces
