"""Token files and merge-dropout against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidewater.llm import merge_dropout, token_files

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_files_hold_the_library_ids_in_order(spark, odd_documents, folder):
    path = folder()
    token_files.write_token_files(odd_documents, WORD_FILE, path)
    tokens = token_files.read_token_files(spark, path)
    got = {(r.doc_id, r.start): r for r in tokens.collect()}
    texts = sorted(((r.doc_id is not None, r.doc_id or 0), r.text or "") for r in odd_documents.collect())
    tokenizer, position, seen = Tokenizer.from_file(WORD_FILE), 0, []
    for (start, row) in sorted((r.start, r) for r in got.values()):
        assert start == position
        position += row.n_tokens
        seen.append(((row.doc_id is not None, row.doc_id or 0), list(row.ids)))
    assert [k for k, _ in seen] == [k for k, _ in texts]
    assert sorted(seen) == sorted((k, tokenizer.encode(t, add_special_tokens=False).ids + [1]) for k, t in texts)
    for row in token_files.token_digests(tokens).collect():
        assert row.ids_crc32 == zlib.crc32(np.array(got[row.doc_id, row.start].ids, "<u4").tobytes())


def test_token_files_prune_by_document(spark, odd_documents, folder):
    path = folder()
    token_files.write_token_files(odd_documents, WORD_FILE, path)
    one = token_files.read_token_files(spark, path).where("doc_id = 201")
    assert "EqualTo(doc_id,201)" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == 1


def test_token_files_of_nothing(spark, no_documents, folder):
    path = folder()
    token_files.write_token_files(no_documents, WORD_FILE, path)
    assert token_files.token_digests(token_files.read_token_files(spark, path)).collect() == []


def test_word_ids_equal_the_library_on_mixed_scripts():
    """Texts made up from letters of many scripts, signs that join or fall apart, and names of special tokens."""
    signs = [*"aB zéÈİſKÅßΣς'ıªº²1٣,.!?&#Ñक़יִ́가가中𠀀🙂\n\t\x0b\x85\u2003", "<|endoftext|>", "'s", "'ll", "  "]
    draw = random.Random(1)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(5000)] + [None, "", " ", "ab" * 200_000]
    ids, offsets = token_files.WordTokenizer(WORD_FILE).encode(pa.array(texts), 1)
    library = Tokenizer.from_file(WORD_FILE).encode_batch([text or "" for text in texts], add_special_tokens=False)
    for start, end, expected in zip(offsets[:-1], offsets[1:], library, strict=True):
        assert ids[start:end].tolist() == [*expected.ids, 1]


def test_bytes_that_are_no_utf8_count_as_replaced():
    broken = pa.Array.from_buffers(pa.string(), 1, pa.array([b"ab\xff c"], pa.binary()).buffers())
    tokenizer = token_files.WordTokenizer(WORD_FILE)
    assert tokenizer.encode(broken, 1)[0].tolist() == tokenizer.encode(pa.array(["ab\ufffd c"]), 1)[0].tolist()


def test_pieces_without_dropout_equal_the_library(odd_documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECE_FILE)
    texts = {r.doc_id: r.text or "" for r in odd_documents.where("doc_id is not null").collect()}
    for row in merge_dropout.encode_documents(odd_documents, PIECE_FILE, dropout=0.0).where("doc_id is not null").collect():
        if "▁" not in texts[row.doc_id]:  # the library takes this sign for a space
            assert list(row.pieces) == model.encode(texts[row.doc_id])


def test_dropout_varies_pieces_but_not_texts(spark, odd_documents, no_documents):
    encoded = merge_dropout.encode_documents(odd_documents, PIECE_FILE, dropout=0.3)
    again = merge_dropout.encode_documents(odd_documents.repartition(5), PIECE_FILE, dropout=0.3)
    decoded = merge_dropout.decode_documents(encoded, PIECE_FILE)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in decoded.collect()), key=key) == sorted(
        ((r.doc_id, r.text or "") for r in odd_documents.collect()), key=key
    )
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))
    model = merge_dropout.MergeModel(PIECE_FILE, 0.3, 1)
    ids, offsets = model.encode(["international understanding"] * 8, list(range(8)))
    assert len({tuple(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)}) > 3
    assert merge_dropout.encode_documents(no_documents, PIECE_FILE).collect() == []


def test_long_words_merge_like_short_ones():
    model = merge_dropout.MergeModel(PIECE_FILE, 0.2, 7)
    words = [" unbelievable", "counterrevolution", " internationalisation", "aaaaaaaaaaaaaaaa"]
    keys = np.arange(len(words), dtype=np.uint64) + np.uint64(12345)
    ids, counts = model.segment(words, keys)
    for word, key, part in zip(words, keys, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert model._merge_long(model.by_char[[ord(c) for c in word]], key).tolist() == part.tolist()


def test_every_occurrence_draws_its_own_drops():
    model = merge_dropout.MergeModel(PIECE_FILE, 0.1, 42)
    ids, offsets = model.encode(["a " * 100] * 200, list(range(200)))
    assert len(ids) / 20000 == pytest.approx(1.1, abs=0.02)  # " a" has one merge; the last space is a piece too
    ids, offsets = model.encode(["internationalisation"] * 3000, list(range(3000)))
    assert len({tuple(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)}) > 100


def test_remembered_segments_equal_merging_by_key():
    model = merge_dropout.MergeModel(PIECE_FILE, 0.3, 42)
    words = [" understanding", " a", " zażółć", " " + "counterrevolution" * 3] * 200
    keys = np.arange(len(words), dtype=np.uint64) * np.uint64(977)
    segment = model._remember(words, keys, 0)
    model._drop(words, segment, keys)
    ids, counts = model.segment(words, keys)
    for s, part in zip(segment, np.split(ids, np.cumsum(counts)[:-1]), strict=True):
        assert model.ids[model.starts[s] : model.starts[s + 1]].tolist() == part.tolist()


def test_dropout_must_be_a_share():
    with pytest.raises(ValueError):
        merge_dropout.MergeModel(PIECE_FILE, 1.0, 1)
