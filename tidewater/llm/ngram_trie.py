"""Language-model scores of documents from bigram counts over the whole corpus.

The corpus is first encoded into blocks of about ``BLOCK_TOKENS`` tokens: each block lists its distinct words as
64-bit hashes and its texts as numbers into that list.  Every block then asks for the corpus counts of its distinct
words and word pairs.  The questions carry the block's own counts, go to shards by hash, are added up there, and
the sums return to the block.  So no task ever holds the whole model, a frequent word is one number per block, and
nothing is pruned.  With the sums a block builds its part of the model, an Elias-Fano trie with quantised smoothed
probabilities, and looks up each token under its context.

The probability of a word after its context is (pair + MU * p) / (context + MU), where ``pair`` and ``context`` are
training counts and p is the word's own smoothed probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.elias_fano import Trie
from tidewater.llm.shared import ASCII_LOWER, Numbers, read_documents, stage, use_small_batches, utf8_texts

BLOCK_TOKENS = 1_000_000
MU = 1000.0
END = b" "  # cannot be a word

BLOCK_SCHEMA = "block long, doc_ids array<long>, held_out array<boolean>, sizes binary, words binary, tokens binary, n_training long"


def _encode(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Blocks of documents; rows have doc_id, text and held_out."""
    import pyarrow as pa
    from xxhash import xxh3_64_intdigest

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, filled = TaskContext.get().partitionId() << 32, 0
        ids, held, sizes, tokens, number = [], [], [], [], Numbers({END: 0})

        def finished() -> pa.RecordBatch:
            words = np.fromiter(map(xxh3_64_intdigest, number), np.uint64, len(number))
            training = sum(n for n, h in zip(sizes, held, strict=True) if not h)
            row = [block, ids, held, np.array(sizes, np.int64).tobytes(), words.tobytes(), np.concatenate(tokens).tobytes(), training]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.binary(), pa.int64()]
            names = ["block", "doc_ids", "held_out", "sizes", "words", "tokens", "n_training"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        for batch in batches:
            for doc_id, text, out in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = text.translate(ASCII_LOWER).split()
                words.append(END)
                ids.append(doc_id)
                held.append(out)
                sizes.append(len(words))
                tokens.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
                filled += len(words)
                if filled >= block_tokens:
                    yield finished()
                    block, filled = block + 1, 0
                    ids, held, sizes, tokens, number = [], [], [], [], Numbers({END: 0})
        if ids:
            yield finished()

    return documents.mapInArrow(encode, BLOCK_SCHEMA)


class Block:
    """One encoded block with its distinct words and pairs and their keys."""

    def __init__(self, held_out, sizes: bytes, words: bytes, tokens: bytes):
        self.sizes, hashes = np.frombuffer(sizes, np.int64), np.frombuffer(words, np.uint64)
        self.tokens, self.n = np.frombuffer(tokens, np.int32).astype(np.int64), len(hashes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.contexts = np.append(0, self.tokens[:-1])  # a text starts after the end of another
        self.training = np.repeat(~np.array(held_out, bool), self.sizes)
        self.pairs, self.pair_of = np.unique(self.contexts * self.n + self.tokens, return_inverse=True)
        # Words have even keys, pairs odd ones.
        left, right = hashes[self.pairs // self.n], hashes[self.pairs % self.n]
        mixed = (left * np.uint64(0x9E3779B97F4A7C15) ^ (left >> np.uint64(29))) + right
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        keys = np.concatenate([hashes & ~np.uint64(1), mixed | np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def own_counts(self) -> np.ndarray:
        """Training counts within the block, in the order of ``keys``."""
        words = np.bincount(self.tokens[self.training], minlength=self.n)
        pairs = np.bincount(self.pair_of[self.training], minlength=len(self.pairs))
        return np.concatenate([words, pairs])[self.order]

    def by_item(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of words and of pairs, from sums in the order of ``keys``."""
        counts = np.empty(len(self.order), np.int64)
        counts[self.order] = sums
        return counts[: self.n], counts[self.n :]


def _questions(blocks: DataFrame, shards: int) -> DataFrame:
    """Each block's keys and own counts, cut into shards by key."""
    import pyarrow as pa

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["held_out"], row["sizes"], row["words"], row["tokens"])
                cuts = np.searchsorted(block.keys, bounds)
                parts = zip(np.split(block.keys, cuts), np.split(block.own_counts().astype(np.uint32), cuts), strict=True)
                asked = [(i, k.tobytes(), c.tobytes()) for i, (k, c) in enumerate(parts) if len(k)]
                number, keys, counts = zip(*asked, strict=True)
                columns = [pa.array([row["block"]] * len(asked)), pa.array(number, pa.int32()), pa.array(keys), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "shard", "keys", "counts"])

    columns = blocks.select("block", "held_out", "sizes", "words", "tokens")
    return columns.mapInArrow(ask, "block long, shard int, keys binary, counts binary")


def _add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Sums over all blocks for one shard, returned to each block in the order it asked."""
    keys, place = np.unique(np.concatenate([np.frombuffer(k, np.uint64) for k in asked["keys"]]), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in asked["counts"]])
    sums = np.bincount(place, counts, len(keys)).astype(np.int64)
    ends = np.cumsum([len(k) // 8 for k in asked["keys"]])
    answers = [part.tobytes() for part in np.split(sums[place], ends[:-1])]
    known = np.zeros(len(asked), np.int64)
    known[0] = np.count_nonzero((sums > 0) & (keys & np.uint64(1) == 0))
    return pd.DataFrame({"block": asked["block"], "shard": asked["shard"], "sums": answers, "n_words": known})


def _scores(n_training: int, n_words: int, mu: float):
    """Function that scores the documents of one block, given the answers to its questions."""

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = blocks.iloc[0]
        block = Block(row["held_out"], row["sizes"], row["words"], row["tokens"])
        sums = np.concatenate([np.frombuffer(s, np.int64) for s in answers.sort_values("shard")["sums"]])
        words, pairs = block.by_item(sums)
        alone = (words + 0.5) / (n_training + 0.5 * (n_words + 1))
        left, right = block.pairs // block.n, block.pairs % block.n
        seen = pairs > 0
        joint = (pairs + mu * alone[right])[seen] / (words[left] + mu)[seen]
        trie = Trie(np.log10(alone), np.log10(mu / (words + mu)), block.pairs[seen], np.log10(joint))
        total = lambda values: np.add.reduceat(values, block.starts)
        return pd.DataFrame(
            {
                "doc_id": pd.array(row["doc_ids"], "Int64"),
                "held_out": np.array(row["held_out"], bool),
                "n_tokens": block.sizes,
                "n_known": total((words > 0).astype(np.int64)[block.tokens]),
                "train_tokens": n_training,
                "base_score": total(np.log10(alone)[block.tokens]),
                "score": total(trie.log10(block.contexts, block.tokens)),
            }
        )

    return score


def score_documents(documents: DataFrame, held_out: str, mu: float = MU, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Scores of all whole texts by a model of those for which the SQL condition ``held_out`` isn't true.

    Tokens are runs of characters other than the six ASCII white-space characters, A-Z in lower case, and one end
    per text; a null text has only the end.  Returns doc_id, held_out, n_tokens, n_known (tokens that occur in
    training texts), train_tokens, base_score (by single-word probabilities) and score, both log10.  Repeated rows
    count as often as they occur.  Without training texts all words are equally unknown.
    """
    use_small_batches(documents.sparkSession)
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
    )
    blocks = stage(_encode(rows, block_tokens), "corpus-blocks")
    size = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.coalesce(F.sum("n_training"), F.lit(0)).alias("tokens")).first()
    shards = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size.blocks // 8)
    answers = stage(
        _questions(blocks, shards).groupBy("shard").applyInPandas(_add_up, "block long, shard int, sums binary, n_words long"), "corpus-counts"
    )
    n_words = answers.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_scores(size.tokens, n_words, mu), schema)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents of a data folder; every fifth, by a hash of its id, is held out from training."""
    return score_documents(read_documents(spark, data_dir), "pmod(crc32(cast(cast(doc_id AS STRING) AS BINARY)), 5) = 1")
