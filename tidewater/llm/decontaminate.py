"""Search of documents for passages of benchmark items, by the multi-pattern method of Wu and Manber.

Each run of ten consecutive words of an item is a test string.  Three consecutive words form a block.  A table tells,
for every block, how far a test string that holds it could still reach; for most blocks that is nowhere, so the search
skips eight words of the document at once.  Where a test string may end, the hash of its last block selects a bucket of
test strings, which are then compared with the document itself.

The tables are broadcast.  Their size is bounded by ``batch_words``: a larger benchmark is cut into parts, and the
documents are searched once for each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shared import read_documents, stage, use_small_batches, utf8_texts
from tidewater.tables import read_table

WINDOW_WORDS = 10
BLOCK_WORDS = 3
BATCH_WORDS = 1_000_000
# Items are cut into pieces of about this many words, so that one long item can spread over several batches.
PIECE_WORDS = 5000
# A-Z becomes lower case; ASCII characters other than letters and digits separate words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_WORDS).split()


class TestStrings:
    """Tables that find the test strings of ``size`` words in ``pieces``, each an item's number and a run of its words."""

    def __init__(self, pieces: list[tuple[int, list[bytes]]], size: int):
        from xxhash import xxh3_64_intdigest

        self.size, self.block = size, min(BLOCK_WORDS, size)
        total = sum(len(words) for _, words in pieces)
        self.slot_bits = min(24, max(12, (16 * total).bit_length()))
        mask = (1 << self.slot_bits) - 1
        shift = bytearray([size - self.block + 1]) * (mask + 1)
        text, keys, starts, items = bytearray(), [], [], []
        for item, words in pieces:
            places = [len(text)]
            for end, word in enumerate(words, 1):
                text += word + b" "
                places.append(len(text))
                if end >= self.block:
                    slot = xxh3_64_intdigest(b" ".join(words[end - self.block : end])) & mask
                    shift[slot] = min(shift[slot], max(size - end, 0))
                if end >= size:
                    start = places[end - size]
                    keys.append(self._key(slot, bytes(text[start:])))
                    starts.append(start)
                    items.append(item)
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.shift, self.text = bytes(shift), bytes(text)
        self.keys, self.starts, self.items = np.array(keys, np.uint64)[order], np.array(starts, np.int64)[order], np.array(items, np.int64)[order]

    def _key(self, slot: int, string: bytes) -> int:
        """A test string's place in the buckets: by the slot of its last block, inside by a hash of the whole string."""
        from xxhash import xxh3_64_intdigest

        return slot << 40 | xxh3_64_intdigest(string) >> 24

    def find(self, words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Where test strings end among the words, in order, and the items that have them."""
        from xxhash import xxh3_64_intdigest

        size, block, shift, mask = self.size, self.block, self.shift, len(self.shift) - 1
        end, last = size, len(words)
        while end <= last:
            slot = xxh3_64_intdigest(b" ".join(words[end - block : end])) & mask
            step = shift[slot]
            if step:
                end += step
                continue
            string = b" ".join(words[end - size : end]) + b" "
            key = self._key(slot, string)
            low, high = np.searchsorted(self.keys, np.array([key, key + 1], np.uint64))
            same = [i for i in range(low, high) if self.text.startswith(string, self.starts[i])]
            if same:
                yield end, self.items[same]
            end += 1


class Benchmark:
    """One batch of benchmark pieces (item_id, whole, words), with tables for each length of test string."""

    def __init__(self, pieces: list[Row]):
        self.names = sorted({piece.item_id for piece in pieces if piece.item_id is not None})
        number = {name: i for i, name in enumerate(self.names)} | {None: -1}
        by_size = defaultdict(list)
        for piece in pieces:
            words = piece.words.encode().split(b" ")
            by_size[min(len(words), WINDOW_WORDS)].append((number[piece.item_id], words))
        self.tables = [TestStrings(pieces, size) for size, pieces in by_size.items()]

    def search(self, words: list[bytes]) -> tuple[list[list[int]], list[str]]:
        """Spans of words (start and end) inside test strings, in order without overlaps, and the ids of their items."""
        found, items = [], set()
        for table in self.tables:
            for end, numbers in table.find(words):
                found.append([end - table.size, end])
                items.update(numbers.tolist())
        spans: list[list[int]] = []
        for start, end in sorted(found):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        return spans, [self.names[i] for i in sorted(items - {-1})]


def _pieces(benchmark: DataFrame) -> DataFrame:
    """item_id, part, n_words and words of every item with words, in pieces that overlap by a test string less one word."""
    import pyarrow as pa

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
                words = words_of(text)
                for part, start in enumerate(range(0, max(len(words) - WINDOW_WORDS + 1, min(len(words), 1)), PIECE_WORDS)):
                    run = words[start : start + PIECE_WORDS + WINDOW_WORDS - 1]
                    rows.append((item, part, len(run), b" ".join(run)))
            item, part, n_words, words = zip(*rows, strict=True) if rows else ((),) * 4
            columns = [pa.array(item, pa.string()), pa.array(part, pa.int32()), pa.array(n_words, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary()).cast(pa.string())], names=["item_id", "part", "n_words", "words"])

    columns = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, "item_id string, part int, n_words long, words string")


def _search(documents: DataFrame, pieces: list[Row]) -> DataFrame:
    """doc_id, text_id, n_words, spans and items of all documents for one batch of the benchmark."""
    import pyarrow as pa

    shared = documents.sparkSession.sparkContext.broadcast(Benchmark(pieces))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words_of(text) for text in utf8_texts(batch.column(2))]
            spans, items = zip(*map(shared.value.search, texts), strict=True) if texts else ((), ())
            columns = [pa.array(map(len, texts), pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "text_id", "n_words", "spans", "items"])

    text = F.col("text").cast("string")
    columns = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_id"), text)
    return columns.mapInArrow(search, "doc_id long, text_id long, n_words long, spans array<array<int>>, items array<string>")


def find_passages(documents: DataFrame, benchmark: DataFrame, batch_words: int = BATCH_WORDS) -> DataFrame:
    """doc_id, n_words, spans (start and end of words) and items (ids) for every document.

    Words are runs of ASCII letters and digits and of all other characters outside ASCII, A-Z in lower case.  A passage
    is any run of ten words of an item, or a whole shorter item; an item or document without words has none.  Spans are
    in order; those from different batches of a large benchmark can overlap.  Items without an id mark words, but
    aren't listed.  Repeated rows, of either table, are found alike.
    """
    use_small_batches(documents.sparkSession)
    pieces = stage(_pieces(benchmark), "benchmark-pieces")
    batches = max(1, -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // batch_words))
    batch = F.pmod(F.xxhash64("item_id", "part", "words"), F.lit(batches))
    first, *others = (_search(documents, pieces.where(batch == i).collect()) for i in range(batches))
    if others:
        hits = stage(reduce(DataFrame.union, [part.where("size(spans) > 0") for part in others]), "passages")
        hits = hits.groupBy(F.col("doc_id").alias("d"), F.col("text_id").alias("t")).agg(
            F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items")
        )
        first = first.join(hits, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_id") == F.col("t")), "left").select(
            "doc_id", "text_id", "n_words",
            F.array_sort(F.array_distinct(F.concat("spans", F.coalesce("more_spans", F.array())))).alias("spans"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("more_items", F.array())))).alias("items"),
        )
    return first.drop("text_id")


def covered(spans: Column) -> Column:
    """Number of words inside at least one of the spans, which are in order."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words"))

    def add(sofar: Column, span: Column) -> Column:
        new = F.greatest(span[1] - F.greatest(span[0], sofar["reach"]), F.lit(0))
        return F.struct(F.greatest(span[1], sofar["reach"]).alias("reach"), (sofar["words"] + new).alias("words"))

    return F.aggregate(spans, start, add, lambda end: end["words"])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document of a data folder holds passages of its benchmark."""
    found = find_passages(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    n_hit = covered(F.col("spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans", "items",
    )
