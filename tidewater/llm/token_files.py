"""Token ids in ORC: documents in ascending id order, encoded once, read back stripe by stripe.

Every row of a token file holds one document's ids as an integer array, which ORC stores with run-length
encoding.  Files are cut by ranges of document ids and sorted inside, so stripe statistics, row indexes and a
Bloom filter on ``doc_id`` let a reader skip all other stripes.  A file's rows count tokens from the start of
the file; a small table beside the files holds the tokens before each of them, one row per file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, compress, islice
from typing import TYPE_CHECKING
from unicodedata import normalize

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import Numbers, new_folder, ranges, read_documents, use_small_batches, utf8_texts

if TYPE_CHECKING:
    import pyarrow as pa

FILE_SCHEMA = "file long, doc_id long, file_start long, n_tokens long, ids array<int>"
CACHED_PARTS = 500_000
PUNCTUATION = ",.;:!?*#$%&"
WORD_END = "</w>"
FILE_STARTS = "/_file_starts"  # a folder that readers of the token files skip


def letters_first(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words without the punctuation behind their letters, A-Z in lower case, and which of them are only letters.

    This suits tokenizers that ignore case and never join letters with punctuation.  Letters that fall apart into
    letter and sign when normalised don't count as such, nor do those beyond the basic plane, which tokenizers may not know.
    """
    import pyarrow.compute as pc

    stems = pc.ascii_lower(pc.ascii_rtrim(words, characters=PUNCTUATION))
    letters = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False)
    foreign = np.flatnonzero(letters & ~pc.string_is_ascii(stems).to_numpy(zero_copy_only=False))
    texts = stems.take(foreign).to_numpy(zero_copy_only=False)
    letters[foreign] = [max(text) < "\U00010000" and normalize("NFC", text).lower().isalpha() for text in texts]
    return stems, letters


class WordTokenizer:
    """Encodes whole texts with a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words one after another, so each distinct word is looked up
    once.  Words consist of parts that they share with others: ``The,`` has the ids of ``the`` and ``,``.  Each
    distinct part is encoded once and remembered, until the memory is full and starts anew.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Runs of letters need no search for places to split at, and many of them fit into one text.
        self.letters = Tokenizer.from_file(tokenizer_file)
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.parts = Numbers()
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each known part's ids are
        self.ids = np.zeros(0, np.int32)

    def _learn(self, parts: list[str], simple: np.ndarray) -> None:
        """Encode new parts; the simple ones are only letters."""
        joined = self.letters.encode_batch_fast([" ".join(compress(parts, simple))], add_special_tokens=False)
        others = self.tokenizer.encode_batch_fast(list(compress(parts, ~simple)), add_special_tokens=False)
        lists = [encoding.ids for encoding in others]
        letter_ids = np.array(joined[0].ids, np.int32)
        lengths = np.zeros(len(parts), np.int64)
        lengths[simple] = np.diff(np.flatnonzero(self.ends_word[letter_ids]), prepend=-1)
        lengths[~simple] = list(map(len, lists))
        # The ids of runs of letters come first, then those of all other parts.
        starts = np.zeros(len(parts), np.int64)
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        starts[order] = np.cumsum(lengths[order]) - lengths[order] + len(self.ids)
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, letter_ids, np.fromiter(chain.from_iterable(lists), np.int32)])

    def _parts(self, words: pa.Array) -> np.ndarray:
        """The numbers of the two parts of each word; the second is empty but for punctuation behind letters."""
        import pyarrow.compute as pc

        if len(self.parts) > CACHED_PARTS:
            self._forget()
        before = len(self.parts)
        stems, letters = letters_first(words)
        cut = letters & pc.not_equal(pc.binary_length(stems), pc.binary_length(words)).to_numpy(zero_copy_only=False)
        first = pc.if_else(letters, stems, words).to_numpy(zero_copy_only=False).tolist()
        both = np.full((len(words), 2), self.parts[""], np.int64)
        both[:, 0] = np.fromiter(map(self.parts.__getitem__, first), np.int64, len(first))
        whole = words.filter(cut).to_pylist()
        both[cut, 1] = [self.parts[word[len(stem) :]] for word, stem in zip(whole, compress(first, cut), strict=True)]
        if len(self.parts) > before:
            simple = np.zeros(len(self.parts), bool)
            simple[both[letters, 0]] = True
            self._learn(list(islice(self.parts, before, None)), simple[before:])
        return both

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, ``end_id`` after each text, and the offsets at which texts start and end."""
        import pyarrow as pa
        import pyarrow.compute as pc

        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # bytes that aren't UTF-8
            texts = pa.array([text.decode("utf-8", "replace") for text in utf8_texts(texts)], pa.string())
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        distinct = split.flatten().dictionary_encode()
        parts = self._parts(distinct.dictionary)[distinct.indices.to_numpy()].ravel()
        lengths = self.lengths[parts]
        ids = self.ids[ranges(self.starts[parts], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        offsets = ends[2 * (split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py())]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode whole texts and write them as ORC token files below ``path``.

    The tokenizer must ignore case and split texts at white space and between letters and punctuation.
    ``tokenizer_file`` must exist on every executor.  A null text counts as empty and holds only the end id.
    Repeated document ids keep a row each; null ids come first.  Other columns are ignored.
    """
    import pyarrow as pa

    use_small_batches(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, file, position = _tokenizer(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, offsets = tokenizer.encode(batch.column(1), end_id)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(batch.num_rows, file, np.int64)),
                    batch.column(0),
                    pa.array(position + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids)),
                ],
                names=["file", "doc_id", "file_start", "n_tokens", "ids"],
            )
            position += int(offsets[-1])

    (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, FILE_SCHEMA)
        .write.option("orc.compress", "ZSTD")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )
    totals = documents.sparkSession.read.schema(FILE_SCHEMA).orc(path).groupBy("file").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    totals.select("file", before.alias("before")).write.parquet(path + FILE_STARTS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file set: doc_id, start (tokens before it), n_tokens and ids.

    Filters on ``doc_id`` reach the stripe statistics and Bloom filters; the tokens before each file were added up when
    the files were written, so that no other rows are read.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    starts = spark.read.schema("file long, before long").parquet(path + FILE_STARTS)
    return rows.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def token_digests(tokens: DataFrame) -> DataFrame:
    """Per document: doc_id, start, n_tokens and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    import pyarrow as pa

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(digest, schema)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents of a data folder as token files and report what the files hold."""
    path = new_folder(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), tokenizer_file, path)
    return token_digests(read_token_files(spark, path))
