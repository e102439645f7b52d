"""SentencePiece encoding with seeded merge-dropout, and decoding.

A merge-type model joins neighbouring symbols, best piece first, until no pair forms a piece.  With dropout some
candidate merges are skipped, so a word appears in different segmentations, which makes a language model robust;
all of them decode to the same text.  A hash of seed, document, copy and word position decides for every occurrence
of a word by itself, so runs agree and lost tasks repeat exactly.

A word's segmentation follows from the merges that are dropped, counted in the order in which they come up.  A task
remembers the segmentation of each word without drops, and of each series of drops that it has met.  An occurrence
draws how many merges succeed before the next drop: if no more are left, the remembered pieces are its own, else it
goes on from the series with that drop.  So frequent words are rarely merged again, yet no segmentation is ruled out.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import Numbers, ranges, read_documents, use_small_batches

if TYPE_CHECKING:
    import pyarrow as pa

# A task forgets its words and segmentations when they take more memory than this.
CACHE_BYTES = 96 << 20
WORD_BYTES = 250  # of a remembered word, besides its segmentations
# Longer words rarely repeat a series of drops, so each of their occurrences with drops is merged by itself.
WIDTHS = (4, 8, 12, 16, 24, 32)
SPACE = "▁"
# No piece of a supported model has a space behind another character, or a line feed, so texts can be cut there.
CHUNK = re.compile(r" *[^ \n]+| +|\n")
_NONE = np.iinfo(np.int32).max


def _mix(x: np.ndarray) -> np.ndarray:
    """Hash of 64-bit numbers."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(multiplier)
    return x ^ (x >> np.uint64(31))


SLOTS = 1 << 19


def _slot(pairs: np.ndarray) -> np.ndarray:
    """First place of each pair of ids in the table of merges."""
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 19)).astype(np.int64)


class Pieces:
    """What the pieces of a SentencePiece model stand for."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = self.model = SentencePieceProcessor(model_file=model_file)
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        text = [p.replace(SPACE, " ").encode() for p in map(model.id_to_piece, range(model.get_piece_size()))]
        for b, i in enumerate(self.bytes):
            text[i] = bytes([b])
        self.text, self.text_sizes = np.frombuffer(b"".join(text), np.uint8), np.array([len(t) for t in text])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        spelled = self.text[ranges(self.text_starts[ids], self.text_sizes[ids])]
        return spelled[1:].tobytes().decode("utf-8", "replace")


class Growing:
    """Numbers that are added in runs; the room for them doubles when it is full, so they are seldom copied."""

    def __init__(self):
        self.values, self.size = np.zeros(1 << 12, np.int32), 0

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.values[at]

    def __setitem__(self, at: np.ndarray, new: np.ndarray) -> None:
        self.values[at] = new

    def extend(self, more: np.ndarray) -> None:
        end = self.size + len(more)
        if end > len(self.values):
            old, self.values = self.values, np.zeros(max(end, 2 * len(self.values)), np.int32)
            self.values[: self.size] = old[: self.size]
        self.values[self.size : end] = more
        self.size = end


class MergeModel(Pieces):
    """A merge-type SentencePiece model whose merges can be dropped."""

    def __init__(self, model_file: str, dropout: float, seed: int):
        if not 0 <= dropout < 1:
            raise ValueError("dropout must be at least 0 and below 1")
        super().__init__(model_file)
        model = self.model
        size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        pieces = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces) or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model needs byte pieces, and no piece may continue behind a space or line feed")
        self.seed, self.dropout = seed, dropout
        # Merges in a hash table: pairs of left and right id, and the piece they form.
        best = {i: rank for rank, i in enumerate(sorted(pieces.values(), key=lambda i: -model.get_score(i)))}
        self.size = size
        self.rank = np.array([best.get(i, 0) for i in range(size)])
        self.by_rank = np.array(sorted(best, key=best.get))
        self.pairs, self.merged = np.full(SLOTS + 1000, -1), np.zeros(SLOTS + 1000, np.int64)
        for p, whole in pieces.items():
            for i in range(1, len(p)):
                if p[:i] in pieces and p[i:] in pieces:
                    pair = pieces[p[:i]] * size + pieces[p[i:]]
                    at = int(_slot(np.array([pair]))[0])
                    while self.pairs[at] not in (-1, pair):
                        at += 1
                    self.pairs[at], self.merged[at] = pair, whole
        self.by_char = np.full(0x110000, -1)
        for p, i in pieces.items():
            if len(p) == 1 and p != SPACE:
                self.by_char[ord(p)] = i
        self.by_char[ord(" ")] = pieces[SPACE]
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.root = Growing()  # by word: its segment without drops
        # By segment: where its pieces start in ``ids``, the merges behind its last drop, and where its next segments start
        # in ``next``, one for each merge that can be dropped next; -1 where none has come up.  Long words have none.
        self.starts, self.ids, self.merges, self.next_starts, self.next = (Growing() for _ in range(5))
        self.starts.extend(np.zeros(1))
        self.next_starts.extend(np.zeros(1))

    def _cached_bytes(self) -> int:
        segments = (self.root, self.starts, self.ids, self.merges, self.next_starts, self.next)
        return WORD_BYTES * len(self.known) + sum(part.values.nbytes for part in segments)

    def _gaps(self, keys: np.ndarray, drops: np.ndarray | int) -> np.ndarray:
        """How many merges succeed before the next drop, after so many drops."""
        if not self.dropout:
            return np.full(len(keys), _NONE, np.int64)
        share = ((_mix(keys ^ _mix(np.atleast_1d(drops).astype(np.uint64))) >> np.uint64(11)) + np.uint64(1)) * 2.0**-53
        return np.minimum(np.log(share) / np.log1p(-self.dropout), _NONE).astype(np.int64)

    def _candidates(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged piece of each pair of symbols, and whether the merge exists."""
        pair = a * self.size + b
        at = _slot(pair)
        found = self.pairs[at]
        on = np.flatnonzero((found != pair) & (found >= 0))
        while len(on):  # the slot holds another pair, so look in the next one
            at[on] += 1
            found[on] = self.pairs[at[on]]
            on = on[(found[on] != pair[on]) & (found[on] >= 0)]
        return self.merged[at], (found == pair) & (a >= 0) & (b >= 0)

    def _merge_short(self, symbols: np.ndarray, keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge words in the columns of ``symbols``; unused places are -1, before and after.

        Also returns how many merges each word has behind its last drop; there are at most ``most`` drops.
        """
        width, n = symbols.shape
        place, column = np.arange(width), np.arange(n)
        symbols = np.vstack([symbols, np.full(n, -1)])
        after = np.repeat(np.append(place + 1, width)[:, None], n, 1)
        before = np.repeat(np.append(place - 1, width)[:, None], n, 1)
        before[0] = width
        left = np.repeat(place, n)
        merged, exists = self._candidates(symbols[:-1].ravel(), symbols[1:].ravel())
        # The agenda: for each place, rank and place of the merge that starts there, so the least entry is next.
        agenda = np.where(exists, self.rank[merged] * width + left, _NONE).astype(np.int32).reshape(width, n)
        drops, since = np.zeros(n, np.int64), np.zeros(n, np.int64)
        gaps = self._gaps(keys, 0) if most else np.full(n, _NONE)
        while True:
            best = agenda.min(axis=0)
            live = np.flatnonzero(best != _NONE)
            if not len(live):
                return symbols[:-1], since
            if len(live) < 0.5 * len(column):  # finished words leave the agenda
                column, agenda = column[live], agenda[:, live]
                best, live = best[live], np.arange(len(live))
            dropped = since[column[live]] == gaps[column[live]]
            if dropped.any():
                off, live = live[dropped], live[~dropped]
                agenda[best[off] % width, off] = _NONE
                c = column[off]
                drops[c] += 1
                since[c] = 0
                gaps[c] = np.where(drops[c] < most, self._gaps(keys[c], drops[c]), _NONE)
            c, at = column[live], best[live] % width
            since[c] += 1
            second = after[at, c]
            third = after[second, c]
            symbols[at, c] = self.by_rank[best[live] // width]
            symbols[second, c] = -1
            after[at, c] = third
            inner = third < width
            before[third[inner], c[inner]] = at[inner]
            agenda[second, live] = _NONE
            for start, middle in ((at, third), (before[at, c], at)):
                ok = (start < width) & (middle < width)
                agenda[start[start < width], live[start < width]] = _NONE
                s, m, k = start[ok], middle[ok], c[ok]
                merged, exists = self._candidates(symbols[s, k], symbols[m, k])
                agenda[s[exists], live[ok][exists]] = self.rank[merged[exists]] * width + s[exists]

    def _merge_long(self, symbols: np.ndarray, key: np.uint64, most: int = _NONE) -> np.ndarray:
        """The same merges for one word of any length, with a heap as agenda."""
        n = len(symbols)
        symbols, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        one = np.array([key])

        def candidates(starts: list[int]) -> list[tuple]:
            if not starts:
                return []
            a, b = np.array([symbols[i] for i in starts]), np.array([symbols[after[i]] for i in starts])
            merged, exists = self._candidates(a, b)
            found = zip(self.rank[merged].tolist(), starts, a.tolist(), b.tolist(), merged.tolist(), exists.tolist(), strict=True)
            return [entry[:5] for entry in found if entry[5]]

        drops, since, gap = 0, 0, int(self._gaps(one, 0)[0]) if most else _NONE
        agenda = candidates(list(range(n - 1)))
        heapq.heapify(agenda)
        while agenda:
            _, at, a, b, whole = heapq.heappop(agenda)
            second = after[at]
            if symbols[at] != a or second >= n or symbols[second] != b:
                continue
            if since == gap:
                drops, since = drops + 1, 0
                gap = int(self._gaps(one, drops)[0]) if drops < most else _NONE
                continue
            since += 1
            symbols[at], symbols[second], after[at] = whole, -1, after[second]
            if after[at] < n:
                before[after[at]] = at
            for entry in candidates([i for i in (before[at], at) if i >= 0 and after[i] < n]):
                heapq.heappush(agenda, entry)
        return np.array([s for s in symbols if s != -1])

    def segment(self, words: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, one after another, and the number of pieces of each; ``keys`` steer the dropout."""
        return self._segment(words, keys, _NONE)[:2]

    def _segment(self, words: list[str], keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same with at most ``most`` drops; also each word's merges behind the last drop, and whether it is long.

        A long word's merges are all that it has.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.by_char[codes]
        symbols = np.where(symbols < 0, -2 - codes, symbols)  # characters without a piece
        starts = np.cumsum(lengths) - lengths
        counts, merges = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []  # numbers of words, and their pieces
        least = 0
        for width in WIDTHS:
            own = np.flatnonzero((lengths > least) & (lengths <= width))
            least = width
            if len(own):
                place = np.arange(width)[:, None]
                inside = place < lengths[own]
                grid = np.where(inside, symbols[np.where(inside, starts[own] + place, 0)], -1)
                grid, merges[own] = self._merge_short(grid, keys[own], most)
                grid = grid.T
                counts[own] = (grid != -1).sum(axis=1)
                found.append((own, grid[grid != -1]))
        for i in np.flatnonzero(lengths > least).tolist():
            pieces = self._merge_long(symbols[starts[i] : starts[i] + lengths[i]], keys[i], most)
            counts[i], merges[i] = len(pieces), lengths[i] - len(pieces)
            found.append((np.array([i]), pieces))
        ids = np.zeros(counts.sum(), np.int64)
        ends = np.cumsum(counts)
        for own, pieces in found:
            ids[ranges(ends[own] - counts[own], counts[own])] = pieces
        return *self._spell_out(ids, counts), merges, lengths > least

    def _spell_out(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        at = np.flatnonzero(ids < 0)
        if not len(at):
            return ids, counts
        spelled = [self.bytes[list(chr(-2 - s).encode())] for s in ids[at].tolist()]
        times = np.ones(len(ids), np.int64)
        times[at] = [len(b) for b in spelled]
        ends = np.append(0, np.cumsum(times))
        ids = np.repeat(ids, times)
        ids[ranges(ends[at], times[at])] = np.concatenate(spelled)
        return ids, np.diff(ends[np.append(0, np.cumsum(counts))])

    def _remember(self, words: list[str], keys: np.ndarray, most: int) -> np.ndarray:
        """Numbers of new segments, one for each word with the first ``most`` drops of its key."""
        first = self.merges.size
        ids, counts, merges, long = self._segment(words, keys, most)
        slots = np.where(long, 0, merges)
        self.starts.extend(self.ids.size + np.cumsum(counts))
        self.ids.extend(ids)
        self.merges.extend(merges)
        self.next_starts.extend(self.next.size + np.cumsum(slots))
        self.next.extend(np.full(slots.sum(), -1))
        return np.arange(first, first + len(words), dtype=np.int32)

    def _drop(self, words: list[str], segment: np.ndarray, keys: np.ndarray) -> None:
        """Replace each occurrence's segment without drops by the one with all drops of its key."""
        live, drops = np.arange(len(words)), 0
        while len(live):
            gap = self._gaps(keys[live], drops)
            going = gap < self.merges[segment[live]]
            live, gap, drops = live[going], gap[going], drops + 1
            long = self.next_starts[segment[live]] == self.next_starts[segment[live] + 1]
            if long.any():
                own, live, gap = live[long], live[~long], gap[~long]
                segment[own] = self._remember([words[i] for i in own.tolist()], keys[own], _NONE)
            slot = self.next_starts[segment[live]] + gap
            missing = np.flatnonzero(self.next[slot] < 0)
            if len(missing):
                new, one = np.unique(slot[missing], return_index=True)
                own = live[missing[one]]
                added = self._remember([words[i] for i in own.tolist()], keys[own], drops)
                self.next[new] = added
            segment[live] = self.next[slot]

    def encode(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids and the offsets of the texts; ``keys`` (one per text) vary the segmentations."""
        words = [CHUNK.findall(" " + t) if t else [] for t in texts]
        flat = list(chain.from_iterable(words))
        if self._cached_bytes() > CACHE_BYTES:
            self._forget()
        before = len(self.known)
        word = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        new = list(islice(self.known, before, None))
        if new:
            self.root.extend(self._remember(new, np.zeros(len(new), np.uint64), 0))
        segment = self.root[word]
        sizes = np.array([len(w) for w in words], np.int64)
        if self.dropout:
            ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            text_keys = _mix(np.array(keys, np.int64).view(np.uint64) ^ _mix(np.array([self.seed], np.int64).view(np.uint64)))
            self._drop(flat, segment, _mix(np.repeat(text_keys, sizes) + ordinal.astype(np.uint64)))
        starts = self.starts[segment].astype(np.int64)
        lengths = self.starts[segment + 1] - starts
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[ranges(starts, lengths)]
        return ids, ends[np.append(0, np.cumsum(sizes))]


_models: dict[tuple, Pieces] = {}


def _model(kind: type[Pieces], *settings) -> Pieces:
    """A model that the tasks of one Python worker share."""
    if (kind, *settings) not in _models:
        _models[kind, *settings] = kind(*settings)
    return _models[kind, *settings]


def number_copies(documents: DataFrame) -> DataFrame:
    """doc_id, text and copy, which numbers the rows that repeat a doc_id with the same text from 1.

    Rows move to find their copies, and move back after that, so rows of one partition stay together in their order.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("place"))
    copies = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("place")
    numbered = rows.withColumn("copy", F.row_number().over(copies))
    # The upper bits of a place are its partition.
    back = numbered.repartitionById(shards, (F.shiftright("place", 33) % shards).cast("int")).sortWithinPartitions("place")
    return back.select("doc_id", "text", "copy")


def encode_documents(
    documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 42, copy: str | None = None, decode: bool = False
) -> DataFrame:
    """doc_id and pieces, the ids of each whole text; a null or empty text has none.

    ``model_file`` must exist on every executor.  Repeated rows are encoded alike unless the column ``copy`` tells them
    apart.  With ``decode``, ``text`` is what the pieces decode to, as ``decode_documents`` gives it, without sending
    them to another worker.  Other columns are ignored.
    """
    import pyarrow as pa

    use_small_batches(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(MergeModel, model_file, dropout, seed)
        for batch in batches:
            ids, offsets = model.encode([t or "" for t in batch.column(1).to_pylist()], batch.column(2).to_pylist())
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            encoded = pa.RecordBatch.from_arrays([batch.column(0), pieces], names=["doc_id", "pieces"])
            yield _with_texts(encoded, model) if decode else encoded

    key = F.xxhash64(F.lit(seed), "doc_id", *([copy] if copy else []))
    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), key.alias("key"))
    return columns.mapInArrow(encode, "doc_id long, pieces array<int>" + (", text string" if decode else ""))


def _with_texts(encoded: pa.RecordBatch, pieces: Pieces) -> pa.RecordBatch:
    """Add the texts that the pieces of a batch stand for."""
    import pyarrow as pa

    ids, ends = encoded.column(1).values.to_numpy(), encoded.column(1).offsets.to_numpy()
    texts = [pieces.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return encoded.append_column("text", pa.array(texts, pa.string()))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id, pieces and the text they stand for."""
    use_small_batches(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_texts(batch, _model(Pieces, model_file))

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, pieces array<int>, text string")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the documents of a data folder and decode them again."""
    return encode_and_decode(read_documents(spark, data_dir))


def encode_and_decode(documents: DataFrame, copy: str | None = None) -> DataFrame:
    """doc_id, n_pieces, pieces and the SHA-256 of the text that the pieces decode to; ``copy`` as in ``encode_documents``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = encode_documents(documents, model_file, copy=copy, decode=True)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))
