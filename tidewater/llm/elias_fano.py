"""Elias-Fano coding of sorted numbers, and a two-level n-gram trie built on it.

All parts are flat arrays, so a trie can be written to a file and mapped into memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

# Probabilities are stored as -log10(p) in steps of 1 / STEPS.
STEPS = 2048


def quantised(logs: np.ndarray) -> np.ndarray:
    return np.round(-logs * STEPS).astype(np.uint16)


class Mapped:
    """Arrays kept in one unnamed temporary file and mapped into memory."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile()

    def put(self, values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        offset = -(-self.file.seek(0, 2) // 8) * 8
        self.file.seek(offset)
        self.file.write(values.tobytes())
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", offset, values.shape)


class EliasFano:
    """Ascending non-negative numbers below ``limit``.

    The upper bits of value i set bit (upper + i) of a bit vector; the lower bits follow each other packed.
    Counts of the zeros before each 64-bit word make the vector searchable.
    """

    def __init__(self, values: np.ndarray, limit: int, store: Mapped):
        n = len(values)
        self.n = n
        self.width = max(0, int(limit // max(n, 1)).bit_length() - 1)
        upper = values >> self.width
        bits = np.zeros(-(-(n + (limit >> self.width) + 2) // 64) * 64, bool)
        bits[upper + np.arange(n)] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
        low = (values[:, None] >> np.arange(self.width)) & 1
        packed = np.packbits(low.astype(bool).ravel(), bitorder="little")
        self.words, self.ones = store.put(words), store.put(ones)
        self.zeros = store.put(64 * np.arange(len(ones)) - ones)
        self.low = store.put(np.append(packed, np.zeros(8, np.uint8)))

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the k-th one or zero (from 0) of the bit vector."""
        counts = self.ones if bit else self.zeros
        at = np.searchsorted(counts, k, "right") - 1
        left = k - counts[at]
        word, place = self.words[at] if bit else ~self.words[at], np.zeros(len(k), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count((word >> place) & np.uint64((1 << half) - 1)).astype(np.int64)
            skip = count <= left
            left = left - np.where(skip, count, 0)
            place += np.where(skip, np.uint64(half), np.uint64(0))
        return at * 64 + place.astype(np.int64)

    def lower(self, i: np.ndarray) -> np.ndarray:
        """Lower bits of the values at positions ``i``."""
        if not self.width:
            return np.zeros(len(i), np.int64)
        bit = i * self.width
        loose = np.ndarray((len(self.low) - 7,), "<u8", self.low, strides=(1,))
        return (loose[bit >> 3] >> (bit & 7).astype(np.uint64)).astype(np.int64) & ((1 << self.width) - 1)

    def get(self, i: np.ndarray) -> np.ndarray:
        """Values at positions ``i``."""
        return ((self._select(i, 1) - i) << self.width) | self.lower(i)

    def find(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Position of each value between ``start`` and ``end``, or -1."""
        if not self.n:
            return np.full(len(values), -1)
        upper = values >> self.width
        at = np.where(upper > 0, self._select(np.maximum(upper - 1, 0), 0) - upper + 1, 0)
        at, stop = np.maximum(at, start), np.minimum(self._select(upper, 0) - upper, end)
        low, bound = values & ((1 << self.width) - 1), stop.copy()
        live = np.flatnonzero(at < stop)
        while len(live):  # halve the range that shares the upper bits
            middle = (at[live] + stop[live]) >> 1
            less = self.lower(middle) < low[live]
            at[live[less]] = middle[less] + 1
            stop[live[~less]] = middle[~less]
            live = live[at[live] < stop[live]]
        return np.where((at < bound) & (self.lower(np.minimum(at, self.n - 1)) == low), at, -1)


class Trie:
    """Bigram trie: words, and under each word those that follow it.

    Words are the numbers 0 to n - 1 with a quantised log-probability and the log-weight with which they back off.
    ``pairs`` are the ascending numbers context * n + successor with the quantised log-probability of each.
    """

    def __init__(self, word_logs: np.ndarray, backoff_logs: np.ndarray, pairs: np.ndarray, pair_logs: np.ndarray):
        store, n = Mapped(), len(word_logs)
        self.n = n
        self.word_logs, self.backoff_logs = store.put(quantised(word_logs)), store.put(quantised(backoff_logs))
        # Word k's successors lie from pointer k up to pointer k + 1.
        self.pointers = EliasFano(np.searchsorted(pairs, np.arange(n + 1) * n), len(pairs) + 1, store)
        self.successors = EliasFano(pairs, n * n, store)
        self.pair_logs = store.put(quantised(pair_logs))

    def log10(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 probability of each word after its context."""
        pointers = self.pointers.get(np.arange(self.n + 1))
        at = self.successors.find(contexts * self.n + words, pointers[contexts], pointers[contexts + 1])
        backed_off = self.backoff_logs[contexts].astype(np.int64) + self.word_logs[words]
        if not len(self.pair_logs):
            return backed_off / -STEPS
        return np.where(at >= 0, self.pair_logs[np.maximum(at, 0)], backed_off) / -STEPS
