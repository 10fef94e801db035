"""Words of many texts as numpy arrays, read straight from Arrow string buffers.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``. No Python string is
made per word: positions and 64-bit hashes are computed for a slice of a batch at
once, so memory follows the slice size (or one long text), not the table.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_CHUNK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
# Lower-case letters and digits only: all other ASCII characters separate words.
ASCII_BARE = np.where((np.arange(256) < 128) & ~np.isin(ASCII_LOWER, list(b"abcdefghijklmnopqrstuvwxyz0123456789")), 32, ASCII_LOWER).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(max(size, _CHUNK + 1), _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _BASE_INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each range, from one running sum."""
    powers, inverses = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _CHUNK, side="right")))
        first = starts[low]
        codes = _BYTE_CODES[data[first : ends[high - 1]]]
        out[low:high] = _range_hashes(codes, starts[low:high] - first, ends[low:high] - first)
        low = high
    return out


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(byte offsets of each text, bytes) of a string array; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.empty(0, dtype=np.uint8)
    return at - at[0], raw


def _return_memory() -> None:
    """Give freed memory back to the system: Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each piece hold about ``limit`` bytes at
    most; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets, _ = string_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    _return_memory()


@dataclass
class Words:
    """Words of several texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def left(self) -> np.ndarray:
        """How many words its text has from each word on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum over the bytes of each text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def per_words(self, values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text."""
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[self.first[1:]] - sums[self.first[:-1]]


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Find the words of every text; ``table`` replaces each byte first."""
    offsets, data = string_buffers(texts)
    if table is not None:
        data = table[data]
    inside = ~IS_SPACE[data]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive word hashes, for every start that has
    as many after it in the array; the caller leaves out runs that cross texts."""
    count = max(0, len(hashes) - size + 1)
    if not count:
        return np.empty(0, dtype=np.uint64)
    if seed:
        hashes = mix(hashes + np.uint64(seed))
    out = np.empty(count, dtype=np.uint64)
    for low in range(0, count, _CHUNK):
        starts = np.arange(min(_CHUNK, count - low))
        out[low : low + len(starts)] = _range_hashes(hashes[low : low + len(starts) + size - 1], starts, starts + size)
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), dtype=bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found
