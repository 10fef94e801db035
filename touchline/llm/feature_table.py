"""Intern the word n-grams of many texts in an open-addressed numpy table.

Every n-gram occurrence is a stretch of bytes. Its 64-bit xxHash names the slot where it
is looked for first; a slot held by other bytes sends it to the next one. Equal hashes are
not trusted: the bytes are compared. All occurrences move through the table together, so
each step is a few array operations and no Python string is made per occurrence.
"""

from __future__ import annotations

import zlib

import numpy as np
import xxhash

from touchline.llm.word_arrays import Words

# The five multipliers of 64-bit xxHash.
P1, P2, P3, P4, P5 = (
    np.uint64(p) for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Stretches:
    """Stretches of bytes that can be hashed and compared eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.data, self.starts, self.sizes = data, starts, ends - starts
        padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
        self._eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))

    def _eight(self, of: np.ndarray, at: int) -> np.ndarray:
        """Bytes ``at`` to ``at + 8`` of stretches, with zeros after their end."""
        left = np.minimum(self.sizes[of] - at, 8).astype(np.uint64)
        return self._eights[self.starts[of] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))

    def hashes(self) -> np.ndarray:
        """64-bit xxHash of each stretch, seed 0."""
        out = P5 + self.sizes.astype(np.uint64)
        long = np.flatnonzero(self.sizes >= 32)
        short = np.flatnonzero(self.sizes < 32)
        h, rest, at = out[short], self.sizes[short].copy(), self.starts[short].copy()
        while True:
            more = np.flatnonzero(rest >= 8)
            if not len(more):
                break
            h[more] = _turn(h[more] ^ (_turn(self._eights[at[more]] * P2, 31) * P1), 27) * P1 + P4
            at[more] += 8
            rest[more] -= 8
        more = np.flatnonzero(rest >= 4)
        h[more] = _turn(h[more] ^ ((self._eights[at[more]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        at[more] += 4
        rest[more] -= 4
        for _ in range(3):
            more = np.flatnonzero(rest > 0)
            h[more] = _turn(h[more] ^ (self.data[at[more]].astype(np.uint64) * P5), 11) * P1
            at[more] += 1
            rest[more] -= 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        out[short] = h ^ (h >> np.uint64(32))
        for i in long:
            out[i] = xxhash.xxh64_intdigest(self.data[self.starts[i] : self.starts[i] + self.sizes[i]])
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether stretches ``a[i]`` and ``b[i]`` hold the same bytes."""
        same = self.sizes[a] == self.sizes[b]
        left, at = np.flatnonzero(same), 0
        while len(left):
            differ = self._eight(a[left], at) != self._eight(b[left], at)
            same[left[differ]] = False
            at += 8
            left = left[~differ & (self.sizes[a[left]] > at)]
        return same


def intern(stretches: Stretches, keys: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(holder, slot): the slot of each stretch, and for each slot of the table the number
    of a stretch with its bytes, -1 where it is free."""
    keys = stretches.hashes() if keys is None else keys
    size = 1 << max(4, (2 * len(keys)).bit_length())
    holder = np.full(size, -1, dtype=np.int64)
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    left = np.arange(len(keys))
    while len(left):
        at = slot[left]
        free = holder[at] < 0
        holder[at[free]] = left[free]
        held = holder[at]
        match = keys[held] == keys[left]
        match[match] = stretches.equal(held[match], left[match])
        left = left[~match]
        slot[left] = (slot[left] + 1) & (size - 1)
    return holder, slot


def ngram_stretches(words: Words, longest: int) -> tuple[Stretches, np.ndarray]:
    """The runs of 1 to ``longest`` consecutive words of each text, written with one space
    between words, and the text that each belongs to."""
    data, starts, ends, text_of = words.data, words.starts, words.ends, words.text_of
    if longest > 1:
        # Keep the bytes of words and one space after each.
        steps = np.zeros(len(data) + 2, dtype=np.int8)
        steps[starts] += 1
        steps[ends] -= 1
        inside = np.cumsum(steps[:-2], dtype=np.int8) > 0
        places = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))
        number = np.arange(len(starts))
        spaced = np.full(int(places[-1]) + len(starts), 32, dtype=np.uint8)
        word_of = np.repeat(number, ends - starts)
        spaced[np.arange(places[-1]) + word_of] = data[inside]
        data, starts, ends = spaced, places[starts] + number, places[ends] + number
    left = words.left()
    runs = [np.flatnonzero(left >= size) for size in range(1, longest + 1)]
    last = np.concatenate([run + size for size, run in enumerate(runs)])
    first = np.concatenate(runs)
    return Stretches(data, starts[first], ends[last]), text_of[first]


class FeatureTable:
    """The distinct n-grams of a slice of texts: their ``bucket`` and ``count`` by slot."""

    def __init__(self, words: Words, longest: int, buckets: int):
        stretches, self.text_of = ngram_stretches(words, longest)
        holder, self.slot = intern(stretches)
        self.count = np.bincount(self.slot, minlength=len(holder))
        self.bucket = np.zeros(len(holder), dtype=np.int64)
        taken = np.flatnonzero(holder >= 0)
        data = stretches.data.tobytes()
        starts = stretches.starts[holder[taken]]
        ends = starts + stretches.sizes[holder[taken]]
        self.bucket[taken] = [zlib.crc32(data[a:b]) % buckets for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
