"""A minimal perfect hash over distinct 64-bit keys: n keys get the places 0 to n - 1.

The keys are thrown into a row of bits. Those alone at their bit keep it; the others are
thrown again into a smaller row, until none is left. A key's place is the number of set
bits before its own. That takes about three bits per key, whatever the keys are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from touchline.llm.word_arrays import mix

SPREAD = 1.6


def _throw(keys: np.ndarray, row: int, size: int) -> np.ndarray:
    return (mix(keys + mix(np.full(1, row + 1, dtype=np.uint64))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``sizes`` of the rows, and their ``bits`` one after another, packed."""

    sizes: np.ndarray
    bits: bytes
    _before: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        set_bits = np.unpackbits(np.frombuffer(self.bits, dtype=np.uint8), count=int(self.sizes.sum()))
        self._before = np.concatenate(([0], np.cumsum(set_bits, dtype=np.int32)))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct."""
        sizes, rows = [], []
        while len(keys):
            size = max(8, int(SPREAD * len(keys)))
            at = _throw(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            rows.append(alone)
            keys = keys[~alone[at]]
        bits = np.packbits(np.concatenate(rows)).tobytes() if rows else b""
        return cls(np.array(sizes, dtype=np.int64), bits)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key. One that the hash was not built for gets some key's place
        or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left, start = np.arange(len(keys)), 0
        for row, size in enumerate(self.sizes.tolist()):
            at = start + _throw(keys[left], row, size)
            found = self._before[at + 1] > self._before[at]
            out[left[found]] = self._before[at[found]]
            left, start = left[~found], start + size
        return out
