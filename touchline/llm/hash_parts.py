"""Send arrays of hashes to the task that owns each hash, many to a row.

Shuffling a row per hash costs far more than the hash. Here each slice of the input
sends one row per part, with all its entries for that part as packed arrays; a part is
then handled as whole arrays by one task. The number of parts follows the number of
entries, so a part keeps its size as the data grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PART_ENTRIES = 500_000


def parts_for(entries: float) -> int:
    """How many parts hold about ``PART_ENTRIES`` entries each."""
    return max(1, int(-(-entries // PART_ENTRIES)))


def dealt(hashes: np.ndarray, columns: dict[str, np.ndarray], parts: int) -> pa.RecordBatch:
    """One row per part: its number, and for each column the bytes of its entries."""
    part_of = (hashes >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part_of, kind="stable")
    found, first = np.unique(part_of[order], return_index=True)
    cuts = np.append(first, len(order))
    out = {"part": pa.array(found.astype(np.int32))}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
    return pa.RecordBatch.from_pydict(out)


def gathered(rows: pa.Table, column: str, kind: type) -> np.ndarray:
    """The entries of all rows of a part."""
    return np.frombuffer(b"".join(rows[column].to_pylist()), dtype=kind)
