"""Helpers for joining texts with small tables of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import scratch_path

# A few numbers a row, so some 100 MB in each executor at most.
BROADCAST_ROWS = 2_000_000


def unused_names(frame: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as make it new to the frame."""
    taken = {column.lower() for column in frame.columns}
    found = []
    for name in names:
        while name in taken:
            name = f"_{name}"
        found.append(name)
    return found


def written_ids(ids: DataFrame, purpose: str) -> DataFrame:
    """The same rows, of a few numbers each, written to the shared folder and counted. Up to
    ``BROADCAST_ROWS`` they are sent to every executor, so that a large table joined with
    them stays in place; beyond that the join moves both sides by key."""
    path = scratch_path(ids.sparkSession, purpose)
    ids.write.parquet(path)
    held = ids.sparkSession.read.parquet(path)
    return F.broadcast(held) if held.count() <= BROADCAST_ROWS else held
