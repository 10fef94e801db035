"""Remove lines that an earlier document has as well.

A line counts as the same as another if they agree without the white space around them and
with A-Z in lower case. Lines of at least ``LEAST_CHARS`` characters that several documents
hold stay in the document with the smallest ``doc_id`` only, there in all their places.

Lines are not joined with lines. Their 64-bit hashes are dealt to shards; each shard builds
a minimal perfect hash over the hashes found in several documents, and with it three arrays:
a fingerprint, the number of documents and the smallest of their ids. The lines of every
block of documents then probe the arrays of their shard; a line that is not in them meets a
fingerprint that is not its own. Only what a block has to drop goes back to it.

A block of texts enters each line once, however often it holds it. In a large corpus a line
that a third of all documents hold still comes from very many blocks, so each shard is
dealt over several tasks by block: they merge their part before the arrays are built, and
each probes a copy of the arrays. A task so handles a bounded number of lines, and memory
follows the size of a block, or of one long text.

A null or empty text has one empty line. Rows that share a ``doc_id`` count as one document.
Rows with a null ``doc_id`` are one document after all others; the largest 64-bit id counts
as such too. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.hash_parts import dealt, gathered, parts_for
from touchline.llm.perfect_hash import PerfectHash
from touchline.llm.word_arrays import ASCII_LOWER, IS_SPACE, mix, span_hashes, string_buffers, text_slices
from touchline.session import scratch_path

LEAST_CHARS = 10
LEAST_DOCUMENTS = 2
# Blocks that one task takes the lines of a shard from.
BLOCKS_TOGETHER = 50_000
LAST_ID = np.iinfo(np.int64).max
_NEWLINE = 10


@dataclass
class Lines:
    """Lines of several texts. ``first[i]:first[i + 1]`` are those of text i; ``keyed`` are
    the numbers of the lines that can be dropped, ``keys`` their hashes."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    keyed: np.ndarray
    keys: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_lines(offsets: np.ndarray, data: np.ndarray, least_chars: int = LEAST_CHARS) -> Lines:
    """Cut texts, given as byte offsets and bytes, at their line ends."""
    breaks = np.flatnonzero(data == _NEWLINE)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[1:], breaks)), kind="stable")
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    solid = np.flatnonzero(~IS_SPACE[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    keyed = np.flatnonzero(high > low)
    begin, end = solid[low[keyed]], solid[high[keyed] - 1] + 1
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    enough = chars[end] - chars[begin] >= least_chars
    return Lines(data, offsets, starts, ends, first, keyed[enough], span_hashes(ASCII_LOWER[data], begin[enough], end[enough]))


def merge_entries(keys: np.ndarray, ids: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry per key: with its smallest id, and the sum of its documents."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
    if not len(begins):
        return keys, ids, docs
    return keys[begins], np.minimum.reduceat(ids[order], begins), np.add.reduceat(docs[order], begins, dtype=docs.dtype)


def _pack_with(least_chars: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block: its ids and compressed texts, and an entry for each distinct
        line that can be dropped."""
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, "text")):
            offsets, data = string_buffers(batch.column("text"))
            lines = split_lines(offsets, data, least_chars)
            ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
            line_ids = ids[lines.text_of[lines.keyed]]
            # A document counts once for each of its lines.
            order = np.lexsort((line_ids, lines.keys))
            key, owner = lines.keys[order], line_ids[order]
            new = np.ones(len(key), dtype=np.int64)
            new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
            keys, owners, docs = merge_entries(key, owner, new)
            blobs = {
                "ids": ids,
                "offsets": offsets,
                "keys": keys,
                "owners": owners,
                "docs": docs.astype(np.int32),
            }
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array([(task << 24) + number]), "n_keys": pa.array([len(keys)])}
                | {name: pa.array([values.tobytes()], pa.binary()) for name, values in blobs.items()}
                | {"texts": pa.array([zstandard.compress(data.tobytes(), 3)], pa.binary())}
            )

    return pack


_PACKED = "block long, n_keys long, ids binary, offsets binary, keys binary, owners binary, docs binary, texts binary"
_ENTRIES = "part int, keys binary, owners binary, docs binary"
_INDEX = "part int, sizes binary, bits binary, fingerprints binary, docs binary, owners binary"


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


def _entries_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(gathered(rows, name, kind) for name, kind in (("keys", np.uint64), ("owners", np.int64), ("docs", np.int32)))


def _merge(rows: pa.Table) -> pa.Table:
    """The entries of a shard from some of the blocks, one per line."""
    merged = merge_entries(*_entries_of(rows))
    return pa.table({"part": rows["part"][:1], **{name: pa.array([v.tobytes()], pa.binary()) for name, v in zip(("keys", "owners", "docs"), merged, strict=True)}})


def _build_with(least_documents: int):
    def build(rows: pa.Table) -> pa.Table:
        """The arrays of a shard, over the lines that enough documents hold."""
        keys, owners, docs = merge_entries(*_entries_of(rows))
        shared = docs >= least_documents
        keys, owners, docs = keys[shared], owners[shared], docs[shared]
        hashed = PerfectHash.of(keys)
        order = np.argsort(hashed.places(keys))
        arrays = {"sizes": hashed.sizes, "fingerprints": fingerprints(keys)[order], "docs": docs[order], "owners": owners[order]}
        blobs = {name: values.tobytes() for name, values in arrays.items()} | {"bits": hashed.bits}
        return pa.table({"part": rows["part"][:1], **{name: pa.array([blobs[name]], pa.binary()) for name in ("sizes", "bits", "fingerprints", "docs", "owners")}})

    return build


def _probe(rows: pa.Table, index: pa.Table) -> pa.Table:
    """What each block has to know of a shard: its lines that other documents hold as well,
    and the documents in which they stay."""
    if not rows.num_rows or not index.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "keys": pa.array([], pa.binary()), "owners": pa.array([], pa.binary())})
    held = index.to_pylist()[0]
    hashed = PerfectHash(np.frombuffer(held["sizes"], dtype=np.int64), held["bits"])
    marks, owners = np.frombuffer(held["fingerprints"], dtype=np.uint32), np.frombuffer(held["owners"], dtype=np.int64)
    out = {"block": [], "keys": [], "owners": []}
    for block, blob in zip(rows["block"].to_pylist(), rows["keys"].to_pylist(), strict=True):
        keys = np.frombuffer(blob, dtype=np.uint64)
        at = hashed.places(keys)
        known = np.flatnonzero(at >= 0)
        known = known[marks[at[known]] == fingerprints(keys[known])]
        if len(known):
            out["block"].append(block)
            out["keys"].append(keys[known].tobytes())
            out["owners"].append(owners[at[known]].tobytes())
    return pa.table({"block": pa.array(out["block"], pa.int64()), "keys": pa.array(out["keys"], pa.binary()), "owners": pa.array(out["owners"], pa.binary())})


def _kept_texts(lines: Lines, kept: np.ndarray) -> pa.Array:
    """The kept lines of each text, with a line end between them."""
    size, text_of = len(lines.data), lines.text_of
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, lines.starts[kept], 1)
    np.add.at(steps, lines.ends[kept], -1)
    inside = np.cumsum(steps[:-1]) > 0
    number = np.flatnonzero(kept)
    followed = number[:-1][text_of[number[1:]] == text_of[number[:-1]]]
    inside[lines.ends[followed]] = True
    offsets = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))[lines.offsets]
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(lines.data[inside].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def _finish_with(least_chars: int):
    def finish(held: pa.Table, answers: pa.Table) -> pa.Table:
        """The texts of a block without the lines that stay elsewhere."""
        row = held.to_pylist()[0]
        data = np.frombuffer(zstandard.decompress(row["texts"]), dtype=np.uint8)
        lines = split_lines(np.frombuffer(row["offsets"], dtype=np.int64), data, least_chars)
        ids = np.frombuffer(row["ids"], dtype=np.int64)
        keys, owners = gathered(answers, "keys", np.uint64), gathered(answers, "owners", np.int64)
        kept = np.ones(len(lines.starts), dtype=bool)
        if len(keys):
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            at = np.minimum(np.searchsorted(keys, lines.keys), len(keys) - 1)
            kept[lines.keyed] = (keys[at] != lines.keys) | (owners[at] == ids[lines.text_of[lines.keyed]])
        n_lines = np.diff(lines.first)
        dropped = np.bincount(lines.text_of[~kept], minlength=len(ids))
        return pa.table({"doc_id": pa.array(ids, mask=ids == LAST_ID), "n_lines": n_lines, "n_dropped": dropped, "text": _kept_texts(lines, kept)})

    return finish


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` of every row of ``docs`` (``doc_id, text``): its
    lines, how many of them went, and the others."""
    spark = docs.sparkSession
    path = scratch_path(spark, "line-blocks")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack_with(least_chars), _PACKED).write.parquet(path)
    blocks = spark.read.parquet(path)
    total, number = blocks.agg(F.sum("n_keys"), F.count("*")).first()
    parts, together = parts_for(total or 0), -(-number // BLOCKS_TOGETHER) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], dtype=np.uint64)
                columns = {"keys": keys, "owners": np.frombuffer(row["owners"], dtype=np.int64), "docs": np.frombuffer(row["docs"], dtype=np.int32)}
                out = dealt(keys, columns, parts)
                yield out.append_column("block", pa.array(np.full(out.num_rows, row["block"])))

    share = F.pmod(F.xxhash64("block"), F.lit(together)).cast("int").alias("share")
    entries = blocks.select("block", "keys", "owners", "docs").mapInArrow(deal, f"{_ENTRIES}, block long").select("*", share)
    merged = entries.groupBy("part", "share").applyInArrow(_merge, _ENTRIES)
    index = merged.groupBy("part").applyInArrow(_build_with(least_documents), _INDEX)
    copies = index.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(together - 1))))
    probes = entries.select("part", "share", "block", "keys")
    answers = probes.groupBy("part", "share").cogroup(copies.groupBy("part", "share")).applyInArrow(_probe, "block long, keys binary, owners binary")
    texts = blocks.select("block", "ids", "offsets", "texts")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_finish_with(least_chars), "doc_id long, n_lines long, n_dropped long, text string")


def shared_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document went, and a checksum of the rest."""
    cleaned = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
