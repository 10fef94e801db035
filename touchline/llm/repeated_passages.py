"""Remove passages of 20 or more words that occur earlier in the corpus.

A word goes if it lies in a run of 20 words whose first occurrence (by ``doc_id``, then
by position) is elsewhere. Hashing every run of the corpus would move far more data than
the texts. Instead shorter runs are hashed at the positions of a difference cover only:
4 of every 13. For any two equal runs of 20 words there is a shift below 13 that brings
both to such a position, so they share an anchor there. Only runs around anchors that
are found more than once are then hashed in full and compared, which settles the exact
extent of every match.

The texts are first written in compressed blocks to the shared folder. A block enters
each hash once however often it holds it, so a passage that a third of all documents
share costs one entry per block. What comes back to a block are the hashes that matter
to it; memory follows the size of a block (or of one long text).

Runs are compared by 64-bit hashes of their words. Null and empty texts have no words.
Of rows that share a ``doc_id`` one counts as the earlier. Rows with a null ``doc_id`` come
after all others, and share that place. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.hash_parts import dealt, gathered, parts_for
from touchline.llm.word_arrays import Words, repeated, split_words, string_buffers, text_slices, window_hashes
from touchline.session import scratch_path

RUN_WORDS = 20
# Every whole number is a difference of two of these, modulo the period.
PERIOD = 13
COVER = (0, 1, 3, 9)
ANCHOR_WORDS = RUN_WORDS - PERIOD + 1

_IN_COVER = np.isin(np.arange(PERIOD), COVER)
_LOW = np.uint64(0xFFFFFFFF)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block: its documents' ids, and their texts compressed together."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(text_slices(batches, "text")):
        offsets, data = string_buffers(batch.column("text"))
        words = split_words(batch.column("text"))
        ids = batch.column("doc_id")
        yield pa.RecordBatch.from_pydict(
            {
                "block": pa.array([(task << 24) + number]),
                "n_words": pa.array([len(words.starts)]),
                "ids": pa.array([ids.fill_null(0).to_numpy().tobytes()], pa.binary()),
                "no_id": pa.array([ids.is_null().to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                "offsets": pa.array([offsets.tobytes()], pa.binary()),
                "texts": pa.array([zstandard.compress(data.tobytes(), 3)], pa.binary()),
            }
        )


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray, Words]:
    """(document ids, which of them are null, words) of a block."""
    data, offsets = zstandard.decompress(row["texts"]), np.frombuffer(row["offsets"], dtype=np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(row["offsets"]), pa.py_buffer(data)])
    return np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["no_id"], dtype=bool), split_words(texts)


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word positions, hashes) of the anchors of a block."""
    place = np.arange(len(hashes)) - np.repeat(words.first[:-1], words.counts)
    at = np.flatnonzero(_IN_COVER[place % PERIOD] & (words.left() >= ANCHOR_WORDS))
    return at, window_hashes(hashes, ANCHOR_WORDS)[at] if len(at) else np.empty(0, dtype=np.uint64)


def _is_among(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    found = np.sort(found)
    return found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys if len(found) else np.zeros(len(keys), dtype=bool)


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def _later(keys: np.ndarray, ids: np.ndarray, no_id: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which entries have an equal key at a smaller id, or the same id and an earlier place.
    Null ids are the largest."""
    order = np.lexsort((at, ids, no_id, keys))
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def _by_block(blocks: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row per block with the keys that matter to it."""
    order = np.argsort(blocks, kind="stable")
    found, first = np.unique(blocks[order], return_index=True)
    cuts = np.append(first, len(order))
    blobs = [keys[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"block": pa.array(found, pa.int64()), "keys": pa.array(blobs, pa.binary())})


def _blocks_of(rows: pa.Table, width: int) -> np.ndarray:
    """The block of each entry of a part; ``width`` is the size of a key in bytes."""
    return np.repeat(rows["block"].to_numpy(), [len(blob) // width for blob in rows["keys"].to_pylist()])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every row of ``docs`` (``doc_id, text``): its
    words, how many of them went, and the others joined by single spaces."""
    spark = docs.sparkSession
    path = scratch_path(spark, "passage-blocks")
    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack, "block long, n_words long, ids binary, no_id binary, offsets binary, texts binary")
    packed.write.parquet(path)
    blocks = spark.read.parquet(path)
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = parts_for(total * len(COVER) / PERIOD)

    def enter_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, words = _unpack(row)
                keys = np.unique(_anchors(words, words.hashes())[1])
                # The part and the lower half tell keys apart well enough for a first look.
                out = dealt(keys, {"keys": keys.astype(np.uint32)}, parts)
                yield out.append_column("block", pa.array(np.full(out.num_rows, row["block"])))

    def meet_anchors(rows: pa.Table) -> pa.Table:
        keys = gathered(rows, "keys", np.uint32).astype(np.uint64)
        met = repeated(keys)
        return _by_block(_blocks_of(rows, 4)[met], keys[met] | np.uint64(rows["part"][0].as_py() << 32))

    anchors = blocks.mapInArrow(enter_anchors, "part int, keys binary, block long").groupBy("part").applyInArrow(meet_anchors, "block long, keys binary")

    def enter_runs(held: pa.Table, answers: pa.Table) -> pa.Table:
        row = held.to_pylist()[0]
        ids, no_id, words = _unpack(row)
        hashes = words.hashes()
        at, keys = _anchors(words, hashes)
        part_of = (keys >> np.uint64(20)) % np.uint64(parts)
        met = repeated(keys) | _is_among((keys & _LOW) | (part_of << np.uint64(32)), gathered(answers, "keys", np.uint64))
        begins = np.repeat(words.first[:-1], words.counts)
        near = _covered(np.maximum(at[met] - PERIOD + 1, begins[at[met]]), at[met] + 1, len(hashes))
        starts = np.flatnonzero(near & (words.left() >= RUN_WORDS))
        runs = window_hashes(hashes, RUN_WORDS)[starts] if len(starts) else np.empty(0, dtype=np.uint64)
        text_of, places = words.text_of[starts], starts - begins[starts]
        first = ~_later(runs, ids[text_of], no_id[text_of], starts)
        columns = {"keys": runs, "ids": ids[text_of], "no_id": no_id[text_of], "places": places.astype(np.int32)}
        out = dealt(runs[first], {name: values[first] for name, values in columns.items()}, parts)
        return pa.Table.from_batches([out.append_column("block", pa.array(np.full(out.num_rows, row["block"])))])

    def meet_runs(rows: pa.Table) -> pa.Table:
        keys, blocks_of = gathered(rows, "keys", np.uint64), _blocks_of(rows, 8)
        met = np.flatnonzero(repeated(keys))
        places = gathered(rows, "places", np.int32)[met].astype(np.int64)
        order = np.argsort(blocks_of[met], kind="stable")  # of equal ids and places the smaller block is earlier
        met, places = met[order], places[order]
        late = met[_later(keys[met], gathered(rows, "ids", np.int64)[met], gathered(rows, "no_id", np.bool_)[met], places)]
        return _by_block(blocks_of[late], keys[late])

    def finish(held: pa.Table, answers: pa.Table) -> pa.Table:
        ids, no_id, words = _unpack(held.to_pylist()[0])
        starts = np.flatnonzero(words.left() >= RUN_WORDS)
        runs = window_hashes(words.hashes(), RUN_WORDS)[starts] if len(starts) else np.empty(0, dtype=np.uint64)
        late = _is_among(runs, gathered(answers, "keys", np.uint64))
        again = np.flatnonzero(repeated(runs))
        text_of = words.text_of[starts[again]]
        late[again] |= _later(runs[again], ids[text_of], no_id[text_of], starts[again])
        removed = _covered(starts[late], starts[late] + RUN_WORDS, len(words.starts))
        return pa.table({"doc_id": pa.array(ids, mask=no_id), "n_words": words.counts, "n_removed": words.per_words(removed), "text": _joined(words, ~removed)})

    def with_answers(answers: DataFrame, run, schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)

    runs = with_answers(anchors, enter_runs, "part int, keys binary, ids binary, no_id binary, places binary, block long")
    late = runs.groupBy("part").applyInArrow(meet_runs, "block long, keys binary")
    return with_answers(late, finish, "doc_id long, n_words long, n_removed long, text string")


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    inside = _covered(words.starts[kept], words.ends[kept], len(words.data))
    text_of = words.text_of[kept]
    # The separator after a kept word stays, as a space, unless no kept word follows.
    followed = words.ends[kept][:-1][text_of[1:] == text_of[:-1]]
    data = words.data.copy()
    data[followed] = 32
    inside[followed] = True
    offsets = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))[words.offsets]
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[inside].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())


def repeated_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a checksum of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
