"""Pack tokenised documents into as few fixed-size training sequences as possible.

Every document becomes token ids and an end id; only documents longer than a sequence
are cut. What follows needs nothing but the number of pieces of each length, at most one
count per length however large the corpus is:

1. patterns of a few documents that fill a sequence are listed over coarse length
   classes, and non-negative least squares finds how often to repeat each so that the
   length counts are used up;
2. the repeats are rounded down and filled with real lengths, the last one of each
   pattern chosen to fit the gap;
3. what is left over goes into the smallest gap that holds it, longest first.

The plan then gives each piece its sequence by its rank among the pieces of its length.
Ranks come from counts per hash slice, so no length is ever sorted in one task.

Null and empty texts become the end id alone. Repeated rows are separate documents and
packed separately. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.word_arrays import text_slices
from touchline.session import scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 1
PATTERN_DOCUMENTS = 4
LENGTH_CLASSES = 64
CACHED_WORDS = 1_000_000
SLICE_BYTES = 1 << 20
CLOSING = b".,;:!?|#$%&*"
HASH_SLICES = 256
LATIN_END = "\u0250"
# Byte-level vocabularies write a byte as the character of that number where it can be
# printed, and the others in order from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + n for n, b in enumerate(_HIDDEN)}
_RANKS = 1 << 48


class WordTokens:
    """Token ids of texts, word by word, for tokenizers that drop white space and case:
    each distinct word, in lower case and without closing punctuation, is encoded once
    and its ids are kept. Words in which that could change the ids are encoded as they
    are; other tokenizers are refused."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        self.cached_words = cached_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {}
        self.model = None
        whole, ab, comma = self._ids([b" Ab,\n AB ", b"ab", b","])
        if whole != ab + comma + ab:
            raise ValueError(f"{path} keeps white space or case; its texts cannot be encoded word by word")
        plain = "ab élan über señor straße".encode().split()
        by_text, self.model = self._ids(plain), self.tokenizer.model
        if self._ids(plain) != by_text:
            self.model = None

    def _ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. A word of Latin letters alone is one token before merging,
        so the merging model can be asked directly, which is four times faster."""
        texts = [w.decode("utf-8", "replace").lower() for w in words]
        plain = [self.model is not None and t.isalpha() and max(t) < LATIN_END for t in texts]
        other = [w.decode("utf-8", "replace") for w, p in zip(words, plain, strict=True) if not p]
        encoded = iter(self.tokenizer.encode_batch_fast(other, add_special_tokens=False))
        ids = [
            [token.id for token in self.model.tokenize(t.encode().decode("latin-1").translate(BYTE_LETTERS))] if p else next(encoded).ids
            for t, p in zip(texts, plain, strict=True)
        ]
        return [struct.pack(f"<{len(i)}I", *i) for i in ids]

    @staticmethod
    def _cut(word: bytes) -> tuple[bytes, bytes]:
        """The word in lower case and its closing punctuation. Only a letter or digit is
        sure to end a token before punctuation; special tokens begin with ``<``."""
        if b"<" in word:
            return word, b""
        stem = word.rstrip(CLOSING)
        last = stem[-1:]
        if stem != word and (last.isalnum() or (last >= b"\x80" and stem.decode("utf-8", "replace")[-1].isalnum())):
            return stem.lower(), word[len(stem) :]
        return word.lower(), b""

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        words = [text.split() for text in texts]
        if len(self.known) > self.cached_words:
            self.known = {}
        if len(self.parts) > self.cached_words:
            self.parts = {}
        new = {w: self._cut(w) for w in set().union(*words).difference(self.known)}
        parts = [p for p in set(chain.from_iterable(new.values())) if p not in self.parts]
        self.parts.update(zip(parts, self._ids(parts), strict=True))
        self.known.update((w, self.parts[stem] + self.parts[end]) for w, (stem, end) in new.items())
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


_tokens: dict[tuple[str, int], WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, cached_words: int = CACHED_WORDS) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the token ids of every document, cut into
    pieces of ``size`` where it is longer. ``ids`` holds little-endian 32-bit numbers. A
    worker keeps the ids of up to ``cached_words`` words, some 200 bytes each."""
    end, width = struct.pack("<I", end_id), 4 * size
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (tokenizer_path, cached_words)
        if key not in _tokens:
            _tokens[key] = WordTokens(*key)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text").cast(pa.large_string()).fill_null("").cast(pa.large_binary()).to_pylist()
            encoded = [ids + end for ids in _tokens[key].encode(texts)]
            cuts = [(row, at) for row, ids in enumerate(encoded) for at in range(0, len(ids), width)]
            pieces = [encoded[row][at : at + width] for row, at in cuts]
            starts = np.array([at for _, at in cuts], dtype=np.int64) // 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([row for row, _ in cuts], pa.int64())),
                    pa.array((starts // size).astype(np.int32)),
                    pa.array(starts),
                    pa.array(np.array([len(p) // 4 for p in pieces], dtype=np.int64)),
                    pa.array(pieces, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |ax - b|, by an active set: columns enter by steepest
    descent and leave where the unconstrained solution would turn negative."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], dtype=bool)
    least = 1e-9 * max(1.0, float(np.abs(a.T @ b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        slope = np.where(active, -np.inf, a.T @ (b - a @ x))
        if slope.max() <= least:
            break
        active[slope.argmax()] = True
        while True:
            free = np.zeros_like(x)
            free[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (free <= 0)
            if not below.any():
                break
            ratio = x[below] / np.maximum(x[below] - free[below], 1e-300)
            x += ratio.min() * (free - x)
            active &= x > 1e-12
            x[~active] = 0
        x = free
    return x


def _full_patterns(classes: int, documents: int, largest: int | None = None) -> Iterator[list[int]]:
    """Every way to write ``classes`` as a sum of at most ``documents`` whole numbers, in
    falling order."""
    largest = largest or classes
    if documents == 1:
        if classes <= largest:
            yield [classes]
        return
    for first in range(min(classes, largest), -(-classes // documents) - 1, -1):
        if first == classes:
            yield [first]
        else:
            yield from ([first, *rest] for rest in _full_patterns(classes - first, documents - 1, first))


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Lengths that go together in a sequence, and how many sequences are made so.
    ``counts[n]`` is the number of pieces of length n, up to ``size``."""
    left = counts.astype(np.int64).copy()
    width = -(-size // LENGTH_CLASSES)
    patterns = list(_full_patterns(LENGTH_CLASSES, PATTERN_DOCUMENTS))
    uses = np.zeros((LENGTH_CLASSES + 1, len(patterns)))
    for column, pattern in enumerate(patterns):
        np.add.at(uses[:, column], pattern, 1)
    in_class = np.bincount(-(-np.arange(size + 1) // width), weights=left, minlength=LENGTH_CLASSES + 1)
    repeats = np.floor(nonnegative_least_squares(uses[1:], in_class[1:])).astype(np.int64)
    made: list[tuple[list[int], int]] = []
    for column in np.flatnonzero(repeats):
        wanted = int(repeats[column])
        while wanted > 0:
            chosen: list[int] = []
            for k, kind in enumerate(patterns[column]):
                gap = size - sum(chosen)
                last = k == len(patterns[column]) - 1
                low, high = (kind - 1) * width + 1 - last * width, min(gap, size if last else kind * width)
                free = left[max(low, 1) : high + 1].copy()
                for length in chosen:
                    if max(low, 1) <= length <= high:
                        free[length - max(low, 1)] -= 1
                found = np.flatnonzero(free > 0)
                if not len(found):
                    break
                chosen.append(int(found[-1]) + max(low, 1))
            else:
                kinds, each = np.unique(chosen, return_counts=True)
                times = int(min(wanted, (left[kinds] // each).min()))
                left[kinds] -= times * each
                made.append((chosen, times))
                wanted -= times
                continue
            break

    gaps: dict[int, list[tuple[list[int], int]]] = {}
    known: list[int] = []

    def put(group: list[int], times: int) -> None:
        gap = size - sum(group)
        if gap not in gaps:
            gaps[gap] = []
            insort(known, gap)
        gaps[gap].append((group, times))

    for group, times in made:
        put(group, times)
    for length in range(size, 0, -1):
        while left[length] > 0:
            at = bisect_left(known, length)
            if at == len(known):
                group, times, gap = [], int(left[length]), size
            else:
                gap = known[at]
                group, times = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], known[at]
            each = int(min(gap // length, left[length]))
            filled = int(min(times, left[length] // each))
            put(group + [length] * each, filled)
            if group and times > filled:
                put(group, times - filled)
            left[length] -= filled * each
    return [group for groups in gaps.values() for group in groups]


def _places(groups: list[tuple[list[int], int]], size: int) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length by rank: where the run starts, its first
    sequence, and the offset in each of its sequences."""
    ranks = [0] * (size + 1)
    keys, sequences, offsets, sequence = [], [], [], 0
    for lengths, times in groups:
        offset = 0
        for length in lengths:
            keys.append(length * _RANKS + ranks[length])
            sequences.append(sequence)
            offsets.append(offset)
            ranks[length] += times
            offset += length
        sequence += times
    order = np.argsort(np.array(keys, dtype=np.int64))
    return tuple(np.array(x, dtype=np.int64)[order] for x in (keys, sequences, offsets))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``; further
    columns are kept. ``pieces`` is evaluated once and staged in the shared folder."""
    spark = pieces.sparkSession
    staged = scratch_path(spark, "pack-pieces")
    pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(HASH_SLICES)).cast("int")).write.parquet(staged)
    rows = spark.read.parquet(staged)
    cells = rows.groupBy("length", "slice").agg(F.count("*").alias("pieces"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, number in cells.groupBy("length").agg(F.sum("pieces")).collect():  # at most one row per length
        counts[length] = number
    keys, sequences, offsets = _places(plan_sequences(counts, size), size)

    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = cells.select("length", "slice", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = (
        rows.withColumn("rank", F.row_number().over(within) - 1)
        .join(first, ["length", "slice"])
        .withColumn("rank", F.col("rank") + F.col("first"))
        .select(*pieces.columns, "rank")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("length").to_numpy() * _RANKS + batch.column("rank").to_numpy()
            at = np.searchsorted(keys, wanted, side="right") - 1
            columns = [*batch.columns[:-1], pa.array(sequences[at] + wanted - keys[at]), pa.array(offsets[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Where each piece of each document goes: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and with ``with_ids`` the token ids themselves in ``ids``
    (little-endian 32-bit numbers). Without them far less data moves."""
    columns = ["doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *["ids"] * with_ids]
    return pack_pieces(token_pieces(docs, tokenizer_path, size, cached_words=cached_words).select(*columns), size)


def packed_documents_at(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents with the tokenizer ``word_bpe_49k.json`` of a folder, by
    default the one that the environment variable ``TOKENIZER_DIR`` names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
