"""Quality rules that measure how much of a text repeats itself.

Rolling hashes of several n-gram lengths find the words that lie inside n-grams
occurring twice or more in the same text; lines are compared the same way. A text is
rejected when the characters inside repeated n-grams or repeated lines exceed a share
of all its word characters. Each text is judged alone, in one pass and without a
shuffle.

Null and empty texts have no words: all counts are 0, and they fail the base rules.
Repeated rows give repeated results. Long texts are measured whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.llm.word_arrays import mix, repeated, span_hashes, split_words, text_slices, window_hashes

# Largest share of word characters inside repeated n-grams, by n-gram length in words.
NGRAM_LIMITS = {5: 0.30, 7: 0.25, 10: 0.20}
# Largest share of word characters on lines equal to an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
BASE_NGRAM = 3
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True


def _repeated_starts(hashes: np.ndarray, words, size: int, among: np.ndarray) -> np.ndarray:
    """Those of the starts ``among`` whose run of ``size`` words is found again in the
    same text. A repeated long run begins with a repeated shorter one, so the starts
    found for one size are all that the next larger size has to look at."""
    among = among[words.left()[among] >= size]
    if not len(among):
        return among
    keys = window_hashes(hashes, size)[among] + mix(words.text_of[among].astype(np.uint64) + np.uint64(1))
    return among[repeated(keys)]


def _covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    covered = np.zeros(count, dtype=bool)
    for shift in range(size):
        covered[starts + shift] = True
    return covered


def _repeated_lines(words) -> tuple[np.ndarray, np.ndarray]:
    """(number of lines equal to an earlier line, word characters on them) per text."""
    texts = len(words.offsets) - 1
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.concatenate((starts[1:], [len(data)]))
    # A line ends before its line break; the last line of a text has none.
    ends = ends - (np.isin(ends - 1, breaks, assume_unique=False) & (ends > starts))
    held = np.searchsorted(words.starts, np.stack((starts, ends)))
    full = held[1] > held[0]
    starts, ends = starts[full], ends[full]
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    keys = span_hashes(data, starts, ends) + mix(text_of.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(keys, return_index=True)
    later = np.ones(len(keys), dtype=bool)
    later[earliest] = False
    chars = np.concatenate(([0], np.cumsum(_word_chars(data), dtype=np.int64)))
    sizes = chars[ends] - chars[starts]
    return (
        np.bincount(text_of[later], minlength=texts),
        np.bincount(text_of[later], weights=sizes[later], minlength=texts).astype(np.int64),
    )


def _word_chars(data: np.ndarray) -> np.ndarray:
    """Bytes that begin a character other than a word separator."""
    return ((data & 0xC0) != 0x80) & (data != 32) & ((data < 9) | (data > 13))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text: words, symbols, and what lies in repeated n-grams and lines."""
    words = split_words(texts)
    hashes = words.hashes()
    is_char = _word_chars(words.data)
    sums = np.concatenate(([0], np.cumsum(is_char, dtype=np.int64)))
    sizes = sums[words.ends] - sums[words.starts]
    lines, line_chars = _repeated_lines(words)
    out = {
        "n_words": words.counts,
        "word_chars": words.per_text(is_char),
        "n_symbols": words.per_text(_IS_SYMBOL[words.data]),
        "n_dup_lines": lines,
        "dup_line_chars": line_chars,
    }
    starts = np.arange(len(hashes))
    for size in (BASE_NGRAM, *sorted(NGRAM_LIMITS)):
        starts = _repeated_starts(hashes, words, size, starts)
        covered = _covered(starts, size, len(hashes))
        if size == BASE_NGRAM:
            out["n_repeat_words"] = words.per_words(covered)
        else:
            out[f"dup_{size}gram_chars"] = words.per_words(np.where(covered, sizes, 0))
    return out


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *(f"dup_{n}gram_chars" for n in NGRAM_LIMITS)]


def repetition_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its id and the columns of ``MEASURES``."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = measure(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], ["id", *MEASURES]
            )

    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    counted = narrow.mapInArrow(run, f"id {id_type}, " + ", ".join(f"{m} bigint" for m in MEASURES))
    return counted.withColumnRenamed("id", id_column)


def judge_repetition(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measures with ``base_failed`` (too short, or mostly repeated three-word
    windows) and ``kept`` (passes the base rules and every repetition limit)."""
    measured = repetition_measures(docs, id_column, text_column)
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > 50 * n_words"
    within = " AND ".join(
        [f"dup_line_chars <= {LINE_LIMIT} * word_chars"]
        + [f"dup_{size}gram_chars <= {limit} * word_chars" for size, limit in NGRAM_LIMITS.items()]
    )
    return measured.selectExpr("*", f"({base_failed}) AS base_failed", f"(NOT ({base_failed}) AND {within}) AS kept")


def repetition_rules_at(spark: SparkSession, folder: str) -> DataFrame:
    """Measure and judge every document of the folder."""
    return judge_repetition(spark.read.parquet(f"{folder}/documents.parquet"))
