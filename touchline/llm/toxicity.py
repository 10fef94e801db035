"""Toxicity scores that do not react to which group a text mentions.

A logistic model over the words of a text and their beginnings is fitted on labelled documents. For every
training text that names a group (a gender, faith, origin, ...), the terms are swapped
for others of the same kind, and the fit is penalised by the squared change of the
score. A word that only names a group so loses its weight, and neutral mentions are not
marked as toxic; insults keep theirs.

The model is fitted on a bounded sample of labelled rows (``sample_rows``); all
documents are scored in whole, in one pass without a shuffle. Null and empty texts get
the score of a text without known words. Without labelled rows every text scores low.
Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.labelled_texts import SAMPLE_ROWS, held_out, labelled_texts
from touchline.llm.word_arrays import ASCII_BARE, Words, span_hashes, split_words, text_slices

BUCKETS = 1 << 18
MAX_FEATURES = 6000
# Beginnings of longer words, in bytes: inflected and compound words share them.
PREFIXES = (7, 9)
RIDGE = 1e-4
SWAP_PENALTY = 1.0

# Terms of one line name groups of the same kind and can stand for each other.
IDENTITY_TERMS = [
    "women men girls boys femmes hommes frauen männer mujeres hombres",
    "woman man girl boy femme homme frau mann mujer hombre",
    "christians muslims jews hindus buddhists atheists chrétiens musulmans juifs christen muslime juden cristianos musulmanes judíos",
    "christian muslim jewish hindu buddhist atheist chrétien musulman juif cristiano musulmán judío",
    "gay straight lesbian bisexual heterosexual homosexual transgender queer",
    "black white asian latino african european arab",
    "immigrants refugees foreigners natives immigrés réfugiés étrangers einwanderer flüchtlinge ausländer inmigrantes refugiados extranjeros",
    "mexican american german french spanish chinese indian turkish polish russian",
    "blind deaf disabled old young",
]


def _hashes_of(terms: list[str]) -> np.ndarray:
    return split_words(pa.array([" ".join(terms)])).hashes()


def _swaps(groups: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all identity terms, and of the term that replaces each."""
    terms = [line.split() for line in groups]
    old = np.concatenate([_hashes_of(line) for line in terms])
    new = np.concatenate([np.roll(_hashes_of(line), -1) for line in terms])
    order = np.argsort(old)
    return old[order], new[order]


def _buckets(words: Words, hashes: np.ndarray, replaced: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and of the beginnings of longer words; a word that
    was replaced has none."""
    texts, found = [words.text_of], [hashes]
    for size in PREFIXES:
        longer = words.ends - words.starts > size
        if replaced is not None:
            longer &= ~replaced
        starts = words.starts[longer]
        texts.append(words.text_of[longer])
        found.append(span_hashes(words.data, starts, starts + size) + np.uint64(size))
    return np.concatenate(texts), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)


def _distinct(text_of: np.ndarray, buckets: np.ndarray, texts: int) -> pa.ListArray:
    """The distinct buckets of each text."""
    keys = np.unique(text_of * BUCKETS + buckets)
    ends = np.searchsorted(keys, np.arange(texts + 1) * BUCKETS)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array((keys % BUCKETS).astype(np.int32)))


def _training_features(groups: list[str]):
    old, new = _swaps(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), ASCII_BARE)
            hashes, texts = words.hashes(), batch.num_rows
            at = np.minimum(np.searchsorted(old, hashes), len(old) - 1)
            named = old[at] == hashes
            naming = np.bincount(words.text_of[named], minlength=texts) > 0
            text_of, buckets = _buckets(words, hashes)
            new_text_of, new_buckets = _buckets(words, np.where(named, new[at], hashes), named)
            inside = naming[new_text_of]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("label"),
                    _distinct(text_of, buckets, texts),
                    _distinct(new_text_of[inside], new_buckets[inside], texts),
                    pa.array(naming),
                ],
                ["label", "words", "swapped", "naming"],
            )

    return run


@dataclass
class ToxicityModel:
    """Weight of each word bucket, and the score's constant part."""

    weights: np.ndarray
    constant: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to be labelled toxic; every distinct feature counts once."""
        words = split_words(texts, ASCII_BARE)
        text_of, buckets = _buckets(words, words.hashes())
        known = self.weights[buckets] != 0
        keys = np.unique(text_of[known] * BUCKETS + buckets[known])
        sums = np.bincount(keys // BUCKETS, weights=self.weights[keys % BUCKETS], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.constant, -30, 30)))


def _rows_of(lists: pa.ListArray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of the entries whose bucket is a feature."""
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    found = columns[lists.values.to_numpy()]
    return rows[found >= 0], found[found >= 0]


def _choose_features(lists: pa.ListArray, labels: np.ndarray, limit: int) -> np.ndarray:
    """The word buckets whose share of texts differs most between the labels, by a
    two-sample z score; -1 for the others."""
    rows = np.repeat(labels, np.diff(lists.offsets.to_numpy()))
    values = lists.values.to_numpy()
    with_1 = np.bincount(values, weights=rows, minlength=BUCKETS)
    seen = np.bincount(values, minlength=BUCKETS)
    ones, zeros = max(1, labels.sum()), max(1, (1 - labels).sum())
    share = seen / (ones + zeros)
    z = (with_1 / ones - (seen - with_1) / zeros) / np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / ones + 1 / zeros))
    z[seen < 3] = 0
    best = np.argsort(-np.abs(z), kind="stable")[:limit]
    columns = np.full(BUCKETS, -1)
    best = best[np.abs(z[best]) > 2]
    columns[best] = np.arange(len(best))
    return columns


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    swap_penalty: float = SWAP_PENALTY,
    identity_terms: list[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on ``labels.toxic`` of the documents outside the held-out fold."""
    sample = labelled_texts(docs, labels, "toxic", sample_rows)
    schema = "label int, words array<int>, swapped array<int>, naming boolean"
    rows = sample.mapInArrow(_training_features(identity_terms), schema).toArrow().combine_chunks()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(BUCKETS), -3.0)
    rows = rows.sort_by([("label", "ascending")]).combine_chunks().to_batches(rows.num_rows)[0]
    y = rows.column("label").to_numpy().astype(float)
    words, swapped = rows.column("words"), rows.column("swapped")
    columns = _choose_features(words, y, MAX_FEATURES)
    size = int(columns.max()) + 1
    at, feature = _rows_of(words, columns)
    # Rows of the change that a swap makes: the text's words less those after it.
    naming = rows.column("naming").to_numpy(zero_copy_only=False)
    new_at, new_feature = _rows_of(swapped, columns)
    from_named = naming[at]
    change_at = np.concatenate((at[from_named], new_at))
    change_feature = np.concatenate((feature[from_named], new_feature))
    change_sign = np.concatenate((np.ones(from_named.sum()), -np.ones(len(new_at))))
    named = max(1, int(naming.sum()))

    rate = (y.sum() + 0.5) / (len(y) + 5)
    w, constant = np.zeros(size), np.log(rate / (1 - rate))
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 601):
        sums = np.bincount(at, weights=w[feature], minlength=len(y)) + constant
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - y) / len(y)
        change = np.bincount(change_at, weights=change_sign * w[change_feature], minlength=len(y)) / named
        slope = np.bincount(feature, weights=error[at], minlength=size) + RIDGE * w
        slope += 2 * swap_penalty * np.bincount(change_feature, weights=change_sign * change[change_at], minlength=size)
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8) * min(1, 2 * (1 - step / 601))
        w -= move[:-1]
        constant -= move[-1]
    weights = np.zeros(BUCKETS)
    weights[columns >= 0] = w[columns[columns >= 0]]
    return ToxicityModel(weights, float(constant))


def score_texts(docs: DataFrame, score) -> DataFrame:
    """``doc_id, score`` of every row; ``score`` turns an array of texts into numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(batch.column("text")), pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def toxicity_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, fitted outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(docs, model.score).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
