"""Text quality scores learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: texts labelled as good are trusted; all other training
texts are a mix of good and bad in a given share (the class prior). The fit minimises the
non-negative unbiased risk: the loss of the trusted texts as good, plus the loss of the
mix as bad less the part that its good texts account for, which is not allowed to fall
below zero. Texts labelled as bad are neither needed nor used.

The prior is estimated from the two samples. Where a first fit scores highest there are
nearly only good texts, so the mix reaches such scores less often than the trusted texts by
just the share of good texts in it.

A text is described by shares that do not depend on its language (symbols, capitals,
repeated words, word lengths, ...), each cut into steps, so the score is a sum of one
weight per step. The model is fitted on bounded samples (``sample_rows``); all documents
are scored in whole, in one pass without a shuffle. Null and empty texts fall into the
lowest steps and get a score like any other. Without trusted texts every score is 0.5.
Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.labelled_texts import SAMPLE_ROWS, held_out, labelled_texts, sample_by_id
from touchline.llm.toxicity import score_texts
from touchline.llm.word_arrays import split_words, text_slices

STEPS = 12
THRESHOLD = 0.3
SLICE_BYTES = 1 << 20


def _byte_set(chars: str) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(chars.encode())] = True
    return found


_CAPITALS = _byte_set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _byte_set("0123456789")
_STOPS = _byte_set(".?")
_CALLS = _byte_set("!")
_SYMBOLS = _byte_set("#*$%&<>{}[]\\^~_=+@")
_BARS = _byte_set("|")
FEATURES = ["words", "word_length", "capitals", "digits", "stops", "calls", "symbols", "bars", "same_as_last", "distinct", "lines", "long_words"]


def describe(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, all as shares or logarithms."""
    words = split_words(texts)
    hashes, text_of = words.hashes(), words.text_of
    chars = (words.data & 0xC0) != 0x80
    sums = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))
    lengths = sums[words.ends] - sums[words.starts]
    count = np.maximum(words.counts, 1)
    size = np.maximum(words.per_words(lengths), 1)
    same = np.zeros(len(hashes), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])
    order = np.lexsort((hashes, text_of))
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (text_of[order[1:]] != text_of[order[:-1]])
    return np.column_stack(
        [
            np.log1p(words.counts),
            size / count,
            *(words.per_text(kind[words.data]) / size for kind in (_CAPITALS, _DIGITS)),
            *(words.per_text(kind[words.data]) / count for kind in (_STOPS, _CALLS, _SYMBOLS, _BARS)),
            words.per_words(same) / count,
            np.log(np.maximum(words.per_words(new), 1)) / np.log(count + 1),
            words.per_text(words.data == 10) / count,
            words.per_words(lengths > 12) / count,
        ]
    )


@dataclass
class QualityModel:
    """``cuts`` between the steps of each feature, and a weight for each step."""

    cuts: np.ndarray
    weights: np.ndarray
    constant: float

    def steps(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cut, column, side="left") for cut, column in zip(self.cuts, features.T, strict=True)])

    def sums(self, steps: np.ndarray) -> np.ndarray:
        return self.weights[np.arange(len(self.weights)), steps].sum(axis=1) + self.constant

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of each text to be a good one."""
        return 1 / (1 + np.exp(-np.clip(self.sums(self.steps(describe(texts))), -30, 30)))


def _features_of(texts: DataFrame) -> np.ndarray:
    """The features of a bounded sample of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in describe(batch.column("text")).T], FEATURES)

    rows = texts.select("text").mapInArrow(run, ", ".join(f"{name} double" for name in FEATURES)).toArrow()
    found = np.column_stack([rows.column(name).to_numpy() for name in FEATURES])
    return found[np.lexsort(found.T)]  # the order of the rows must not matter


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500) -> QualityModel:
    """Minimise the non-negative risk over trusted and unlabelled feature rows."""
    width = good.shape[1]
    points = np.linspace(0, 1, STEPS + 1)[1:-1]
    # Rare kinds of bad text sit in the tails, so cut there as well.
    cuts = np.quantile(mixed, np.concatenate(([0.01, 0.03], points, [0.97, 0.99])), axis=0).T
    model = QualityModel(cuts, np.zeros((width, cuts.shape[1] + 1)), float(np.log(prior / (1 - prior))))
    # Equal cuts make empty steps between them; each row is a list of flat positions.
    places = np.arange(width) * (cuts.shape[1] + 1)
    at_good, at_mixed = model.steps(good) + places, model.steps(mixed) + places
    w = np.zeros(model.weights.size + 1)
    w[-1] = model.constant
    mean, square = np.zeros(len(w)), np.zeros(len(w))

    def chance(at: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(w[at].sum(axis=1) + w[-1], -30, 30)))

    def pull(at: np.ndarray, error: np.ndarray) -> np.ndarray:
        slope = np.bincount(at.ravel(), weights=np.repeat(error, at.shape[1]), minlength=len(w))
        slope[-1] = error.sum()
        return slope / len(at)

    for step in range(1, steps + 1):
        p_good, p_mixed = chance(at_good), chance(at_mixed)
        bad_part = -np.log1p(-np.minimum(p_mixed, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        bad_slope = pull(at_mixed, p_mixed) - prior * pull(at_good, p_good)
        slope = prior * pull(at_good, p_good - 1) + bad_slope if bad_part >= 0 else -bad_slope
        slope[:-1] += 1e-5 * w[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= 0.2 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(cuts, w[:-1].reshape(model.weights.shape), float(w[-1]))


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in the mix: the least ratio of how often the two samples reach
    a score. Each half of the samples is scored by a fit on the other half. An allowance for
    chance keeps scores that few texts reach from deciding."""
    found = []
    for half in (0, 1):
        model = fit_positive_unlabelled(good[half::2], mixed[half::2], 0.5, 500)
        of_good, of_mixed = (np.sort(model.sums(model.steps(rows[1 - half :: 2]))) for rows in (good, mixed))
        if not len(of_good) or not len(of_mixed):
            return 0.5
        cuts = np.unique(of_good)
        reach_good, reach_mixed = (1 - np.searchsorted(held, cuts, side="left") / len(held) for held in (of_good, of_mixed))
        allowance = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
        best = ((reach_mixed + allowance) / reach_good).argmin()
        found.append(float(reach_mixed[best] / reach_good[best]))
    return sum(found) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, prior: float | None = None) -> QualityModel:
    """Fit on the documents outside the held-out fold. ``prior`` is the share of good
    texts among all; it is estimated if not given."""
    trusted = labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    good = _features_of(labelled_texts(docs, trusted, "quality", sample_rows))
    mixed = _features_of(sample_by_id(docs.where(~held_out(F.col("doc_id"))), sample_rows, "unlabelled"))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros((len(FEATURES), 0)), np.zeros((len(FEATURES), 1)), 0.0)
    prior = estimate_prior(good, mixed) if prior is None else prior
    return fit_positive_unlabelled(good, mixed, min(max(float(prior), 0.02), 0.98))


def keep_good_texts(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``threshold``, all columns kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            yield batch.filter(pa.array(model.score(batch.column("text")) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def quality_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, fitted outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_texts(docs, model.score).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
