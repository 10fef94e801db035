"""Draw the documents that look most like a target collection.

Every text is a bag of word n-grams, and every n-gram falls into one of a fixed number of
buckets. How much more frequent a bucket is in the target than in the corpus is its gain,
a log ratio in thousandths. A document weighs the mean gain of its n-grams. Noise drawn
from the document's id (Gumbel noise) is added to the weight, and the highest scores are
drawn: that is sampling without replacement, in which a document's chance follows its
likeness to the target. Reruns draw the same documents.

The corpus is read twice, once to count buckets and once to weigh documents. Each time the
n-grams of a slice of texts are interned in a table, so a bucket is worked out once per
distinct n-gram. Only the bucket counts come to the driver.

To rank the drawn documents no task sorts them all: scores are whole numbers, so the
documents above a score are counted per score first, and ``doc_id`` orders those with one
score. Null and empty texts have no n-grams and weigh 0. Rows with a null ``doc_id`` are
weighed and scored, but not drawn. Rows that share a ``doc_id`` are ranked one after the
other. An empty corpus gives no rows; with an empty target every document is compared with
evenly spread n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.feature_table import FeatureTable
from touchline.llm.word_arrays import ASCII_BARE, split_words, text_slices
from touchline.session import scratch_path

BUCKETS = 10_000
LONGEST_NGRAM = 1
SEED = 2024
LEAST_WORDS = 20
PERCENT = 10
SLICE_BYTES = 1 << 20


def bucket_counts(texts: DataFrame, longest: int = LONGEST_NGRAM, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, dtype=np.int64)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            table = FeatureTable(split_words(batch.column("text"), ASCII_BARE), longest, buckets)
            np.add.at(found, table.bucket, table.count)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the
    corpus, with one n-gram added to every bucket; rounded down."""
    size = len(corpus)
    ratio = (target + 1.0) * float(corpus.sum() + size) / ((corpus + 1.0) * float(target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_NGRAM) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each text's n-grams,
    rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            words = split_words(batch.column("text"), ASCII_BARE)
            table = FeatureTable(words, longest, len(gains))
            n = np.bincount(table.text_of, minlength=batch.num_rows)
            # Sums of whole numbers below 2**53 are exact in doubles.
            total = np.bincount(table.text_of, weights=gains[table.bucket][table.slot], minlength=batch.num_rows)
            weight = total.astype(np.int64) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable that follows from the id; rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_by_score(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank`` to rows with ``doc_id, n_words, score``: 1, 2, 3, ... for the given
    share of the documents with enough words, by falling score; null for the others.
    ``scored`` is read several times."""
    fit = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    levels = scored.where(fit).groupBy("score").agg(F.count("*").alias("docs"))
    wanted = (levels.agg(F.sum("docs")).first()[0] or 0) * percent // 100
    # One row per distinct score: some ten thousand, however many documents there are.
    higher = Window.partitionBy(F.lit(0)).orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    above = levels.select(F.col("score").alias("level"), "docs").select("level", F.coalesce(F.sum("docs").over(higher), F.lit(0)).alias("above"))
    reached = above.where(F.col("above") < wanted)
    rows = scored.join(F.broadcast(reached), fit & (F.col("score") == F.col("level")), "left")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("above")
    drawn = rows.where(F.col("level").isNotNull()).withColumn("place", place)
    rank = F.when(F.col("place") <= wanted, F.col("place")).cast("long").alias("rank")
    rest = rows.where(F.col("level").isNull()).withColumn("place", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select(*scored.columns, rank)


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_NGRAM,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``docs``
    (``doc_id, text``); ``target`` has a column ``text``."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    path = scratch_path(docs.sparkSession, "importance-scores")
    weighed = weigh_documents(docs, gains, longest)
    weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(path)
    return draw_by_score(docs.sparkSession.read.parquet(path), percent, least_words)


def importance_sample_at(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that is drawn for its likeness to the benchmark texts."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance_sample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
