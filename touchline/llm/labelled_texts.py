"""Training rows for text classifiers: which labels may be learned from, and a bounded
sample of labelled texts turned into features where the texts lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# Texts a classifier is fitted on, about, whatever the size of the tables.
SAMPLE_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the fold of its id is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def sample_by_id(rows: DataFrame, bound: int, salt: str) -> DataFrame:
    """The rows themselves if there are at most ``bound``, else about that many, chosen
    by a hash of ``doc_id`` so that reruns choose alike."""
    share = bound / max(bound, rows.count())
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, bound: int = SAMPLE_ROWS) -> DataFrame:
    """``text, label`` of a bounded sample of the documents that may be learned from.

    The sampled labels are a few hundred kilobytes at most by their bound, so they are
    broadcast and the texts stay where they are.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = sample_by_id(usable.select("doc_id", F.col(label).cast("int").alias("label")), bound, label)
    return docs.join(F.broadcast(sample), "doc_id").select("text", "label")
