"""Prepare a text corpus for training: choose, clean, mix and pack its documents.

The stages run in this order, each over everything that the one before it kept:

1. ``quality``: texts that the quality classifier rejects go;
2. ``near_duplicates``: one document of each group of near copies stays;
3. ``secrets``: passwords, keys and tokens are replaced by a marker;
4. ``mixing``: documents are repeated or left out, so that sources meet their weights;
5. ``packing``: the documents become token sequences of a fixed size.

Every stage but the last returns the columns of ``documents``. Between stages the rows
are written as Parquet to the shared checkpoint folder, so a lost executor repeats only
work of the stage that is running. What a stage leaves there is removed once the next one
no longer reads it; only the result stays.

Texts reach Python code in batches. The stages bound these by size in the session, as 10,000
long texts, Spark's usual batch, take much memory in each task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.mixing import mix_documents
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.packing import pack_documents
from touchline.llm.quality import fit_quality, keep_good_texts
from touchline.llm.secrets import redact_secrets
from touchline.session import scratch_path, scratch_removed
from touchline.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"
# Fewer than usual: the workers also hold what the earlier stages left.
CACHED_WORDS = 100_000
BATCH_BYTES = "2m"


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a classifier fitted on ``labels`` takes for good texts."""
    _bound_batches(spark)
    return keep_good_texts(docs, fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    _bound_batches(spark)
    return drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a marker."""
    return redact_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents and their places in the training sequences. The
    environment variable ``TOKENIZER_DIR`` names the folder of the tokenizer."""
    _bound_batches(spark)
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), with_ids=True, cached_words=CACHED_WORDS)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, earlier = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        with scratch_removed(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if earlier:
            files.delete(spark, earlier)
        docs, earlier = spark.read.parquet(path), path
    return docs
