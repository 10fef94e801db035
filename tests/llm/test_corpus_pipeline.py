"""The pipeline over given tables, and over odd ones made here."""

import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchline.session import checkpoint_root, scratch_path

LABELS = "doc_id long, quality int, toxic int"


def left_over(spark) -> set[str]:
    return set(os.listdir(checkpoint_root(spark).removeprefix("file:")))


def test_given_tables_are_packed_and_only_the_result_stays(spark, data_root):
    folder = f"{data_root}/sf0.001"
    before = left_over(spark)
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
    assert ["corpus-packing" in name for name in left_over(spark) - before] == [True]


@pytest.fixture()
def odd_folder(spark, make_docs, odd_texts):
    """Odd texts, repeated and missing ids, and columns named like helper columns."""
    folder = scratch_path(spark, "odd-corpus")
    docs = make_docs([*odd_texts, *odd_texts[7:12], (None, "no id here"), (None, None)])
    for name in ("_id", "_kinds", "_copies", "_copy", "copies", "Copy", "kinds", "found_id", "score", "size", "rank", "count", "part"):
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id")))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(d, n % 2, 0) for n, (d, _) in enumerate(odd_texts)], LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_keeps_all_columns_of_odd_rows(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, odd_folder)
        assert rows.schema.names == docs.schema.names, name
        known = {(r["doc_id"], r["_id"], r["_copy"], r["Copy"]) for r in docs.collect()}
        found = Counter((r["doc_id"], r["_id"], r["_copy"], r["Copy"]) for r in rows.collect())
        assert found and found.keys() <= known, name
        docs = rows
    assert corpus_pipeline.run(spark, odd_folder).count() > 0


def test_empty_tables(spark, make_docs):
    folder = scratch_path(spark, "empty-corpus")
    make_docs([]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(20).coalesce(1).selectExpr("id AS doc_id", "repeat('word ', 200000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    corpus_pipeline.packing(spark, docs, "")
    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 4_000_000
