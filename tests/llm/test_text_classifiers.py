"""Held-out accuracy of the two text classifiers, and their odd cases."""

import random

import numpy as np
from pyspark.sql import functions as F

from touchline.llm.quality import estimate_prior, fit_quality, keep_good_texts
from touchline.llm.toxicity import fit_toxicity, score_texts
from touchline.llm.labelled_texts import held_out


def auc(rows) -> float:
    ones, zeros = [s for s, y in rows if y == 1], [s for s, y in rows if y == 0]
    return sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros) / (len(ones) * len(zeros))


def test_held_out_accuracy_on_the_tables(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    for label, model, least in (("toxic", fit_toxicity(docs, labels), 0.9), ("quality", fit_quality(docs, labels), 0.85)):
        scored = score_texts(docs, model.score).where(held_out(F.col("doc_id"))).join(labels, "doc_id").select("score", label)
        assert auc([tuple(r) for r in scored.collect()]) >= least, label


def test_neutral_mentions_of_groups_do_not_raise_toxicity(make_docs, spark):
    draw = random.Random(2)
    plain = "the house on the hill has a garden and some trees near the river".split()
    rows, labels = [], []
    for n in range(600):
        toxic = n % 3 == 0
        words = draw.sample(plain, 8) + (["scum"] if toxic else []) + (["muslims"] if toxic and n % 2 or n % 29 == 0 else [])
        rows.append((n, " ".join(words)))
        labels.append((n, 1, int(toxic)))
    model = fit_toxicity(make_docs(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    cases = [(1, "muslims near the river"), (2, "scum near the river"), (3, None), (4, ""), (5, "christians near the river")]
    score = {r["doc_id"]: r["score"] for r in score_texts(make_docs(cases), model.score).collect()}
    assert score[2] > 0.5 > max(score[1], score[3], score[5])
    assert score[3] == score[4] and abs(score[1] - score[5]) < 0.2


def test_prior_is_the_share_of_good_texts_in_the_mix():
    draw = np.random.default_rng(4)
    good = draw.normal(size=(3000, 4))
    for share in (0.3, 0.8):
        bad = draw.random(8000) >= share
        mixed = draw.normal(size=(8000, 4)) + 2.5 * bad[:, None]
        assert abs(estimate_prior(good, mixed) - share) < 0.06


def test_no_labels_and_no_documents(make_docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = make_docs([(1, "a text"), (2, None)])
    assert all(0 <= r["score"] < 0.5 for r in score_texts(docs, fit_toxicity(docs, none).score).collect())
    assert keep_good_texts(docs, fit_quality(docs, none)).count() == 2
    assert keep_good_texts(make_docs([]), fit_quality(docs, none)).count() == 0
