import numpy as np
from pyspark.sql import functions as F

from touchline.llm import vector_search
from touchline.llm.vector_search import top_matches, whole_numbers


def search(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector")).dropna()
    return [tuple(r) for r in top_matches(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()]


def brute(rows, top=20):
    usable = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for q, x in sorted(usable):
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in usable if i != q)[:top]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


def test_matches_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    draw = np.random.default_rng(5)
    rows = [(n, draw.normal(size=16).round(1).tolist()) for n in range(600)]
    rows += [(n, rows[7][1]) for n in range(600, 660)]  # ties
    rows += [(700, None), (720, [1.0, None] * 8), (740, [float("nan")] * 16), (760, [float("inf")] * 16), (780, [1e4] * 16)]
    assert search(spark, rows) == brute(rows)


def test_fewer_rows_than_asked_for_and_none(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])]
    assert search(spark, rows) == brute(rows)
    assert search(spark, rows[:1]) == []
    assert search(spark, []) == []
