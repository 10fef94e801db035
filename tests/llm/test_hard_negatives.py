import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import hard_negatives as mining
from touchline.llm.hard_negatives import hard_negatives
from touchline.llm.hyperplane_tree import HyperplaneTree


def brute(rows, step=10, top=5, percent=80):
    """All pairs, one anchor at a time."""
    rows = [r for r in rows if None not in r]
    out = []
    for anchor, label, x in sorted(rows):
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y in rows if i != anchor)
        for s, positive, _ in [r for r in scored if r[2] == label][:top]:
            fit = [(n, i) for n, i, other in scored if other != label and percent * -s <= 100 * -n <= 100 * -s]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fit[:top], 1)]
    return sorted(out)


def mined(spark, rows, step=10):
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(3)
    found = hard_negatives(vectors, F.col("vec_id") % step == 0)
    return sorted(tuple(r) for r in found.collect())


def invented(count: int, seed: int, clusters: int = 6, width: int = 6):
    draw = np.random.default_rng(seed)
    centres = draw.integers(-60, 60, (clusters, width))
    return [(n, int(draw.integers(3)), (centres[n % clusters] + draw.integers(-9, 10, width)).tolist()) for n in range(count)]


@pytest.fixture()
def small_leaves(monkeypatch):
    for name, value in (("LEAF_ROWS", 20), ("SAMPLE_ROWS", 150), ("SPLIT_ROWS", 30)):
        monkeypatch.setattr(mining, name, value)


def test_matches_all_pairs(spark, small_leaves):
    rows = invented(500, 1)
    rows += [(n, n % 3, rows[7][2]) for n in range(500, 640)]  # copies, so ties and a full leaf
    rows += [(700, None, [1] * 6), (710, 1, None), (720, 1, [0] * 6), (730, 2, [5, 5]), (740, 9, [3] * 6)]
    assert mined(spark, rows) == brute([(i, y, None if x is None else x + [0] * (6 - len(x))) for i, y, x in rows])


def test_few_and_no_rows(spark):
    rows = invented(9, 2)
    assert mined(spark, rows, 2) == brute(rows, 2)
    assert mined(spark, rows[1:], 50) == []
    assert mined(spark, []) == []


def test_rows_that_share_an_id(spark):
    rows = [(0, 1, [9, 9]), (0, 1, [9, 9]), (1, 1, [8, 8]), (1, 2, [8, 8]), (3, 2, [8, 7])]
    assert mined(spark, rows) == [(0, 1, 1, 1, 144, 144), (0, 1, 2, 3, 144, 135)]


def test_tree_leaves_out_only_branches_without_a_match():
    vectors = np.array([x for _, _, x in invented(2000, 4, clusters=12)])
    tree = HyperplaneTree(vectors[::5], float(np.sqrt((vectors**2).sum(axis=1).max())), 40)
    leaf, ranges = tree.enter(vectors)
    tree.set_ranges(ranges)
    scores = vectors[:50] @ vectors.T
    low = np.sort(scores, axis=1)[:, -9]
    row, found = tree.search(vectors[:50], low, scores.max(axis=1))
    reached = set(zip(row.tolist(), found.tolist()))
    assert all((q, leaf[x]) in reached for q, x in np.argwhere(scores >= low[:, None]).tolist())
    assert tree.leaves > 20 and len(reached) < 0.5 * 50 * tree.leaves
