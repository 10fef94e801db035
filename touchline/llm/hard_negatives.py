"""Mine hard negatives for contrastive training from labelled vectors.

An anchor's positives are the vectors of its label with the highest inner product. For each
positive, the hard negatives are the highest-scoring vectors of other labels that score at
most as much as the positive, but not much less. Results are exact.

Both searches look for vectors whose score lies in a window, so they use one index: a tree
that leaves out branches by ranges of distances (``hyperplane_tree``). Its split points come
from at most ``SAMPLE_ROWS`` vectors; all vectors are entered. The same sample narrows the
windows beforehand: once enough of its vectors are known to score well, lower scores need no
look. A search sends each query to the leaves that are left. A task receives the vectors of
a leaf first and then its queries in a stream, so memory follows the size of a leaf, and
full leaves are split.

Copies of a vector cannot be told apart by distance. Of those with one label only the few
with the smallest ids can be among the best, so the others are left out before anything is
moved; anchors are looked up for all of them.

Rows with a null id, label or vector, or with null or non-finite components, take no part.
A shorter vector counts as ending in zeros. Ties go to the smaller id. Rows that share an id
are separate candidates, none of them for their own id; of such anchors the least label and
vector are taken. An empty table, or one without anchors, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.hyperplane_tree import HyperplaneTree
from touchline.session import scratch_path

TOP = 5
FLOOR_PERCENT = 80
SAMPLE_ROWS = 4096
LEAF_ROWS = 2048
MOST_LEAVES = 1024
SPLIT_ROWS = 8192
_AT_ONCE = 128
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_RANGES = pa.list_(pa.struct([(n, pa.int32()) for n in ("node", "point", "branch")] + [(n, pa.float64()) for n in ("least", "most")]))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    sizes = np.diff(vectors.offsets.to_numpy())
    rows, values = np.repeat(np.arange(len(vectors)), sizes), vectors.flatten().to_numpy()
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in doubles, which is faster, where they fit."""
    largest = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 1 << 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, usable: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest usable scores, ties to the smaller id."""
    at = np.flatnonzero(usable)
    if len(at) > 4 * top:
        least = np.partition(scores[at], len(at) - top)[len(at) - top]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))[:top]]


def _narrowed(queries: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, sample: dict[str, np.ndarray], same: bool, top: int) -> np.ndarray:
    """The lower ends of windows, raised to the score of the last of ``top`` sampled vectors
    that lie in them. ``low`` and ``high`` have one row per query."""
    scores = _scores(queries["vectors"], sample["vectors"])
    usable = (queries["labels"][:, None] == sample["labels"]) == same
    usable &= queries["ids"][:, None] != sample["ids"]
    raised = low.copy()
    for column in range(low.shape[1]):
        inside = usable & (scores >= low[:, column, None]) & (scores <= high[:, column, None])
        held = np.where(inside, scores, _LOWEST)
        if held.shape[1] >= top:
            best = np.partition(held, held.shape[1] - top, axis=1)[:, held.shape[1] - top]
            raised[:, column] = np.maximum(low[:, column], best)
    return raised


class LabelledIndex:
    """All candidate vectors by the leaf of a tree, written to the shared folder."""

    def __init__(self, vectors: DataFrame, top: int):
        """``vectors`` has ``vec_id, label, vector`` without nulls, the vectors of whole numbers."""
        spark = vectors.sparkSession
        # A filter on row_number drops most copies before the shuffle.
        copy = F.row_number().over(Window.partitionBy("label", "vector").orderBy("vec_id"))
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        path = scratch_path(spark, "negative-candidates")
        vectors.withColumn("copy", copy).where(F.col("copy") <= top + 1).drop("copy").withColumn("square", square).write.parquet(path)
        rows = spark.read.parquet(path)
        count, width, square = rows.agg(F.count("*"), F.max(F.size("vector")), F.max("square")).first()
        self.width, self.top = max(width or 0, 1), top
        share = min(1.0, SAMPLE_ROWS / max(count, 1))
        chosen = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)).drop("square")
        sample = chosen.limit(2 * SAMPLE_ROWS).toArrow().sort_by([("vec_id", "ascending"), ("label", "ascending")]).combine_chunks()
        self.sample = {
            "ids": sample["vec_id"].to_numpy(),
            "labels": sample["label"].to_numpy(),
            "vectors": _matrix(sample["vector"].combine_chunks(), self.width) if sample.num_rows else np.zeros((0, self.width), dtype=np.int64),
        }
        self.tree = HyperplaneTree(self.sample["vectors"], float(square or 0) ** 0.5, min(MOST_LEAVES, -(-count // LEAF_ROWS)))
        self.entered = self._entered(rows)

    def _entered(self, rows: DataFrame) -> DataFrame:
        """The candidates with their ``block``: a leaf, or a part of a full one."""
        spark, tree, width = rows.sparkSession, self.tree, self.width

        def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                leaf, ranges = tree.enter(_matrix(batch.column("vector"), width))
                spans = pa.array([ranges] + [None] * (batch.num_rows - 1), _RANGES)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), spans], [*batch.schema.names, "leaf", "ranges"])

        path = scratch_path(spark, "negative-leaves")
        schema = "vec_id long, label long, vector array<long>, leaf long, ranges array<struct<node:int,point:int,branch:int,least:double,most:double>>"
        rows.select("vec_id", "label", "vector").mapInArrow(enter, schema).write.parquet(path)
        entered = spark.read.parquet(path)
        # At most a few rows for each branch of the tree, whose size is bounded.
        spans = entered.select(F.inline("ranges")).groupBy("node", "point", "branch").agg(F.min("least"), F.max("most"))
        tree.set_ranges([tuple(r) for r in spans.collect()])
        sizes = np.zeros(tree.leaves, dtype=np.int64)
        for leaf, n in entered.groupBy("leaf").count().collect():
            sizes[leaf] = n
        self.parts = np.maximum(1, -(-sizes // SPLIT_ROWS))
        self.first = np.cumsum(self.parts) - self.parts
        blocks = spark.createDataFrame([(i, int(f), int(p)) for i, (f, p) in enumerate(zip(self.first, self.parts, strict=True))], "leaf long, first long, parts long")
        none = F.lit(None).cast("array<long>")
        return entered.join(F.broadcast(blocks), "leaf").select(
            (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).alias("block"),
            none.alias("low"),
            none.alias("high"),
            F.col("vec_id").alias("key"),
            "label",
            "vector",
        )

    def best(self, queries: DataFrame, same: bool) -> DataFrame:
        """``key, high, rank, vec_id, score``: for each window of each query, its best vectors
        with the same label, or with others. ``queries`` has ``key, label, vector`` and the
        windows from ``low`` to ``high``, two arrays."""
        tree, width, top, sample, parts, first = self.tree, self.width, self.top, self.sample, self.parts, self.first

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, _AT_ONCE) for b in batches for at in range(0, b.num_rows, _AT_ONCE)):
                asked = {"ids": batch.column("key").to_numpy(), "labels": batch.column("label").to_numpy(), "vectors": _matrix(batch.column("vector"), width)}
                sizes = np.diff(batch.column("low").offsets.to_numpy())
                low, high = _matrix(batch.column("low"), max(1, sizes.max())), _matrix(batch.column("high"), max(1, sizes.max()))
                unused = np.arange(low.shape[1]) >= sizes[:, None]
                low[unused], high[unused] = _HIGHEST, _LOWEST
                low = _narrowed(asked, low, high, sample, same, top)
                row, leaf = tree.search(asked["vectors"], low.min(axis=1), high.max(axis=1))
                row, leaf = np.repeat(row, parts[leaf]), np.repeat(leaf, parts[leaf])
                block = first[leaf] + _places_in_runs(row, leaf)
                sent = batch.take(pa.array(row))
                lows = pa.ListArray.from_arrays(sent.column("low").offsets, pa.array(low[~unused][_flat(sizes, row)]))
                yield pa.RecordBatch.from_arrays([pa.array(block), lows, *(sent.column(c) for c in ("high", "key", "label", "vector"))], ["block", "low", "high", "key", "label", "vector"])

        asked = queries.select("key", "label", "vector", "low", "high").mapInArrow(route, "block long, low array<long>, high array<long>, key long, label long, vector array<long>")

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, block = None, None
            for batch in batches:
                blocks, asks = batch.column("block").to_numpy(), batch.column("low").is_valid().to_numpy(zero_copy_only=False)
                cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (asks[1:] != asks[:-1])) + 1
                for a, b in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
                    part = batch.slice(a, b - a)
                    if blocks[a] != block:
                        held, block = None, blocks[a]
                    if not asks[a]:
                        new = {"ids": part.column("key").to_numpy(), "labels": part.column("label").to_numpy(), "vectors": _matrix(part.column("vector"), width)}
                        held = new if held is None else {name: np.concatenate((held[name], new[name])) for name in new}
                    elif held is not None:
                        yield from (_found(part.slice(at, _AT_ONCE), held, same, top, width) for at in range(0, part.num_rows, _AT_ONCE))

        ready = self.entered.unionByName(asked).repartition("block").sortWithinPartitions("block", F.col("low").isNotNull())
        found = ready.mapInArrow(search, "key long, high long, vec_id long, score long")
        order = Window.partitionBy("key", "high").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _flat(sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Places of the entries of ``rows`` in flattened lists of the given sizes."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[rows]
    return np.repeat(starts[rows] - (np.cumsum(taken) - taken), taken) + np.arange(taken.sum())


def _places_in_runs(*keys: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of equal keys."""
    number = np.arange(len(keys[0]))
    begins = np.zeros(len(number), dtype=bool)
    begins[:1] = True
    for key in keys:
        begins[1:] |= key[1:] != key[:-1]
    return number - np.maximum.accumulate(np.where(begins, number, 0))


def _found(queries: pa.RecordBatch, held: dict[str, np.ndarray], same: bool, top: int, width: int) -> pa.RecordBatch:
    """The best vectors of a leaf for each window of some queries."""
    keys, labels = queries.column("key").to_numpy(), queries.column("label").to_numpy()
    scores = _scores(_matrix(queries.column("vector"), width), held["vectors"])
    out: list[tuple[np.ndarray, ...]] = [(np.empty(0, dtype=np.int64),) * 4]
    for row, (lows, highs) in enumerate(zip(queries.column("low").to_pylist(), queries.column("high").to_pylist(), strict=True)):
        usable = ((held["labels"] == labels[row]) == same) & (held["ids"] != keys[row])
        for low, high in zip(lows, highs, strict=True):
            at = _best(scores[row], held["ids"], usable & (scores[row] >= low) & (scores[row] <= high), top)
            out.append((np.full(len(at), keys[row]), np.full(len(at), high), held["ids"][at], scores[row][at]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["key", "high", "vec_id", "score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, top: int = TOP, floor_percent: int = FLOOR_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, vector``, the vectors of whole numbers; ``is_anchor``
    says which rows are anchors. For each of an anchor's ``top`` best positives, up to
    ``top`` negatives n with floor_percent * positive <= 100 * n <= 100 * positive."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna()
    index = LabelledIndex(rows, top)
    anchors = rows.where(is_anchor).groupBy(F.col("vec_id").alias("key")).agg(F.min(F.struct("label", "vector")).alias("row")).select("key", "row.*")
    whole = [F.array(F.lit(end).cast("long")).alias(name) for end, name in ((_LOWEST, "low"), (_HIGHEST, "high"))]
    path = scratch_path(spark, "positives")
    index.best(anchors.select("*", *whole), True).select("key", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(path)
    positives = spark.read.parquet(path)
    # Below 0 no score is both at most the positive's and at least a share of it.
    windows = positives.where("positive_score >= 0").groupBy("key").agg(F.collect_set("positive_score").alias("high"))  # of at most ``top`` scores
    lows = F.expr(f"transform(high, score -> (score * {int(floor_percent)} + 99) DIV 100)")
    negatives = index.best(anchors.join(windows, "key").withColumn("low", lows), False)
    found = negatives.select("key", F.col("high").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(found, ["key", "positive_score"]).select(F.col("key").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
