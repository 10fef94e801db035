"""Exact search for the vectors with the highest inner product, by vector approximation.

Vectors are cut into blocks, and every block of queries meets every block of candidates
in one task. There each candidate is first known only by its cell: a few bits per
component. The cells give an upper bound of every score in one matrix product. Exact
vectors are then read in falling order of that bound until no unread one can reach the
k-th best score, so most of them are never read. The best of each block are merged per
query.

Vectors that are null or hold a null or non-finite component take no part. A shorter
vector counts as ending in zeros. Ties go to the smaller ``vec_id``. Rows that share a
``vec_id`` are separate candidates, none of them for their own id; of such queries the
least vector is taken. An empty table, or one without queries, gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOP = 20
LEVELS = 16
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
_AT_ONCE = 128


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null for a vector that takes no part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks()
    offsets, values = vectors.offsets.to_numpy(), vectors.flatten().to_numpy()
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    rows = np.repeat(np.arange(len(vectors)), sizes)
    out[rows, np.arange(len(values)) - offsets[rows]] = values
    return out


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """(query id, id, score) of the ``top`` best candidates of each query in a block."""
    lowest = vectors.min(axis=0)
    widths = (vectors.max(axis=0) - lowest) // LEVELS + 1
    cells = ((vectors - lowest) // widths).astype(np.uint8)
    weight = np.abs(queries).astype(float) @ (np.abs(lowest) + widths * LEVELS).astype(float)
    # Whole numbers stay exact in these types up to 2**24 and 2**53.
    kind = np.float32 if weight.max(initial=0) < 1 << 24 else np.float64
    approximate = cells.astype(kind).T
    found = []
    for first in range(0, len(queries), _AT_ONCE):
        part = queries[first : first + _AT_ONCE]
        # A cell's best corner: its upper end where the query is positive, else its lower end.
        ends = (part @ lowest) + np.maximum(part, 0) @ (widths - 1)
        bounds = (part * widths).astype(kind) @ approximate + ends[:, None].astype(kind)
        if kind is np.float64:
            bounds += 1e-12 * weight[first : first + _AT_ONCE, None]
        for row, query in enumerate(part):
            own, bound = query_ids[first + row], bounds[row]
            bound[ids == own] = -np.inf
            read = min(4 * top, len(ids))
            while True:
                if read < len(ids):
                    order = np.argpartition(-bound, read)
                    near, next_bound = order[:read], bound[order[read]]
                else:
                    near, next_bound = np.arange(len(ids)), -np.inf
                near = near[ids[near] != own]
                scores = vectors[near] @ query
                best = np.lexsort((ids[near], -scores))[:top]
                if next_bound == -np.inf or len(best) == top and next_bound < scores[best[-1]]:
                    break
                read = min(4 * read, len(ids))
            found.append((np.full(len(best), own), ids[near[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_matches(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score`` for frames of ``vec_id, vector``, whose vectors
    hold whole numbers."""
    sizes = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks, blocks = -(-asked.count() // QUERY_ROWS) or 1, -(-sizes[0] // BLOCK_ROWS) or 1
    width = max(sizes[1] or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = asked.withColumn("query_block", block(query_blocks)).withColumn("block", every(blocks))
    right = vectors.withColumn("block", block(blocks)).withColumn("query_block", every(query_blocks))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        found = best_matches(
            asked["vec_id"].to_numpy(), _matrix(asked["vector"], width), held["vec_id"].to_numpy(), _matrix(held["vector"], width), top
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ["query_block", "block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector id, the 20 other vectors with the highest score."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("vector")).dropna()
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
