"""Mix text sources to target weights by systematic sampling.

Each source gets a target share of the mix by its weight, never above a number of
repeats of its own size. Within a source every document has the same number of
expected copies. These are summed up in a fixed order, one offset drawn from the
source's name is added, and the document is emitted once for each whole number that
its stretch of the sum crosses. Documents are ordered by size first, so that the words
taken follow the expected words closely.

The running sum needs no sort of a whole source in one task: documents fall into cells
of similar size and equal hash, the cells' totals are summed first, and a document only
needs its rank inside its cell. All sums are of whole numbers, so reruns agree.

A null source is a source of its own, last in order. Null and empty texts have size 0;
they may be emitted but take no words. Repeated rows are separate documents. An empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.joins import unused_names, written_ids
from touchline.session import scratch_path

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2.0
# Expected copies are counted in whole units of this part of a copy.
UNIT_BITS = 30
COPY_UNITS = 1 << UNIT_BITS
HASH_SLICES = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weights_in_turn(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null
    last. ``sources`` has one row per source."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))


def source_targets(sources: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets share ``share`` times all sizes by weight. Where that is more than
    ``max_repeats`` times a source's size, the source stops there and the rest goes to
    the others by weight. So each target is its weight times one common level, or its
    limit if that is less. Taking the sources in the order in which they reach their
    limits, the level rises with each source set to its limit until the first that does
    not reach it; from there on it would fall, so the level is the highest value.
    """
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * F.lit(max_repeats)
    order = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least(limit, F.col("weight") * F.max("level").over(everything)))
        .drop("level")
    )


def mix_copies(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies`` for every row of
    ``docs`` (``doc_id, source, text``).
    """
    spark = docs.sparkSession
    source_key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    # The texts are read once; all later steps read these narrow rows.
    staged = scratch_path(spark, "mix-sizes")
    (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .withColumn("source_key", source_key)
        .withColumn("band", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(HASH_SLICES)).cast("int"))
        .write.parquet(staged)
    )
    sizes = spark.read.parquet(staged)
    cell = ["source_key", "band", "slice"]
    cells = sizes.groupBy(*cell).agg(F.first("source").alias("source"), F.count("*").alias("docs"), F.sum("size").alias("words"))
    sources = cells.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(weights_in_turn(sources, weights), share, max_repeats)
    units = F.round(F.try_divide("target", "source_size") * COPY_UNITS).cast("long")
    offset = F.pmod(F.xxhash64("source_key", F.lit("offset")), F.lit(COPY_UNITS))
    earlier = Window.partitionBy("source_key").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        cells.select(*cell, "docs")
        .join(targets.select("source_key", "source_size", "target", F.coalesce(units, F.lit(0)).alias("units"), offset.alias("offset")), "source_key")
        .withColumn("start", F.col("offset") + F.col("units") * F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
        .drop("docs", "offset")
    )
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("size", "doc_id"))
    end = F.col("start") + F.col("units") * F.col("rank")
    crossed = F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("units"), UNIT_BITS)
    return (
        sizes.withColumn("rank", rank)
        .join(placed, cell)
        .select("doc_id", "source", "size", "source_size", "target", crossed.cast("int").alias("copies"))
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, all columns kept.
    Rows that share a ``doc_id`` are all taken as often as the most taken of them."""
    number, copy, key = unused_names(docs, "copies", "copy", "mixed_id")
    copies = mix_copies(docs, **options).where("copies > 0")
    same = written_ids(copies.groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(number)), "mix-copies")
    joined = docs.join(same, docs["doc_id"].eqNullSafe(same[key]))
    return joined.withColumn(copy, F.explode(F.sequence(F.lit(1), number))).select(*docs.columns)


def source_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    copies = mix_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
