"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.75.

Two such sets of a and b shingles differ in at most (a + b) / 7 of them. Shingles are
hashed into segments, and each difference can change one segment only, so linked sets
agree on most of their segments. Sizes fall into bands; a set is cut into the segments
of its band, and again into those of the next band if a partner may lie there.

Which segments to index is a matter of cost. All filled segments of a set are put into
one order that is the same for every document: those with rare shingles first, then by
how many documents their rarest shingle is in (licences and shared passages come last).
With d differences allowed, the first d + 1 of them are enough for linked sets to meet.
Sets of up to six shingles differ in one shingle at most; the cheaper index for them is
the whole set and its one-deletion neighbourhood.

Documents that meet are compared exactly: first by sizes and by parity sketches, which
bound the difference from below, then shingle by shingle. Within a group of documents
that share a segment, each is compared with the most central of them. Only documents
that are in different components after that are compared with each other, by their
sketches and in blocks, so that a group of any size is spread over tasks and no row is
made for a pair that is far apart. No link between different components is lost. Exact
copies are recognised by a 128-bit checksum of their set.

A document with one to four words has one shingle, all its words; one without words, or
with a null text, has none and is linked with nothing. Rows that share a ``doc_id``
count as one document with the links of all; a null ``doc_id`` is linked with nothing
and has a null component. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.hash_parts import dealt, gathered, parts_for
from touchline.llm.joins import written_ids
from touchline.llm.word_arrays import ASCII_LOWER, mix, split_words, text_slices, window_hashes
from touchline.operators.components import connected_components
from touchline.session import scratch_path

WORDS = 5
SMALL = 6
# Shingles in this many documents have their frequency known, or more if they were too many.
WIDESPREAD = 8
MOST_WIDESPREAD = 1_000_000
# Members of a group that are compared with each other in one go, and rows in a task.
BLOCK_MEMBERS = 2048
PART_MEMBERS = 20_000
SLICE_BYTES = 2 << 20


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first, shingles): ``shingles[first[i]:first[i + 1]]`` are the distinct shingle
    hashes of text i in rising order."""
    words = split_words(texts, ASCII_LOWER)
    hashes, counts = words.hashes(), words.counts
    at = np.flatnonzero(words.left() >= WORDS)
    keys, text_of = [window_hashes(hashes, WORDS)[at]], [words.text_of[at]]
    for size in range(1, WORDS):
        short = np.flatnonzero(counts == size)
        if len(short):
            keys.append(window_hashes(hashes, size, seed=size)[words.first[short]])
            text_of.append(short)
    key, text = np.concatenate(keys), np.concatenate(text_of)
    order = np.argsort(key)
    order = order[np.argsort(text[order], kind="stable")]
    key, text = key[order], text[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return np.searchsorted(text[new], np.arange(len(texts) + 1)), key[new]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Wrapping sum of each stretch of 64-bit values."""
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
    return sums[first[1:]] - sums[first[:-1]]


def _checksums(first: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _sums(mix(shingles), first), _sums(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), first)


def _sketches(first: np.ndarray, shingles: np.ndarray) -> list[bytes]:
    """Parity bits of each set: two to four bits per shingle, a power of two, 64 at least."""
    sizes = np.diff(first)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    start = np.concatenate(([0], np.cumsum(bits)))
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    at = start[text_of] + (shingles & (bits[text_of] - 1).astype(np.uint64)).astype(np.int64)
    packed = np.packbits(np.bincount(at, minlength=start[-1]).astype(np.uint8) & 1).tobytes()
    return [packed[a // 8 : b // 8] for a, b in zip(start[:-1], start[1:], strict=True)]


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles in one of two sets only."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _distinct_sets(first: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(numbers of the texts whose set no earlier text has, their ``first``, ``shingles``)."""
    _, once = np.unique(np.stack(_checksums(first, shingles)), axis=1, return_index=True)
    chosen = np.zeros(len(first) - 1, dtype=bool)
    chosen[once] = True
    sizes = np.diff(first)
    return np.flatnonzero(chosen), np.concatenate(([0], np.cumsum(sizes[chosen]))), shingles[np.repeat(chosen, sizes)]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, the first of each slice with the shingles that several of its
    distinct sets share and their number of sets."""
    for batch in text_slices(batches, "text", SLICE_BYTES):
        first, shingles = shingle_sets(batch.column("text"))
        high, low = _checksums(first, shingles)
        found, times = np.unique(_distinct_sets(first, shingles)[2], return_counts=True)
        shared = np.stack((found[times > 1], times[times > 1].astype(np.uint64))).tobytes()
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array(np.diff(first)),
                "high": pa.array(high.view(np.int64)),
                "low": pa.array(low.view(np.int64)),
                "sketch": pa.array(_sketches(first, shingles), pa.binary()),
                "shared": pa.array([shared] + [None] * (batch.num_rows - 1), pa.binary()),
            }
        )


def _widespread(info: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(hashes in rising order, log2 of the number of documents) of the most widespread
    shingles, ``MOST_WIDESPREAD`` at most."""
    spark = info.sparkSession

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch.column(0).to_pylist():
                found, times = np.frombuffer(blob, dtype=np.int64).reshape(2, -1)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["shingle", "docs"])

    counted = info.where("shared IS NOT NULL").select("shared").mapInArrow(unpack, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    path = scratch_path(spark, "widespread")
    counted.where(F.col("docs") >= WIDESPREAD).select("shingle", F.floor(F.log2("docs")).cast("int").alias("level")).write.parquet(path)
    levels = spark.read.parquet(path)
    total, least = 0, 64
    for level, number in sorted(levels.groupBy("level").count().collect(), reverse=True):  # one row per power of two
        total += number
        if total > MOST_WIDESPREAD:
            break
        least = level
    found = levels.where(F.col("level") >= least).toArrow().sort_by("shingle")
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["level"].to_numpy().astype(np.uint64)[order]


def _segment_keys(first: np.ndarray, shingles: np.ndarray, widespread: tuple[np.ndarray, np.ndarray], band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) of the segments that each set puts into the index of its ``band``. A band
    k > 0 holds the sizes from 7 * 2**(k - 1) up to, but not including, twice that."""
    sizes = np.diff(first)
    top = (7 << band) - 1
    start = np.concatenate(([0], np.cumsum(2 * top)))
    set_of = np.repeat(np.arange(len(sizes)), sizes)
    codes = mix(shingles + np.uint64(WORDS))
    level = np.zeros(len(shingles), dtype=np.uint64)
    known, levels = widespread
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        level = np.where(known[at] == shingles, levels[at], level)
    segment = start[set_of] + (codes % (2 * top[set_of]).astype(np.uint64)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    segment = segment[order]
    begins = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    content, cost = np.add.reduceat(codes[order], begins), np.minimum.reduceat(level[order], begins)
    segment = segment[begins]
    owner = np.searchsorted(start, segment, side="right") - 1
    number = (segment - start[owner]) * 64 + band[owner] + 1
    keys = (cost << np.uint64(58)) | (mix(content + mix(number.astype(np.uint64))) >> np.uint64(6))
    order = np.argsort(keys)
    order = order[np.argsort(owner[order], kind="stable")]
    held = np.bincount(owner, minlength=len(sizes))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(held) - held, held)
    wanted = (sizes + np.minimum(4 * sizes // 3, top)) // 7 + 1
    chosen = place < wanted[owner]
    # Sets crowded into fewer segments than that may agree on none of them, but then a
    # partner is crowded as well.
    crowded = np.flatnonzero(held < wanted)
    return np.concatenate((owner[chosen], crowded)), np.concatenate((keys[order][chosen], mix(band[crowded].astype(np.uint64))))


def index_keys(first: np.ndarray, shingles: np.ndarray, widespread: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) entries such that any two linked sets share a key."""
    sizes = np.diff(first)
    own = np.where(sizes > SMALL, np.floor(np.log2(np.maximum(sizes, 7) / 7)).astype(np.int64) + 1, 0)
    sets, keys = [], []
    for band, chosen in ((own, own > 0), (own + 1, (sizes > 0) & (4 * sizes // 3 >= (7 << own)))):
        rows = np.flatnonzero(chosen)
        if len(rows):
            inside = np.repeat(chosen, sizes)
            bounds = np.concatenate(([0], np.cumsum(sizes[rows])))
            found, key = _segment_keys(bounds, shingles[inside], widespread, band[rows])
            sets.append(rows[found])
            keys.append(key)
    small = np.flatnonzero((sizes > 0) & (own == 0))
    inside = np.repeat((sizes > 0) & (own == 0), sizes)
    whole = _sums(mix(shingles), first)
    without = np.repeat(np.arange(len(sizes)), sizes)[inside]
    sets += [small, without]
    keys += [mix(whole[small]), mix(whole[without] - mix(shingles[inside]))]
    return np.concatenate(sets), np.concatenate(keys)


def _with_table(blobs: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lists of ids as places in the short table of their distinct ids, and that table."""
    places, tables = [], []
    for blob in blobs.to_pylist():
        table, at = np.unique(np.frombuffer(blob, dtype=np.int64), return_inverse=True)
        places.append(at.astype(np.uint16 if len(table) <= 1 << 16 else np.uint32).tobytes())
        tables.append(table.tobytes())
    return pa.array(places, pa.binary()), pa.array(tables, pa.binary())


def _from_table(places: bytes, table: bytes) -> np.ndarray:
    ids = np.frombuffer(table, dtype=np.int64)
    return ids[np.frombuffer(places, dtype=np.uint16 if len(ids) <= 1 << 16 else np.uint32)]


def _groups(docs: DataFrame, widespread: tuple[np.ndarray, np.ndarray], parts: int) -> DataFrame:
    """Documents that share an index key: ``group_id, doc_id, members``. Equal groups are
    returned once; a set that a slice holds several times is entered once."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            first, shingles = shingle_sets(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            chosen, *distinct = _distinct_sets(first, shingles)
            sets, keys = index_keys(*distinct, widespread)
            # Half a key will do next to its part: documents that only seem to meet are
            # told apart later.
            sent = dealt(keys, {"keys": keys.astype(np.uint32), "ids": ids[chosen][sets]}, parts)
            yield pa.RecordBatch.from_arrays([*sent.columns[:2], *_with_table(sent.column("ids"))], ["part", "keys", "places", "ids"])

    def meet(rows: pa.Table) -> pa.Table:
        keys = gathered(rows, "keys", np.uint32)
        ids = np.concatenate([_from_table(*blobs) for blobs in zip(rows["places"].to_pylist(), rows["ids"].to_pylist(), strict=True)])
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        met = np.zeros(len(keys), dtype=bool)
        met[1:] = keys[1:] == keys[:-1]
        met[:-1] |= met[1:]
        keys, ids = keys[met], ids[met]
        order = np.lexsort((ids, keys))
        keys, ids = keys[order], ids[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
        keys, ids = keys[new], ids[new]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, dtype=np.int64)
        bounds = np.append(starts, len(keys))
        names = mix(_sums(mix(ids.view(np.uint64)), bounds))
        _, once = np.unique(names, return_index=True)
        kept = np.zeros(len(starts), dtype=bool)
        kept[once] = True
        members = np.diff(bounds)
        kept &= members > 1
        group = np.repeat(np.arange(len(starts)), members)
        rows_kept = kept[group]
        group = group[rows_kept]
        return pa.table({"group_id": names.view(np.int64)[group], "doc_id": ids[rows_kept], "members": members[group]})

    entries = docs.select("doc_id", "text").mapInArrow(enter, "part int, keys binary, places binary, ids binary")
    found = entries.groupBy("part").applyInArrow(meet, "group_id long, doc_id long, members long")
    return found.dropDuplicates(["group_id", "doc_id"])


def _with_centres(groups: DataFrame) -> DataFrame:
    """Add ``centre``, the member of each group that meets most documents in all its groups.
    Among copies with different edits that is one close to their origin, so that most of
    them are linked to it."""
    company = groups.groupBy("doc_id").agg(F.sum("members").alias("company"))
    centre = F.max(F.struct("company", (-F.col("doc_id")).alias("late")))["late"]
    centres = groups.join(company, "doc_id").groupBy("group_id").agg((-centre).alias("centre"))
    return groups.join(centres, "group_id")


def _compare(pairs: DataFrame, info: DataFrame, docs: DataFrame, name: str) -> DataFrame:
    """Those of the pairs ``a, b`` that are linked, written to the shared folder."""
    spark = docs.sparkSession

    def side(letter: str) -> DataFrame:
        return info.select(*(F.col(c).alias(n) for c, n in (("doc_id", letter), ("n_shingles", f"n_{letter}"), ("high", f"high_{letter}"), ("low", f"low_{letter}"), ("sketch", f"sketch_{letter}"))))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist()
            allowed = batch.column("allowed").to_numpy()
            kept = [least_difference(a, b) <= most for a, b, most in zip(left, right, allowed, strict=True)]
            yield batch.select(["a", "b", "same"]).filter(pa.array(kept, pa.bool_()))

    paired = (
        written_ids(pairs, "pairs").join(side("b"), "b")
        .join(side("a"), "a")
        .where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)")
        .selectExpr("a", "b", "sketch_a", "sketch_b", "(n_a + n_b) DIV 7 AS allowed", "(n_a = n_b AND high_a = high_b AND low_a = low_b) AS same")
    )
    near_path = scratch_path(spark, f"near-{name}")
    paired.mapInArrow(near, "a long, b long, same boolean").write.parquet(near_path)
    close = spark.read.parquet(near_path)
    links_path = scratch_path(spark, f"links-{name}")
    _linked(close.where("NOT same").select("a", "b"), docs).unionByName(close.where("same").select("a", "b")).write.parquet(links_path)
    return spark.read.parquet(links_path)


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` whose sets of shingles are similar enough."""
    spark = docs.sparkSession

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            first, shingles = shingle_sets(batch.column("text"))
            held = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), held], ["id", "shingles"])

    wanted = written_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    sets_path = scratch_path(spark, "shingle-sets")
    docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInArrow(sets, "id long, shingles array<long>").write.parquet(sets_path)
    held = spark.read.parquet(sets_path)
    full = pairs.join(held.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b").join(
        held.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a"
    )
    # Row by row in the JVM: a batch of whole sets would be large.
    common = full.select("a", "b", (F.size("left") + F.size("right")).alias("both"), F.size(F.array_intersect("left", "right")).alias("common"))
    return common.where("100L * common >= 75L * (both - common)").select("a", "b")


def _near_members(ids: np.ndarray, labels: np.ndarray, sizes: np.ndarray, sketches: list[bytes]) -> list[np.ndarray]:
    """Pairs of members with different labels that their sketches do not rule out."""
    found = []
    widths = np.array([len(s) for s in sketches])
    names, counts = np.unique(labels, return_counts=True)
    asking = labels != names[counts.argmax()]
    for width in np.unique(widths):
        # Linked sets differ in size by a third at most, so one sketch can be twice as long.
        equal, double = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        held = np.concatenate((equal, double))
        bits = np.frombuffer(b"".join(sketches[i] for i in equal), dtype=np.uint64).reshape(len(equal), -1)
        if len(double):
            longer = np.frombuffer(b"".join(sketches[i] for i in double), dtype=np.uint64).reshape(len(double), 2, -1)
            bits = np.concatenate((bits, longer[:, 0] ^ longer[:, 1]))
        for row in np.flatnonzero(asking[held]):
            others = slice(None) if row < len(equal) else slice(len(equal))
            one, rest = held[row], held[others]
            near = np.bitwise_count(bits[others] ^ bits[row]).sum(axis=1, dtype=np.int64) <= (sizes[rest] + sizes[one]) // 7
            rest = rest[near & (labels[rest] != labels[one])]
            rest = rest[4 * np.minimum(sizes[rest], sizes[one]) >= 3 * np.maximum(sizes[rest], sizes[one])]
            found.append(np.stack((np.minimum(ids[rest], ids[one]), np.maximum(ids[rest], ids[one]))))
    return found


def _near_apart(members: DataFrame, info: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of documents in one group, but with different labels, that may be
    linked. ``members`` has ``group_id, centre, doc_id, label``.

    Copies of one text meet in many groups, which mostly have one centre. So the groups of a
    centre are compared in the same part, and a part receives each sketch once. The groups of
    a centre are spread over parts if they are too many, and so are the blocks of a large one.
    """
    spark = members.sparkSession
    rows = F.col("blocks") * F.col("members")
    groups = (
        members.groupBy("centre", "group_id")
        .agg(F.count("*").alias("members"))
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int"))
        .withColumn("spread", F.ceil(F.sum(rows).over(Window.partitionBy("centre")) / PART_MEMBERS))
    )
    units_path = scratch_path(spark, "apart-units")
    lower, upper = F.least("own", "other"), F.greatest("own", "other")
    (
        members.join(groups.select("group_id", "blocks", "spread"), "group_id")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64("centre", F.pmod(F.xxhash64("group_id"), F.col("spread")), lower, upper).alias("place"),
            F.xxhash64("group_id", lower, upper).alias("unit"),
            "doc_id",
            "label",
        )
        .write.parquet(units_path)
    )
    parts = max(1, -(-spark.read.parquet(units_path).count() // PART_MEMBERS))
    part = F.pmod("place", F.lit(parts)).cast("int").alias("part")
    units, wanted = (spark.read.parquet(units_path).select(part, *columns) for columns in (("unit", "doc_id", "label"), ("doc_id",)))
    sketches = written_ids(wanted.distinct(), "apart-documents").join(info.select("doc_id", "n_shingles", "sketch"), "doc_id")

    def compare(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = rows.sort_by("unit"), known.sort_by("doc_id")
        units, ids, labels = (rows[c].to_numpy() for c in ("unit", "doc_id", "label"))
        # Rows that share an id have a set each; all of them are compared.
        low, high = (np.searchsorted(known["doc_id"].to_numpy(), ids, side=side) for side in ("left", "right"))
        sets = high - low
        at = np.repeat(low - np.cumsum(sets) + sets, sets) + np.arange(sets.sum())
        units, ids, labels = (np.repeat(column, sets) for column in (units, ids, labels))
        sizes, bits = known["n_shingles"].to_numpy()[at], known["sketch"].to_pylist()
        starts = np.flatnonzero(np.concatenate(([True], units[1:] != units[:-1]))[: len(units)])
        found = [np.empty((2, 0), dtype=np.int64)]
        for a, b in zip(starts, np.append(starts, len(units))[1:], strict=True):
            found += _near_members(ids[a:b], labels[a:b], sizes[a:b], [bits[i] for i in at[a:b]])
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return units.groupBy("part").cogroup(sketches.groupBy("part")).applyInArrow(compare, "a long, b long").distinct()


def _components(links: DataFrame) -> DataFrame:
    """``id, component`` of all documents that have a link."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs`` (``doc_id, text``),
    where the component is named after its smallest ``doc_id``."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    info_path = scratch_path(spark, "shingle-info")
    docs.mapInArrow(_describe, "doc_id long, n_shingles long, high long, low long, sketch binary, shared binary").write.parquet(info_path)
    info = spark.read.parquet(info_path)
    full = info.where("n_shingles > 0 AND doc_id IS NOT NULL")
    shingles = full.agg(F.sum("n_shingles")).first()[0] or 0
    met_path, groups_path = scratch_path(spark, "shingle-groups"), scratch_path(spark, "shingle-centres")
    _groups(docs.where("doc_id IS NOT NULL"), _widespread(info), parts_for(shingles / 3.5)).write.parquet(met_path)
    _with_centres(spark.read.parquet(met_path)).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)

    copies = full.groupBy("n_shingles", "high", "low").agg(F.min("doc_id").alias("a"), F.count("*").alias("copies")).where("copies > 1")
    copied = full.join(copies, ["n_shingles", "high", "low"]).where("doc_id != a").select("a", F.col("doc_id").alias("b"))
    to_centre = groups.where("doc_id != centre").select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct()
    links_path = scratch_path(spark, "links")
    _compare(to_centre, full, docs, "centre").unionByName(copied).write.parquet(links_path)
    links = spark.read.parquet(links_path)
    found = _components(links)

    # Documents that stay apart from others of their group, though not from its centre.
    label = F.coalesce("component", "doc_id").alias("label")
    members = groups.where("members > 2").join(found, groups["doc_id"] == found["id"], "left").select("group_id", "centre", "doc_id", label)
    split = members.groupBy("group_id").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l < h").select("group_id")
    apart_path, near_path, more_path = (scratch_path(spark, name) for name in ("apart", "near-apart", "links-apart"))
    members.join(split, "group_id").where("doc_id != centre").write.parquet(apart_path)
    _near_apart(spark.read.parquet(apart_path), full).write.parquet(near_path)
    _linked(spark.read.parquet(near_path), docs).write.parquet(more_path)
    more = spark.read.parquet(more_path)
    if not more.isEmpty():
        found = _components(links.unionByName(more))
    return info.join(found, info["doc_id"] == found["id"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest ``doc_id``.
    Documents without words and rows without a ``doc_id`` stay. Of rows that agree in
    ``doc_id`` and ``text`` one stays."""
    found = near_duplicate_components(docs)
    copies = written_ids(found.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    again = docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id")
    if again.isEmpty():
        return kept  # the usual case, in which the texts move once
    once = kept.join(again, "doc_id", "left_anti")
    return once.unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"))
