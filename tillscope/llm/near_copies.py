"""Near-duplicate detection by weighted MinHash over five-word shingles.

Documents are multisets of shingles, compared by weighted Jaccard similarity. Signatures follow
BagMinHash: every shingle owns Poisson processes of points (time, weight level, register), one
per doubling of its weight; a document sees the points below its own weight, and each register
keeps the earliest. Only points before a horizon are generated, so the work per document hardly
grows with the signature. Registers are banded to find candidates, and every candidate pair is
verified on the exact multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.textarrays import hash_spans, mix, slices, text_bytes, tidy, word_spans, word_windows
from tillscope.session import checkpoint_reliably, work_path

SHINGLE_WORDS = 5
BANDS = 42
BAND_ROWS = 6
REGISTERS = 256
SIMILARITY = 0.8
#: Most registers of a sketch in which linked texts differ. A text pair of similarity 0.8 differs
#: in 48 on average; more than 79 is as unlikely as sharing no band at all (about 2 in a million).
SKETCH_BITS = 4
MOST_DIFFERENT = 79

POINTS_AT_ONCE = 1 << 15


def shingle_bags(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of every distinct shingle per text, and word counts per text.

    A text of one to four words has one shingle, all its words; a text without words has none.
    """
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    words = hash_spans(data, starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    n_words = np.diff(word_offsets)
    first, text_of = word_windows(words, word_offsets, SHINGLE_WORDS)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    begins = np.concatenate([first, word_offsets[short]])
    stops = np.concatenate([first + SHINGLE_WORDS, word_offsets[short + 1]])
    texts = np.concatenate([text_of, short])
    shingles = hash_spans(words, begins, stops)
    _, at, counts = np.unique(
        mix(shingles + texts.astype(np.uint64)), return_index=True, return_counts=True
    )
    order = np.argsort(texts[at], kind="stable")
    return texts[at][order], shingles[at][order], counts[order], n_words


def signatures(texts: np.ndarray, shingles: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash registers of ``n`` texts: P(two registers are equal) = weighted Jaccard.

    Texts without shingles keep infinite registers.
    """
    totals = np.bincount(texts, weights=weights, minlength=n)
    registers = np.full((n, REGISTERS), np.inf)
    horizon = np.where(totals > 0, 13 / np.maximum(totals, 1), 0.0)
    todo = totals > 0
    while todo.any():
        chosen = todo[texts]
        _throw_points(registers, texts[chosen], shingles[chosen], weights[chosen], horizon)
        todo &= np.isinf(registers).any(axis=1)
        horizon = horizon * 2
    return registers


def _throw_points(registers, texts, shingles, weights, horizon) -> None:
    flat = registers.reshape(-1)
    level, floor = 0, 0
    while len(texts):
        width = max(floor, 1)  # weight strips [0,1), [1,2), [2,4), [4,8), ...
        seeds = mix(shingles + np.uint64(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
        time, drawn = np.zeros(len(texts)), 0
        text, weight = texts, weights
        while len(text):
            # A short text needs thousands of points of each shingle, so the fewer shingles are
            # left, the more points are drawn at once. Times are summed one by one in any case:
            # a shingle's points are the same in every text, to the last bit.
            ahead = max(1, POINTS_AT_ONCE // len(text))
            steps = np.arange(drawn + 1, drawn + ahead + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            points = mix(seeds[:, None] + steps)
            uniform = ((points >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
            times = -np.log(uniform) / (REGISTERS * width)
            times[:, 0] += time
            np.cumsum(times, axis=1, out=times)
            early = times < horizon[text][:, None]
            draws = mix(points[early] ^ np.uint64(0xD1B54A32D192ED03))
            place = np.repeat(text, early.sum(axis=1)) * REGISTERS + (draws & np.uint64(REGISTERS - 1)).astype(np.int64)
            hits = times[early]
            if width > 1:
                seen = floor + (draws >> np.uint64(32)).astype(np.int64) % width < np.repeat(weight, early.sum(axis=1))
                place, hits = place[seen], hits[seen]
            np.minimum.at(flat, place, hits)
            live = early[:, -1]
            seeds, time, text, weight = seeds[live], times[live, -1], text[live], weight[live]
            drawn += ahead
        level, floor = level + 1, 1 if level == 0 else floor * 2
        more = weights > floor
        texts, shingles, weights = texts[more], shingles[more], weights[more]


def sketches(registers: np.ndarray) -> np.ndarray:
    """Four bits of every register, as bit planes of four 64-bit words each."""
    bits = mix(registers.view(np.uint64))
    planes = [np.packbits((bits >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1) for p in range(SKETCH_BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def sketch_difference(a: str, b: str) -> Column:
    """In how many registers two sketches differ."""
    words = REGISTERS // 64
    total = F.lit(0)
    for word in range(words):
        differs = F.lit(0).cast("long")
        for at in range(word, SKETCH_BITS * words, words):
            differs = differs.bitwiseOR(F.get(a, F.lit(at)).bitwiseXOR(F.get(b, F.lit(at))))
        total = total + F.bit_count(differs)
    return total


def sign_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, a 128-bit ``content`` key of the word sequence, the hashed ``bands`` and a ``sketch``.

    Texts without words have null bands.
    """
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                column = batch.column("text")[start:stop]
                texts, shingles, weights, n_words = shingle_bags(column)
                times = signatures(texts, shingles, weights, len(column))
                registers, sketch = times.view(np.uint64), sketches(times)
                salts = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))
                rows = mix(registers[:, : BANDS * BAND_ROWS] ^ salts)
                bands = mix(rows.reshape(len(column), BANDS, BAND_ROWS).sum(axis=2, dtype=np.uint64))
                keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, BANDS * (len(column) + 1), BANDS, dtype=np.int32)),
                    keys.values, mask=pa.array(n_words == 0),
                )
                width = sketch.shape[1]
                bits = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, width * (len(column) + 1), width, dtype=np.int32)), pa.array(sketch.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:stop], batch.column("content")[start:stop], lists, bits],
                    names=["id", "content", "bands", "sketch"],
                )

    words = F.regexp_replace(F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")), "^ | $", "")
    return docs.select(
        F.col(doc_id).alias("id"), F.md5(words).alias("content"), F.col(text).alias("text")
    ).mapInArrow(tidy(sign), f"id {id_type}, content string, bands array<bigint>, sketch array<bigint>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``elements``: one code per shingle and repeat, so that sizes of set
    intersections are those of the multisets."""
    id_type = dict(docs.dtypes)["id"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                texts, shingles, weights, _ = shingle_bags(batch.column("text")[start:stop])
                repeat = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
                codes = mix(np.repeat(shingles, weights) + repeat.astype(np.uint64)).view(np.int64)
                bounds = np.searchsorted(np.repeat(texts, weights), np.arange(stop - start + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(codes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[start:stop], lists], names=["id", "elements"]
                )

    return docs.select("id", "text").mapInArrow(tidy(expand), f"id {id_type}, elements array<bigint>")


def similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two arrays of distinct elements."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a``, ``b`` and the exact weighted Jaccard ``similarity`` of candidate pairs."""
    left = sets.select(F.col("id").alias("a"), F.col("elements").alias("ea"))
    right = sets.select(F.col("id").alias("b"), F.col("elements").alias("eb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", similarity("ea", "eb").alias("similarity"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id reachable) for every id in the links (``a``, ``b``).

    Labels spread to neighbours and then jump to the label's own label, so that the number of
    rounds grows with the logarithm of the longest chain.
    """
    both = checkpoint_reliably(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    roots = checkpoint_reliably(roots.select("id", F.least("id", "root").alias("root")))
    while True:
        near = both.join(roots.select(F.col("id").alias("b"), "root"), "b").groupBy(F.col("a").alias("id")).agg(F.min("root").alias("near"))
        closer = roots.join(near, "id").select("id", F.least("root", "near").alias("next"), "root")
        target = roots.select(F.col("id").alias("next"), F.col("root").alias("jump"))
        moved = checkpoint_reliably(
            closer.join(target, "next").select("id", F.least("next", "jump").alias("next"), "root")
        )
        roots = moved.select("id", F.col("next").alias("root"))
        if moved.where(F.col("next") != F.col("root")).isEmpty():
            return roots


def link_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``class_size``, ``kept``.

    Documents with the same words share a class, as do documents joined by a chain of links of
    weighted Jaccard similarity 0.8 or more. The class is named by its smallest id, and that
    document is kept. Texts without words are no copies of anything: each is its own class.
    Rows with a null id are their own class too.

    Every text that differs is signed once, however often it occurs. In a bucket each member is
    compared with the bucket's first member. Only buckets that still hold several classes need
    more: there, members of different classes are compared, once per pair, unless their distances
    to the first member differ by more than the threshold allows (Jaccard distance obeys the
    triangle inequality) or their sketches differ in more registers than those of linked texts do.
    """
    spark = docs.sparkSession
    signed = sign_documents(docs, doc_id, text)
    path = work_path(spark, "signatures")
    signed.write.parquet(path)
    signed = spark.read.schema(signed.schema).parquet(path)

    filled = signed.where(F.col("bands").isNotNull() & F.col("id").isNotNull())
    firsts = filled.groupBy("content").agg(
        F.min("id").alias("first"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    members = firsts.select("first", F.posexplode("bands").alias("band", "bucket")).select(
        F.xxhash64("band", "bucket").alias("bucket"), "first"
    )
    pivots = members.groupBy("bucket").agg(F.min("first").alias("pivot"), F.max("first").alias("last"))
    shared = checkpoint_reliably(
        members.join(pivots.where("pivot < last").select("bucket", "pivot"), "bucket")
    )

    def pair(a: Column | str, b: Column | str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    stars = shared.where("first != pivot").select(*pair("first", "pivot")).distinct()
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(
        shared.select(F.col("first").alias("id")).distinct(), "id", "left_semi"
    )
    sets_path = work_path(spark, "shingle-sets")
    shingle_sets(texts).write.parquet(sets_path)
    sets = spark.read.schema(f"id {dict(texts.dtypes)['id']}, elements array<bigint>").parquet(sets_path)
    compared = checkpoint_reliably(verified(stars, sets))
    links = compared.where(F.col("similarity") >= SIMILARITY)
    roots = components(links)

    more = checkpoint_reliably(_links_across_classes(shared, compared, roots, firsts, sets))
    if not more.isEmpty():
        roots = components(links.select("a", "b").union(more.select("a", "b")))

    root_of = firsts.select("content", "first").join(
        roots.select(F.col("id").alias("first"), "root"), "first", "left"
    ).select("content", F.coalesce("root", "first").alias("class_id"))
    classes = signed.join(root_of, "content", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("bands").isNotNull() & F.col("id").isNotNull(), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
    )
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return classes.join(sizes, "class_id", "left").select(
        "doc_id", "class_id",
        F.when(F.col("class_id").isNull(), 1).otherwise(F.col("class_size")).cast("long").alias("class_size"),
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def _links_across_classes(
    shared: DataFrame, compared: DataFrame, roots: DataFrame, firsts: DataFrame, sets: DataFrame
) -> DataFrame:
    """Similar pairs of one bucket that lie in different classes.

    The exact comparison is part of the join, so that only links leave it.
    """
    distances = compared.select(
        F.col("a").alias("pivot"), F.col("b").alias("first"), (1 - F.col("similarity")).alias("distance")
    )
    placed = (
        shared.join(distances, ["pivot", "first"], "left")
        .join(roots.select(F.col("id").alias("first"), "root"), "first", "left")
        .select("bucket", "first", F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("root", "first").alias("root"))
    )
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = checkpoint_reliably(placed.join(mixed.select("bucket"), "bucket", "left_semi"))
    # A pair that shares several buckets is compared in the smallest of them only.
    buckets = placed.groupBy("first").agg(F.collect_set("bucket").alias("buckets"))  # one per band at most
    traits = buckets.join(firsts.select("first", "sketch"), "first").join(sets.withColumnRenamed("id", "first"), "first")
    placed = placed.join(traits, "first")
    left, right = placed.alias("l"), placed.alias("r")
    return (
        left.join(right, F.col("l.bucket") == F.col("r.bucket"))
        .where("l.first < r.first and l.root != r.root")
        .where(F.abs(F.col("l.distance") - F.col("r.distance")) <= 1 - SIMILARITY + 1e-9)
        .where(sketch_difference("l.sketch", "r.sketch") <= MOST_DIFFERENT)
        .where(F.array_min(F.array_intersect("l.buckets", "r.buckets")) == F.col("l.bucket"))
        .where(similarity("l.elements", "r.elements") >= SIMILARITY)
        .select(F.col("l.first").alias("a"), F.col("r.first").alias("b"))
    )
