"""Near copies by SimHash fingerprints, linked through vantage-point trees.

Each text gets a 64-bit fingerprint of its three-word shingles. Fingerprints that differ in few
bits are found by their Hamming distances to vantage points: a ball around a vantage point parts
the fingerprints into near and far ones, and by the triangle inequality only those close to the
ball's edge can have partners on the other side. The top of the tree is fitted on a small sample
and deals all fingerprints to shards; inside a shard the tree grows until few fingerprints are
left, which are compared directly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.near_copies import components
from tillscope.session import work_path

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 2
#: Fingerprints that live in one shard. Each level of shards sends about a fifth of the
#: fingerprints to both sides, so raise this with the memory of a task rather than add levels.
SHARD_SIZE = 1 << 16
#: Fingerprints per shard in the sample that the tree's top is fitted on.
SAMPLE_PER_SHARD = 64
LEAF_SIZE = 64
#: Vantage points tried for each split.
CANDIDATES = 8
#: A fingerprint is frequent if more than this share of all texts has it.
FREQUENT = 1e-3

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 1 << 15


def fingerprint(text: str | None) -> int:
    """Bit i is set if it is set in over half of the shingles' 64-bit hashes.

    A to Z count as lower case; repeated shingles count each time. A text of one or two words is
    one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    size = min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - size + 1]
    ends = ends[size - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for a in range(0, len(starts), _BLOCK):
        spans = zip(starts[a : a + _BLOCK].tolist(), ends[a : a + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(a ^ b)


def split_ball(prints: np.ndarray, most: int) -> tuple[np.uint64, int]:
    """A vantage point and radius that part two or more distinct fingerprints.

    Of several candidates, each with the two radii nearest to the middle, the one is taken that
    leaves the fewest fingerprints near the edge for the size of its smaller side.
    """
    best = (math.inf, prints[0], 0)
    for point in prints[np.linspace(0, len(prints) - 1, CANDIDATES).astype(np.int64)]:
        counts = np.bincount(distance(prints, point), minlength=65)
        inside = np.cumsum(counts)
        middle = int(np.searchsorted(inside, len(prints) / 2))
        for radius in range(max(0, middle - 1), middle + 1):
            smaller = min(inside[radius], len(prints) - inside[radius])
            edge = counts[max(0, radius - most + 1) : radius + most + 1].sum()
            if smaller and edge / smaller < best[0]:
                best = (edge / smaller, point, radius)
    return best[1], best[2]


def part(
    point: np.uint64, radius: int, homes: np.ndarray, guests: np.ndarray, most: int
) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Homes and guests of the near side of a ball, and those of its far side.

    Of two partners on different sides, the near one visits the far side, so that each pair meets
    once. Guests go wherever they can have partners.
    """
    at, guest_at = distance(homes, point), distance(guests, point)
    near = at <= radius
    crossing = np.concatenate([homes[near & (at > radius - most)], guests[guest_at > radius - most]])
    return (homes[near], guests[guest_at <= radius + most]), (homes[~near], crossing)


def fit_tree(sample: np.ndarray, shards: int, most: int = MOST_BITS) -> list | int:
    """Nested ``[point, radius, near, far]`` with shard numbers as leaves, balanced on the sample."""
    numbers = iter(range(shards))

    def grow(prints: np.ndarray, leaves: int) -> list | int:
        if leaves < 2 or len(prints) < 2:
            return next(numbers)
        point, radius = split_ball(prints, most)
        near = distance(prints, point) <= radius
        inner = min(max(round(leaves * near.mean()), 1), leaves - 1)
        return [point, radius, grow(prints[near], inner), grow(prints[~near], leaves - inner)]

    return grow(np.unique(sample), shards)


def deal(
    tree: list | int, prints: np.ndarray, most: int = MOST_BITS
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each shard with the fingerprints that live there and those that visit."""
    pending = [(tree, prints, prints[:0])]
    while pending:
        node, homes, guests = pending.pop()
        if not isinstance(node, list):
            yield node, homes, guests
            continue
        point, radius, *children = node
        pending.extend((child, *side) for child, side in zip(children, part(point, radius, homes, guests, most)))


def close_pairs(
    homes: np.ndarray, guests: np.ndarray, most: int = MOST_BITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs at most ``most`` bits apart, both at home or one of them visiting, in blocks.

    ``homes`` are distinct.
    """
    pending = [(homes, guests)]
    while pending:
        homes, guests = pending.pop()
        if len(homes) > LEAF_SIZE:
            pending.extend(part(*split_ball(homes, most), homes, guests, most))
            continue
        for start in range(0, len(guests), _BLOCK):
            some = guests[start : start + _BLOCK]
            i, j = np.nonzero(distance(some[:, None], homes) <= most)
            yield some[i], homes[j]
        i, j = np.nonzero(np.triu(distance(homes[:, None], homes) <= most, 1))
        yield homes[i], homes[j]


def star_links(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Every fingerprint in the pairs, linked to one centre of all that the pairs connect with it."""
    above: dict[int, int] = {}

    def centre(x: int) -> int:
        while (y := above.setdefault(x, x)) != x:
            above[x] = above[y]
            x = y
        return x

    for a, b in pairs:
        for x, y in zip(a.tolist(), b.tolist()):
            above[centre(x)] = centre(y)
    return [(x, centre(x)) for x in list(above) if centre(x) != x]


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py()) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(sign, f"doc_id {dict(docs.dtypes)['doc_id']}, fingerprint long")


def link_fingerprints(prints: DataFrame, shard_size: int = SHARD_SIZE, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values close to each other.

    Every pair at most ``most`` bits apart is found. What a shard's pairs connect leaves it as a star,
    so that there are fewer links than fingerprints and no long chains of them. The driver holds a sample of ``SAMPLE_PER_SHARD`` fingerprints for each shard.
    """
    shards = max(1, math.ceil(prints.count() / shard_size))
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_SHARD * shards).collect() if shards > 1 else []
    tree = fit_tree(np.array([r.fingerprint for r in sample], dtype=np.int64).view(np.uint64), shards, most)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for shard, homes, guests in deal(tree, values, most):
                both = np.concatenate([homes, guests]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(both), shard, dtype=np.int32)), pa.array(both), pa.array(np.arange(len(both)) < len(homes))],
                    names=["shard", "fingerprint", "home"],
                )

    def match(table: pa.Table) -> pa.Table:
        values, home = table.column("fingerprint").to_numpy().view(np.uint64), table.column("home").to_numpy()
        links = np.array(star_links(close_pairs(values[home], values[~home], most)), dtype=np.uint64)
        a, b = links.reshape(-1, 2).view(np.int64).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    dealt = prints.select("fingerprint").mapInArrow(send, "shard int, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(match, "a long, b long")


def group_fingerprints(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shard_size: int = SHARD_SIZE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in two bits at most are linked, and a chain of links makes a
    component, named by its smallest id. Texts without words share fingerprint zero and are linked
    like any others. Rows with a null id belong to the component of their fingerprint; a component
    without any id has a null ``component_id``. Rows that repeat an id are judged one by one.
    """
    spark = docs.sparkSession
    signed = fingerprint_documents(docs, doc_id, text)
    path = work_path(spark, "fingerprints")
    signed.write.parquet(path)
    signed = spark.read.schema(signed.schema).parquet(path)

    counted_path = work_path(spark, "distinct-fingerprints")
    counted = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    counted.write.parquet(counted_path)
    counted = spark.read.schema(counted.schema).parquet(counted_path)

    # Nodes are ordered by their smallest document, so that a component's root is its name.
    node = F.struct(F.col("first").isNull().alias("no_id"), "first", "fingerprint")
    nodes = counted.select("fingerprint", node.alias("node"))
    links = (
        link_fingerprints(counted, shard_size)
        .join(nodes.toDF("a", "a_node"), "a").join(nodes.toDF("b", "b_node"), "b")
        .select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    )
    roots = components(links).select(F.col("id.fingerprint").alias("fingerprint"), F.col("root.first").alias("root"), F.lit(True).alias("linked"))
    named = counted.join(roots, "fingerprint", "left").select(
        "fingerprint", "n", F.when(F.col("linked"), F.col("root")).otherwise(F.col("first")).alias("component_id")
    )
    # The few fingerprints that very many texts share (under 1 / FREQUENT of them) are broadcast.
    often = F.col("n") > FREQUENT * (counted.agg(F.sum("n")).first()[0] or 0)
    frequent = F.broadcast(named.where(often).drop("n"))
    placed = signed.join(frequent, "fingerprint").unionByName(
        signed.join(frequent, "fingerprint", "left_anti").join(named.where(~often).drop("n"), "fingerprint")
    )
    return placed.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
