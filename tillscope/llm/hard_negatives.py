"""Hard negatives for contrastive training of an embedding model.

For an anchor and one of its positives, good negatives score nearly as high as the positive, but not
higher. The windows of one anchor's positives overlap, so the upper limits of all its positives cut
the scores into slots. Every block of rows keeps the best few of each slot; since a window holds all
slots below its limit down to a floor, joining the slots in falling order answers every window from
that one small list.

Anchors meet all rows in blocks: a task scores one block of anchors against one block of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import checkpoint_reliably

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this percentage of the positive's score, and at most the other one.
LOW_PERCENT = 80
HIGH_PERCENT = 100

ROWS_AT_ONCE = 1 << 13
ANCHORS_AT_ONCE = 1 << 12
#: Anchors scored at once inside a task.
_STRIP = 1 << 9

_FOUND = "slot long, score long, id long"


def usable_vectors(vectors: DataFrame, vec_id: str, label: str, vector: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (doubles) of the rows that take part.

    Left out are rows with a null id, label or vector, with a null or non-finite component, or so
    long that a score might not fit in 64 bits.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x * (SCALE * SCALE))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (length < 2.0**62))


def whole_numbers(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """One line per vector, each component the floor of ``SCALE`` times it; short ones end in zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy())
    return matrix


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all lines of ``a`` with all lines of ``b``."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2.0**53:  # every partial sum is exact in a double
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def leading(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, the first place first among equal ones."""
    places = np.arange(len(scores))
    if len(scores) > count:
        last = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > last)
        places = np.concatenate([above, np.flatnonzero(scores == last)[: count - len(above)]])
    return places[np.lexsort((places, -scores[places]))]


def positives_of(scores: np.ndarray, same: np.ndarray, _: None) -> Iterator[tuple[int, np.ndarray]]:
    """The best rows of the anchor's own label, as one slot."""
    rows = np.flatnonzero(same)
    yield 0, rows[leading(scores[rows], POSITIVES)]


def negatives_of(scores: np.ndarray, same: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each slot's best rows of other labels. A slot ends at one of the limits and starts above the next."""
    ends = np.unique(HIGH_PERCENT * limits // 100)
    rows = np.flatnonzero(~same & (scores <= ends[-1]) & (100 * scores >= LOW_PERCENT * limits.min()))
    slots = np.searchsorted(ends, scores[rows])
    for slot in np.unique(slots):
        inside = rows[slots == slot]
        yield int(ends[slot]), inside[leading(scores[inside], NEGATIVES)]


def search(rows: DataFrame, anchors: DataFrame, pick, rows_at_once: int, anchors_at_once: int) -> DataFrame:
    """``anchor`` with the ``slot``, ``score`` and ``id`` of the rows that ``pick`` takes in each block.

    Anchors have ``limits``, the scores of their positives, or null.
    """
    row_blocks = max(1, math.ceil(rows.count() / rows_at_once))
    anchor_blocks = max(1, math.ceil(anchors.count() / anchors_at_once))

    def spread(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        )

    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((0, 4), dtype=np.int64)]
        if len(anchors) and len(rows):
            rows = rows.sort_by("id")  # so that the first of equal scores has the smallest id
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (anchors, rows))
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            right = whole_numbers(rows.column("vector"), width)
            for start in range(0, len(anchors), _STRIP):
                strip = anchors.slice(start, _STRIP)
                products = inner_products(whole_numbers(strip.column("vector"), width), right)
                keys = zip(strip.column("id").to_pylist(), strip.column("label").to_pylist(), strip.column("limits").to_pylist())
                for scores, (anchor, label, limits) in zip(products, keys):
                    others = np.flatnonzero(ids != anchor)
                    for slot, places in pick(scores[others], labels[others] == label, limits and np.array(limits)):
                        places = others[places]
                        n = len(places)
                        found.append(np.stack([np.full(n, anchor), np.full(n, slot), scores[places], ids[places]], axis=1))
        columns = np.concatenate(found).T
        return pa.table(dict(zip(("anchor", "slot", "score", "id"), map(pa.array, columns))))

    left = spread(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = spread(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    keys = ("row_block", "anchor_block")
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, f"anchor long, {_FOUND}")


def best_of(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of every anchor's slot. Spark drops most others before it shuffles."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    rows_at_once: int = ROWS_AT_ONCE,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """The best negatives for each anchor and positive.

    Scores are inner products of the components scaled to whole numbers; higher ones come first,
    then smaller ids. An anchor's positives are the five best other rows of its label; the negatives
    for a positive are the five best rows of other labels that score 80 to 100 % of it. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Anchors without positives and positives without negatives have no rows.

    ``is_anchor`` is a condition on the columns of ``vectors``. Rows that cannot be scored take no
    part (see :func:`usable_vectors`); a vector that is shorter than another counts as ending in
    zeros. Of several rows with one anchor's id, the one with the smallest label and vector is the
    anchor; as positives and negatives of others, repeated rows count one by one.
    """
    rows = usable_vectors(vectors, vec_id, label, vector)
    first = F.min(F.struct("label", "vector")).alias("first")
    anchors = usable_vectors(vectors.where(is_anchor), vec_id, label, vector).groupBy("id").agg(first).select("id", "first.*")

    blocks = (rows_at_once, anchors_at_once)
    no_limits = anchors.withColumn("limits", F.lit(None).cast("array<long>"))
    positives = checkpoint_reliably(best_of(search(rows, no_limits, positives_of, *blocks), POSITIVES))
    limits = positives.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("limits"))
    slots = best_of(search(rows, anchors.join(limits, "id"), negatives_of, *blocks), NEGATIVES)

    falling = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id")))
    merged = slots.groupBy("anchor").agg(falling.alias("negatives"))
    positive = F.col("score")

    def fits(negative: Column) -> Column:
        hundredfold = -100 * negative["minus"]
        return (hundredfold >= LOW_PERCENT * positive) & (hundredfold <= HIGH_PERCENT * positive)

    return (
        positives.join(merged, "anchor")
        .select("anchor", "id", "score", F.posexplode(F.slice(F.filter("negatives", fits), 1, NEGATIVES)).alias("place", "negative"))
        .select(
            F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("place") + 1).alias("rank"),
            F.col("negative.id").alias("negative_id"), positive.alias("positive_score"),
            (-F.col("negative.minus")).alias("negative_score"),
        )
    )
