"""Mined negatives against a plain search over all scores."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, slot int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 6))
    vectors = (centres[rng.integers(0, 12, 400)] + 0.2 * rng.normal(size=(400, 6))).round(1).astype(np.float32)
    vectors[100:200] = vectors[100]  # one vector that very many rows share
    labels = rng.integers(0, 3, 400).tolist()
    made = [(i, v.tolist(), label, "x", 1) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [None, [None] * 6, [math.nan] + [0.0] * 5, [math.inf] * 6, [1e30] * 6]
    made += [(400 + i, v, 1, None, None) for i, v in enumerate(odd)]
    made += [(410, vectors[0].tolist(), None, "x", 1), (None, vectors[0].tolist(), 1, "x", 1), (420, [], 1, "x", 1), (430, [1.0, 2.0], 2, "x", 1)]
    return made


def plain_negatives(rows: list[tuple], is_anchor) -> list[tuple]:
    vectors, label = {}, {}
    for i, v, of, *_ in rows:
        if i is not None and v is not None and of is not None and all(x is not None and abs(x) < 1e6 for x in v):
            vectors[i] = np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(np.int64)
            label[i] = of
    found = []
    for anchor in filter(is_anchor, vectors):
        sides = defaultdict(list)
        for minus, i in sorted((-int(vectors[anchor] @ v), i) for i, v in vectors.items() if i != anchor):
            sides[label[i] == label[anchor]].append((-minus, i))
        for positive, i in sides[True][:5]:
            fits = [(s, j) for s, j in sides[False] if 80 * positive <= 100 * s <= 100 * positive][:5]
            found += [(anchor, i, rank, j, positive, s) for rank, (s, j) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(1 << 13, 1 << 12), (50, 7)])
def test_negatives_equal_a_plain_search(spark, rows, sizes):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0, rows_at_once=sizes[0], anchors_at_once=sizes[1])
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_scores_stay_exact_beyond_doubles():
    a = np.array([[2.0**30, 1.0], [3.0, 5.0]])
    assert hard_negatives.inner_products(a, a).tolist() == [[2**60 + 1, 3 * 2**30 + 5], [3 * 2**30 + 5, 34]]


def test_repeated_ids_and_empty_tables(spark):
    rows = [(10, [1.0], 2, "", 0), (10, [1.0], 1, "", 0), (3, [1.0], 1, "", 0), (3, [1.0], 1, "", 0), (4, [0.9], 2, "", 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 10).collect()
    assert sorted(map(tuple, got)) == [(10, 3, 1, 4, 65536, 230 * 256)] * 2
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 10).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 99).count() == 0
