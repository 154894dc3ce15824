"""Periodic runs against a search over all periods."""

from __future__ import annotations

import random

import numpy as np
import plain
import pyarrow as pa

from tillscope.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        start = 0
        for i in range(n - q + 1):
            if i == n - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(24, 3 * q):
                    found.setdefault((start, length), q)
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def test_runs_of_made_up_sequences():
    rng = random.Random(11)
    total = 0
    for _ in range(600):
        letters, words = rng.choice([1, 2, 2, 3, 5]), []
        for _ in range(rng.randint(1, 6)):
            root = [rng.randrange(letters) for _ in range(rng.randint(1, 24))]
            if rng.random() < 0.4:  # a root that nearly has a period of its own
                root = root[:3] * rng.randint(2, 8) + root[: rng.randint(0, 4)]
            words += root * rng.randint(1, 5) + root[: rng.randint(0, len(root))]
        codes = pa.array(words, pa.int64()).dictionary_encode().indices.to_numpy()
        want = plain_runs(words)
        assert [tuple(run) for run in periodic_runs.find_runs(codes).tolist()] == want
        total += len(want)
    assert total > 500


def test_next_larger_value_in_a_slice():
    rng = np.random.default_rng(2)
    values = rng.permutation(500)
    low = rng.integers(0, 500, 300)
    high, bound = rng.integers(low, 501), rng.integers(0, 501, 300)
    got = periodic_runs.WaveletTree(values).successor(low, high, bound, 500)
    want = [min([v for v in values[a:b] if v >= x], default=500) for a, b, x in zip(low, high, bound)]
    assert got.tolist() == want


def test_collapsed_documents(spark, docs, rows):
    extra = [(9001, "a b c\t" * 9 + "end " + "x " * 30, *[None] * 6), (9001, "again", *[None] * 6), (None, "é " * 24, *[None] * 6)]
    more = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    got = sorted((str(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.collapse_runs(more).collect())
    want = []
    for doc_id, text, *_ in rows + extra:
        words = plain.WORD.findall(text or "")
        runs = plain_runs(words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        want.append((str(doc_id), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(want)
    assert ("9001", [(0, 27, 3), (28, 30, 1)], "a b c end x") in got


def test_long_texts_and_empty_tables(no_docs):
    runs, kept = periodic_runs.split_runs("one two three four five " * 60_000)
    assert (runs.tolist(), kept) == ([[0, 300_000, 5]], b"one two three four five")
    assert periodic_runs.collapse_runs(no_docs).count() == 0
