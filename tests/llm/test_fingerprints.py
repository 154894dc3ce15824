"""Fingerprint components against plain versions."""

from __future__ import annotations

import numpy as np
import plain
import xxhash

from tillscope.llm import fingerprints


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = plain.WORD.findall(lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], most: int = 2) -> dict[int, int]:
    name = dict.fromkeys(prints)
    for start in sorted(prints):
        pending = [start] if name[start] is None else []
        while pending:
            i = pending.pop()
            name[i] = start
            pending += [j for j in prints if name[j] is None and (prints[i] ^ prints[j]).bit_count() <= most]
    return name


def clustered_prints(rng: np.random.Generator) -> np.ndarray:
    """Random fingerprints, chains of small changes and one dense ball."""
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    chains = [values[:300]]
    for _ in range(4):
        chains.append(chains[-1] ^ rng.choice(bits, 300))
    return np.unique(np.concatenate([values, *chains, values[0] ^ bits, values[0] ^ bits ^ np.roll(bits, 1)]))


def test_every_close_pair_meets_once_in_some_shard():
    rng = np.random.default_rng(4)
    prints = clustered_prints(rng)
    i, j = np.nonzero(np.triu(fingerprints.distance(prints[:, None], prints) <= 2, 1))
    want = sorted(zip(prints[i].tolist(), prints[j].tolist()))
    for shards in (1, 2, 13):
        tree = fingerprints.fit_tree(rng.permutation(prints)[: 30 * shards], shards)
        dealt = list(fingerprints.deal(tree, prints))
        assert sorted(np.concatenate([homes for _, homes, _ in dealt])) == prints.tolist()
        found = [pair for _, homes, guests in dealt for ab in fingerprints.close_pairs(homes, guests) for pair in zip(*ab)]
        assert sorted(tuple(sorted(map(int, pair))) for pair in found) == want


def test_components_of_documents(docs, rows):
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    names = plain_components(prints)
    for shard_size in (1 << 16, 20):
        got = fingerprints.group_fingerprints(docs, shard_size=shard_size).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", names[i]) for i in prints}
        assert len(got) == len(rows)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "x y z"), (2, "x y z"), (None, "alone here now"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "key long, body string")
    got = fingerprints.group_fingerprints(docs, "key", "body").collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == sorted(
        [("None", "4"), ("4", "4"), ("4", "2"), ("2", "2"), ("None", "None"), ("None", "9"), ("9", "9")]
    )


def test_long_texts_and_empty_tables(no_docs):
    text = "The quick BROWN fox É " * 20_000
    assert fingerprints.fingerprint(text) == plain_fingerprint(text)
    assert fingerprints.group_fingerprints(no_docs).count() == 0
