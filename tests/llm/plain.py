"""Plain, slow versions of the corpus operators, for comparison on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def quality(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "base_failed": len(words) < 10 or 100 * len(covered) > 20 * len(words),
    }


def copies(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


def shingles(text: str | None) -> Counter:
    words = WORD.findall(text or "")
    if 0 < len(words) < 5:
        return Counter([tuple(words)])
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def near_classes(rows: list[tuple[int, str | None]], threshold: float = 0.8) -> dict[int, int]:
    bags = {i: shingles(t) for i, t in rows}
    holders = defaultdict(set)
    for i, bag in bags.items():
        for s in bag:
            holders[s].add(i)
    root = {i: i for i in bags}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, bag in bags.items():
        for j in {j for s in bag for j in holders[s] if j < i}:
            common = (bag & bags[j]).total()
            if common >= threshold * (bag.total() + bags[j].total() - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in bags}


def without_repeats(rows: list[tuple[int, str | None]], size: int = 50) -> dict[int, tuple]:
    """Per document: bytes, bytes removed, runs removed and the sha256 of what stays."""
    seen: set[bytes] = set()
    result = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [data[i : i + size] for i in range(len(data) - size + 1)]
        gone = bytearray(len(data))
        for i, w in enumerate(windows):
            if w in seen:
                gone[i : i + size] = b"\1" * size
        seen.update(windows)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        result[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result
