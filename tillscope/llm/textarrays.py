"""Numpy helpers over Arrow text columns.

The texts of a batch are handled as one array of UTF-8 bytes with the offset of each text, so
that words, lines and windows of many documents are found and hashed without a Python object per
word. Batches are cut into slices of half a megabyte (never inside a text), which bounds memory.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
#: Windows hashed at once, which bounds the memory for long inputs.
WINDOWS_AT_ONCE = 1 << 17

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for positions 0 to n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, 1 << 16)
        for base, target in ((_BASE, "_powers"), (_BASE_INVERSE, "_inverses")):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[target] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """The function for ``mapInArrow``, which gives freed memory back when its task ends.

    Python workers outlive their tasks, and their allocators keep what was freed. An executor has
    more workers than tasks at a time, so the idle ones would hold as much as those at work.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return run


def release_memory() -> None:
    """Return freed memory of Arrow and of the C library to the operating system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each, at least one row."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts back to back, and n + 1 offsets; a null text counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross texts."""
    word = ~IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    starts, ends = offsets[:-1], offsets[1:] - 1
    starts, ends = starts[starts < len(data)], ends[ends >= 0]
    first[starts] = word[starts]
    last[ends] = word[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the slices ``values[start:end]``; the spans may overlap.

    ``values`` holds bytes or 64-bit codes. Equal slices get equal hashes wherever they stand.
    """
    powers, inverses = _power_tables(len(values))
    codes = _BYTE_CODES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(codes * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """:func:`hash_spans` of every run of ``size`` bytes, by its first byte."""
    hashes = np.empty(max(0, len(data) - size + 1), dtype=np.uint64)
    powers, inverses = _power_tables(WINDOWS_AT_ONCE + size)
    for start in range(0, len(hashes), WINDOWS_AT_ONCE):
        block = data[start : start + WINDOWS_AT_ONCE + size - 1]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[block] * powers[: len(block)], out=sums[1:])
        found = sums[size:] - sums[:-size]
        found *= inverses[: len(found)]
        found += np.uint64(size)
        hashes[start : start + len(found)] = mix(found)
    return hashes


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def word_windows(
    words: np.ndarray, word_offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of every run of ``size`` words within one text."""
    counts = np.diff(word_offsets)
    texts = np.repeat(np.arange(len(counts)), counts)
    starts = np.flatnonzero(np.arange(len(words)) + size <= word_offsets[1:][texts])
    return starts, texts[starts]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    more, again = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:]] = same
    more[order[1:]] = same
    more[order[:-1]] |= same
    return more, again


def text_column(batch: pa.RecordBatch, path: Iterable[str]) -> pa.Array:
    """A column of the batch, or a field of a struct column, as one array."""
    names = list(path)
    column = batch.column(names[0])
    for name in names[1:]:
        column = pc.struct_field(column, name)
    return column


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The slices ``values[offsets[i]:offsets[i + 1]]`` of all ``picks``, back to back."""
    starts = offsets[picks]
    lengths = offsets[picks + 1] - starts
    ends = np.cumsum(lengths)
    if not len(ends):
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class LongTable:
    """Hash table from non-negative 64-bit keys to 64-bit values, looked up by whole arrays."""

    def __init__(self, missing: int, bits: int = 16):
        self.missing, self.count = missing, 0
        self.keys = np.full(1 << bits, -1)
        self.values = np.full(1 << bits, missing)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        bits = len(self.keys).bit_length() - 1
        return (keys.astype(np.uint64) * np.uint64(_BASE) >> np.uint64(64 - bits)).astype(np.int64)

    def insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table does not hold yet."""
        self.count += len(keys)
        if 3 * self.count > len(self.keys):
            held = self.keys >= 0
            keys = np.concatenate([self.keys[held], keys])
            values = np.concatenate([self.values[held], values])
            bits = (4 * self.count).bit_length()
            self.keys, self.values = np.full(1 << bits, -1), np.full(1 << bits, self.missing)
        slots = self._slots(keys)
        while len(keys):  # linear probing, one step for all keys that found their slot taken
            free = np.flatnonzero(self.keys[slots] < 0)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            left = np.ones(len(keys), dtype=bool)
            left[placed] = False
            keys, values, slots = keys[left], values[left], slots[left] + 1 & len(self.keys) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key, or ``missing``."""
        slots = self._slots(keys)
        found = self.keys[slots]
        probing = np.flatnonzero((found != keys) & (found >= 0))
        while len(probing):
            slots[probing] = slots[probing] + 1 & len(self.keys) - 1
            found = self.keys[slots[probing]]
            probing = probing[(found != keys[probing]) & (found >= 0)]
        return np.where(self.keys[slots] == keys, self.values[slots], self.missing)
