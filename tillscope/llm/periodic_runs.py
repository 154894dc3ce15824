"""Periodic runs of words: stretches in which the same few words repeat again and again.

A run of period q holds a block of words, aligned to a power of two no longer than q (or of eight
words if q is shorter), that occurs again q words later. So each aligned block asks for its
occurrences in the window beside it. The occurrences of a block are neighbours in the suffix array,
and a wavelet tree over that array finds the next one from any place on. Occurrences in so short a
window lie at equal steps, which leaves few periods to try; each is checked by extending the match to
both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.textarrays import hash_spans, mix, slices

SHORTEST = 24
REPEATS = 3
#: Blocks of this many words, a third of the shortest run, serve all periods up to their width.
FIRST_LEVEL = 3
#: The shortest run, less one period, holds this many words: any run repeats a window as long.
SURE_LEVEL = 4
SURE_WINDOW = 1 << SURE_LEVEL

RUNS = "runs array<struct<start: long, length: long, period: long>>"


class WaveletTree:
    """The next larger value in any slice of an array, for many slices at once."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            is_zero = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(is_zero)]).astype(np.int32))
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many of ``values[low:high]`` are smaller than ``bound``."""
        low, high, count = low.copy(), high.copy(), np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[low], zeros[high]
            one = (bound >> bit & 1) == 1
            count += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with ``rank`` smaller ones in ``values[low:high]``."""
        low, high, rank, value = low.copy(), high.copy(), rank.copy(), np.zeros(len(low), dtype=np.int64)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank -= np.where(one, b - a, 0)
            value += one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return value

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray, beyond: int) -> np.ndarray:
        """The smallest of ``values[low:high]`` that is ``bound`` or more, else ``beyond``."""
        rank = self.count_below(low, high, bound)
        found = np.full(len(low), beyond, dtype=np.int64)
        some = rank < high - low
        found[some] = self.smallest(low[some], high[some], rank[some])
        return found


class Text:
    """Ranks of all windows of 1, 2, 4, ... words in a text."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.ranks = [codes.astype(np.int32)]
        self.all_differ = False

    def double(self) -> None:
        """Rank windows of twice the last width. A window that the text's end cuts equals no other."""
        width = 1 << (len(self.ranks) - 1)
        ranks = self.ranks[-1].astype(np.int64)
        after = np.zeros(self.n, dtype=np.int64)
        after[: self.n - width] = ranks[width:] + 1
        distinct, ranks = np.unique(ranks * (self.n + 1) + after, return_inverse=True)
        self.ranks.append(ranks.astype(np.int32))
        self.all_differ = len(distinct) == self.n

    def next_equal(self) -> np.ndarray:
        """How far from each window the next equal one of the last width is, or ``n``."""
        ranks = self.ranks[-1]
        order = np.argsort(ranks, kind="stable")
        same = ranks[order[1:]] == ranks[order[:-1]]
        ahead = np.full(self.n, self.n)
        ahead[order[:-1][same]] = np.diff(order)[same]
        return ahead

    def match_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (``a`` < ``b`` <= n)."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.ranks) - 1)):
            ranks = self.ranks[level]
            ahead = np.flatnonzero(b + length < self.n)
            equal = ahead[ranks[(a + length)[ahead]] == ranks[(b + length)[ahead]]]
            length[equal] += 1 << level
        return length

    def match_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b`` (``a`` < ``b``)."""
        length = np.zeros(len(a), dtype=np.int64)
        for level in reversed(range(len(self.ranks) - 1)):
            ranks, width = self.ranks[level], 1 << level
            room = np.flatnonzero(a - length >= width)
            equal = room[ranks[(a - length)[room] - width] == ranks[(b - length)[room] - width]]
            length[equal] += width
        return length


def candidates(text: Text, ahead: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Block starts and the periods that runs around them may have.

    ``ahead`` tells how far each window of ``SURE_WINDOW`` words is from its next copy. A run's first
    block has one of the run's windows on it or less than a window's width before it.
    """
    suffixes = np.argsort(text.ranks[-1]).astype(np.int64)
    tree = WaveletTree(suffixes)
    for level in range(FIRST_LEVEL, len(text.ranks) - 1):
        width = 1 << level
        if REPEATS * width > text.n:
            return
        close = np.append(0, np.cumsum(ahead < 2 * width))
        at = np.arange(0, text.n - 2 * width + 1, width)
        at = at[close[at + 1] > close[np.maximum(at + 1 - SURE_WINDOW, 0)]]
        if not len(at):
            continue
        in_order = text.ranks[level][suffixes]
        blocks = text.ranks[level][at]
        low, high = np.searchsorted(in_order, blocks), np.searchsorted(in_order, blocks, side="right")
        again = high - low > 1
        at, low, high = at[again], low[again], high[again]

        if level == FIRST_LEVEL:
            # If the block meets itself closer than the run's period, the run has that period too.
            first = tree.successor(low, high, at + 1, text.n)
            inside = first <= at + width
            yield at[inside], (first - at)[inside]
        first = tree.successor(low, high, at + width, text.n)
        inside = first < at + 2 * width
        at, low, high, first = at[inside], low[inside], high[inside], first[inside]
        yield at, first - at
        second = tree.successor(low, high, first + 1, text.n)
        inside = second < at + 2 * width
        at, low, high, first, second = at[inside], low[inside], high[inside], first[inside], second[inside]
        yield at, second - at
        third = tree.successor(low, high, second + 1, text.n)
        inside = third < at + 2 * width
        at, first, step = at[inside], first[inside], (second - first)[inside]
        # The block itself repeats every ``step`` words. Where that ends, on either side, shows by
        # how much the stretch around the first occurrence is shifted.
        end = at + text.match_after(at, at + step)
        start = at - text.match_before(at, at + step)
        yield at, first + text.match_after(first, first + step) - end
        yield at, first - text.match_before(first, first + step) - start


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, in order of start and period.

    ``codes`` number the words: equal words have equal numbers below the text's length. A run is at
    least ``SHORTEST`` words and ``REPEATS`` periods long, and longer ones do not keep its period.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    if len(codes) < SHORTEST:
        return none
    starts = np.arange(len(codes) - SURE_WINDOW + 1)
    windows = hash_spans(mix(codes.astype(np.uint64)), starts, starts + SURE_WINDOW)
    if len(np.unique(windows)) == len(windows):
        return none
    text = Text(codes)
    for _ in range(SURE_LEVEL):
        text.double()
    ahead = text.next_equal()
    if REPEATS * ahead.min() > text.n:
        return none
    while not text.all_differ:
        text.double()
    found = [none]
    for at, period in candidates(text, ahead):
        fits = (period > 0) & (at + period <= text.n)
        at, period = at[fits], period[fits]
        start = at - text.match_before(at, at + period)
        length = at + period + text.match_after(at, at + period) - start
        long = (length >= SHORTEST) & (length >= REPEATS * period)
        found.append(np.stack([start, length, period], axis=1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # A multiple of a run's period gives the same stretch again.
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else none


def repeats_of(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of the ``n`` words a run holds after its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def split_runs(text: str | None) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and its words without their repeats, joined by single spaces."""
    words = (text or "").encode().split()
    if len(words) < SHORTEST:
        return find_runs(np.zeros(0)), b" ".join(words)
    codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(codes)
    if len(runs):
        words = [word for word, gone in zip(words, repeats_of(runs, len(words)).tolist()) if not gone]
    return runs, b" ".join(words)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` and the ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0. A run is a longest stretch of words
    with one smallest period, at least 24 words and three periods long; ``runs`` holds its first
    word, length and period, in order of start and period. The collapsed text keeps the first period
    of every run and all words outside of runs, parted by single spaces. A null text counts as
    empty. Rows are judged one by one, whatever their ids.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for start, stop in slices(column):
                runs, kept = zip(*(split_runs(text.as_py()) for text in column[start:stop]))
                spans = pa.StructArray.from_arrays(
                    [pa.array(part) for part in np.concatenate(runs).T], names=["start", "length", "period"]
                )
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:stop], pa.ListArray.from_arrays(ends, spans), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"],
                )

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return docs.mapInArrow(collapse, f"doc_id {dict(docs.dtypes)['doc_id']}, {RUNS}, collapsed string")
