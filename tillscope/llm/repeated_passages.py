"""Removing passages that repeat across documents, after prefix-free parsing.

Every string of 50 bytes holds a trigger: the 24-byte string inside it with the smallest rolling
hash. Consecutive 50-byte strings with the same trigger form a phrase, so texts that share a
passage are parsed alike inside it. Documents lie in blocks in order of id. The dictionary of
phrases is ordered by trigger, in ranges that each have one owner, which tells every block which
of its phrases occur in an earlier block. Only where one trigger stands in different phrases, at
the edges of shared passages, are single 50-byte strings put in order in the same way.

Strings are ordered by their 64-bit hash instead of their bytes: the operator asks only which
strings are equal, and equal strings are neighbours in either order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.textarrays import hash_windows, mix, text_bytes

SIZE = 50
TRIGGER = 24
BLOCK_BYTES = 2 << 20
#: An owner answers its keys in so many parts, which bounds the memory for sorting them.
OWNER_PARTS = 8
#: Stands for the phrases of a trigger that has several in one block.
SEVERAL = np.uint64(0)

MESSAGE = "block int, owner int, step int, keys binary, values binary"


class Phrases:
    """The 50-byte strings of a block's texts and the phrases they form."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        lengths = np.diff(self.offsets)
        counts = np.maximum(lengths - SIZE + 1, 0)
        place = np.uint32 if len(self.data) < 1 << 32 else np.int64
        self.doc = np.repeat(np.arange(len(lengths), dtype=place), counts)
        inside = np.zeros(len(self.data) + 1, dtype=np.int8)  # a text under 50 bytes has no start
        some = counts > 0
        inside[self.offsets[:-1][some]] += 1
        inside[(self.offsets[:-1] + counts)[some]] -= 1
        self.at = np.flatnonzero(np.cumsum(inside, dtype=np.int8)).astype(place)
        self.strings = hash_windows(self.data, SIZE)[self.at]
        smallest = hash_windows(self.data, TRIGGER)
        width = 1
        while 2 * width <= SIZE - TRIGGER + 1:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        rest = SIZE - TRIGGER + 1 - width
        triggers = np.minimum(smallest[: len(smallest) - rest], smallest[rest:])[self.at]
        del smallest, inside
        new = np.ones(len(triggers), dtype=bool)
        new[1:] = (triggers[1:] != triggers[:-1]) | (self.doc[1:] != self.doc[:-1])
        self.starts = np.flatnonzero(new)
        self.lengths = np.diff(self.starts, append=len(new))
        self.triggers = triggers[self.starts]
        sums = np.add.reduceat(self.strings, self.starts) if len(new) else self.strings
        self.phrases = mix(sums + self.lengths.astype(np.uint64)) | np.uint64(1)

    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """The block's triggers in order, each with its phrase or ``SEVERAL``."""
        order = np.argsort(self.triggers, kind="stable")
        keys, phrases = self.triggers[order], self.phrases[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
        if not len(keys):
            return keys, phrases
        low, high = np.minimum.reduceat(phrases, starts), np.maximum.reduceat(phrases, starts)
        return keys[starts], np.where(low == high, low, SEVERAL)

    def strings_of(self, chosen: np.ndarray) -> np.ndarray:
        """Places (in ``strings``) of all 50-byte strings in the chosen phrases."""
        return np.flatnonzero(np.repeat(chosen, self.lengths))

    def earlier_here(self) -> np.ndarray:
        """Places of strings that an earlier document of the block holds too."""
        order = np.argsort(self.triggers, kind="stable")
        keys = self.triggers[order]
        same = keys[1:] == keys[:-1]
        shared = np.zeros(len(keys), dtype=bool)
        shared[order[1:]] |= same
        shared[order[:-1]] |= same
        places = self.strings_of(shared)
        _, first, which = np.unique(self.strings[places], return_index=True, return_inverse=True)
        return places[self.doc[places[first]][which] < self.doc[places]]


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys as steps, the first bytes of all steps first: most of those are zero and compress."""
    return np.diff(keys, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The keys that :func:`pack_sorted` got."""
    steps = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T.copy().view(">u8").ravel()
    return np.cumsum(steps.astype(np.uint64), dtype=np.uint64)


def _send(block: int, step: int, owners: int, keys: np.ndarray, values: np.ndarray) -> list[dict]:
    """One message per owner; ``keys`` are in order and every owner has one range of them."""
    owner = (keys >> np.uint64(40)).astype(np.int64) * owners >> 24
    bounds = np.searchsorted(owner, np.arange(owners + 1))
    return [
        {"block": block, "owner": o, "step": step, "keys": pack_sorted(keys[a:b]), "values": values[a:b].tobytes()}
        for o, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
        if b > a
    ]


def _judge(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What is known of each key, in order of block.

    1: the same value came from an earlier block. 2: the key has different values.
    """
    order = np.lexsort((values, keys))  # stable: equal entries stay in order of block
    k, v = keys[order], values[order]
    same_key = np.append(False, k[1:] == k[:-1])
    seen = same_key & np.append(False, v[1:] == v[:-1]) & (v != SEVERAL)
    starts = np.flatnonzero(~same_key)
    sizes = np.diff(starts, append=len(k))
    differ = (np.maximum.reduceat(v, starts) != np.minimum.reduceat(v, starts)) | (np.minimum.reduceat(v, starts) == SEVERAL)
    flags = np.zeros(len(k), dtype=np.uint8)
    flags[order] = seen + 2 * np.repeat(differ & (sizes > 1), sizes)
    return flags


def _answer(table: pa.Table) -> pa.Table:
    """What an owner finds for each key of each block, one part of its range of keys after the other."""
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    keys = [unpack_sorted(r.pop("keys")) for r in rows]
    values = [np.frombuffer(r.pop("values"), dtype=np.uint64) for r in rows]
    flags = [np.zeros(len(k), dtype=np.uint8) for k in keys]
    low, high = min(int(k[0]) for k in keys), max(int(k[-1]) for k in keys)
    edges = np.array([low + (high - low) * i // OWNER_PARTS for i in range(1, OWNER_PARTS)], dtype=np.uint64)
    bounds = [np.concatenate([[0], np.searchsorted(k, edges), [len(k)]]) for k in keys]
    for part in range(OWNER_PARTS):
        spans = [slice(b[part], b[part + 1]) for b in bounds]
        some = np.concatenate([k[span] for k, span in zip(keys, spans)])
        if len(some):
            found = _judge(some, np.concatenate([v[span] for v, span in zip(values, spans)]))
            ends = np.cumsum([span.stop - span.start for span in spans])
            for flag, span, piece in zip(flags, spans, np.split(found, ends[:-1])):
                flag[span] = piece
    return pa.Table.from_pylist(
        [{**r, "keys": None, "values": flag.tobytes()} for r, flag in zip(rows, flags)], schema=_MESSAGE_ARROW
    )


_MESSAGE_ARROW = pa.schema(
    [("block", pa.int32()), ("owner", pa.int32()), ("step", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())]
)


def _answers(table: pa.Table, step: int) -> np.ndarray:
    """An owner's answers for all keys that the block sent in one step."""
    rows = sorted((r for r in table.to_pylist() if r["step"] == step), key=lambda r: r["owner"])
    return np.frombuffer(b"".join(r["values"] for r in rows), dtype=np.uint8)


def into_blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents with the ``block`` of each, and the number of blocks.

    Blocks are ranges of ids with equal numbers of documents, ``block_bytes`` each on average.
    Null ids come last. The driver holds one bound per block.
    """
    from pyspark.ml.feature import Bucketizer  # here, because every task would load the whole package

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    if n == 1:
        return docs.select(F.lit(0).alias("block"), "doc_id", "text"), n
    shares = [i / n for i in range(1, n)]
    inner = docs.agg(F.percentile_approx("doc_id", shares, 100 * n)).first()[0] or [0]
    splits = [-math.inf, *sorted({float(x) + 0.5 for x in inner}), math.inf]
    placed = Bucketizer(splits=splits, inputCol="id", outputCol="range", handleInvalid="keep").transform(
        docs.withColumn("id", F.col("doc_id").cast("double"))
    )
    return placed.select(F.col("range").cast("int").alias("block"), "doc_id", "text"), n


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a 50-byte string that starts in a document of smaller id too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_bytes``. Strings are judged on the input and never cross documents; a null text counts
    as empty, and texts under 50 bytes stay whole. Ids are numbers; rows with a null id count as
    the last ones, in no order among each other.
    """
    blocks, n = into_blocks(docs, doc_id, text, block_bytes)
    owners = max(1, n // 4)
    grouped = blocks.groupBy("block")

    def ordered(table: pa.Table) -> tuple[int, pa.Table, Phrases]:
        table = table.sort_by("doc_id")
        return table.column("block")[0].as_py(), table, Phrases(table.column("text").combine_chunks())

    def send_phrases(table: pa.Table) -> pa.Table:
        block, _, own = ordered(table)
        return pa.Table.from_pylist(_send(block, 1, owners, *own.dictionary()), schema=_MESSAGE_ARROW)

    def phrase_answers(own: Phrases, answers: pa.Table) -> np.ndarray:
        keys, _ = own.dictionary()
        return _answers(answers, 1)[np.searchsorted(keys, own.triggers)]

    def send_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _MESSAGE_ARROW.empty_table()
        block, _, own = ordered(table)
        strings = np.unique(own.strings[own.strings_of(phrase_answers(own, answers) >= 2)])
        return pa.Table.from_pylist(_send(block, 2, owners, strings, np.ones_like(strings)), schema=_MESSAGE_ARROW)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, table, own = ordered(table)
        gone = [own.earlier_here()]
        if len(answers):
            found = phrase_answers(own, answers)
            gone.append(own.strings_of(found & 1 > 0))
            places = own.strings_of(found >= 2)
            strings, which = np.unique(own.strings[places], return_inverse=True)
            if len(strings):
                gone.append(places[_answers(answers, 2)[which] > 0])
        starts = own.at[np.concatenate(gone)]
        cover = np.zeros(len(own.data) + 1, dtype=np.int32)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + SIZE, -1)
        removed = np.cumsum(cover[:-1]) > 0
        texts, counts, spans = [], [], []
        for a, b in zip(own.offsets[:-1], own.offsets[1:]):
            part = removed[a:b]
            texts.append(own.data[a:b][~part].tobytes())
            counts.append(int(part.sum()))
            spans.append(int(np.count_nonzero(np.diff(part.astype(np.int8), prepend=0) > 0)))
        return pa.table(
            {
                "doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(own.offsets), pa.int64()),
                "n_removed": pa.array(counts, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept_bytes": pa.array(texts, pa.binary()),
            }
        )

    phrases = grouped.applyInArrow(send_phrases, MESSAGE).groupBy("owner").applyInArrow(_answer, MESSAGE)
    strings = grouped.cogroup(phrases.groupBy("block")).applyInArrow(send_strings, MESSAGE)
    answers = phrases.union(strings.groupBy("owner").applyInArrow(_answer, MESSAGE))
    id_type = dict(blocks.dtypes)["doc_id"]
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_bytes binary"
    )
