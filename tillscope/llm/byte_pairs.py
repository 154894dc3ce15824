"""Byte-level BPE encoding and decoding with a rank file.

The rank file gives every token's bytes; a token's rank is its id. A word starts as its single
bytes, and the adjacent pair whose joined bytes rank lowest is merged until no pair is a token.
The merges are folded over the distinct words of an Arrow batch at once, as arrays; a text's ids
are then put together from those of its words. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.llm.textarrays import LongTable, gather, slices, text_bytes, tidy

#: How the rank files split a text into words before merging. ``(?U)`` makes ``\s`` cover all
#: Unicode white space.
SPLIT_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

NO_TOKEN = 1 << 40


def read_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """Token bytes by id, and a hash table from pairs of ids to the id of their joined bytes."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.offsets = np.cumsum([0, *map(len, tokens)])
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = [
            (ranks[token[:i]] << 20 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        keys, merged = np.array(pairs, dtype=np.int64).T
        self.joined = LongTable(NO_TOKEN)
        self.joined.insert(keys, merged)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words back to back, and their offsets."""
        parts = [self._encode(*text_bytes(words[a:b])) for a, b in slices(words, 1 << 18)]
        counts = np.concatenate([np.zeros(1, dtype=np.int64), *(n for _, n in parts)])
        return np.concatenate([np.zeros(0, dtype=np.uint32), *(x for x, _ in parts)]), np.cumsum(counts)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words back to back, and their number by word."""
        ids, words = self.byte_ids[data], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        done_ids, done_words = [], []
        while len(ids):
            joined = np.full(len(ids), NO_TOKEN)
            inner = np.flatnonzero(words[1:] == words[:-1])
            joined[inner] = self.joined.find(ids[inner] << 20 | ids[inner + 1])
            starts = np.flatnonzero(np.diff(words, prepend=-1))
            best = np.repeat(np.minimum.reduceat(joined, starts), np.diff(starts, append=len(ids)))
            over = best == NO_TOKEN
            done_ids.append(ids[over])
            done_words.append(words[over])
            # All places of the best pair are merged; in a run like "aaa" every other one.
            at = np.flatnonzero((joined == best) & ~over)
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = best[at]
            over[at + 1] = True
            ids, words = ids[~over], words[~over]
        words = np.concatenate([*done_words, np.zeros(0, dtype=np.int64)])
        order = np.argsort(words, kind="stable")
        counts = np.bincount(words, minlength=len(offsets) - 1)
        ids = np.concatenate([*done_ids, np.zeros(0, dtype=np.int64)])[order]
        return ids.astype(np.uint32), counts


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a rank file, built once per Python process."""
    return Vocabulary(content)


def encode_texts(docs: DataFrame, ranks: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids``: all ids of the text as little-endian 32-bit integers.

    A null or empty text has no ids. Nothing is shuffled.
    """
    id_type = docs.select(doc_id).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks)
        for batch in batches:
            lists = batch.column("words")
            words = lists.flatten().dictionary_encode()
            picks = words.indices.to_numpy(zero_copy_only=False)
            ids, offsets = tokens.encode(words.dictionary)
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            texts = [
                gather(ids, offsets, picks[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary())], names=["doc_id", "token_ids"]
            )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), words.alias("words")).mapInArrow(
        tidy(encode), f"doc_id {id_type}, token_ids binary"
    )


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ``token_ids`` stand for; null ids give null."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks)
        for batch in batches:
            texts = [
                None if ids is None else gather(tokens.bytes, tokens.offsets, np.frombuffer(ids, dtype="<u4")).tobytes()
                for ids in batch.column("token_ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(tidy(decode), f"{schema}, decoded binary")
