"""Token ids in directly addressable files.

Ids are stored as directly addressable codes. Every id is cut into chunks of eight bits. Level 0
holds the lowest chunk of every id, and one bit per id that says whether it goes on; level 1
holds the next chunk of those that do, and so on. A rank directory (number of set bits before
each block of 512) finds the chunk of any id on the next level, so one token is read without
decoding its neighbours. A file row is a segment of whole documents in id order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.llm.textarrays import gather


CHUNK_BITS = 8
BLOCK = 512
SEGMENT_IDS = 1 << 20

#: How the tokenizer splits a lower-case text into words; ``(?U)`` makes ``\s`` cover all
#: Unicode white space. Letters come first because most words are made of them.
WORD_PATTERN = r"(?U)\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+"
#: Texts with other characters than these may change under normalization, and texts with the
#: tokenizer's special strings hold tokens that are no words; both are encoded whole.
UNUSUAL = r"[^\x00-\u012F\u0131-\u02FF\u2010-\u2027\u2030-\u205E\u20AC]"
SPECIAL = ("<|startoftext|>", "<|endoftext|>")

SEGMENT = "first long, n_ids long, doc_ids array<{id}>, doc_sizes array<int>, levels array<struct<chunks: binary, more: binary, ranks: binary>>"


def words_of(text: Column) -> tuple[Column, Column]:
    """``words``, the lower-case words of a text in order, and ``whole``, the text itself if it
    must be encoded whole; one of the two is null."""
    text = F.coalesce(text, F.lit(""))
    unusual = text.rlike(UNUSUAL) | text.contains(SPECIAL[0]) | text.contains(SPECIAL[1])
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), F.lit(0))
    return F.when(~unusual, words).alias("words"), F.when(unusual, text).alias("whole")


@lru_cache(maxsize=2)
def load_tokenizer(content: str):
    """The tokenizer and which of its ids end a word, built once per Python process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = False
    ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    for token, at in tokenizer.get_vocab().items():
        ends[at] = token.endswith("</w>")
    return tokenizer, ends


@lru_cache(maxsize=2)
def load_word_tokenizer(content: str):
    """The tokenizer for words that are split and lower-case already: it only parts them at
    spaces, which takes less time than its own normalization and splitting pattern."""
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(content)
    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


def encode_words(words: pa.Array, content: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words back to back, and their offsets. Words are encoded 64 to a line."""
    tokenizer, ends = load_word_tokenizer(content), load_tokenizer(content)[1]
    words = words.to_pylist()
    lines = [" ".join(words[i : i + 64]) for i in range(0, len(words), 64)]
    encoded = [
        np.array(x.ids, dtype=np.uint32)
        for i in range(0, len(lines), 256)
        for x in tokenizer.encode_batch_fast(lines[i : i + 256], add_special_tokens=False)
    ]
    ids = np.concatenate([*encoded, np.zeros(0, dtype=np.uint32)])
    return ids, np.concatenate([[0], np.flatnonzero(ends[ids]) + 1])


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and token ids (little-endian 32-bit, ``end_id`` last) of each batch.

    Batches have ``doc_id`` and the columns of :func:`words_of`.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        lists = batch.column("words")
        words = lists.flatten().dictionary_encode()
        picks = words.indices.to_numpy(zero_copy_only=False)
        ids, offsets = encode_words(words.dictionary, tokenizer)
        counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        stops = np.cumsum(counts)
        texts = [gather(ids, offsets, picks[b - n : b]).tobytes() + end for n, b in zip(counts, stops)]
        whole = np.flatnonzero(lists.is_null().to_numpy(zero_copy_only=False))
        for at in whole:
            plain = load_tokenizer(tokenizer)[0].encode(batch.column("whole")[at].as_py(), add_special_tokens=False)
            texts[at] = np.array(plain.ids, dtype="<u4").tobytes() + end
        yield batch.column("doc_id").to_pylist(), texts


def pack_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a segment: chunks, continuation bits and rank directory."""
    levels = []
    while len(ids) or not levels:
        more = ids >> CHUNK_BITS > 0
        before = np.concatenate([[0], np.cumsum(more)])[:-1:BLOCK]
        levels.append(
            {
                "chunks": (ids & (1 << CHUNK_BITS) - 1).astype(np.uint8).tobytes(),
                "more": np.packbits(more, bitorder="little").tobytes(),
                "ranks": before.astype("<u4").tobytes(),
            }
        )
        ids = ids[more] >> CHUNK_BITS
    return levels


def read_token(levels: list[dict[str, bytes]], at: int) -> int:
    """The id at place ``at`` of a segment; reads one chunk per level and one block of bits."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][at] << CHUNK_BITS * depth
        if not level["more"][at >> 3] >> (at & 7) & 1:
            break
        block = at // BLOCK
        bits = int.from_bytes(level["more"][block * BLOCK // 8 : at // 8 + 1], "little")
        before = bits & (1 << at - block * BLOCK) - 1
        at = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + before.bit_count()
    return value


def read_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    values, places = np.zeros(len(levels[0]["chunks"]), dtype=np.uint32), slice(None)
    for depth, level in enumerate(levels):
        chunks = np.frombuffer(level["chunks"], dtype=np.uint8).astype(np.uint32)
        values[places] |= chunks << np.uint32(CHUNK_BITS * depth)
        more = np.unpackbits(np.frombuffer(level["more"], dtype=np.uint8), count=len(chunks), bitorder="little")
        places = np.flatnonzero(more) if depth == 0 else places[more > 0]
    return values


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all documents and write their ids to ``path`` in ascending order of id.

    Each task writes one contiguous range of documents, cut into segments of about a million ids
    (never inside a document). ``first`` is the place of the segment's first id in the whole
    stream, ``doc_ids`` and ``doc_sizes`` say which ids belong to which document.
    ``tokenizer`` is the content of the tokenizer's JSON file. A null text counts as empty.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Ordered before encoding, because finding the ranges reads the rows once more.
    by_id = F.asc_nulls_first(doc_id)
    ordered = docs.select(doc_id, text).repartitionByRange(parts, by_id).sortWithinPartitions(by_id)
    words = ordered.select(F.col(doc_id).alias("doc_id"), *words_of(F.col(text)))
    id_type = dict(words.dtypes)["doc_id"]
    schema = "part int, " + SEGMENT.format(id=id_type)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held, size = TaskContext.get().partitionId(), 0, [], 0

        def segment():
            nonlocal first, held, size
            ids = np.frombuffer(b"".join(x[1] for x in held), dtype="<u4")
            row = {
                "part": part, "first": first, "n_ids": len(ids), "doc_ids": [x[0] for x in held],
                "doc_sizes": [len(x[1]) // 4 for x in held], "levels": pack_levels(ids),
            }
            first, held, size = first + len(ids), [], 0
            return row

        for keys, texts in encode_batches(batches, tokenizer, end_id):
            for key, ids in zip(keys, texts):
                held.append((key, ids))
                size += len(ids) // 4
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([segment()], arrow_schema)
        if held:
            yield pa.RecordBatch.from_pylist([segment()], arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    pieces = f"{path}/segments"
    words.mapInArrow(pack, schema).write.parquet(pieces)
    # Ids before each part: one row per part, so this table is small.
    sizes = spark.read.parquet(pieces).groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_first")).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``ids``."""
    parts = spark.read.parquet(f"{path}/parts")
    segments = spark.read.parquet(f"{path}/segments")
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_levels(row["levels"])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                place = row["part_first"] + row["first"] + starts
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(place, pa.int64()), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    # One row per part, so the table of first places is small.
    return segments.join(F.broadcast(parts), "part").mapInArrow(unpack, f"doc_id {id_type}, start long, ids binary")
