"""Exact deduplication through an extendible-hash index kept in shared files.

Texts are equal when they are identical after each run of white space is replaced by one space.
Every text has a 64-bit key. A directory maps the key's leading bits to a bucket, and a bucket with
too many keys is split by one more bit (which doubles the directory when needed). All texts of a
bucket go to the task that owns it, which compares their bytes and writes one index row per
distinct text. Documents then look their text up in its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.textarrays import tidy
from tillscope.session import work_path

#: The directory never looks at more bits than this, so it has at most 65,536 entries. Once all
#: bits are used, buckets grow beyond their capacity; their owners then spill to disk.
DIRECTORY_BITS = 16
BUCKET_TEXTS = 1024


def one_spaced(text: Column) -> Column:
    """The text with each run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def text_key(one_spaced_text: Column) -> Column:
    """The key that decides a text's bucket. Different texts may share one."""
    return F.xxhash64(one_spaced_text)


def key_prefix() -> Column:
    """The leading bits of ``text_key`` that the directory looks at."""
    return F.shiftrightunsigned("text_key", 64 - DIRECTORY_BITS).cast("int")


def build_directory(
    texts_by_prefix: Mapping[int, int], bits: int = DIRECTORY_BITS, capacity: int = BUCKET_TEXTS
) -> list[int]:
    """Bucket of every ``bits``-bit key prefix.

    Starts with one bucket and splits each bucket that holds more than ``capacity`` texts in two
    by its next bit, until it fits or all bits are used. A bucket is named by its first prefix.
    """
    sums = [0]
    for prefix in range(1 << bits):
        sums.append(sums[-1] + texts_by_prefix.get(prefix, 0))
    directory = [0] * (1 << bits)
    open_buckets = [(0, 1 << bits)]
    while open_buckets:
        start, width = open_buckets.pop()
        if width > 1 and sums[start + width] - sums[start] > capacity:
            half = width // 2
            open_buckets += [(start, half), (start + half, half)]
        else:
            directory[start : start + width] = [start] * width
    return directory


def combine_copies(texts: DataFrame) -> DataFrame:
    """Equal texts of each batch as one row, with their smallest ``id`` and their number ``n``.

    This runs before texts are sent to their owners, so a text that fills a third of the table
    does not burden one of them.
    """
    schema = f"bucket int, text_key long, one_spaced string, id {dict(texts.dtypes)['id']}, n long"

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(["bucket", "text_key", "one_spaced"])
            found = groups.aggregate([("id", "min"), ([], "count_all")])
            found = found.rename_columns({"id_min": "id", "count_all": "n"})
            yield from found.select(["bucket", "text_key", "one_spaced", "id", "n"]).to_batches()

    return texts.select("bucket", "text_key", "one_spaced", "id").mapInArrow(tidy(combine), schema)


def index_texts(texts: DataFrame) -> DataFrame:
    """Write the index of all distinct texts to the shared work folder and return it.

    ``texts`` has ``id``, ``one_spaced``, ``text_key`` and ``bucket``. The index has ``bucket``,
    ``text_key``, ``text_sha256``, ``keep_id`` (smallest id with the text; null only if all its
    ids are null) and ``group_size``. All texts of a bucket meet in one task, where those that
    share a key are told apart by their bytes.
    """
    owned = combine_copies(texts).repartition("bucket")
    index = (
        owned.groupBy("bucket", "text_key", "one_spaced")
        .agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size"))
        .select("bucket", "text_key", F.sha2("one_spaced", 256).alias("text_sha256"), "keep_id", "group_size")
        .sortWithinPartitions("bucket", "text_key")
    )
    path = work_path(texts.sparkSession, "text-index")
    index.write.parquet(path)
    return texts.sparkSession.read.schema(index.schema).parquet(path)


def in_buckets(texts: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """``texts`` with the ``bucket`` of each ``text_key``, from a directory built over all keys."""
    keys = texts.select("text_key").distinct()
    counts = keys.groupBy(key_prefix().alias("prefix")).count().collect()  # at most 65,536 rows
    directory = build_directory({r["prefix"]: r["count"] for r in counts}, capacity=capacity)
    lookup = F.split(F.lit(",".join(map(str, directory))), ",").cast("array<int>")
    return texts.withColumn("bucket", F.get(lookup, key_prefix()))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the smallest id stays. Null and empty texts are equal to each
    other. Rows that share an id are told apart by their texts only: a text that occurs twice under
    its smallest id is marked ``kept`` twice. An empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("id"), one_spaced(F.col(text)).alias("one_spaced"))
    texts = in_buckets(texts.withColumn("text_key", text_key(F.col("one_spaced"))))
    index = index_texts(texts)
    keys = texts.select(
        F.col("id").alias("doc_id"), "bucket", "text_key", F.sha2("one_spaced", 256).alias("text_sha256")
    )
    return keys.join(index, ["bucket", "text_key", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
