"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots. A small map says which shard holds each slot;
it is balanced by the bytes per slot and stored in versions. Rebalancing edits the map, so only
the records of the slots that move change their shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.ranking import positions_within
from tillscope.session import work_path

SLOTS = 16_384
ROW_OVERHEAD = 16


def balance_slots(
    slot_bytes: Mapping[int, int], n_shards: int, current: Mapping[int, int] | None = None, slack: float = 0.01
) -> dict[int, int]:
    """Shard of every slot, near equal in bytes.

    Without a ``current`` map the largest slots are placed first, each in the emptiest shard.
    With one, slots stay where they are except those of removed shards and, from shards more than
    ``slack`` above the mean, the largest slots that fit into the emptiest shard. Slots without
    records are dealt out in turn, so that later records find a shard too.
    """
    goal = sum(slot_bytes.values()) / n_shards
    shard_of = {s: k for s, k in (current or {}).items() if k < n_shards and s in slot_bytes}
    filled = [0] * n_shards
    for slot, shard in shard_of.items():
        filled[shard] += slot_bytes[slot]
    by_size = sorted((s for s in slot_bytes if slot_bytes[s]), key=lambda s: (-slot_bytes[s], s))
    for slot in by_size:
        shard = shard_of.get(slot)
        if shard is not None and filled[shard] > goal * (1 + slack) and filled[shard] - slot_bytes[slot] >= goal * (1 - slack):
            filled[shard] -= slot_bytes[slot]
            del shard_of[slot]
    heap = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(heap)
    for slot in by_size:
        if slot not in shard_of:
            size, shard = heapq.heappop(heap)
            shard_of[slot] = shard
            heapq.heappush(heap, (size + slot_bytes[slot], shard))
    empty = sorted(s for s in slot_bytes if s not in shard_of)
    return shard_of | {slot: turn % n_shards for turn, slot in enumerate(empty)}


def save_slot_map(spark: SparkSession, path: str, shard_of: Mapping[int, int], version: int) -> DataFrame:
    """Write the map as ``version`` under ``path`` and return it (``virtual_slot``, ``shard``)."""
    rows = spark.createDataFrame(sorted(shard_of.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")
    return load_slot_map(spark, path, version)


def load_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the map."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def shard_documents(
    docs: DataFrame, n_shards: int, doc_id: str = "doc_id", text: str = "text",
    map_path: str | None = None, previous_version: int | None = None,
) -> DataFrame:
    """Assign every record to a shard, with near equal bytes per shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus a fixed overhead), ``text_crc32``
    (0 for a null or empty text), ``virtual_slot``, ``shard`` and ``slot``, the record's place in
    its shard, gapless from 0 in order of id. The map of all slots is written to ``map_path`` (by default
    a new folder in the shared work folder); with ``previous_version`` that version is edited
    instead of starting anew. A single record larger than a shard's share cannot be split.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOTS)).cast("int"))
    stored = work_path(spark, "shard-rows")
    rows.write.parquet(stored)
    rows = spark.read.schema(rows.schema).parquet(stored)

    sums = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()  # one row per slot
    path = map_path or work_path(spark, "slot-map")
    current = None
    if previous_version is not None:
        current = dict(tuple(r) for r in load_slot_map(spark, path, previous_version).collect())
    shard_of = balance_slots(dict.fromkeys(range(SLOTS), 0) | {r["virtual_slot"]: r["bytes"] for r in sums}, n_shards, current)
    slot_map = save_slot_map(spark, path, shard_of, (previous_version or 0) + 1)

    sharded = rows.join(F.broadcast(slot_map), "virtual_slot")  # as many rows as slots
    placed = positions_within(sharded, "shard", [F.asc_nulls_first("doc_id"), F.col("text_crc32")], "place")
    return placed.select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("place") - 1).cast("long").alias("slot")
    )
