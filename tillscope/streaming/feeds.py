"""Structured Streaming jobs over the live till feeds.

The tills send order headers (``order_feed``) and order lines (``line_feed``) as messages; a
message can be delivered twice (same ``msg_id``, later ``received_at``) and can arrive late.
Event time is ``placed_at`` for headers and ``sold_at`` for lines. Every function here takes and
returns streaming DataFrames; the sink helpers at the bottom start the queries.

State is always bounded: windowed aggregates and joins carry event-time watermarks so Spark
drops a window's or an unmatched row's state once no on-time row can reach it, and running
totals are keyed by item or store (a bounded key space), never by order or message. The only
per-message state, in :func:`dedup_messages`, is released a day after the message's last delivery.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillscope.operators.joins import join_order_calendar
from tillscope.sources.tables import MONEY, SALES_ORDER_SCHEMA

LINE_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("sold_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ORDER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("order_number", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("placed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


ENRICHED_COLUMNS = [
    "msg_id",
    "order_number",
    "row_num",
    "item_id",
    "quantity",
    "price",
    "amount",
    "sold_at",
    "location_id",
    "date_id",
    "the_year",
    "year_month",
]


def read_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the feed files arriving in ``path``, read with a fixed schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


# --- stream-static -----------------------------------------------------------------------------


def _static(df: DataFrame, refresh_static: bool) -> DataFrame:
    """The static side of a stream-static join.

    By default Spark re-reads it for every micro-batch, so headers that arrive while the stream
    runs are seen. With ``refresh_static=False`` the prepared side is kept on the executors
    (memory, spilling to disk, recomputed from its lineage if an executor is lost), so each
    micro-batch only probes it; adaptive execution then broadcasts the small micro-batch by its
    measured size rather than shuffling the static table.
    """
    return df if refresh_static else df.persist(StorageLevel.MEMORY_AND_DISK)


def enrich_lines(
    lines: DataFrame, orders: DataFrame, calendar: DataFrame, refresh_static: bool = True
) -> DataFrame:
    """Add each live line's store, normalized day and calendar year/month from static tables.

    Lines whose order has no header or no calendar day drop out; repeated headers multiply.
    The static side is the headers already joined to the calendar, so each micro-batch does a
    single join against it.
    """
    dated = join_order_calendar(orders, calendar).select(
        "order_number", "location_id", "date_id", "the_year", "year_month"
    )
    return lines.join(_static(dated, refresh_static), "order_number").select(*ENRICHED_COLUMNS)


def lines_with_store(lines: DataFrame, orders: DataFrame, refresh_static: bool = True) -> DataFrame:
    """Live lines paired with every static header of the same order (store added)."""
    stores = _static(orders.select("order_number", "location_id"), refresh_static)
    return lines.join(stores, "order_number")


class KeptHeaders:
    """Order headers that are read and prepared once, and grow as new files arrive.

    A stream that joins a stored table reads all of it again for every micro-batch. Here each batch
    reads only the header files that came since the last one; what earlier files gave stays on the
    executors (memory, spilling to disk, recomputed from the files if an executor is lost).
    """

    def __init__(self, spark: SparkSession, path: str, prepare: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.prepare = spark, path, prepare
        self.seen: set[str] = set()
        self.parts: list[DataFrame] = []

    def current(self) -> DataFrame:
        """All headers that have arrived by now, prepared."""
        new = set(self.spark.read.schema(SALES_ORDER_SCHEMA).parquet(self.path).inputFiles()) - self.seen
        if new or not self.parts:
            headers = self.spark.createDataFrame([], SALES_ORDER_SCHEMA)
            if new:
                headers = self.spark.read.schema(SALES_ORDER_SCHEMA).parquet(*sorted(new))
            self.parts.append(self.prepare(headers).persist(StorageLevel.MEMORY_AND_DISK))
            self.seen |= new
        return reduce(DataFrame.unionByName, self.parts)


def dated_headers(spark: SparkSession, path: str, calendar: DataFrame) -> KeptHeaders:
    """Headers at ``path`` with their store and calendar day, for :func:`enrich_arriving`."""
    return KeptHeaders(spark, path, lambda orders: join_order_calendar(orders, calendar))


def store_headers(spark: SparkSession, path: str) -> KeptHeaders:
    """Headers at ``path`` with their store, for :func:`total_arriving`."""
    return KeptHeaders(spark, path, lambda orders: orders.select("order_number", "location_id"))


def enrich_arriving(lines: DataFrame, headers: KeptHeaders, path: str, checkpoint: str) -> StreamingQuery:
    """:func:`enrich_lines` with headers that may arrive while the stream runs, written per batch."""

    def enrich(batch: DataFrame) -> DataFrame:
        return batch.join(headers.current(), "order_number").select(*ENRICHED_COLUMNS)

    return write_batches(lines, path, checkpoint, transform=enrich)


def total_arriving(lines: DataFrame, headers: KeptHeaders, path: str, checkpoint: str) -> StreamingQuery:
    """What each batch adds to the totals of every store; :func:`summed_store_totals` adds them up."""

    def total(batch: DataFrame) -> DataFrame:
        return _store_totals(batch.join(headers.current(), "order_number"))

    return write_batches(lines, path, checkpoint, transform=total)


def summed_store_totals(batches: DataFrame) -> DataFrame:
    """Running line count and amount per store from the batches of :func:`total_arriving`."""
    return batches.groupBy("location_id").agg(
        F.sum("line_count").alias("line_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")
    )


# --- event-time windows ------------------------------------------------------------------------


def window_totals(
    lines: DataFrame,
    size: str = "1 hour",
    slide: str | None = None,
    lateness: str = "2 hours",
    time_col: str = "sold_at",
) -> DataFrame:
    """Line count and amount per event-time window (tumbling, or sliding every ``slide``).

    Rows more than ``lateness`` behind the largest event time seen may be left out; in append
    mode each window is emitted once, when the watermark passes its end.
    """
    win = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        lines.withWatermark(time_col, lateness)
        .groupBy(win.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "line_count",
            "total_amount",
        )
    )


def distinct_orders_per_window(
    lines: DataFrame, size: str = "1 hour", lateness: str = "2 hours", time_col: str = "sold_at"
) -> DataFrame:
    """Distinct orders per event-time window.

    Each (window, order) pair is kept once by a watermarked deduplication, then counted per
    window; both states are released when the watermark passes the window's end. The count is
    exact for every row that is not late.
    """
    pairs = (
        lines.withWatermark(time_col, lateness)
        .select(F.window(time_col, size).alias("w"), "order_number")
        .dropDuplicates(["w", "order_number"])
    )
    return pairs.groupBy("w").agg(F.count(F.lit(1)).alias("approx_orders")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "approx_orders",
    )


def daily_store_totals(
    lines: DataFrame,
    orders: DataFrame,
    lateness: str = "24 hours",
    time_col: str = "sold_at",
    refresh_static: bool = True,
) -> DataFrame:
    """Revenue and line count per store and UTC day, store taken from the static headers."""
    # The watermark is taken before the join, so the event-time clock also advances on lines
    # whose header is not known.
    return (
        lines_with_store(lines.withWatermark(time_col, lateness), orders, refresh_static)
        .groupBy("location_id", F.window(time_col, "1 day").alias("d"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        )
        .select("location_id", F.col("d.start").alias("day_start"), "line_count", "total_amount")
    )


# --- running totals ----------------------------------------------------------------------------


def item_running_totals(lines: DataFrame) -> DataFrame:
    """Running line count, units and amount per item (NULL item is one group)."""
    return lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def store_running_totals(lines: DataFrame, orders: DataFrame, refresh_static: bool = True) -> DataFrame:
    """Running line count and amount per store, store taken from the static headers."""
    return _store_totals(lines_with_store(lines, orders, refresh_static))


def _store_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


# --- stream-stream join ------------------------------------------------------------------------


def join_orders_to_lines(
    orders: DataFrame,
    lines: DataFrame,
    within: str = "1 hour",
    lateness: str = "2 hours",
) -> DataFrame:
    """Pair each live line with each live header of its order placed up to ``within`` before it.

    Both sides carry a watermark, and the time bound lets Spark release an unmatched header once
    the line watermark passes ``placed_at + within`` and an unmatched line once the header
    watermark passes its ``sold_at``.
    """
    o = orders.withWatermark("placed_at", lateness).select(
        F.col("msg_id").alias("order_msg_id"),
        F.col("order_number").alias("o_order_number"),
        "location_id",
        "placed_at",
    )
    line = lines.withWatermark("sold_at", lateness).select(
        F.col("msg_id").alias("line_msg_id"), "order_number", "row_num", "item_id", "amount", "sold_at"
    )
    cond = (
        (F.col("o_order_number") == F.col("order_number"))
        & (F.col("sold_at") >= F.col("placed_at"))
        & (F.col("sold_at") <= F.col("placed_at") + F.expr(f"INTERVAL {within}"))
    )
    return o.join(line, cond, "inner").select(
        "order_msg_id",
        "line_msg_id",
        "order_number",
        "row_num",
        "item_id",
        "amount",
        "location_id",
        "placed_at",
        "sold_at",
    )


# --- re-delivery removal -----------------------------------------------------------------------

# Two arrays of 64-bit numbers: message ids, and when each was last received in microseconds.
_DEDUP_STATE = T.StructType([T.StructField("msg_ids", T.BinaryType()), T.StructField("last_received_us", T.BinaryType())])


def _dedup_bucket(window_us: int):
    def keep_first_arrivals(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        # Messages without an id have a bucket of their own, where they count as one message.
        ids = pdf["msg_id"].fillna(0).to_numpy("int64")
        received = pdf["received_at"].astype("int64").to_numpy() // 1000
        known_ids, known = (np.frombuffer(bytes(v), "int64") for v in (state.get if state.exists else (b"", b"")))

        # Every message's last delivery so far, then its new ones by time.
        all_ids, times = np.concatenate([known_ids, ids]), np.concatenate([known, received])
        is_new = np.arange(len(all_ids)) >= len(known_ids)
        order = np.lexsort((times, is_new, all_ids))
        all_ids, times, is_new = all_ids[order], times[order], is_new[order]
        starts = np.flatnonzero(np.r_[True, all_ids[1:] != all_ids[:-1]])
        first = np.zeros(len(order), bool)
        first[starts] = True
        # The delivery before is the last so far, or the stored one if that is later (read out of order).
        stored = np.where(is_new[starts], np.iinfo("int64").min, times[starts])
        before = np.maximum(np.r_[times[:1], times[:-1]], np.repeat(stored, np.diff(np.r_[starts, len(order)])))
        keep = is_new & (first | (np.abs(times - before) > window_us))

        latest = np.maximum.reduceat(times, starts)
        # The watermark runs one window behind, so it has passed a delivery when the window has.
        held = latest // 1000 >= state.getCurrentWatermarkMs()
        if held.any():
            state.update((all_ids[starts][held].tobytes(), latest[held].tobytes()))
            state.setTimeoutTimestamp(int(latest[held].max()) // 1000 + 1)
        elif state.exists:
            state.remove()
        out = pdf.drop(columns="_bucket").iloc[order[keep] - len(known_ids)]
        if len(out):
            yield out

    return keep_first_arrivals


def dedup_messages(lines: DataFrame, window_hours: int = 24, buckets: int = 256) -> DataFrame:
    """Drop a delivery when the same ``msg_id`` was delivered no more than ``window_hours`` before.

    Per message the state is its last delivery time. It is released once messages received more than
    ``window_hours`` later have been read, however fast or slowly the feed is read. Deliveries may be
    read out of order by up to the window; of those the one read first stays. Still older ones are left
    out, and the query's progress counts them as rows dropped by the watermark.

    Messages are dealt by id to ``buckets`` groups, each handled at once, since a call per message costs
    far more than its work. A bucket holds 16 bytes for every message of the window; raise ``buckets``
    for feeds of hundreds of millions of messages a day. A stream keeps the number it started with.
    """
    clocked = lines.withWatermark("received_at", f"{window_hours} hours")
    bucket = F.when(F.col("msg_id").isNotNull(), F.pmod(F.hash("msg_id"), F.lit(buckets)))
    return clocked.withColumn("_bucket", bucket).groupBy("_bucket").applyInPandasWithState(
        _dedup_bucket(window_hours * 3600 * 1_000_000),
        lines.schema,
        _DEDUP_STATE,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


# --- sinks -------------------------------------------------------------------------------------


def append_to_files(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True
) -> StreamingQuery:
    """Append rows to files under ``path``; the file sink's commit log makes it exactly once."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_writer(
    path: str, fmt: str = "parquet", transform: Callable[[DataFrame], DataFrame] | None = None
):
    """A ``foreachBatch`` function writing batch N to ``path/batch_id=N`` (replacing it).

    ``transform`` is applied to each batch first.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch replace its earlier output.
        batch = transform(batch) if transform else batch
        batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")

    return write_batch


def write_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    fmt: str = "parquet",
    available_now: bool = True,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch to ``path/batch_id=N``, replacing that folder on replay.

    Progress is recorded in ``checkpoint``. A batch that was written but not yet recorded is
    replayed with the same id after a restart and overwrites its own folder, so every row lands
    exactly once. With ``output_mode="update"`` each batch holds the keys it changed.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(path, fmt, transform))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All rows written by :func:`write_batches`, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    return reader.parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The last emitted row of each key from update-mode batches (highest ``batch_id`` wins)."""
    value_cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), "batch_id").alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])
