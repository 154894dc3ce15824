"""Hourly totals of the live lines that account for every line, late ones included.

A watermark lets a stream close its hours: once lines two hours newer than an hour's end have
arrived, that hour takes no more. Spark drops whatever comes later without a word. Here the same rule
is applied to each micro-batch openly, so that late lines go to a side table instead.

Every micro-batch writes three small folders of its own: the sums that it adds to each hour, the lines
that it leaves out, and the newest event time so far, from which the next batch takes its watermark. A
replayed batch finds the same watermark and replaces its own folders, so no line counts twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillscope.streaming.feeds import LINE_FEED_SCHEMA

WINDOW_SECONDS = 3600
LATENESS_SECONDS = 2 * 3600

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
    ]
)


def window_start(seconds: int) -> Column:
    """Start of the window that holds ``sold_at``; windows are aligned to 1970-01-01 UTC."""
    return F.timestamp_seconds(F.floor(F.unix_seconds("sold_at") / seconds) * seconds)


def totals_per_window(lines: DataFrame, seconds: int) -> DataFrame:
    """Line count and exact amount per window of ``sold_at``."""
    start = F.col("window_start")
    return (
        lines.groupBy(window_start(seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
        .select(start, (start + F.make_dt_interval(secs=F.lit(seconds))).alias("window_end"), "line_count", "total_amount")
    )


def audit_batch(path: str, window_seconds: int = WINDOW_SECONDS, lateness_seconds: int = LATENESS_SECONDS):
    """A ``foreachBatch`` function that adds batch N to the tables under ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = None
        if batch_id:
            newest = spark.read.schema("newest timestamp").parquet(f"{path}/clock/batch_id={batch_id - 1}").first().newest
        newest = F.lit(newest).cast("timestamp")
        end = F.unix_seconds(window_start(window_seconds)) + window_seconds
        closed = F.timestamp_seconds(end + lateness_seconds) <= newest
        # A line without an event time belongs to no hour.
        left_out = F.col("sold_at").isNull() | F.coalesce(closed, F.lit(False))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, rows in {
                "totals": totals_per_window(batch.where(~left_out), window_seconds),
                "left_out": batch.where(left_out),
                "clock": batch.agg(F.greatest(F.max("sold_at"), newest).alias("newest")),
            }.items():
                rows.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def audit_late_lines(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    window_seconds: int = WINDOW_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    available_now: bool = True,
) -> StreamingQuery:
    """Total the live lines per hour under ``path``, and keep there the lines that came too late.

    A line is left out if the newest ``sold_at`` of all earlier batches is ``lateness_seconds`` or more past
    the end of its hour. Use a new ``path`` with a new ``checkpoint``.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(audit_batch(path, window_seconds, lateness_seconds))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current line count and amount per hour, without the lines left out."""
    parts = spark.read.schema(TOTALS_SCHEMA).parquet(f"{path}/totals")
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("line_count").alias("line_count"), F.sum("total_amount").cast("decimal(28,2)").alias("total_amount")
    )


def left_out_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that came too late, as received."""
    return spark.read.schema(LINE_FEED_SCHEMA).parquet(f"{path}/left_out").select(*LINE_FEED_SCHEMA.names)


def late_line_report(spark: SparkSession, path: str, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per hour: all lines and their amount, and how much of it the hourly totals leave out."""
    none = F.lit(0).cast("decimal(28,2)")
    counted = hourly_totals(spark, path).select("*", F.lit(0).alias("left_out_lines"), none.alias("left_out_amount"))
    late = totals_per_window(left_out_lines(spark, path), window_seconds).select(
        "*", F.col("line_count").alias("left_out_lines"), F.col("total_amount").alias("left_out_amount")
    )
    return counted.unionByName(late).groupBy("window_start", "window_end").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
        F.sum("left_out_lines").cast("long").alias("left_out_lines"),
        F.sum("left_out_amount").cast("decimal(28,2)").alias("left_out_amount"),
    )
