"""Batch checks of the live feeds against each other and against the batch extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.functions.dates import parse_day
from tillscope.operators.joins import SHUFFLE_BUILD
from tillscope.sources.tables import read_parquet_table, read_sales_tables


def late_deliveries(line_feed: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Deliveries received more than ``threshold_seconds`` after the sale, with the delay."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("sold_at")
    return line_feed.where(delay_us > F.lit(threshold_seconds * 1_000_000)).select(
        "msg_id",
        "order_number",
        "row_num",
        "sold_at",
        "received_at",
        (delay_us / F.lit(1_000_000.0)).alias("delay_seconds"),
    )


def reconcile_feed(line_feed: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order: feed lines vs batch lines, with counts, amounts and a status.

    The feed counts one row per ``msg_id`` (re-deliveries removed). Orders in scope are every
    order of the feed, plus every batch order whose header day is on or after the UTC date of
    the feed's earliest sale. Status is ``feed_only``, ``batch_only``, ``differs`` or ``same``.
    """
    feed = (
        line_feed.groupBy("msg_id")
        .agg(F.first("order_number").alias("order_number"), F.first("amount").alias("amount"))
    )
    feed_orders = feed.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("feed_lines"), F.sum("amount").alias("feed_amount")
    )
    batch_orders = lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("batch_lines"), F.sum("amount").alias("batch_amount")
    )
    # The feed's first sale day is a single value; it becomes a literal in the header filter.
    # The UTC day is taken from epoch microseconds, so the session time zone does not matter.
    first_sale_day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.min("sold_at")) / F.lit(86_400_000_000)).cast("int")
    )
    feed_start = line_feed.agg(first_sale_day.alias("d")).first()["d"]
    dated = orders.select("order_number", parse_day("date_id").alias("day"))
    recent = dated.where(F.col("day") >= F.lit(feed_start)) if feed_start else dated.limit(0)
    # Every side below grows with the data, so the joins shuffle on the order key.
    batch_scope = batch_orders.join(recent.hint(SHUFFLE_BUILD), "order_number", "left_semi").select(
        "order_number"
    )
    scope = feed_orders.select("order_number").union(batch_scope).distinct()
    both = scope.join(feed_orders.hint(SHUFFLE_BUILD), "order_number", "left").join(
        batch_orders.hint(SHUFFLE_BUILD), "order_number", "left"
    )
    feed_lines = F.coalesce(F.col("feed_lines"), F.lit(0)).cast("bigint")
    batch_lines = F.coalesce(F.col("batch_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(batch_lines == 0, "feed_only")
        .when(feed_lines == 0, "batch_only")
        .when(
            (feed_lines != batch_lines) | ~F.col("feed_amount").eqNullSafe(F.col("batch_amount")),
            "differs",
        )
        .otherwise("same")
    )
    return both.select(
        "order_number",
        feed_lines.alias("feed_lines"),
        batch_lines.alias("batch_lines"),
        "feed_amount",
        "batch_amount",
        status.alias("status"),
    )


def late_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line deliveries that arrived more than ten minutes after the sale."""
    return late_deliveries(read_parquet_table(spark, base_dir, "line_feed"))


def reconcile_feed_with_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of the live line feed compared with the batch extract."""
    t = read_sales_tables(spark, base_dir)
    return reconcile_feed(read_parquet_table(spark, base_dir, "line_feed"), t.lines, t.orders)
