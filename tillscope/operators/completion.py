"""Sales put together from flawed sources: re-sent rows, contradictory headers, live messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import normalize_day
from tillscope.operators.joins import LINE_COLUMNS, SHUFFLE_BUILD, deal_out

PUBLISHED = "published"
NO_ORDER = "no_order"
CONFLICTING_ORDER = "conflicting_order"
NO_DATE = "no_date"


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per message of a live feed: the delivery with the earliest ``received_at``."""
    rest = [c for c in feed.columns if c != "msg_id"]
    first = F.min_by(F.struct(*rest), "received_at").alias("first")
    return feed.groupBy("msg_id").agg(first).select("msg_id", *[f"first.{c}" for c in rest])


def complete_sales(
    orders: DataFrame, lines: DataFrame, order_feed: DataFrame, line_feed: DataFrame
) -> DataFrame:
    """The batch extract's lines with their headers, and the orders that only the feeds hold in full.

    ``source`` is ``batch`` or ``feed``. An order that has a line and a header in the batch comes from
    there alone, where repeated rows multiply. Any other order pairs its live lines with its live
    headers, each message counted once however often it was delivered. Lines and headers without a
    partner drop out.

    The batch is joined once. Which live orders it holds already is looked up from the feeds' own order
    numbers, a small part of all, so no list of the batch's orders is built.
    """
    columns = [*LINE_COLUMNS, "location_id", "date_id"]
    headers = orders.select("order_number", "location_id", "date_id")
    batch = lines.join(headers.hint(SHUFFLE_BUILD), "order_number").select(*columns)

    live_headers = first_deliveries(order_feed).select("order_number", "location_id", "date_id")
    live = first_deliveries(line_feed).join(live_headers.hint(SHUFFLE_BUILD), "order_number").select(*columns)
    known = (
        order_feed.select("order_number").distinct()
        .join(lines.select("order_number").hint(SHUFFLE_BUILD), "order_number", "left_semi")
        .join(orders.select("order_number").hint(SHUFFLE_BUILD), "order_number", "left_semi")
    )
    missing = live.join(known.hint(SHUFFLE_BUILD), "order_number", "left_anti")
    return batch.withColumn("source", F.lit("batch")).unionByName(missing.withColumn("source", F.lit("feed")))


def judge_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct line once, with its order's store and day and an ``outcome``.

    ``published``: all headers of the order agree on one store and one real day. Otherwise the outcome
    says why the line cannot be placed: ``no_order``, ``conflicting_order`` or ``no_date``, and store
    and day are NULL. NULL values count as equal. Sending any header or line again changes nothing.
    """
    place = F.struct("location_id", normalize_day("date_id").alias("date_id"))
    # All places of an order are the same if the first and the last in order are.
    places = orders.groupBy("order_number").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    outcome = (
        F.when(F.col("first").isNull(), NO_ORDER)
        .when(~F.col("first").eqNullSafe(F.col("last")), CONFLICTING_ORDER)
        .when(F.col("first.date_id").isNull(), NO_DATE)
        .otherwise(PUBLISHED)
    )
    placed = F.when(F.col("outcome") == PUBLISHED, F.col("first"))
    distinct_lines = deal_out(lines.select(*LINE_COLUMNS), "order_number").distinct()
    judged = distinct_lines.join(places.hint(SHUFFLE_BUILD), "order_number", "left")
    return judged.withColumn("outcome", outcome).withColumn("place", placed).select(
        *LINE_COLUMNS,
        "place.location_id",
        "place.date_id",
        F.replace(F.substring("place.date_id", 1, 7), F.lit("-"), F.lit("")).cast("int").alias("year_month"),
        "outcome",
    )


def returns_without_sale(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Returned units per store, item and day that no sale there can explain.

    Only published lines with an item count (see :func:`judge_lines`). A sold unit explains one return of
    its item at its store, on its day or later.

    Up to any day, the returns left unexplained are the most by which returns ever ran ahead of sales. So
    two running figures per item and store answer every day, and no return is matched with a sale.
    """
    published = judge_lines(orders, lines).where((F.col("outcome") == PUBLISHED) & F.col("item_id").isNotNull())
    quantity = F.col("quantity").cast("long")
    daily = published.groupBy("location_id", "item_id", "date_id").agg(
        F.sum(F.greatest(-quantity, F.lit(0))).alias("returned_units"), F.sum(-quantity).alias("net")
    )
    by_day = Window.partitionBy("location_id", "item_id").orderBy("date_id")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = daily.withColumn("ahead", F.sum("net").over(so_far))
    unexplained = ahead.withColumn("most", F.greatest(F.max("ahead").over(so_far), F.lit(0)))
    new = F.col("most") - F.coalesce(F.lag("most").over(by_day), F.lit(0))
    return unexplained.withColumn("unexplained_units", new).where("unexplained_units > 0").select(
        "location_id", "item_id", "date_id", "returned_units", "unexplained_units"
    )
