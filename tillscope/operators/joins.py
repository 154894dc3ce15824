"""Joins between order headers, order lines and the calendar.

Ids match exactly as stored: case and spaces count, and repeated rows on either side multiply.
An order reaches the calendar through its normalized day (:func:`tillscope.functions.normalize_day`).

Plan shape: headers are joined to the calendar first (the calendar is a day dimension; it is
broadcast after its row count is checked against a bound, and joined by sort-merge if it ever
exceeds it), then lines are joined to the dated headers on ``order_number``. Both sides
of that second join grow with the data, so it is pinned to a shuffle hash join on the key with
the headers as the build side: Spark's broadcast estimate comes from compressed file sizes and
would otherwise broadcast a whole fact table that merely compresses well. Adaptive execution
splits a skewed order into several tasks. Reports that need no line attributes use the
order-grain fact (:func:`join_order_sales`), which sums lines per order before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.dates import normalize_day

# Join hint for joins whose two sides both grow with the data: shuffle and sort both on the key,
# which can spill to disk, and never broadcast.
SHUFFLE_BUILD = "merge"

# Most calendar rows broadcast to every task: a day dimension of 100,000 rows covers 270 years.
CALENDAR_BROADCAST_MAX_ROWS = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else left to a shuffle.

    The row count is checked with one small job (for Parquet it is answered from file footers),
    so a dimension that grows past its bound falls back to a sort-merge join instead of being
    shipped to every task.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges parts of a shuffle by their compressed size. Sales rows compress so
    well that a merged task would hold gigabytes of them; parts dealt out here, and those joined
    with them, stay apart. An aggregate by the keys that follows needs no further shuffle and no
    table of all keys of an input file in the task that reads it.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


LINE_COLUMNS = ["order_number", "row_num", "item_id", "quantity", "price", "amount"]
CALENDAR_ATTRIBUTES = [
    "year_month",
    "the_year",
    "month",
    "day",
    "weekday",
    "week",
    "quarter",
    "period",
    "half_month",
]
SALES_COLUMNS = [
    *LINE_COLUMNS,
    "location_id",
    "date_id",
    "year_month",
    "the_year",
    "month",
    "weekday",
    "week",
    "quarter",
    "period",
    "half_month",
]


def with_order_day(orders: DataFrame, name: str = "day") -> DataFrame:
    """Headers with their normalized day added as column ``name`` (NULL if not a real date)."""
    return orders.withColumn(name, normalize_day("date_id"))


def join_order_lines(orders: DataFrame, lines: DataFrame, how: str = "inner") -> DataFrame:
    """Each header paired with each of its lines; ``how="left"`` keeps headers without lines."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    o = orders.select("order_number", "location_id", "date_id").hint(SHUFFLE_BUILD)
    line = lines.select(*LINE_COLUMNS)
    return o.join(line, "order_number", how).select(
        "order_number",
        "location_id",
        "date_id",
        "row_num",
        "item_id",
        "quantity",
        "price",
        "amount",
    )


def join_order_calendar(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Headers with the attributes of their calendar day; headers without a day drop out.

    The output ``date_id`` is the normalized day.
    """
    dated = (
        orders.select("order_number", "location_id", normalize_day("date_id").alias("date_id"))
        .where(F.col("date_id").isNotNull())
    )
    cal = broadcast_if_bounded(
        calendar.select("date_id", *CALENDAR_ATTRIBUTES), CALENDAR_BROADCAST_MAX_ROWS
    )
    return dated.join(cal, "date_id").select(
        "order_number", "location_id", "date_id", *CALENDAR_ATTRIBUTES
    )


def join_sales(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """The sales fact: one row per (line, header, calendar day) triple.

    Columns are the line's six, the header's location_id, the normalized day as date_id and the
    calendar's year_month, the_year, month, weekday, week, quarter, period and half_month.
    Unmatched rows drop out; repeated rows in any input multiply.
    """
    dated_orders = join_order_calendar(orders, calendar).select(
        "order_number",
        "location_id",
        "date_id",
        "year_month",
        "the_year",
        "month",
        "weekday",
        "week",
        "quarter",
        "period",
        "half_month",
    )
    return (
        lines.select(*LINE_COLUMNS)
        .join(dated_orders.hint(SHUFFLE_BUILD), "order_number")
        .select(*SALES_COLUMNS)
    )


def orders_with_items(orders: DataFrame, lines: DataFrame, items: list[str]) -> DataFrame:
    """Distinct order numbers of headers having at least one line with an item in ``items``.

    A semi join: each header survives once however many of its lines match, then the order
    numbers are deduplicated (repeated headers collapse).
    """
    # Duplicates do not change a semi join; dropping them map-side shrinks the shuffle.
    matching = lines.where(F.col("item_id").isin(list(items))).select("order_number").distinct()
    return (
        orders.select("order_number")
        .join(matching.hint(SHUFFLE_BUILD), "order_number", "left_semi")
        .distinct()
    )


ORDER_SALES_COLUMNS = [c for c in SALES_COLUMNS if c not in ("row_num", "item_id", "quantity", "price")]


def join_order_sales(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """The sales fact at order grain: each order's line amounts summed before the join.

    One row per (order, header, calendar day) triple with ``amount`` the sum of the order's
    line amounts. Any report over order-level attributes (day, store, calendar) gives the same
    sums and distinct-order counts from this as from :func:`join_sales`, because every line of
    an order meets the same headers and days. The line aggregate is map-side combined and comes
    out hash-partitioned on ``order_number``, so the join reuses that partitioning instead of
    shuffling every line.
    """
    per_order = lines.groupBy("order_number").agg(F.sum("amount").alias("amount"))
    dated_orders = deal_out(join_order_calendar(orders, calendar).drop("day"), "order_number")
    return per_order.join(dated_orders.hint(SHUFFLE_BUILD), "order_number").select(
        *ORDER_SALES_COLUMNS
    )
