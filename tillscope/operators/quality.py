"""Data-quality checks: broken links, repeated keys, amount residuals and calendar errors.

Counting repeats is done in two grouped steps (first by the full row, then by the key), which
treats NULL as equal to NULL, stays map-side combinable and never gathers a key's rows in one
place. Broken links are anti joins, which Spark plans as shuffle or broadcast joins by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.functions.dates import calendar_attributes, normalize_day, parse_day_key
from tillscope.operators.joins import CALENDAR_ATTRIBUTES, LINE_COLUMNS


def normalize_date_id(orders: DataFrame) -> DataFrame:
    """Headers with ``day``: the date_id as ``yyyy-MM-dd``, or NULL if it names no real date."""
    return orders.select(
        "order_number", "location_id", "date_id", normalize_day("date_id").alias("day")
    )


def reconcile_amount(lines: DataFrame, tolerance: float | str = "0.05") -> DataFrame:
    """Lines whose stored amount is off from quantity x price by more than ``tolerance``.

    ``diff = amount - quantity * price`` is computed exactly in decimal arithmetic.
    """
    diff = F.col("amount") - F.col("quantity") * F.col("price")
    tol = F.lit(str(tolerance)).cast("decimal(18,6)")
    return (
        lines.select(*LINE_COLUMNS, diff.alias("diff"))
        .where(F.abs(F.col("diff")) > tol)
    )


def find_unmatched(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (problem, order_number) for the three broken links.

    ``no_lines``: a header's order has no line. ``no_order``: a line's order has no header.
    ``no_date``: some header row of the order has a day that is not a real date or is missing
    from the calendar.

    Headers are reduced to one row per order (with whether any of its days is bad) and lines to
    their distinct order numbers; both come out partitioned by order number, so the full outer
    join between them needs no further shuffle, and each order emits its problems directly.
    """
    from tillscope.operators.joins import CALENDAR_BROADCAST_MAX_ROWS, broadcast_if_bounded

    days = broadcast_if_bounded(
        calendar.select(F.col("date_id").alias("day")).distinct().withColumn("_known", F.lit(True)),
        CALENDAR_BROADCAST_MAX_ROWS,
    )
    headers = (
        orders.select("order_number", normalize_day("date_id").alias("day"))
        .join(days, "day", "left")
        .groupBy("order_number")
        .agg(F.max(F.col("_known").isNull()).alias("_bad_day"))
    )
    line_orders = lines.groupBy("order_number").agg(F.lit(True).alias("_has_lines"))
    links = headers.join(line_orders, "order_number", "full_outer")
    has_header, has_lines = F.col("_bad_day").isNotNull(), F.col("_has_lines").isNotNull()
    problems = F.array_compact(
        F.array(
            F.when(has_header & ~has_lines, F.lit("no_lines")),
            F.when(~has_header & has_lines, F.lit("no_order")),
            F.when(has_header & F.col("_bad_day"), F.lit("no_date")),
        )
    )
    return links.select(F.explode(problems).alias("problem"), "order_number")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def duplicate_order_headers(orders: DataFrame) -> DataFrame:
    """Order numbers on two or more headers, with row count and distinct (store, day) pairs."""
    variants = orders.groupBy("order_number", "location_id", "date_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        variants.groupBy("order_number")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
    )


def conflicting_order_headers(orders: DataFrame) -> DataFrame:
    """Order numbers whose header rows disagree on store or day.

    ``variants`` counts distinct (location_id, date_id) pairs (NULL equal to NULL);
    ``locations`` and ``date_ids`` list the distinct non-NULL values in code-point order.
    """
    pairs = orders.select("order_number", "location_id", "date_id").distinct()
    return (
        pairs.groupBy("order_number")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("location_id")).alias("locations"),
            F.array_sort(F.collect_set("date_id")).alias("date_ids"),
        )
        .where(F.col("variants") >= 2)
    )


def duplicate_line_keys(lines: DataFrame) -> DataFrame:
    """(order, row_num) pairs on two or more lines, with row count and exact-copy count."""
    full_rows = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        full_rows.groupBy("order_number", "row_num")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            "order_number",
            "row_num",
            "row_count",
            (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"),
        )
    )


def duplicate_calendar_days(calendar: DataFrame) -> DataFrame:
    """Calendar days held by two or more rows."""
    return duplicate_keys(calendar, ["date_id"])


def validate_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar attributes that disagree with the values their date implies.

    One row per (date_id, column_name, stored) that differs from ``expected``; a date_id that is
    not a valid ``yyyy-MM-dd`` date gives one row for column ``date_id`` with NULLs.
    """
    rows = calendar.select("date_id", *CALENDAR_ATTRIBUTES).distinct()
    day = parse_day_key("date_id")
    expected = calendar_attributes(day)
    checks = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("stored"),
                expected[name].alias("expected"),
            )
            for name in CALENDAR_ATTRIBUTES
        ]
    )
    bad_date = F.array(
        F.struct(
            F.lit("date_id").alias("column_name"),
            F.lit(None).cast("int").alias("stored"),
            F.lit(None).cast("int").alias("expected"),
        )
    )
    return (
        rows.select("date_id", F.explode(F.when(day.isNull(), bad_date).otherwise(checks)).alias("c"))
        .select("date_id", "c.column_name", "c.stored", "c.expected")
        .where(
            (F.col("column_name") == "date_id")
            | ~F.col("stored").eqNullSafe(F.col("expected"))
        )
        .distinct()
    )


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Days missing from the calendar strictly between its first and last valid day.

    A complete calendar over the stored span (:func:`tillscope.operators.calendar.build_calendar`)
    is anti-joined with the days the calendar holds. The span is two dates read from a
    one-row aggregate.
    """
    from tillscope.operators.calendar import build_calendar

    days = calendar.select(parse_day_key("date_id").alias("d")).where(F.col("d").isNotNull())
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if span is None or span["lo"] is None:
        return calendar.sparkSession.createDataFrame([], "date_id string")
    full = build_calendar(calendar.sparkSession, span["lo"], span["hi"]).select("date_id")
    held = days.select(F.date_format("d", "yyyy-MM-dd").alias("date_id"))
    return full.join(held, "date_id", "left_anti").where(
        (F.col("date_id") > F.lit(span["lo"].isoformat()))
        & (F.col("date_id") < F.lit(span["hi"].isoformat()))
    )


def data_quality_summary(
    orders: DataFrame, lines: DataFrame, calendar: DataFrame, tolerance: str = "0.05"
) -> DataFrame:
    """Eleven (check, row_count) rows counting each known data flaw.

    header_copy, bad_day, no_calendar_day, no_lines, orphan_line, line_key_repeat,
    amount_mismatch, zero_quantity, zero_price, null_item, return_line.

    Headers and lines are each reduced to one row per order number (lines are map-side combined,
    so a hot order is one partial row per task), the two per-order tables are full-outer-joined on
    the order number they are already partitioned by, and a final one-row aggregate adds up
    every check. Distinct line keys are counted apart, dealt out by the whole key: nearly every
    line has its own, so combining them in the tasks that read lines would only fill memory.
    """
    from tillscope.operators.joins import CALENDAR_BROADCAST_MAX_ROWS, broadcast_if_bounded, deal_out

    days = broadcast_if_bounded(
        calendar.select(F.col("date_id").alias("day")).distinct().withColumn("_known", F.lit(True)),
        CALENDAR_BROADCAST_MAX_ROWS,
    )
    dated = orders.select("order_number", normalize_day("date_id").alias("day")).join(days, "day", "left")
    per_order_headers = deal_out(dated, "order_number").groupBy("order_number").agg(
        F.count(F.lit(1)).alias("_headers"),
        F.count_if(F.col("day").isNull()).alias("_bad_day"),
        F.count_if(F.col("day").isNotNull() & F.col("_known").isNull()).alias("_no_calendar"),
    )
    diff = F.abs(F.col("amount") - F.col("quantity") * F.col("price"))
    tol = F.lit(tolerance).cast("decimal(18,6)")
    per_order_lines = lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(diff > tol).alias("_mismatch"),
        F.count_if(F.col("quantity") == 0).alias("_zero_q"),
        F.count_if(F.col("price") == 0).alias("_zero_p"),
        F.count_if(F.col("item_id").isNull()).alias("_null_item"),
        F.count_if(F.col("quantity") < 0).alias("_returns"),
    )
    line_keys = deal_out(lines.select("order_number", "row_num"), "order_number", "row_num").distinct()
    links = per_order_headers.join(per_order_lines, "order_number", "full_outer").crossJoin(
        F.broadcast(line_keys.agg(F.count("row_num").alias("_line_keys")))
    )
    has_header, has_lines = F.col("_headers").isNotNull(), F.col("_lines").isNotNull()
    checks = {
        "header_copy": F.sum("_headers") - F.count_if(has_header),
        "bad_day": F.sum("_bad_day"),
        "no_calendar_day": F.sum("_no_calendar"),
        "no_lines": F.count_if(has_header & ~has_lines),
        "orphan_line": F.sum(F.when(~has_header, F.col("_lines"))),
        "line_key_repeat": F.sum("_lines") - F.max("_line_keys"),
        "amount_mismatch": F.sum("_mismatch"),
        "zero_quantity": F.sum("_zero_q"),
        "zero_price": F.sum("_zero_p"),
        "null_item": F.sum("_null_item"),
        "return_line": F.sum("_returns"),
    }
    totals = links.agg(*[c.alias(name) for name, c in checks.items()])
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check"),
                        F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("row_count"),
                    )
                    for name in checks
                ]
            )
        ).alias("r")
    ).select("r.check", "r.row_count")
