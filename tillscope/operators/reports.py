"""Revenue reports over the sales fact and the order lines.

Every report is a grouped aggregation, so Spark plans a partial (map-side) aggregate before the
shuffle and a final aggregate after it; a hot store, year or item collapses to one partial row per
task before it moves. Distinct order counts are planned by Spark as a two-step aggregate keyed
first on (group, order_number), which spreads the work across tasks even when there are only a
handful of groups (years, weekdays).

Revenue is always the stored line ``amount``, never quantity times price; returns carry negative
amounts and net into the sums. Sums over ``decimal(18,2)`` are exact ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import iso_week_year, month_index, parse_day_key

# Grouping keys of each calendar grain of :func:`sales_by_period`.
PERIOD_GRAINS: dict[str, list[str]] = {
    "year": ["the_year"],
    "quarter": ["the_year", "quarter"],
    "month": ["year_month"],
    "ten_day_period": ["year_month", "period"],
    "half_month": ["year_month", "half_month"],
    "iso_week": ["iso_year", "week"],
    "weekday": ["weekday"],
    "day": ["date_id"],
}


def revenue(col: str = "amount") -> Column:
    """Exact sum of money as ``decimal(28,2)``.

    Reports accept the sales fact at line grain or at order grain
    (:func:`tillscope.operators.joins.join_order_sales`), whose amounts are already sums; the
    cast keeps the result type the same for both.
    """
    return F.sum(col).cast("decimal(28,2)")


def _orders_and_revenue() -> list[Column]:
    return [
        F.count_distinct("order_number").alias("order_count"),
        revenue().alias("total_amount"),
    ]


def sales_by_period(sales: DataFrame, grain: str) -> DataFrame:
    """Distinct orders and revenue per calendar grain (see :data:`PERIOD_GRAINS`).

    The ISO-week grain is keyed on the ISO week-numbering year so that a week spanning New Year
    stays whole; the week number itself is the calendar's stored ``week``.
    """
    if grain not in PERIOD_GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose one of {sorted(PERIOD_GRAINS)}")
    df = sales
    if grain == "iso_week":
        df = df.withColumn("iso_year", iso_week_year(parse_day_key("date_id")))
    return df.groupBy(*PERIOD_GRAINS[grain]).agg(*_orders_and_revenue())


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Distinct orders and revenue per calendar year: the core report."""
    return sales_by_period(sales, "year")


def sales_rollup(sales: DataFrame, levels: tuple[str, ...] = ("the_year", "quarter", "month")) -> DataFrame:
    """Revenue subtotals down a hierarchy with a grand total.

    ``level`` is Spark's grouping id: 0 for the finest rows, then one bit per rolled-up column
    counted from the right (for year/quarter/month: 1, 3 and 7 for the grand total).
    """
    return sales.rollup(*levels).agg(
        F.grouping_id().alias("level"), revenue().alias("total_amount")
    ).select(*levels, "level", "total_amount")


def sales_cube(sales: DataFrame, dims: tuple[str, ...] = ("the_year", "location_id")) -> DataFrame:
    """Revenue and distinct orders for every combination of ``dims``, with subtotals.

    Lines are first summed per (dims, order) so that the cube's row expansion runs over orders,
    not lines. ``level`` tells a rolled-up NULL from a stored NULL.

    An order counts once in every group. Its few rows are put side by side, and for each level the
    first of those that fall into one group is marked. So the cube only adds up marks, and no order
    number is shuffled once per level.
    """
    per_order = sales.groupBy(*dims, "order_number").agg(revenue().alias("amount"))
    rows = per_order.groupBy("order_number").agg(F.collect_list(F.struct(*dims, "amount")).alias("rows"))
    each = rows.select("order_number", "rows", F.posexplode("rows").alias("place", "row"))
    levels = range(1 << len(dims))

    def is_first(level: int) -> Column:
        kept = [d for i, d in enumerate(reversed(dims)) if not level >> i & 1]

        def same_group(other: Column) -> Column:
            same = F.lit(True)
            for d in kept:
                same = same & other[d].eqNullSafe(F.col("row")[d])
            return same

        earlier = F.slice("rows", 1, F.col("place"))
        return (F.col("order_number").isNotNull() & ~F.exists(earlier, same_group)).cast("long")

    marked = each.select(
        *[F.col("row")[d].alias(d) for d in dims],
        F.col("row")["amount"].alias("amount"),
        *[is_first(level).alias(f"_first_{level}") for level in levels],
    )
    totals = marked.cube(*dims).agg(
        F.grouping_id().alias("level"),
        F.array(*[F.sum(f"_first_{level}") for level in levels]).alias("_orders"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )
    count = F.get("_orders", F.col("level").cast("int")).alias("order_count")
    return totals.select(*dims, "level", count, "total_amount")


def order_totals(lines: DataFrame) -> DataFrame:
    """Line count, units and revenue per order from the lines alone."""
    return lines.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").alias("total_amount"),
    )


def sales_by_location(sales: DataFrame) -> DataFrame:
    """Distinct orders, distinct items and revenue per store (a NULL store is one group)."""
    return sales.groupBy("location_id").agg(
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("item_id").alias("item_count"),
        F.sum("amount").alias("total_amount"),
    )


def sales_by_item(lines: DataFrame) -> DataFrame:
    """Units, revenue and lowest, highest and unit-weighted average price per item."""
    return lines.groupBy("item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").alias("total_amount"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.when(
            F.sum("quantity") != 0,
            F.sum(F.col("quantity") * F.col("price")).cast("double") / F.sum("quantity"),
        ).alias("avg_price"),
    )


def order_totals_by_year(sales: DataFrame) -> DataFrame:
    """Each order's revenue within each year."""
    return sales.groupBy("the_year", "order_number").agg(revenue().alias("order_amount"))


def max_order_by_year(sales: DataFrame) -> DataFrame:
    """Largest order total in each year (returns net, so it can be negative)."""
    return order_totals_by_year(sales).groupBy("the_year").agg(
        F.max("order_amount").alias("max_order_amount")
    )


def average_order_value_by_location_year(sales: DataFrame) -> DataFrame:
    """Distinct orders, revenue and average order value per store and year."""
    return (
        sales.groupBy("location_id", "the_year")
        .agg(*_orders_and_revenue())
        .withColumn(
            "avg_order_value", F.col("total_amount").cast("double") / F.col("order_count")
        )
    )


def item_share_of_year(sales: DataFrame) -> DataFrame:
    """Each item's revenue and its share of the year's revenue (NULL item is one item).

    Year totals come from a second, tiny aggregate joined back on the year, rather than a window
    over the whole year, so no task has to hold a year's items.
    """
    per_item = sales.groupBy("the_year", "item_id").agg(F.sum("amount").alias("total_amount"))
    per_year = per_item.groupBy("the_year").agg(F.sum("total_amount").alias("year_amount"))
    return per_item.join(per_year, "the_year").select(
        "the_year",
        "item_id",
        "total_amount",
        F.when(
            F.col("year_amount") != 0,
            F.col("total_amount").cast("double") / F.col("year_amount").cast("double"),
        ).alias("share"),
    )


def returns_by(df: DataFrame, key: str) -> DataFrame:
    """Units sold, units returned, returned revenue and return rate per ``key`` value.

    Sold units sum positive quantities, returned units negate the sum of negative ones, and
    returned revenue negates the amounts of returned lines (0 when there are none). Lines with
    quantity 0 count in neither. The rate is NULL when nothing was sold.
    """
    q = F.col("quantity")
    sold = F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint")
    returned = F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint")
    returned_amount = F.coalesce(
        -F.sum(F.when(q < 0, F.col("amount"))), F.lit(0).cast("decimal(28,2)")
    ).cast("decimal(28,2)")
    return (
        df.groupBy(key)
        .agg(
            sold.alias("sold_units"),
            returned.alias("returned_units"),
            returned_amount.alias("returned_amount"),
        )
        .withColumn(
            "return_rate",
            F.when(
                F.col("sold_units") != 0,
                F.col("returned_units").cast("double") / F.col("sold_units"),
            ),
        )
    )


def returns_by_item(lines: DataFrame) -> DataFrame:
    """Units sold, units returned, returned revenue and return rate per item (non-NULL)."""
    return returns_by(lines.where(F.col("item_id").isNotNull()), "item_id")


def returns_by_location(sales: DataFrame) -> DataFrame:
    """Units sold, units returned, returned revenue and return rate per store (NULL is one)."""
    return returns_by(sales, "location_id")


def item_price_history(sales: DataFrame) -> DataFrame:
    """Each price an item sold at (price above zero), with first and last day and line count."""
    return (
        sales.where(F.col("item_id").isNotNull() & (F.col("price") > 0))
        .groupBy("item_id", "price")
        .agg(
            F.min("date_id").alias("first_day"),
            F.max("date_id").alias("last_day"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def item_price_changes(sales: DataFrame) -> DataFrame:
    """Each change of an item's selling price, with the day the new price was first sold.

    An item's price of a day is the one on most of its lines that day (the lowest of several such).
    Every day is compared with the item's sales day before it, so a return to an earlier
    price is a change too. The window runs over one item's days, never over its sales.
    """
    by_day = (
        sales.where(F.col("item_id").isNotNull() & (F.col("price") > 0))
        .groupBy("item_id", "date_id", "price")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .groupBy("item_id", "date_id")
        .agg(F.max_by("price", F.struct("line_count", -F.col("price"))).alias("new_price"))
    )
    days = Window.partitionBy("item_id").orderBy("date_id")
    return (
        by_day.withColumn("old_price", F.lag("new_price").over(days))
        .where(F.col("old_price") != F.col("new_price"))
        .select("item_id", F.col("date_id").alias("change_day"), "old_price", "new_price")
    )


def new_items_by_month(sales: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """How many items sold for the first time in each month.

    An item's first day is the smallest day among its rows; it counts in the month of every
    sales row on that day, that is of every calendar row of that day (a calendar that repeats a
    day with two months puts it in both). With ``calendar`` given, the day-to-month pairs come
    from it directly, a small bounded table, instead of a second pass over the sales rows.
    """
    from tillscope.operators.joins import CALENDAR_BROADCAST_MAX_ROWS, broadcast_if_bounded

    rows = sales.where(F.col("item_id").isNotNull())
    first = rows.groupBy("item_id").agg(F.min("date_id").alias("date_id"))
    if calendar is not None:
        day_months = broadcast_if_bounded(
            calendar.select("date_id", "year_month").distinct(), CALENDAR_BROADCAST_MAX_ROWS
        )
    else:
        day_months = rows.select("date_id", "year_month").distinct()
    return (
        first.join(day_months, "date_id")
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("new_items"))
    )


def location_year_pivot(sales: DataFrame, years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)) -> DataFrame:
    """One row per store with its revenue in each of ``years`` side by side.

    The pivot values are given, so Spark needs no extra job to discover them, and rows of other
    years are filtered out at the scan.
    """
    years = tuple(int(y) for y in years)
    pivoted = (
        sales.where(F.col("the_year").isin(list(years)))
        .groupBy("location_id")
        .pivot("the_year", list(years))
        .agg(revenue())
    )
    return pivoted.select(
        "location_id", *[F.col(f"`{y}`").alias(f"amount_{y}") for y in years]
    )


def approx_distinct_items_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per month (relative standard deviation ``rsd``).

    The sketch has a fixed size per group and merges map-side, so the shuffle carries one small
    sketch per month and task, whatever the data volume.
    """
    return sales.groupBy("year_month").agg(
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("approx_items")
    )


def approx_order_value_quantiles_by_year(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per year.

    Uses Spark's mergeable quantile summaries; the rank error is at most ``1/accuracy`` of the
    number of orders in the year.
    """
    q = order_totals_by_year(sales).groupBy("the_year").agg(
        F.percentile_approx("order_amount", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select(
        "the_year",
        F.col("q")[0].cast("decimal(28,2)").alias("p50"),
        F.col("q")[1].cast("decimal(28,2)").alias("p90"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of orders per line count (copies of lines count)."""
    sizes = lines.groupBy("order_number").agg(F.count(F.lit(1)).alias("line_count"))
    return sizes.groupBy("line_count").agg(F.count(F.lit(1)).alias("order_count"))


# Order value bands: (label, lower bound included, upper bound excluded); None is open.
ORDER_VALUE_BANDS = [
    ("negative", None, 0),
    ("0-10", 0, 10),
    ("10-25", 10, 25),
    ("25-50", 25, 50),
    ("50-100", 50, 100),
    ("100-250", 100, 250),
    ("250+", 250, None),
]


def order_value_bands(lines: DataFrame) -> DataFrame:
    """Orders and revenue per band of order value."""
    totals = lines.groupBy("order_number").agg(F.sum("amount").alias("t"))
    t = F.col("t")
    band = None
    for label, low, high in ORDER_VALUE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (t >= low)
        if high is not None:
            cond = cond & (t < high)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    return (
        totals.where(t.isNotNull())
        .withColumn("band", band)
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("t").alias("total_amount"))
    )


def year_to_date(sales: DataFrame) -> DataFrame:
    """Monthly revenue with a running total that restarts each year.

    The window runs over monthly aggregates, so a partition holds at most twelve rows.
    """
    monthly = sales.groupBy("the_year", "month").agg(revenue().alias("month_amount"))
    w = Window.partitionBy("the_year").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("ytd_amount", F.sum("month_amount").over(w))


def period_change(sales: DataFrame, months: int = 1) -> DataFrame:
    """Each store's monthly revenue against its revenue ``months`` calendar months earlier.

    ``prev_amount`` is NULL when that month had no sales; ``change`` is the difference.
    """
    return _store_month_against(sales, months)


def _store_month_against(sales: DataFrame, months_back: int) -> DataFrame:
    monthly = (
        sales.groupBy("location_id", "year_month")
        .agg(revenue().alias("amount"))
        .withColumn("_mi", month_index("year_month"))
    )
    # A range frame of exactly one month index: empty (NULL) when that month had no sales,
    # so gaps are never skipped over as a row-based lag would.
    w = Window.partitionBy("location_id").orderBy("_mi").rangeBetween(-months_back, -months_back)
    return (
        monthly.withColumn("prev_amount", F.max("amount").over(w))
        .withColumn("change", F.col("amount") - F.col("prev_amount"))
        .select("location_id", "year_month", "amount", "prev_amount", "change")
    )


def month_over_month_by_location(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue against the calendar month before."""
    return _store_month_against(sales, 1)


def year_over_year_by_location(sales: DataFrame) -> DataFrame:
    """Each store's monthly revenue against the same month a year before."""
    return _store_month_against(sales, 12)


def trailing_7day_sales_by_location(sales: DataFrame) -> DataFrame:
    """Each store's daily revenue and the total of the seven calendar days ending that day.

    A range frame over the day number counts days without sales as zero.
    """
    daily = sales.groupBy("location_id", "date_id").agg(revenue().alias("day_amount"))
    w = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date(F.to_date("date_id")))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("trailing_7day_amount", F.sum("day_amount").over(w))
