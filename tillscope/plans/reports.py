"""Report jobs: read the three tables from a folder and return one report as a DataFrame.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds ``sales_order.parquet``,
``sales_line.parquet`` and ``calendar.parquet``. The returned DataFrame is lazy; the caller
decides the action (write, show, collect). Parameters that a report needs (years, items, limits)
are keyword arguments with the defaults the standard reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import baskets, completion, joins, quality, ranking, reports, sets, trends
from tillscope.operators.filters import filter_sales as _filter_sales
from tillscope.sources.tables import SalesTables, read_sales_tables


def _sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_sales_tables(spark, base_dir)
    return joins.join_sales(t.orders, t.lines, t.calendar)


def _order_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact at order grain, for reports that need no line attributes."""
    t = read_sales_tables(spark, base_dir)
    return joins.join_order_sales(t.orders, t.lines, t.calendar)


def _tables(spark: SparkSession, base_dir: str) -> SalesTables:
    return read_sales_tables(spark, base_dir)


# --- joins ------------------------------------------------------------------------------------


def join_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales fact: one wide row per sold line with its order and calendar day."""
    return _sales(spark, base_dir)


def join_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order line attached to its order header (inner)."""
    t = _tables(spark, base_dir)
    return joins.join_order_lines(t.orders, t.lines, "inner")


def join_order_lines_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines attached to every header, keeping headers without lines."""
    t = _tables(spark, base_dir)
    return joins.join_order_lines(t.orders, t.lines, "left")


def join_order_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers with the calendar attributes of their normalized day."""
    t = _tables(spark, base_dir)
    return joins.join_order_calendar(t.orders, t.calendar)


def orders_with_items(spark: SparkSession, base_dir: str, items: tuple[str, ...] = ("BAG-0001",)) -> DataFrame:
    """Orders holding at least one of ``items`` (default: the carrier bag), once each."""
    t = _tables(spark, base_dir)
    return joins.orders_with_items(t.orders, t.lines, list(items))


def filter_sales(
    spark: SparkSession,
    base_dir: str,
    start: str = "2023-01-01",
    end: str = "2024-01-01",
    min_amount: str = "20.00",
) -> DataFrame:
    """Sales rows with ``start <= day < end`` and ``amount >= min_amount``."""
    return _filter_sales(_sales(spark, base_dir), start=start, end=end, min_amount=min_amount)


# --- period reports ---------------------------------------------------------------------------


def sales_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per calendar year."""
    return reports.sales_by_year(_order_sales(spark, base_dir))


def sales_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per calendar day."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "day")


def sales_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per day of the week across all years."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "weekday")


def sales_by_iso_week(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per ISO week-year and week."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "iso_week")


def sales_by_ten_day_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per third of each month."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "ten_day_period")


def sales_by_half_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per half of each month."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "half_month")


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per calendar month."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "month")


def sales_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders and revenue per quarter of each year."""
    return reports.sales_by_period(_order_sales(spark, base_dir), "quarter")


def sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue subtotals down year, quarter, month, with a grand total."""
    return reports.sales_rollup(_order_sales(spark, base_dir))


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue and orders for every combination of year and store, with subtotals."""
    return reports.sales_cube(_order_sales(spark, base_dir))


def sales_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct orders, distinct items and revenue per store."""
    return reports.sales_by_location(_sales(spark, base_dir))


def max_order_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest order total in each year."""
    return reports.max_order_by_year(_order_sales(spark, base_dir))


def average_order_value_by_location_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average order value per store and year."""
    return reports.average_order_value_by_location_year(_order_sales(spark, base_dir))


def item_share_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's share of its year's revenue."""
    return reports.item_share_of_year(_sales(spark, base_dir))


def item_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each price an item sold at, with first and last day at that price."""
    return reports.item_price_history(_sales(spark, base_dir))


def item_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of an item's selling price, with the old and new price."""
    return reports.item_price_changes(_sales(spark, base_dir))


def returns_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, units returned and return rate per store."""
    return reports.returns_by_location(_sales(spark, base_dir))


def new_items_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many items sold for the first time in each month."""
    t = _tables(spark, base_dir)
    return reports.new_items_by_month(joins.join_sales(t.orders, t.lines, t.calendar), t.calendar)


def location_year_pivot(spark: SparkSession, base_dir: str, years: tuple[int, ...] = (2020, 2021, 2022, 2023, 2024)) -> DataFrame:
    """One row per store with its revenue per year side by side."""
    return reports.location_year_pivot(_order_sales(spark, base_dir), years)


def approx_distinct_items_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct items sold per month."""
    return reports.approx_distinct_items_by_month(_sales(spark, base_dir))


def approx_order_value_quantiles_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of order value per year."""
    return reports.approx_order_value_quantiles_by_year(_order_sales(spark, base_dir))


def year_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue with a running total restarting each year."""
    return reports.year_to_date(_order_sales(spark, base_dir))


def month_over_month_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's monthly revenue against the month before."""
    return reports.month_over_month_by_location(_order_sales(spark, base_dir))


def year_over_year_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's monthly revenue against the same month a year before."""
    return reports.year_over_year_by_location(_order_sales(spark, base_dir))


def trailing_7day_sales_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's daily revenue with its trailing seven-day total."""
    return reports.trailing_7day_sales_by_location(_order_sales(spark, base_dir))


# --- line-only reports ------------------------------------------------------------------------


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line count, units and revenue per order from the lines alone."""
    return reports.order_totals(_tables(spark, base_dir).lines)


def sales_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, revenue and price range per item from the lines."""
    return reports.sales_by_item(_tables(spark, base_dir).lines)


def returns_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold, units returned and return rate per item."""
    return reports.returns_by_item(_tables(spark, base_dir).lines)


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders have one line, two lines, and so on."""
    return reports.basket_size_distribution(_tables(spark, base_dir).lines)


def order_value_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue per band of order value."""
    return reports.order_value_bands(_tables(spark, base_dir).lines)


# --- rankings ---------------------------------------------------------------------------------


def top_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the highest revenue."""
    return ranking.top_orders(_tables(spark, base_dir).lines, k)


def top_item_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-selling item by revenue in each year, keeping ties."""
    return ranking.top_item_by_year(_sales(spark, base_dir))


def top_items_by_location(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling items at each store, keeping ties."""
    return ranking.top_items_by_location(_sales(spark, base_dir), k)


def location_rank_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores ranked by revenue within each month."""
    return ranking.location_rank_by_month(_order_sales(spark, base_dir))


def item_pareto_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """ABC classes of items by cumulative revenue share."""
    return ranking.item_pareto_classes(_tables(spark, base_dir).lines)


def renumber_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique positions 1..n within each order."""
    return ranking.renumber_lines(_tables(spark, base_dir).lines)


# --- item sets --------------------------------------------------------------------------------


def items_in_either_year(spark: SparkSession, base_dir: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Items sold in either of two years."""
    return sets.compare_item_sets(_sales(spark, base_dir), first, second, "either")


def items_in_both_years(spark: SparkSession, base_dir: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Items sold in both of two years."""
    return sets.compare_item_sets(_sales(spark, base_dir), first, second, "both")


def items_only_in_first_year(spark: SparkSession, base_dir: str, first: int = 2023, second: int = 2024) -> DataFrame:
    """Items sold in the first year but not in the second."""
    return sets.compare_item_sets(_sales(spark, base_dir), first, second, "only_first")


def items_in_every_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that sold at every store with sales."""
    return sets.items_in_every_location(_sales(spark, base_dir))


# --- baskets ----------------------------------------------------------------------------------


def frequent_item_sets(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """Item sets often bought together, with their frequency."""
    return baskets.frequent_item_sets(_tables(spark, base_dir).lines, min_support)


def item_association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Association rules with confidence, lift and support."""
    return baskets.item_association_rules(_tables(spark, base_dir).lines)


def basket_item_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggested items for each basket from the association rules."""
    return baskets.basket_item_suggestions(_tables(spark, base_dir).lines)


# --- data quality -----------------------------------------------------------------------------


def normalize_date_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers with their day key rewritten as yyyy-MM-dd (NULL if not a real date)."""
    return quality.normalize_date_id(_tables(spark, base_dir).orders)


def reconcile_amount(spark: SparkSession, base_dir: str, tolerance: str = "0.05") -> DataFrame:
    """Lines whose amount differs from quantity x price by more than the tolerance."""
    return quality.reconcile_amount(_tables(spark, base_dir).lines, tolerance)


def find_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken links between headers, lines and calendar."""
    t = _tables(spark, base_dir)
    return quality.find_unmatched(t.orders, t.lines, t.calendar)


def duplicate_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order numbers on more than one header."""
    return quality.duplicate_order_headers(_tables(spark, base_dir).orders)


def conflicting_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order numbers whose headers disagree on store or day."""
    return quality.conflicting_order_headers(_tables(spark, base_dir).orders)


def duplicate_line_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(order, row_num) pairs on more than one line."""
    return quality.duplicate_line_keys(_tables(spark, base_dir).lines)


def duplicate_calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar days on more than one row."""
    return quality.duplicate_calendar_days(_tables(spark, base_dir).calendar)


def validate_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar attributes that disagree with their date."""
    return quality.validate_calendar(_tables(spark, base_dir).calendar)


def calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days missing from the calendar between its first and last day."""
    return quality.calendar_gaps(_tables(spark, base_dir).calendar)


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard counting each known data flaw."""
    t = _tables(spark, base_dir)
    return quality.data_quality_summary(t.orders, t.lines, t.calendar)


def load_calendar_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar as given, typed to its ten columns."""
    return _tables(spark, base_dir).calendar


def store_basket_mix(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """Per store and month, the share of baskets that hold each frequent item set."""
    t = _tables(spark, base_dir)
    return baskets.store_basket_mix(t.orders, t.lines, t.calendar, min_support)


def returns_without_sale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Returned units that no sale of the item at the same store can explain."""
    t = _tables(spark, base_dir)
    return completion.returns_without_sale(t.orders, t.lines)


# --- trends -----------------------------------------------------------------------------------


def price_change_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's sales in the four weeks before and after a change of its price."""
    t = _tables(spark, base_dir)
    return trends.price_change_effect(t.orders, t.lines, t.calendar)


def forecast_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's revenue on the last 28 days, forecast from what it sold before."""
    t = _tables(spark, base_dir)
    return trends.forecast_store_sales(t.orders, t.lines, t.calendar)


def unusual_store_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store days with the lowest or highest revenue for their weekday in a year."""
    t = _tables(spark, base_dir)
    return trends.unusual_store_days(t.orders, t.lines, t.calendar)


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each item's yearly change of revenue by volume, price and range."""
    t = _tables(spark, base_dir)
    return trends.revenue_change_drivers(t.orders, t.lines, t.calendar)
