"""Row filters over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.operators.joins import LINE_COLUMNS


def filter_sales(
    sales: DataFrame,
    start: str | None = None,
    end: str | None = None,
    locations: list[str] | None = None,
    items: list[str] | None = None,
    min_amount: str | None = None,
) -> DataFrame:
    """Sales rows with ``start <= date_id < end`` meeting every given condition.

    ``date_id`` is the canonical ``yyyy-MM-dd`` day, so text comparison orders days correctly.
    Conditions left as None are not applied. The amount bound is compared as a decimal.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date_id") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("date_id") < F.lit(end))
    if locations is not None:
        cond = cond & F.col("location_id").isin(list(locations))
    if items is not None:
        cond = cond & F.col("item_id").isin(list(items))
    if min_amount is not None:
        cond = cond & (F.col("amount") >= F.lit(str(min_amount)).cast("decimal(18,2)"))
    return sales.where(cond).select(*LINE_COLUMNS, "location_id", "date_id")
