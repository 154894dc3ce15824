"""Comparisons of the item sets sold in two slices of the sales fact.

Rather than building two distinct item lists and running a set operation (two scans, three
shuffles), each item's presence in both slices is found in one grouped pass: one scan, one
shuffle keyed on the item, with map-side combining of the presence flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscope.session import checkpoint_reliably

SET_OPERATIONS = ("either", "both", "only_first", "only_second")


def item_presence(sales: DataFrame, first: int, second: int, by: str = "the_year") -> DataFrame:
    """Per item (non-NULL), whether it sold in slice ``first`` and in slice ``second`` of ``by``."""
    return (
        sales.where(F.col("item_id").isNotNull() & F.col(by).isin([first, second]))
        .groupBy("item_id")
        .agg(
            F.max(F.col(by) == first).alias("in_first"),
            F.max(F.col(by) == second).alias("in_second"),
        )
    )


def compare_item_sets(sales: DataFrame, first: int, second: int, op: str, by: str = "the_year") -> DataFrame:
    """Items sold in either, both, only the first or only the second of two slices."""
    if op not in SET_OPERATIONS:
        raise ValueError(f"op must be one of {SET_OPERATIONS}")
    p = item_presence(sales, first, second, by)
    a, b = F.col("in_first"), F.col("in_second")
    cond = {"either": a | b, "both": a & b, "only_first": a & ~b, "only_second": ~a & b}[op]
    return p.where(cond).select("item_id")


def items_in_every_location(sales: DataFrame) -> DataFrame:
    """Items with sales at every store that has sales (relational division by counting).

    One distinct (item, store) table over the sales rows gives both each item's number of
    stores and the number of stores with any sale (NULL items included there). It is stored in
    the shared folder first, so the sales join runs once. Each item's count is compared with the store count through an
    equi-join on the count, so nothing is collected to the driver.
    """
    pairs = checkpoint_reliably(
        sales.where(F.col("location_id").isNotNull()).select("item_id", "location_id").distinct()
    )
    per_item = (
        pairs.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("stores"))
    )
    store_count = pairs.agg(F.count_distinct("location_id").alias("stores"))
    return per_item.join(store_count, "stores", "left_semi").select("item_id")
