"""Top-k reports, ranks and ordered running totals.

Ranks are computed over aggregates (stores per month, items per store), never over raw lines, so
a window partition is bounded by the number of stores or items. Spark turns ``rank() <= k``
filters into a group limit that runs before the shuffle. Global orderings (top orders, Pareto
classes) never go through an unpartitioned window: top-k uses Spark's distributed
take-ordered, and the running share uses range partitioning with per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.session import checkpoint_reliably


def top_orders(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` orders with the highest revenue, ties broken by order number, ranked 1..k."""
    totals = lines.groupBy("order_number").agg(F.sum("amount").alias("total_amount"))
    top = totals.orderBy(F.desc("total_amount"), F.asc("order_number")).limit(k)
    # The window below sees at most k rows: the limit has already reduced the data.
    w = Window.orderBy(F.desc("total_amount"), F.asc("order_number"))
    return top.select(
        F.row_number().over(w).alias("rank"), "order_number", "total_amount"
    )


def top_item_by_year(sales: DataFrame, k: int = 1) -> DataFrame:
    """Best-selling item(s) by revenue in each year, keeping ties (rank <= ``k``).

    For ``k == 1`` the yearly maximum is a small aggregate joined back on (year, total), so no
    task has to hold all items of a year; larger ``k`` uses a rank window with a group limit.
    """
    per_item = (
        sales.where(F.col("item_id").isNotNull())
        .groupBy("the_year", "item_id")
        .agg(F.sum("amount").alias("total_amount"))
    )
    if k == 1:
        best = per_item.groupBy("the_year").agg(F.max("total_amount").alias("total_amount"))
        return per_item.join(best, ["the_year", "total_amount"], "left_semi").select(
            "the_year", "item_id", "total_amount"
        )
    w = Window.partitionBy("the_year").orderBy(F.desc("total_amount"))
    return (
        per_item.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") <= k)
        .select("the_year", "item_id", "total_amount")
    )


def top_items_by_location(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling items by revenue at each store, keeping ties (rank <= k)."""
    per_item = (
        sales.where(F.col("item_id").isNotNull())
        .groupBy("location_id", "item_id")
        .agg(F.sum("amount").alias("total_amount"))
    )
    w = Window.partitionBy("location_id").orderBy(F.desc("total_amount"))
    return (
        per_item.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= k)
        .select("location_id", "item_id", "total_amount", "rank")
    )


def location_rank_by_month(sales: DataFrame) -> DataFrame:
    """Stores ranked by revenue within each month; ties share a rank."""
    per_store = (
        sales.where(F.col("location_id").isNotNull())
        .groupBy("year_month", "location_id")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
    )
    w = Window.partitionBy("year_month").orderBy(F.desc("total_amount"))
    return per_store.withColumn("rank", F.rank().over(w))


def ordered_running_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    running_name: str = "running",
    position_name: str = "position",
    total_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` and 1-based position in a total order over the whole DataFrame.

    ``order`` must be a total order (break ties with a unique key). The rows are range
    partitioned on it and checkpointed, so each partition holds one contiguous slice; the
    per-partition sums and counts (one row per partition) give each slice its offset, and a
    window local to the slice finishes the job. No task ever holds more than one slice.
    With ``total_name`` the sum over all rows is added as well.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpoint_reliably(
        df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    )
    slice_totals = sliced.groupBy("_slice").agg(
        F.sum(value).alias("_slice_sum"), F.count(F.lit(1)).alias("_slice_rows")
    )
    # One row per slice: the offsets table is bounded by the partition count.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_slice",
        F.coalesce(F.sum("_slice_sum").over(before), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_slice_sum").over(Window.partitionBy()).alias("_sum_all"),
    )
    local = Window.partitionBy("_slice").orderBy(*order)
    running = Window.partitionBy("_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn(running_name, F.col("_sum_before") + F.sum(value).over(running))
        .withColumn(position_name, F.col("_rows_before") + F.row_number().over(local))
        .withColumnRenamed("_sum_all", total_name or "_sum_all")
        .drop("_slice", "_sum_before", "_rows_before", *([] if total_name else ["_sum_all"]))
    )


def item_pareto_classes(lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """ABC classes of items by cumulative share of revenue.

    Items are ordered by revenue descending, then item id; ``cum_share`` is the running revenue
    over the total. 'A' items reach ``a_share`` of revenue, 'B' the next slice up to ``b_share``,
    the rest are 'C'. When the total is not positive every item is 'C' with a NULL share.
    """
    per_item = (
        lines.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("amount").alias("total_amount"))
    )
    ranked = ordered_running_sum(
        per_item,
        [F.desc("total_amount"), F.asc("item_id")],
        "total_amount",
        running_name="running",
        position_name="rank",
        total_name="grand_total",
    )
    share = F.when(
        F.col("grand_total") > 0, F.col("running").cast("double") / F.col("grand_total").cast("double")
    )
    return (
        ranked.withColumn("cum_share", share)
        .select(
            "item_id",
            "total_amount",
            F.col("rank").cast("bigint").alias("rank"),
            "cum_share",
            F.when(F.col("cum_share") <= a_share, "A")
            .when(F.col("cum_share") <= b_share, "B")
            .otherwise("C")
            .alias("abc"),
        )
    )


def positions_within(df: DataFrame, key: str, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``key`` group, in ``order``, for any group size.

    A per-key window would send a whole group to one task, so a key holding a large share of
    the rows would stall the job. Instead the rows are range partitioned on (key, order) and
    checkpointed: every slice is a contiguous run of the total order, and only the keys at slice
    borders can span slices (at most two per slice). Rows are numbered inside their slice, and
    a border key's earlier slices supply its offset from a table of at most a few rows per
    slice, which is what gets broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpoint_reliably(
        df.repartitionByRange(n, F.asc(key), *order).withColumn("_slice", F.spark_partition_id())
    )
    edges = sliced.groupBy("_slice").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    border_keys = edges.select(F.explode(F.array("lo", "hi")).alias(key)).distinct()
    # Rows of each border key per slice: bounded by two keys per slice times the slices.
    border_counts = sliced.join(F.broadcast(border_keys), key, "left_semi").groupBy(key, "_slice").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = border_counts.select(
        key, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    local = Window.partitionBy("_slice", key).orderBy(*order)
    return (
        sliced.join(F.broadcast(offsets), [key, "_slice"], "left")
        .withColumn(name, (F.row_number().over(local) + F.coalesce("_offset", F.lit(0))).cast("int"))
        .drop("_slice", "_offset")
    )


def renumber_lines(lines: DataFrame) -> DataFrame:
    """Unique positions ``line_no`` 1..n within each order, keeping the stored order of positions.

    Rows are numbered by row_num, then item_id, quantity, price and amount, NULL first. Rows
    equal in all of these are interchangeable, so any of their orders is correct. Numbering
    runs slice by slice (:func:`positions_within`), so one very large order is spread over
    many tasks.
    """
    order = [
        F.asc_nulls_first("row_num"),
        F.asc_nulls_first("item_id"),
        F.asc_nulls_first("quantity"),
        F.asc_nulls_first("price"),
        F.asc_nulls_first("amount"),
    ]
    cols = ["order_number", "row_num", "item_id", "quantity", "price", "amount"]
    return positions_within(lines.select(*cols), "order_number", order, "line_no").select(
        *cols, "line_no"
    )
