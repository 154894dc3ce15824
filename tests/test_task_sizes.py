"""Shuffled sales rows stay in parts of bounded size instead of being merged into few large tasks."""

from __future__ import annotations

from support import plan_text

from tillscope.operators import baskets, completion, joins, quality, reports
from tillscope.sources.files import cluster_for_partitioned_write

CALENDAR = "date_id string, " + ", ".join(f"{name} int" for name in joins.CALENDAR_ATTRIBUTES)


def tables(spark):
    orders = spark.createDataFrame(
        [("A", "1", "2020-01-01"), ("A", "2", "2020-01-01"), ("A", "1", "2021-01-01"), ("B", None, "2021-01-01")],
        "order_number string, location_id string, date_id string",
    )
    lines = spark.createDataFrame(
        [("A", 1, "x", 1, 2, 2), ("A", 1, "y", 1, 3, 3), ("B", 1, "x", 1, 2, 2)],
        "order_number string, row_num int, item_id string, quantity int, price int, amount int",
    ).selectExpr("order_number", "row_num", "item_id", "quantity", *[f"cast({c} as decimal(18,2)) {c}" for c in ("price", "amount")])
    days = [("2020-01-01", 202001, 2020, 1, 1, 3, 1, 1, 1, 1), ("2021-01-01", 202101, 2021, 1, 1, 5, 53, 1, 1, 1)]
    return orders, lines, spark.createDataFrame(days, CALENDAR)


def test_cube_counts_orders_without_shuffling_them_per_level(spark):
    sales = joins.join_order_sales(*tables(spark))
    assert sales.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    cube = reports.sales_cube(sales)
    shuffles = [x for x in plan_text(cube).splitlines() if "Arguments: hashpartitioning" in x]
    assert not [x for x in shuffles if "grouping_id" in x and "order_number" in x]
    assert {tuple(r)[:4]: int(r.total_amount) for r in cube.collect()} == {
        (2020, "1", 0, 1): 5, (2020, "2", 0, 1): 5, (2021, "1", 0, 1): 5, (2021, None, 0, 1): 2,
        (2020, None, 1, 1): 10, (2021, None, 1, 2): 7,
        (None, "1", 2, 1): 10, (None, "2", 2, 1): 5, (None, None, 2, 1): 2,
        (None, None, 3, 2): 17,
    }


def test_line_keys_are_dealt_out_before_they_are_counted(spark):
    summary = quality.data_quality_summary(*tables(spark))
    keys = [x for x in plan_text(summary).splitlines() if "hashpartitioning(order_number" in x and "row_num" in x]
    assert keys and all("REPARTITION_BY_NUM" in x for x in keys)
    assert {r["check"]: r.row_count for r in summary.collect()}["line_key_repeat"] == 1


def test_slices_of_a_partitioned_write_are_not_merged(spark):
    orders = tables(spark)[0].unionByName(spark.range(1000).selectExpr("string(id) order_number", "'1' location_id", "'2020-01-02' date_id"))
    slices = cluster_for_partitioned_write(orders, ["date_id"], ["order_number"])
    assert slices.rdd.getNumPartitions() > 1


def test_baskets_are_not_shuffled_to_meet_few_rules(spark):
    suggestions = baskets.basket_item_suggestions(tables(spark)[1])
    assert "hashpartitioning(item" not in plan_text(suggestions)
    assert {r.order_number: r.suggestions for r in suggestions.collect()} == {"A": [], "B": ["y"]}


def test_distinct_lines_are_shuffled_once(spark):
    judged = completion.judge_lines(*tables(spark)[:2])
    shuffles = [x for x in plan_text(judged).splitlines() if "hashpartitioning(order_number" in x]
    assert len(shuffles) == 2 and not [x for x in shuffles if "row_num" in x]
