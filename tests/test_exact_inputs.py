"""Small inputs, made up for the tests, with one exact answer each."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from support import plan_text

from tillscope.functions.dates import normalize_day
from tillscope.operators import joins, reports
from tillscope.plans import jobs
from tillscope.sources.landed import ingest_line_rows, ingest_order_rows


def test_day_keys_with_a_line_break_are_no_days(spark):
    rows = spark.createDataFrame([("2023-01-05",), ("2023-01-05\n",), ("2023-01-05\r",)], "d string")
    assert [r[0] for r in rows.select(normalize_day("d")).collect()] == ["2023-01-05", None, None]


def test_price_that_returns_is_a_change_each_time(spark):
    days = [("a", "2023-01-01", 10), ("a", "2023-01-02", 12), ("a", "2023-01-02", 12), ("a", "2023-01-02", 10), ("a", "2023-01-05", 10)]
    sales = spark.createDataFrame(days, "item_id string, date_id string, price int")
    got = {tuple(r) for r in reports.item_price_changes(sales).collect()}
    assert got == {("a", "2023-01-02", 10, 12), ("a", "2023-01-05", 12, 10)}


def test_json_lines_keep_exact_numbers_and_reject_anything_else(spark):
    record = '{"orderNumber":"SO1","rownum":1,"itemId":"x","number":1,"price":%s,"amount":%s}'
    good = [record % ("12345678.90", "0.0005"), record % ("1", "-2.345")]
    bad = [good[0] + " x", good[0] + good[1], good[1].replace('"', "'"), good[1][:-5]]
    rows = [("landing/d/lines-b1.json", i + 1, raw) for i, raw in enumerate([*good, *bad, "\t"])]
    accepted, rejected = ingest_line_rows(spark.createDataFrame(rows, "file_path string, line_no int, raw string"))
    got = {r.line_no: (r.price, r.amount) for r in accepted.collect()}
    assert got == {1: (Decimal("12345678.90"), Decimal("0.00")), 2: (Decimal("1.00"), Decimal("-2.35"))}
    assert {r.line_no for r in rejected.collect()} == {3, 4, 5, 6}


def test_csv_headers_may_be_quoted_and_hold_more_names(spark):
    rows = [
        ("landing/d/orders-b1.csv", 1, '"orderNumber","locationId","dateId"'),
        ("landing/d/orders-b1.csv", 2, 'SO1,"a, b",2023-01-05'),
        ("landing/d/orders-b2.csv", 1, "extra,orderNumber,locationId,dateId"),
        ("landing/d/orders-b2.csv", 2, "SO2,ST1,2023-01-05"),
    ]
    accepted, _ = ingest_order_rows(spark.createDataFrame(rows, "file_path string, line_no int, raw string"))
    got = {r.order_number: (r.location_id, r.date_id) for r in accepted.collect()}
    assert got["SO1"] == ("a, b", "2023-01-05")


def test_large_joins_sort_and_merge(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/sales_order.parquet")
    lines = spark.read.parquet(f"{sf0001}/sales_line.parquet")
    assert "SortMergeJoin" in plan_text(joins.join_order_lines(orders, lines))


def test_refresh_moves_the_only_order_of_a_month(spark, tmp_out):
    calendar = spark.createDataFrame(
        [(d.isoformat(), d.year * 100 + d.month, d.year, d.month, d.day, d.isoweekday(), d.isocalendar()[1], 1, 1, 1)
         for d in (dt.date(2023, 1, 5), dt.date(2023, 2, 5))],
        "date_id string, year_month int, the_year int, month int, day int, weekday int, week int, quarter int, period int, half_month int",
    )

    def fact(day: str, amount: int):
        orders = spark.createDataFrame([("SO1", "ST1", day)], "order_number string, location_id string, date_id string")
        lines = spark.createDataFrame(
            [("SO1", 1, "x", 1, Decimal(amount), Decimal(amount))],
            "order_number string, row_num int, item_id string, quantity int, price decimal(18,2), amount decimal(18,2)",
        )
        return jobs.sales_fact(orders, lines, calendar)

    table = f"{tmp_out}/fact"
    fact("2023-01-05", 1).write.partitionBy("year_month").parquet(table)
    for day, amount in (("2023-02-05", 2), ("2023-02-05", 3)):  # moved, then replaced in place
        rows = jobs.refresh_sales_fact(spark, table, fact(day, amount)).collect()
        assert [(r.order_number, r.year_month, int(r.amount)) for r in rows] == [("SO1", 202302, amount)]
