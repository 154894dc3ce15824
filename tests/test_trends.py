"""Price changes against hand-written answers and SQL; forecasts on days they have not seen."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, duck_connection

from tillscope.operators.calendar import build_calendar
from tillscope.operators.trends import (
    forecast_store_sales,
    price_change_effect,
    revenue_change_drivers,
    unusual_store_days,
)
from tillscope.plans import reports
from tillscope.sources.tables import SALES_LINE_SCHEMA, SALES_ORDER_SCHEMA, read_sales_tables

START = dt.date(2024, 1, 1)


def sold(spark, rows, store="S1"):
    """Made-up sales: one order a row, as (day number from 0, item, quantity, price, amount)."""
    orders = [(f"O{i}", store, str(START + dt.timedelta(days=day))) for i, (day, *_) in enumerate(rows)]
    lines = [(f"O{i}", 1, item, n, Decimal(p), Decimal(a)) for i, (_, item, n, p, a) in enumerate(rows)]
    return spark.createDataFrame(orders, SALES_ORDER_SCHEMA), spark.createDataFrame(lines, SALES_LINE_SCHEMA)


def test_spans_before_and_after_a_price_change(spark):
    rows = [
        (0, "A", 1, "2.00", "2.00"), (2, "A", 5, "2.00", "10.00"), (29, "A", -1, "0.00", "-2.00"),
        (30, "A", 1, "3.00", "3.00"), (30, "A", 2, "1.00", "2.00"), (57, "A", 1, "3.00", "3.00"), (58, "A", 7, "2.00", "14.00"),
        (10, "B", 1, "1.00", "1.00"), (20, "B", 1, "2.00", "2.00"), (40, "B", 1, "1.00", "1.00"), (90, None, 9, "9.00", "9.00"),
        (68, "C", 1, "1.00", "1.00"), (86, "A", 1, "2.00", "2.00"),
    ]
    got = price_change_effect(*sold(spark, rows), build_calendar(spark, START, START + dt.timedelta(days=100)))
    # The last day counted is 86: sales without an item do not lengthen the time covered.
    want = [("A", 30, "2.00", "3.00", 4, 4, "8.00", "8.00"), ("A", 58, "3.00", "2.00", 4, 7, "8.00", "14.00"),
            ("B", 40, "2.00", "1.00", 1, 1, "2.00", "1.00")]
    assert_same_rows(got, [
        (item, str(START + dt.timedelta(days=day)), Decimal(o), Decimal(n), ub, ua, Decimal(ab), Decimal(aa))
        for item, day, o, n, ub, ua, ab, aa in want
    ])


def test_price_changes_equal_sql(spark, sf0001):
    want = duck_connection(sf0001).execute("""
        WITH s AS (
            SELECT item_id, c.date_id::DATE AS d, quantity, price, amount
            FROM sales_line l JOIN sales_order o USING (order_number) JOIN calendar c ON c.date_id =
                strftime(try_strptime(CASE WHEN regexp_full_match(trim(o.date_id), '\\d{4}-\\d{1,2}-\\d{1,2}') THEN trim(o.date_id) END, '%Y-%m-%d'), '%Y-%m-%d')
            WHERE item_id IS NOT NULL),
        q AS (SELECT item_id, d, max(price) AS new FROM s WHERE price > 0 GROUP BY item_id, d),
        p AS (SELECT *, lag(new) OVER (PARTITION BY item_id ORDER BY d) AS old FROM q),
        b AS (SELECT min(d) AS lo, max(d) AS hi FROM s)
        SELECT p.item_id, p.d::VARCHAR, old, new,
               coalesce(sum(quantity) FILTER (s.d < p.d), 0), coalesce(sum(quantity) FILTER (s.d >= p.d), 0),
               coalesce(sum(amount) FILTER (s.d < p.d), 0), coalesce(sum(amount) FILTER (s.d >= p.d), 0)
        FROM p JOIN b ON p.d - 28 >= lo AND p.d + 27 <= hi
        JOIN s ON s.item_id = p.item_id AND s.d BETWEEN p.d - 28 AND p.d + 27
        WHERE old != new GROUP BY p.item_id, p.d, old, new
    """).fetchall()
    assert_same_rows(reports.price_change_effect(spark, sf0001), want)
    assert want


def test_forecast_beats_the_average_day(spark, sf001):
    got = reports.forecast_store_sales(spark, sf001).cache()
    t = read_sales_tables(spark, sf001)
    days = got.groupBy("date_id").agg(F.sum("actual_amount").cast("double").alias("a"), F.sum("predicted_amount").alias("p")).collect()
    first = min(r.date_id for r in days)
    from tillscope.operators.joins import join_order_sales

    sales = join_order_sales(t.orders, t.lines, t.calendar)
    total, n_days, stores = sales.where(F.col("date_id") < first).agg(
        F.sum("amount").cast("double"), F.count_distinct("date_id"), F.count_distinct(F.coalesce("location_id", F.lit("")))
    ).first()
    assert len(days) == 28 and got.count() == 28 * stores
    assert sum((r.a - r.p) ** 2 for r in days) < sum((r.a - total / n_days) ** 2 for r in days)
    known = sales.where((F.col("date_id") >= first)).join(got.select("location_id").distinct(), "location_id", "left_semi")
    assert got.where("location_id IS NOT NULL").agg(F.sum("actual_amount")).first()[0] == known.agg(F.sum("amount")).first()[0]


def test_forecast_follows_the_weekday_and_ignores_the_horizon(spark):
    rows = [(day, "A", 1, "1.00", "70.00" if day % 7 == 5 else "10.00") for day in range(450)]
    orders, lines = sold(spark, rows, store=None)
    calendar = build_calendar(spark, START, START + dt.timedelta(days=460))
    got = {r.date_id: r for r in forecast_store_sales(orders, lines, calendar).collect()}
    assert len(got) == 28
    for r in got.values():
        saturday = dt.date.fromisoformat(r.date_id).weekday() == 5
        assert r.location_id is None and r.actual_amount == (70 if saturday else 10)
        assert r.predicted_amount == pytest.approx(70 if saturday else 10, rel=0.02)
    changed = lines.withColumn("amount", F.when(F.substring("order_number", 2, 9).cast("int") >= 422, 5000).otherwise(F.col("amount")).cast("decimal(18,2)"))
    again = {r.date_id: r.predicted_amount for r in forecast_store_sales(orders, changed, calendar).collect()}
    assert again == {day: r.predicted_amount for day, r in got.items()}


def test_lows_and_highs_against_the_same_weekday(spark):
    amounts = {day: 10 + day % 3 for day in range(0, 385, 1) if day not in (371, 372)}  # closed on two days
    amounts |= {364: 12, 365: 13, 366: 9}
    rows = [(day, "A", 1, "1.00", f"{amount}.00") for day, amount in amounts.items()]
    calendar = build_calendar(spark, START, START + dt.timedelta(days=400)).where(
        F.col("date_id") != str(START + dt.timedelta(days=372))
    )
    got = unusual_store_days(*sold(spark, rows, store=None), calendar)
    want = [(365, "high", 13, 10, 12), (366, "low", 9, 10, 12), (371, "low", 0, 10, 12)]
    assert_same_rows(got, [(None, str(START + dt.timedelta(days=d)), kind, *map(Decimal, rest)) for d, kind, *rest in want])


def test_unusual_days_equal_brute_force(spark, sf0001):
    t = read_sales_tables(spark, sf0001)
    one_store = t.orders.withColumn("location_id", F.lit("all"))  # so that most days have sales
    from tillscope.operators.joins import join_order_sales

    sales = join_order_sales(one_store, t.lines, t.calendar).groupBy("date_id").agg(F.sum("amount").alias("a")).collect()
    amounts = {dt.date.fromisoformat(r.date_id): r.a for r in sales}
    first, last, want = min(amounts), max(amounts), []
    known = {dt.date.fromisoformat(r.date_id) for r in t.calendar.collect()}
    days = {d: amounts.get(d, Decimal(0)) for d in known if first <= d <= last}
    for day, amount in days.items():
        before = [days[d] for week in range(1, 53) if (d := day - dt.timedelta(weeks=week)) in days]
        if (day - first).days >= 364 and not min(before) <= amount <= max(before):
            want.append(("all", str(day), "low" if amount < min(before) else "high", amount, min(before), max(before)))
    assert_same_rows(unusual_store_days(one_store, t.lines, t.calendar), want)
    assert want


def test_yearly_changes_by_volume_price_and_range(spark):
    rows = [
        (0, "A", 3, "1.00", "10.00"), (366, "A", 4, "1.00", "20.00"),  # 10 / 3 more at the old revenue per unit
        (0, "B", 8, "1.00", "0.04"), (366, "B", 1, "1.00", "0.01"),  # half a cent is rounded away from zero
        (1, "C", 1, "1.00", "5.00"), (367, "D", 2, "1.00", "6.00"), (1, None, 1, "1.00", "1.00"), (367, None, -1, "1.00", "-1.00"),
        (1200, "A", 1, "1.00", "1.00"),  # no year before it has sales
    ]
    got = revenue_change_drivers(*sold(spark, rows), build_calendar(spark, START, START + dt.timedelta(days=1300)))
    want = [
        ("A", "10.00", "20.00", "3.33", "6.67", "0"), ("B", "0.04", "0.01", "-0.04", "0.01", "0"), ("C", "5.00", "0", "0", "0", "-5.00"),
        ("D", "0", "6.00", "0", "0", "6.00"), (None, "1.00", "-1.00", "0", "0", "-2.00"),
    ]
    assert_same_rows(got, [(item, 2025, *map(Decimal, rest)) for item, *rest in want])


def test_effects_add_up_on_stored_sales(spark, sf0001):
    got = reports.revenue_change_drivers(spark, sf0001)
    assert got.where("volume_effect + price_effect + range_effect != amount - previous_amount").isEmpty()
    assert not got.where("volume_effect != 0").isEmpty()
