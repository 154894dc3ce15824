"""Completed and deduplicated sales, the rebuilt calendar and restored lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows

from tillscope.operators import completion
from tillscope.operators.calendar import rebuild_calendar
from tillscope.sources.tables import (
    CALENDAR_SCHEMA,
    SALES_LINE_SCHEMA,
    SALES_ORDER_SCHEMA,
)
from tillscope.streaming.feeds import LINE_FEED_SCHEMA, ORDER_FEED_SCHEMA

ONE = Decimal("1.00")


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 12, 1, 10, minute)


def line(order: str, item: str | None = "A") -> tuple:
    return order, 1, item, 1, ONE, ONE


def test_orders_come_from_the_batch_or_else_from_the_feeds(spark):
    # Made-up orders: B is whole in the batch, L lacks its header there, F is in the feeds only.
    orders = spark.createDataFrame([("B", "S1", "d1"), ("B", "S2", None), ("H", "S1", "d1")], SALES_ORDER_SCHEMA)
    lines = spark.createDataFrame([line("B"), line("B"), line("L", "batch")], SALES_LINE_SCHEMA)
    order_feed = [(1, o, "S9", "d9", at(0), at(1)) for o in ("B",)] + [
        (2, "L", "late", "d9", at(0), at(5)), (2, "L", "S9", "d9", at(0), at(1)),
        (3, "F", None, "d9", at(0), at(1)), (4, "F", "S8", "d9", at(0), at(1)), (5, "f", "S9", "d9", at(0), at(1)),
    ]
    line_feed = [(7, *line(o), at(0), at(1)) for o in ("B",)] + [
        (8, *line("L", "again"), at(0), at(9)), (8, *line("L", "feed"), at(0), at(1)), (9, *line("F"), at(0), at(1)),
        (10, *line("F "), at(0), at(1)), (11, *line("H"), at(0), at(1)),
    ]
    feeds = [spark.createDataFrame(order_feed, ORDER_FEED_SCHEMA), spark.createDataFrame(line_feed, LINE_FEED_SCHEMA)]
    got = completion.complete_sales(orders, lines, *feeds)
    assert_same_rows(got, [
        *[(*line("B"), "S1", "d1", "batch")] * 2, *[(*line("B"), "S2", None, "batch")] * 2,
        (*line("L", "feed"), "S9", "d9", "feed"), (*line("F"), None, "d9", "feed"), (*line("F"), "S8", "d9", "feed"),
    ])


def test_lines_are_published_or_quarantined_for_a_reason(spark):
    orders = [
        ("sound", "S1", "2024-1-5"), ("sound", "S1", " 2024-01-05 "), ("no store", None, "2024-02-29"), ("no store", None, "2024-2-29"),
        ("two days", "S1", "2024-01-05"), ("two days", "S1", "2024-01-06"), ("half", "S1", "2024-01-05"), ("half", "S1", "2023-02-29"),
        ("two stores", "S1", "2024-01-05"), ("two stores", None, "2024-01-05"), ("no day", "S1", None), ("no day", "S1", "2024-13-01"),
    ]
    names = ["sound", "no store", "two days", "half", "two stores", "no day", "unknown", "sound "]
    lines = [row for name in names for row in [line(name), line(name), line(name, None), line(name, None)]]
    want = {
        "sound": ("S1", "2024-01-05", 202401, "published"), "no store": (None, "2024-02-29", 202402, "published"),
        "two days": (None, None, None, "conflicting_order"), "half": (None, None, None, "conflicting_order"),
        "two stores": (None, None, None, "conflicting_order"), "no day": (None, None, None, "no_date"),
        "unknown": (None, None, None, "no_order"), "sound ": (None, None, None, "no_order"),
    }
    for times in (1, 3):  # sending anything again changes nothing
        got = completion.judge_lines(
            spark.createDataFrame(orders * times, SALES_ORDER_SCHEMA), spark.createDataFrame(lines * times, SALES_LINE_SCHEMA)
        )
        assert_same_rows(got, [(*line(name, item), *want[name]) for name in names for item in ("A", None)])


def test_rebuilt_calendar_has_every_day_once(spark):
    orders = [("a", "S", day) for day in (" 2023-12-30 ", "2024-1-2", "2024-1-2", "2024-02-30", "1-1-1", None)]
    stored = [("2024-01-03", *[7] * 9), ("nonsense", *[7] * 9)]
    got = rebuild_calendar(spark.createDataFrame(orders, SALES_ORDER_SCHEMA), spark.createDataFrame(stored, CALENDAR_SCHEMA))
    assert_same_rows(got, [
        ("2023-12-30", 202312, 2023, 12, 30, 6, 52, 4, 3, 2), ("2023-12-31", 202312, 2023, 12, 31, 7, 52, 4, 3, 2),
        ("2024-01-01", 202401, 2024, 1, 1, 1, 1, 1, 1, 1), ("2024-01-02", 202401, 2024, 1, 2, 2, 1, 1, 1, 1),
        ("2024-01-03", 202401, 2024, 1, 3, 3, 1, 1, 1, 1),
    ])
    none = spark.createDataFrame([("a", "S", "?")], SALES_ORDER_SCHEMA)
    assert rebuild_calendar(none, spark.createDataFrame([], CALENDAR_SCHEMA)).isEmpty()


def test_returns_are_explained_by_sales_up_to_their_day(spark):
    # Made-up sales and returns of few items at few stores, some lines sent twice.
    rng = random.Random(9)
    orders, lines = [], []
    for i in range(700):
        orders.append((f"O{i}", rng.choice(["S1", "S2", None]), f"2024-01-{rng.randint(1, 28)}"))
        item, quantity = rng.choice(["A", "B", None]), rng.choice([-3, -2, -1, 0, None, 1, 2])
        lines += [(f"O{i}", 1, item, quantity, ONE, ONE)] * rng.randint(1, 2)
    days = {}
    for (_, store, day), (_, _, item, quantity, *_) in zip(orders, dict.fromkeys(lines)):
        if item:
            sold = days.setdefault((store, item), {}).setdefault(int(day[8:]), [0, 0])
            sold[(quantity or 0) < 0] += abs(quantity or 0)
    want = []
    for (store, item), by_day in days.items():
        stock = 0
        for day, (sold, returned) in sorted(by_day.items()):
            stock += sold
            if returned > stock:
                want.append((store, item, f"2024-01-{day:02}", returned, returned - stock))
            stock = max(stock - returned, 0)
    got = completion.returns_without_sale(spark.createDataFrame(orders, SALES_ORDER_SCHEMA), spark.createDataFrame(lines, SALES_LINE_SCHEMA))
    assert_same_rows(got, want)
    assert len(want) > 20
