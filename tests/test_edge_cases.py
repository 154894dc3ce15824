"""Hand-written edge cases: unpadded and impossible days, returns, ties, orphans, repeats."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tillscope.functions.dates import normalize_day
from tillscope.operators import calendar as cal
from tillscope.operators import joins, quality, ranking, reports
from tillscope.sources.tables import MissingColumnError, load_calendar, load_sales_line, load_sales_order

# Made-up headers and lines for the test: an unpadded day, an impossible day, a return, a zero
# quantity, a repeated line number, a header without lines and a line without header.
ORDERS = [
    ("A1", "NORTH", "2003-12-31"),
    ("A2", "SOUTH", "2003-1-5"),
    ("A3", "NORTH", "2004-02-29"),
    ("A4", "SOUTH", "2004-01-01"),
    ("A5", "NORTH", "2004-03-16"),
    ("A6", "SOUTH", "2004-02-30"),
]
LINES = [
    ("A1", 1, "X", 2, "10.00", "20.00"),
    ("A1", 2, "Y", 1, "30.00", "30.00"),
    ("A2", 1, "X", 1, "10.00", "10.00"),
    ("A3", 1, "Y", 3, "30.00", "80.00"),
    ("A3", 1, "Z", 1, "5.00", "5.00"),
    ("A4", 1, "Z", -1, "5.00", "-5.00"),
    ("A4", 2, "X", 0, "10.00", "0.00"),
    ("A6", 1, "X", 1, "10.00", "10.00"),
    ("A9", 1, "Y", 1, "30.00", "30.00"),
]


@pytest.fixture(scope="module")
def tables(spark):
    orders = load_sales_order(
        spark.createDataFrame(ORDERS, "orderNumber string, locationId string, dateId string")
    )
    lines = load_sales_line(
        spark.createDataFrame(
            LINES, "orderNumber string, rownum int, itemId string, number int, price string, amount string"
        )
    )
    calendar = cal.build_calendar(spark, "2003-01-01", "2004-12-31")
    return orders, lines, calendar


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_normalize_day(spark):
    df = spark.createDataFrame(
        [("2003-1-5",), (" 2023-01-05 ",), ("2004-02-30",), ("2022-13-01",), ("2023/01/05",),
         ("2023-01-05x",), (None,), ("12023-01-05",), ("2023-1-5\t",)],
        "d string",
    )
    got = [r[0] for r in df.select(normalize_day("d")).collect()]
    assert got == ["2003-01-05", "2023-01-05", None, None, None, None, None, None, None]


def test_sales_by_year_nets_returns_and_drops_unmatched(tables):
    sales = joins.join_sales(*[tables[0], tables[1], tables[2]])
    assert rows(reports.sales_by_year(sales), "the_year", "order_count", "total_amount") == [
        (2003, 2, Decimal("60.00")),
        (2004, 2, Decimal("80.00")),
    ]


def test_max_order_by_year_is_over_orders(tables):
    sales = joins.join_sales(*tables)
    assert rows(reports.max_order_by_year(sales), "the_year", "max_order_amount") == [
        (2003, Decimal("50.00")),
        (2004, Decimal("85.00")),
    ]


def test_top_item_by_year_keeps_ties(tables):
    sales = joins.join_sales(*tables)
    assert rows(ranking.top_item_by_year(sales), "the_year", "item_id", "total_amount") == [
        (2003, "X", Decimal("30.00")),
        (2003, "Y", Decimal("30.00")),
        (2004, "Y", Decimal("80.00")),
    ]
    top2 = rows(ranking.top_item_by_year(sales, k=2), "the_year", "item_id")
    # In 2004 X and Z both net to 0.00 and tie for second place, so both are kept.
    assert top2 == [(2003, "X"), (2003, "Y"), (2004, "X"), (2004, "Y"), (2004, "Z")]


def test_find_unmatched_reports_all_three_links(tables):
    got = rows(quality.find_unmatched(*tables), "problem", "order_number")
    assert got == [("no_date", "A6"), ("no_lines", "A5"), ("no_order", "A9")]


def test_duplicate_line_keys_and_reconcile(tables):
    _, lines, _ = tables
    assert rows(quality.duplicate_line_keys(lines), "order_number", "row_num", "row_count", "exact_copies") == [
        ("A3", 1, 2, 0)
    ]
    assert rows(quality.reconcile_amount(lines), "order_number", "row_num", "item_id", "diff") == [
        ("A3", 1, "Y", Decimal("-10.00"))
    ]


def test_sales_by_item_zero_units_gives_null_average(tables):
    got = {r["item_id"]: r for r in reports.sales_by_item(tables[1]).collect()}
    assert got["Z"]["units"] == 0 and got["Z"]["avg_price"] is None
    assert got["X"]["avg_price"] == pytest.approx(10.0)


def test_iso_week_spanning_new_year_stays_whole(tables):
    sales = joins.join_sales(*tables)
    weeks = rows(reports.sales_by_period(sales, "iso_week"), "iso_year", "week", "order_count")
    assert (2004, 1, 2) in weeks


def test_every_grain_sums_to_the_same_total(tables):
    sales = joins.join_sales(*tables)
    totals = {
        g: sum(r["total_amount"] for r in reports.sales_by_period(sales, g).collect())
        for g in reports.PERIOD_GRAINS
    }
    assert set(totals.values()) == {Decimal("140.00")}


def test_rollup_levels_add_up(tables):
    sales = joins.join_sales(*tables)
    r = reports.sales_rollup(sales).collect()
    by_level = {}
    for row in r:
        by_level.setdefault(row["level"], Decimal(0))
        by_level[row["level"]] += row["total_amount"]
    assert by_level[0] == by_level[1] == by_level[3] == by_level[7] == Decimal("140.00")


def test_loader_names_missing_column(spark):
    df = spark.createDataFrame([("A1", "N")], "ORDER_NUMBER string, LocationId string")
    with pytest.raises(MissingColumnError, match="date_id"):
        load_sales_order(df)


def test_calendar_loader_matches_names_in_any_case(spark):
    df = spark.createDataFrame(
        [("2024-01-01", 202401, 2024, 1, 1, 1, 1, 1, 1, 1, "extra")],
        "DATEID string, years int, theYear int, MONTH int, Day int, weekday int, Week int, "
        "quarter int, period int, halfMonth int, note string",
    )
    out = load_calendar(df)
    assert out.columns == [
        "date_id", "year_month", "the_year", "month", "day", "weekday", "week", "quarter", "period",
        "half_month",
    ]
    assert out.first()["year_month"] == 202401


def test_build_calendar_conventions(spark):
    c = {r["date_id"]: r for r in cal.build_calendar(spark, "2003-12-29", "2004-01-21").collect()}
    assert len(c) == 24
    assert c["2003-12-31"]["week"] == 1 and c["2003-12-31"]["weekday"] == 3
    assert c["2004-01-11"]["period"] == 2 and c["2004-01-21"]["period"] == 3
    assert c["2004-01-15"]["half_month"] == 1 and c["2004-01-16"]["half_month"] == 2


def test_calendar_checks(spark):
    full = cal.build_calendar(spark, "2024-01-01", "2024-01-10")
    broken = full.where("date_id NOT IN ('2024-01-04', '2024-01-05')").unionByName(
        full.where("date_id = '2024-01-02'").selectExpr(
            "date_id", "year_month", "the_year", "month", "day", "5 AS weekday", "week", "quarter",
            "period", "half_month",
        )
    )
    assert rows(quality.calendar_gaps(broken), "date_id") == [("2024-01-04",), ("2024-01-05",)]
    assert rows(quality.validate_calendar(broken), "date_id", "column_name", "stored", "expected") == [
        ("2024-01-02", "weekday", 5, 2)
    ]
    assert rows(quality.duplicate_calendar_days(broken), "date_id", "row_count") == [("2024-01-02", 2)]
