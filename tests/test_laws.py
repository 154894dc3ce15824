"""Laws the jobs must keep on real tables: numbering, set algebra, estimate bounds, repartitioning."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, data_root, duck_connection

from tillscope.operators import joins, reports
from tillscope.plans import reports as report_jobs
from tillscope.plans.report_sql import REFERENCE_SQL, SALES_ROWS_CTE
from tillscope.sources.tables import read_sales_tables


def test_renumbered_lines_run_one_to_n_and_keep_rows(spark, sf001):
    got = report_jobs.renumber_lines(spark, sf001)
    per_order = got.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
        F.count_distinct("line_no").alias("d"),
    )
    assert per_order.where("lo != 1 OR hi != n OR d != n").count() == 0
    lines = read_sales_tables(spark, sf001).lines
    assert got.drop("line_no").exceptAll(lines).count() == 0 and lines.exceptAll(got.drop("line_no")).count() == 0
    # Positions follow the stored row numbers.
    assert got.alias("a").join(got.alias("b"), ["order_number"]).where(
        "a.row_num < b.row_num AND a.line_no > b.line_no"
    ).count() == 0


def test_positions_spread_a_hot_order_over_slices(spark, sf0001):
    from pyspark.sql import Window

    from tillscope.operators.ranking import renumber_lines

    lines = read_sales_tables(spark, sf0001).lines
    # A made-up order holding half of all rows, so it spans several range slices.
    hot = lines.withColumn("order_number", F.lit("HOT-ORDER"))
    data = lines.unionByName(hot)
    got = renumber_lines(data)
    w = Window.partitionBy("order_number").orderBy(
        *[F.asc_nulls_first(c) for c in ["row_num", "item_id", "quantity", "price", "amount"]]
    )
    want = data.withColumn("line_no", F.row_number().over(w))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_item_set_algebra(spark, sf001):
    either = {r.item_id for r in report_jobs.items_in_either_year(spark, sf001).collect()}
    both = {r.item_id for r in report_jobs.items_in_both_years(spark, sf001).collect()}
    first = {r.item_id for r in report_jobs.items_only_in_first_year(spark, sf001).collect()}
    from tillscope.operators.sets import compare_item_sets

    t = read_sales_tables(spark, sf001)
    sales = joins.join_sales(t.orders, t.lines, t.calendar)
    second = {r.item_id for r in compare_item_sets(sales, 2023, 2024, "only_second").collect()}
    assert either == both | first | second
    assert not (both & first) and not (first & second) and not (both & second)


def test_distinct_item_estimate_within_five_percent(spark, sf001):
    got = {r.year_month: r.approx_items for r in report_jobs.approx_distinct_items_by_month(spark, sf001).collect()}
    exact = dict(duck_connection(sf001).execute(
        SALES_ROWS_CTE + "SELECT year_month, count(DISTINCT item_id) FROM sales GROUP BY 1"
    ).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_order_value_quantiles_within_rank_error(spark, sf001):
    got = {r.the_year: (r.p50, r.p90) for r in report_jobs.approx_order_value_quantiles_by_year(spark, sf001).collect()}
    totals = duck_connection(sf001).execute(
        SALES_ROWS_CTE + "SELECT the_year, list(t ORDER BY t) FROM (SELECT the_year, order_number, sum(amount) t FROM sales GROUP BY 1, 2) GROUP BY 1"
    ).fetchall()
    assert got.keys() == {y for y, _ in totals}
    for year, ts in totals:
        n = len(ts)
        for q, value in zip((0.5, 0.9), got[year]):
            k = math.ceil(q * n)
            ranks = [j + 1 for j, t in enumerate(ts) if t == value]
            assert ranks and min(abs(j - k) for j in ranks) <= 0.01 * n


def test_repartitioning_inputs_changes_nothing(spark, sf001):
    t = read_sales_tables(spark, sf001)
    base = reports.sales_by_period(joins.join_sales(t.orders, t.lines, t.calendar), "month")
    shuffled = reports.sales_by_period(
        joins.join_sales(t.orders.repartition(3), t.lines.repartition(11, "item_id"), t.calendar.repartition(2)),
        "month",
    )
    assert sorted(base.collect()) == sorted(shuffled.collect())


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_rows_match_reference_sql(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    from test_reports_vs_sql import job

    got = job(name)(spark, odd)
    cur = duck_connection(odd).execute(REFERENCE_SQL[name])
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    idx = [names.index(c) for c in got.columns]
    assert_same_rows(got, [tuple(r[i] for i in idx) for r in want])
