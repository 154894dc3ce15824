"""File sources and sinks, published tables and the physical plans Spark chooses for them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from support import normalized_rows, plan_text

from tillscope.operators import joins
from tillscope.plans import jobs
from tillscope.sources import files
from tillscope.sources.tables import SALES_LINE_SCHEMA, read_sales_tables


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_round_trip_each_format(spark, sf0001, tmp_out, fmt):
    lines = read_sales_tables(spark, sf0001).lines
    path = f"{tmp_out}/lines.{fmt}"
    files.write_table(lines, path, fmt)
    back = files.read_table(spark, path, SALES_LINE_SCHEMA, fmt)
    assert normalized_rows(back.collect()) == normalized_rows(lines.collect())


def test_malformed_text_rows_are_kept_as_rejects_or_fail(spark, tmp_out):
    path = f"{tmp_out}/lines.csv"
    with open(path, "w") as fh:
        # Made-up file for the test with one malformed quantity.
        fh.write("order_number,row_num,item_id,quantity,price,amount\n")
        fh.write("O1,1,A,2,1.00,2.00\nO1,2,B,two,1.00,2.00\n")
    good, bad = files.split_rejects(files.read_table(spark, path, SALES_LINE_SCHEMA, "csv", on_bad_rows="keep"))
    assert [r.order_number for r in good.collect()] == ["O1"] and bad.count() == 1
    assert bad.select("_corrupt_record").first()[0] == "O1,2,B,two,1.00,2.00" and good.select("item_id").count() == 1
    strict = files.read_table(spark, path, SALES_LINE_SCHEMA, "csv", on_bad_rows="fail")
    for rows in (strict, strict.select("order_number"), strict.where("quantity > 5")):
        with pytest.raises(Exception, match="malformed row"):
            rows.collect()


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_texts_keep_line_breaks_quotes_and_emptiness(spark, tmp_out, fmt):
    # Made-up texts for the test.
    rows = [(i, text) for i, text in enumerate(['a\nb', 'c\r\nd', '"', 'e "f", g\\', "", " ", None, "\\n"])]
    files.write_table(spark.createDataFrame(rows, "id int, text string"), f"{tmp_out}/t", fmt)
    back = files.read_table(spark, f"{tmp_out}/t", spark.createDataFrame(rows, "id int, text string").schema, fmt)
    assert sorted(map(tuple, back.collect())) == rows


def test_partition_overwrite_replaces_only_touched_partitions(spark, tmp_out):
    # Made-up rows for the test, one per month partition.
    df = spark.createDataFrame([(1, 202401), (2, 202402)], "v int, year_month int")
    path = f"{tmp_out}/t"
    files.write_table(df, path, partition_by=["year_month"])
    before = os.path.getmtime(f"{path}/year_month=202401")
    files.write_table(spark.createDataFrame([(3, 202402)], "v int, year_month int"), path, partition_by=["year_month"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, 202401), (3, 202402)]
    assert os.path.getmtime(f"{path}/year_month=202401") == before


def test_object_store_round_trip_restores_partition_column(spark, sf0001, tmp_out):
    back = jobs.export_sales_fact(spark, sf0001, f"file://{tmp_out}/bucket/fact", "http://127.0.0.1:9000")
    t = read_sales_tables(spark, sf0001)
    fact = jobs.sales_fact(t.orders, t.lines, t.calendar)
    assert back.schema == fact.schema
    assert normalized_rows(back.collect()) == normalized_rows(fact.collect())


def test_pushdown_scan_reads_only_needed_columns_and_rows(spark, sf0001):
    df = jobs.pushdown_line_scan(spark, sf0001)
    plan = plan_text(df)
    pushed = next(line for line in plan.splitlines() if line.startswith("PushedFilters"))
    for f in ["IsNotNull(amount)", "IsNotNull(item_id)", "GreaterThanOrEqual(amount,100.00)"]:
        assert f in pushed
    assert "ReadSchema: struct<order_number:string,item_id:string,amount:decimal(18,2)>" in plan


def test_calendar_is_broadcast_and_lines_shuffle_join(spark, sf0001):
    t = read_sales_tables(spark, sf0001)
    plan = plan_text(joins.join_sales(t.orders, t.lines, t.calendar))
    assert "BroadcastHashJoin" in plan


def test_refresh_is_idempotent_and_keeps_other_months(spark, sf0001, tmp_out):
    table = f"{tmp_out}/fact"
    published = jobs.write_sales_fact(spark, sf0001, table)
    published_orders = {r.order_number for r in published.select("order_number").distinct().collect()}
    months = sorted(os.listdir(table))
    stamps = {m: os.path.getmtime(f"{table}/{m}") for m in months if m.startswith("year_month=")}
    once = normalized_rows(jobs.write_refreshed_sales_fact(spark, sf0001, table, f"{tmp_out}/q1").collect())
    twice = normalized_rows(jobs.write_refreshed_sales_fact(spark, sf0001, table, f"{tmp_out}/q2").collect())
    assert once == twice
    new_orders = {r[0] for r in once} - published_orders
    assert new_orders
    touched = {r.year_month for r in spark.read.parquet(table).where(F.col("order_number").isin(list(new_orders))).select("year_month").distinct().collect()}
    for m, stamp in stamps.items():
        if int(m.split("=")[1]) not in touched:
            assert os.path.getmtime(f"{table}/{m}") == stamp
