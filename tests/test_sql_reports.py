"""Parameterized SQL: tables registered under their names, parameters bound as values."""

from __future__ import annotations

from tillscope.plans.sql_reports import parameterized_sql_report, run_sql


def test_year_parameter_selects_that_year(spark, sf001):
    y2023 = parameterized_sql_report(spark, sf001, 2023)
    y2024 = parameterized_sql_report(spark, sf001, 2024)
    assert y2023.count() > 0 and y2024.count() > 0
    assert sorted(map(repr, y2023.collect())) != sorted(map(repr, y2024.collect()))


def test_parameters_are_values_not_text(spark):
    # Made-up rows for the test; the parameter carries SQL text that must stay a plain value.
    stores = spark.createDataFrame([("ST1", 1), ("ST2", 2)], "location_id string, n int")
    got = run_sql(spark, {"stores": stores}, "SELECT n FROM stores WHERE location_id = :loc",
                  {"loc": "ST1' OR '1'='1"})
    assert got.count() == 0
    got = run_sql(spark, {"stores": stores}, "SELECT n FROM stores WHERE location_id = :loc", {"loc": "ST2"})
    assert [r.n for r in got.collect()] == [2]
