"""Parameterized SQL reports over the three tables registered under their own names.

Parameters are bound as values (named markers such as ``:year``), never spliced into the text,
so a report cannot be changed by its inputs and Spark can cache the parsed plan.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.tables import read_sales_tables

# Revenue and distinct orders per store and month for one year. The order day is normalized in
# SQL exactly as :func:`tillscope.functions.normalize_day` does. Headers and lines both grow with
# the data, so the hint keeps their join a sort-merge join; headers of other years are left out
# before it.
STORE_MONTH_REPORT_SQL = r"""
WITH dated_order AS (
    SELECT order_number, location_id,
           date_format(
               CASE WHEN trim(date_id) RLIKE r'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z'
                    THEN try_to_date(trim(date_id), 'yyyy-M-d') END,
               'yyyy-MM-dd') AS day
    FROM sales_order
),
order_of_year AS (
    SELECT o.order_number, o.location_id, c.month
    FROM dated_order o
    JOIN calendar c ON c.date_id = o.day
    WHERE c.the_year = :year
)
SELECT /*+ MERGE(o) */ o.location_id, o.month,
       count(DISTINCT l.order_number) AS order_count,
       sum(l.amount) AS total_amount
FROM sales_line l
JOIN order_of_year o ON o.order_number = l.order_number
GROUP BY o.location_id, o.month
"""


def run_sql(
    spark: SparkSession, tables: dict[str, DataFrame], query: str, args: dict[str, Any] | None = None
) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``query`` with ``args``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args or {})


def parameterized_sql_report(spark: SparkSession, base_dir: str, year: int = 2023) -> DataFrame:
    """Revenue and orders per store and month for ``year``, as parameterized SQL."""
    t = read_sales_tables(spark, base_dir)
    return run_sql(
        spark,
        {"sales_order": t.orders, "sales_line": t.lines, "calendar": t.calendar},
        STORE_MONTH_REPORT_SQL,
        {"year": int(year)},
    )
