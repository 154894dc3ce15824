"""Database jobs: read order headers from MySQL in parallel, write the yearly report to MySQL.

Both need a reachable database and its JDBC driver on the classpath (for MySQL,
``com.mysql.cj.jdbc.Driver``); pass credentials in ``properties`` (``user``, ``password``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators import joins, reports
from tillscope.sources.jdbc import mysql_split_query, read_jdbc, write_jdbc
from tillscope.sources.tables import load_sales_order, read_sales_tables

# Column types of the yearly report table when it is (re)created.
REPORT_COLUMN_TYPES = "the_year INT, order_count BIGINT, total_amount DECIMAL(28,2)"


def read_orders_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "sales_order",
    properties: dict[str, str] | None = None,
    num_partitions: int = 16,
) -> DataFrame:
    """Headers with a known store, read in ``num_partitions`` parallel ranges.

    The text order number is spread over a numeric split column computed in the database
    (``CRC32`` modulo one million), so ranges are balanced whatever the key format; the bounds
    only shape the ranges, so no row is lost or read twice at a border. The store filter is
    pushed into every range query and evaluated by the database. Values come back unchanged.
    """
    raw = read_jdbc(
        spark,
        url,
        mysql_split_query(table, "order_number"),
        split_column="split_key",
        lower_bound=0,
        upper_bound=1_000_000,
        num_partitions=num_partitions,
        where=F.col("location_id").isNotNull(),
        properties=properties,
    )
    return load_sales_order(raw)


def write_report_jdbc(
    spark: SparkSession,
    base_dir: str,
    url: str,
    table: str = "yearly_sales_report",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ``table`` with the yearly sales report and return the table as read back.

    The table is dropped and recreated with :data:`REPORT_COLUMN_TYPES`, so a rerun leaves one
    copy of the report.
    """
    t = read_sales_tables(spark, base_dir)
    report = reports.sales_by_year(joins.join_order_sales(t.orders, t.lines, t.calendar))
    write_jdbc(report, url, table, mode="overwrite", column_types=REPORT_COLUMN_TYPES,
               properties=properties)
    return spark.read.jdbc(url, table, properties=properties or {})
