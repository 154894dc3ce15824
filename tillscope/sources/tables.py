"""Typed loaders for the three input tables: order headers, order lines and the day calendar.

Each loader selects, renames and casts a raw DataFrame to the library's schema. Source column
names match ignoring case and underscores, so ``orderNumber``, ``ORDER_NUMBER`` and
``order_number`` are the same column; the tills' own field names (``rownum``, ``number``,
``years``, ``theYear``, ...) are accepted as aliases. Extra columns are dropped and a missing
column raises :class:`MissingColumnError` naming it. No value is checked or corrected here; the
quality module reports flaws instead.

The loaders are pure projections, so Catalyst prunes unread columns and pushes filters through
them into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SALES_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("date_id", T.StringType()),
    ]
)

SALES_LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", MONEY),
        T.StructField("amount", MONEY),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.StringType()),
        T.StructField("year_month", T.IntegerType()),
        T.StructField("the_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("half_month", T.IntegerType()),
    ]
)

# Source field names used by the tills that differ from ours by more than case and underscores.
FIELD_ALIASES = {
    "quantity": ["number"],
    "year_month": ["years"],
}


class MissingColumnError(ValueError):
    """Raised when a source lacks a column the schema needs."""


def name_key(name: str) -> str:
    """Comparison key for column names: lower case, underscores removed."""
    return name.replace("_", "").lower()


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select, rename and cast ``df`` to ``schema``, matching names loosely."""
    by_key: dict[str, str] = {}
    for c in df.columns:
        by_key.setdefault(name_key(c), c)
    cols = []
    missing = []
    for field in schema.fields:
        candidates = [field.name, *FIELD_ALIASES.get(field.name, [])]
        source = next((by_key[name_key(n)] for n in candidates if name_key(n) in by_key), None)
        if source is None:
            missing.append(field.name)
            continue
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    if missing:
        raise MissingColumnError(f"{table} is missing column(s): {', '.join(missing)}")
    return df.select(*cols)


def load_sales_order(df: DataFrame) -> DataFrame:
    """Order headers: order_number, location_id, date_id (all text)."""
    return conform(df, SALES_ORDER_SCHEMA, "sales_order")


def load_sales_line(df: DataFrame) -> DataFrame:
    """Order lines: order_number, row_num, item_id, quantity, price, amount."""
    return conform(df, SALES_LINE_SCHEMA, "sales_line")


def load_calendar(df: DataFrame) -> DataFrame:
    """The calendar dimension as given, typed to its ten columns."""
    return conform(df, CALENDAR_SCHEMA, "calendar")


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class SalesTables:
    """The three typed input tables."""

    orders: DataFrame
    lines: DataFrame
    calendar: DataFrame


def read_sales_tables(spark: SparkSession, base_dir: str) -> SalesTables:
    """Read and type ``sales_order``, ``sales_line`` and ``calendar`` from ``base_dir``."""
    return SalesTables(
        orders=load_sales_order(read_parquet_table(spark, base_dir, "sales_order")),
        lines=load_sales_line(read_parquet_table(spark, base_dir, "sales_line")),
        calendar=load_calendar(read_parquet_table(spark, base_dir, "calendar")),
    )
