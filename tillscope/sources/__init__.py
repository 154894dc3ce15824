"""Sources and sinks: typed loaders, files, object stores, JDBC and landed till files."""

from tillscope.sources.tables import (
    CALENDAR_SCHEMA,
    SALES_LINE_SCHEMA,
    SALES_ORDER_SCHEMA,
    MissingColumnError,
    SalesTables,
    conform,
    load_calendar,
    load_sales_line,
    load_sales_order,
    read_parquet_table,
    read_sales_tables,
)

__all__ = [
    "CALENDAR_SCHEMA",
    "SALES_LINE_SCHEMA",
    "SALES_ORDER_SCHEMA",
    "MissingColumnError",
    "SalesTables",
    "conform",
    "load_calendar",
    "load_sales_line",
    "load_sales_order",
    "read_parquet_table",
    "read_sales_tables",
]
