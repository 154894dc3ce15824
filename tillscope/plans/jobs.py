"""Publishing jobs: write reports and the sales fact, refresh it from landed files, export it.

Every job that writes takes its output location as an argument. The ``(spark, base_dir)``
variants used for scheduled runs put their output in a fresh folder under the shared
``spark.checkpoint.dir`` and return the written table read back, so callers see exactly what
was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillscope.operators import joins, reports
from tillscope.session import checkpoint_reliably, work_path
from tillscope.sources.files import (
    cluster_for_partitioned_write,
    object_store_io,
    select_scan,
    write_table,
)
from tillscope.sources.landed import audit_batches, ingest_line_rows, ingest_order_rows
from tillscope.sources.tables import (
    SALES_LINE_SCHEMA,
    read_parquet_table,
    read_sales_tables,
    table_path,
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("the_year", T.IntegerType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", T.DecimalType(28, 2)),
    ]
)

FACT_COLUMNS = [
    *joins.LINE_COLUMNS,
    "location_id",
    "date_id",
    "year_month",
    "the_year",
    "quarter",
    "month",
    "week",
    "weekday",
]

FACT_SCHEMA = T.StructType(
    [
        *SALES_LINE_SCHEMA.fields,
        T.StructField("location_id", T.StringType()),
        T.StructField("date_id", T.StringType()),
        T.StructField("year_month", T.IntegerType()),
        T.StructField("the_year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)


def sales_fact(orders: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """The published sales fact columns of :func:`tillscope.operators.joins.join_sales`."""
    return joins.join_sales(orders, lines, calendar).select(*FACT_COLUMNS)


def read_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read a published sales fact; ``year_month`` is restored from the partition folders."""
    return spark.read.schema(FACT_SCHEMA).parquet(table_dir).select(*FACT_COLUMNS)


# --- yearly report ----------------------------------------------------------------------------


def write_yearly_sales_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Type the three inputs, report orders and revenue per year, write CSV with a header.

    The folder is replaced on rerun. Returns the report as stored. The report has one row per
    year, so it is written as a single file.
    """
    t = read_sales_tables(spark, base_dir)
    report = reports.sales_by_year(joins.join_order_sales(t.orders, t.lines, t.calendar))
    report.coalesce(1).write.mode("overwrite").option("header", "true").csv(out_dir)
    return spark.read.schema(REPORT_SCHEMA).option("header", "true").csv(out_dir)


def yearly_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship job, writing under the shared checkpoint folder."""
    return write_yearly_sales_report(spark, base_dir, work_path(spark, "yearly_sales_report"))


# --- sales fact -------------------------------------------------------------------------------


def write_sales_fact(spark: SparkSession, base_dir: str, table_dir: str) -> DataFrame:
    """Publish the sales fact as Parquet partitioned by ``year_month``, replacing it on rerun."""
    t = read_sales_tables(spark, base_dir)
    fact = cluster_for_partitioned_write(
        sales_fact(t.orders, t.lines, t.calendar), ["year_month"], ["order_number"]
    )
    write_table(
        fact,
        table_dir,
        "parquet",
        partition_by=["year_month"],
        mode="overwrite",
        replace_touched_partitions_only=False,
    )
    return read_fact(spark, table_dir)


def publish_sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the sales fact under the shared checkpoint folder and read it back."""
    return write_sales_fact(spark, base_dir, work_path(spark, "sales_fact"))


def landed_sales_rows(landed: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fact rows built from landed till files, and the quarantined landed lines.

    Accepted lines are paired with the accepted headers of the same order (exact repeated
    header rows counted once) and with the calendar by the order's normalized day.
    """
    orders, bad_orders = ingest_order_rows(landed)
    lines, bad_lines = ingest_line_rows(landed)
    headers = orders.select("order_number", "location_id", "date_id").distinct()
    new_rows = sales_fact(headers, lines.select(*joins.LINE_COLUMNS), calendar)
    return new_rows, bad_orders.unionByName(bad_lines)


def refresh_sales_fact(
    spark: SparkSession,
    table_dir: str,
    new_rows: DataFrame,
) -> DataFrame:
    """Upsert ``new_rows`` into the published fact at ``table_dir``, order by order.

    Every stored row of an order present in ``new_rows`` is replaced by that order's new rows.
    Only the ``year_month`` partitions that receive new rows, or that held replaced rows, are
    rewritten (dynamic partition overwrite); all other partition folders stay untouched.
    Rerunning with the same rows leaves the table unchanged.
    """
    existing = read_fact(spark, table_dir)
    new_rows = checkpoint_reliably(new_rows.select(*FACT_COLUMNS))
    replaced_orders = new_rows.select("order_number").distinct()
    touched = (
        new_rows.select("year_month")
        .union(existing.join(replaced_orders, "order_number", "left_semi").select("year_month"))
        .distinct()
    )
    # A short list (months), given as values so that only their folders are read.
    months = [row["year_month"] for row in touched.collect()]
    kept = existing.where(F.col("year_month").isin(months)).join(
        replaced_orders, "order_number", "left_anti"
    )
    # The rewrite reads the partitions it replaces: materialise it in the shared checkpoint
    # folder first so the overwrite never reads files it is deleting.
    rewritten = checkpoint_reliably(
        cluster_for_partitioned_write(kept.unionByName(new_rows), ["year_month"], ["order_number"])
    )
    write_table(
        rewritten,
        table_dir,
        "parquet",
        partition_by=["year_month"],
        mode="overwrite",
        replace_touched_partitions_only=True,
    )
    # A month whose orders all moved elsewhere gets no new file above, so its old ones are
    # replaced by an empty one.
    filled = {row["year_month"] for row in rewritten.select("year_month").distinct().collect()}
    nothing = rewritten.drop("year_month").limit(0)
    for month in set(months) - filled:
        nothing.write.mode("overwrite").parquet(f"{table_dir}/year_month={month}")
    return read_fact(spark, table_dir)


def write_refreshed_sales_fact(
    spark: SparkSession, base_dir: str, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Refresh the published fact at ``table_dir`` from the landed files in ``base_dir``.

    Quarantined landed lines are written to ``quarantine_dir`` with file path, line number and
    raw text.
    """
    landed = read_parquet_table(spark, base_dir, "landed_rows")
    calendar = read_sales_tables(spark, base_dir).calendar
    new_rows, rejected = landed_sales_rows(landed, calendar)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return refresh_sales_fact(spark, table_dir, new_rows)


def refresh_sales_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the fact, then upsert the landed till files into it (shared checkpoint folder)."""
    table_dir = work_path(spark, "sales_fact")
    write_sales_fact(spark, base_dir, table_dir)
    return write_refreshed_sales_fact(
        spark, base_dir, table_dir, work_path(spark, "landed_quarantine")
    )


# --- landed file ingestion --------------------------------------------------------------------


def write_landed_orders(spark: SparkSession, base_dir: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse landed order files into an order-header table; quarantine the rest."""
    accepted, rejected = ingest_order_rows(read_parquet_table(spark, base_dir, "landed_rows"))
    accepted.write.mode("overwrite").parquet(out_dir)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(out_dir)


def write_landed_lines(spark: SparkSession, base_dir: str, out_dir: str, quarantine_dir: str) -> DataFrame:
    """Parse landed line files into an order-line table; quarantine the rest."""
    accepted, rejected = ingest_line_rows(read_parquet_table(spark, base_dir, "landed_rows"))
    accepted.write.mode("overwrite").parquet(out_dir)
    rejected.write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(out_dir)


def ingest_order_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed order files as typed header rows (written under the shared checkpoint folder)."""
    return write_landed_orders(
        spark, base_dir, work_path(spark, "landed_orders"), work_path(spark, "landed_orders_quarantine")
    )


def ingest_line_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed line files as typed line rows (written under the shared checkpoint folder)."""
    return write_landed_lines(
        spark, base_dir, work_path(spark, "landed_lines"), work_path(spark, "landed_lines_quarantine")
    )


def audit_landed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted, rejected and unmatched orders and lines of every landed batch."""
    return audit_batches(read_parquet_table(spark, base_dir, "landed_rows"))


# --- object store, pushdown, SQL --------------------------------------------------------------


def export_sales_fact(
    spark: SparkSession, base_dir: str, uri: str, endpoint: str, path_style_access: bool = True
) -> DataFrame:
    """Write the sales fact to an object-store URI partitioned by month and read it back."""
    t = read_sales_tables(spark, base_dir)
    fact = cluster_for_partitioned_write(
        sales_fact(t.orders, t.lines, t.calendar), ["year_month"], ["order_number"]
    )
    back = object_store_io(
        spark,
        uri,
        endpoint,
        df=fact,
        schema=FACT_SCHEMA,
        partition_by=["year_month"],
        path_style_access=path_style_access,
    )
    return back.select(*FACT_COLUMNS)


def pushdown_line_scan(spark: SparkSession, base_dir: str, min_amount: str = "100.00") -> DataFrame:
    """Large lines with a known item: order_number, item_id, amount, read with pushdown."""
    return select_scan(
        spark,
        table_path(base_dir, "sales_line"),
        ["order_number", "item_id", "amount"],
        where=(F.col("amount") >= F.lit(min_amount).cast("decimal(18,2)"))
        & F.col("item_id").isNotNull(),
    )


def export_sales_object_store(
    spark: SparkSession, base_dir: str, uri: str | None = None, endpoint: str | None = None
) -> DataFrame:
    """Export the sales fact to ``uri`` (default: a fresh folder in the shared checkpoint folder).

    ``endpoint`` defaults to the session's ``spark.hadoop.fs.s3a.endpoint`` setting.
    """
    endpoint = endpoint or spark.conf.get("spark.hadoop.fs.s3a.endpoint", "http://localhost:9000")
    return export_sales_fact(spark, base_dir, uri or work_path(spark, "sales_fact_export"), endpoint)
