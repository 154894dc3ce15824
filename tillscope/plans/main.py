"""The packaged batch job: type the three tables, publish the sales fact and the yearly report.

Run with ``spark-submit tillscope/plans/main.py`` (the package zipped into ``--py-files``) or::

    python -m tillscope.plans.main --input <folder of tables> --output <output folder>

It writes ``<output>/sales_fact`` (Parquet, partitioned by ``year_month``),
``<output>/yearly_sales_report`` (CSV with a header) and ``<output>/data_quality`` (Parquet),
replacing each on rerun.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators.quality import data_quality_summary
from tillscope.plans.jobs import write_sales_fact, write_yearly_sales_report
from tillscope.session import build_session, work_path
from tillscope.sources.tables import read_sales_tables


def run(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the packaged job over ``base_dir`` into ``out_dir``; returns the yearly report."""
    write_sales_fact(spark, base_dir, f"{out_dir}/sales_fact")
    t = read_sales_tables(spark, base_dir)
    data_quality_summary(t.orders, t.lines, t.calendar).write.mode("overwrite").parquet(
        f"{out_dir}/data_quality"
    )
    return write_yearly_sales_report(spark, base_dir, f"{out_dir}/yearly_sales_report")


def packaged_main_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packaged job writing into a fresh folder under the shared checkpoint folder."""
    return run(spark, base_dir, work_path(spark, "main_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the three Parquet tables")
    parser.add_argument("--output", required=True, help="folder for the published outputs")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    spark = build_session("tillscope-main", shuffle_partitions=args.shuffle_partitions)
    run(spark, args.input, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
