"""tillscope: sales analytics over order headers, order lines and a day calendar on Spark.

The library is a set of plain functions that take and return DataFrames. Loaders type the raw
tables, joins build the per-line sales fact, and the report, ranking, quality and basket modules
aggregate it. Sinks and streaming helpers are the only functions that start jobs.

Layout:

- ``tillscope.sources``: typed table loaders, file/object-store/JDBC readers and writers, and the
  parsers for till files dropped into a landing folder.
- ``tillscope.functions``: column expressions shared by many operators (day keys, calendar rules).
- ``tillscope.operators``: joins, reports, rankings, set comparisons, data-quality checks and
  basket analysis, each a DataFrame-in, DataFrame-out function.
- ``tillscope.plans``: end-to-end jobs that read a folder of tables and run one report or write
  one published table; these are what a scheduler or ``spark-submit`` calls.
- ``tillscope.streaming``: Structured Streaming versions of the live-feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
