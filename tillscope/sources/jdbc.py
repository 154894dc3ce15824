"""JDBC sources and sinks (MySQL or any database with a JDBC driver on the classpath).

Reads are split into numeric ranges of a split column so that each executor opens its own
connection and fetches one slice; Spark adds the range predicates to each slice's query and
pushes simple filters into the ``WHERE`` clause, so the database does the filtering. Rows below
the lower bound go to the first slice and rows above the upper bound to the last, so the bounds
only shape the split and never drop rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def mysql_split_query(table: str, key: str, modulus: int = 1_000_000) -> str:
    """A subquery over ``table`` adding a numeric split column derived from text key ``key``.

    ``CRC32`` spreads text keys evenly over ``[0, modulus)``, which gives balanced ranges even
    when the keys themselves are not numeric. The column is dropped again after the read.
    """
    return f"(SELECT t.*, MOD(CRC32({key}), {modulus}) AS split_key FROM {table} t) AS src"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    where: Column | str | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Parallel JDBC read of ``table`` in ``num_partitions`` ranges of ``split_column``.

    ``table`` may be a parenthesised subquery (see :func:`mysql_split_query`). ``where`` is
    pushed down to the database as part of each range query.
    """
    props = {"fetchsize": "10000", **(properties or {})}
    df = spark.read.jdbc(
        url,
        table,
        column=split_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
    if where is not None:
        df = df.where(where)
    return df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "overwrite",
    column_types: str | None = None,
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Write ``df`` to ``table``; ``overwrite`` replaces the table, ``append`` adds rows.

    ``column_types`` is a DDL fragment such as ``"the_year INT, order_count BIGINT,
    total_amount DECIMAL(28,2)"`` used when the table is (re)created.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    writer = df.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode=mode, properties=props)
