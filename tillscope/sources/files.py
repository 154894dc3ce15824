"""File and object-store sources and sinks.

Reads always take an explicit schema (no inference pass over the data). Writes replace only the
partitions they touch when asked to (``partitionOverwriteMode=dynamic``), so reloading one month
never rewrites the rest of a table. Object stores are plain Hadoop file-system URIs: the same
reader and writer work for ``s3a://``, ``hdfs://`` and ``file://`` once the store's endpoint is
configured on the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_FORMATS = ("csv", "json")
FORMATS = ("csv", "json", "parquet", "orc")
CORRUPT_COLUMN = "_corrupt_record"
# Quotes inside a text are doubled, outer spaces belong to it, NULL is an empty field.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def whole_rows(df: DataFrame, row: Column | None = None) -> DataFrame:
    """``df`` with every column parsed, even if a query reads only some.

    Spark notices a malformed row only when the failing column is parsed. Rows that pass through a
    generator are built in full.
    """
    return df.select(F.inline(F.array(F.struct("*") if row is None else row)))


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    on_bad_rows: str = "fail",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read files of ``fmt`` with ``schema``.

    For CSV and JSON, ``on_bad_rows="fail"`` stops at the first malformed row, whichever columns are
    asked for, and ``"keep"`` keeps it with NULL fields and its raw text in ``_corrupt_record`` (see
    :func:`split_rejects`). In CSV an empty field is NULL and ``""`` an empty text. Texts may hold line
    breaks, so a CSV file is read by one task; for very large files without any, pass
    ``{"multiLine": "false"}``, or use :mod:`tillscope.sources.archive`.
    """
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}")
    if on_bad_rows not in ("fail", "keep"):
        raise ValueError("on_bad_rows must be 'fail' or 'keep'")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        # A new word for empty fields, which no text in the files equals.
        reader = reader.options(**CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex)
    reader = reader.options(**(options or {}))
    if fmt not in TEXT_FORMATS:
        return reader.schema(schema).load(path)
    kept = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
    rows = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT_COLUMN).schema(kept).load(path)
    if on_bad_rows == "keep":
        return rows
    message = F.concat(F.lit("malformed row: "), F.substring(CORRUPT_COLUMN, 1, 500))
    sound = F.struct(*[f"`{name}`" for name in schema.names])
    return whole_rows(rows, F.when(F.col(CORRUPT_COLUMN).isNotNull(), F.raise_error(message)).otherwise(sound))


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``keep`` read into (good rows, rejected raw text)."""
    full = whole_rows(df)
    good = full.where(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)
    bad = full.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN)
    return good, bad


def cluster_for_partitioned_write(df: DataFrame, partition_by: list[str], sort_by: list[str]) -> DataFrame:
    """Range-partition rows on (partition columns, sort columns) before a partitioned write.

    Without this, every task writes a file into every partition folder it holds, so the file
    count grows with tasks times partitions. With it, each task holds one contiguous slice, a
    large partition value is split across several tasks, and each file is sorted on
    ``sort_by``, which tightens its min/max statistics for later pruning. There are as many
    slices as ``spark.sql.shuffle.partitions`` says: merged by their compressed size, they would
    take gigabytes of memory to sort.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(slices, *partition_by, *sort_by)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    replace_touched_partitions_only: bool = True,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to ``path``.

    With ``partition_by`` and ``mode="overwrite"``, only the partitions present in ``df`` are
    replaced when ``replace_touched_partitions_only`` is true; other partitions stay untouched.
    """
    if fmt not in FORMATS:
        raise ValueError(f"fmt must be one of {FORMATS}")
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, nullValue="", emptyValue='""')
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option(
                "partitionOverwriteMode",
                "dynamic" if replace_touched_partitions_only else "static",
            )
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def object_store_options(
    endpoint: str,
    path_style_access: bool = True,
    ssl: bool | None = None,
) -> dict[str, str]:
    """Reader/writer options that point S3A at an S3-compatible endpoint.

    Spark passes data-source options to the Hadoop file system of that read or write, so the
    endpoint applies per job without touching global settings. Credentials come from the usual
    S3A provider chain (environment, instance profile, ``spark.hadoop.fs.s3a.*``). Needs the
    hadoop-aws connector on the classpath for ``s3a://`` URIs.
    """
    opts = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": "true" if path_style_access else "false",
    }
    if ssl is not None:
        opts["fs.s3a.connection.ssl.enabled"] = "true" if ssl else "false"
    return opts


def object_store_io(
    spark: SparkSession,
    uri: str,
    endpoint: str | None,
    df: DataFrame | None = None,
    schema: T.StructType | None = None,
    partition_by: list[str] | None = None,
    path_style_access: bool = True,
) -> DataFrame:
    """Write ``df`` (if given) as Parquet under ``uri`` on an S3-compatible store, then read it.

    The read-back restores partition columns from the folder names; with ``schema`` they keep
    their declared types.
    """
    opts = object_store_options(endpoint, path_style_access) if endpoint else {}
    if df is not None:
        write_table(df, uri, "parquet", partition_by=partition_by, mode="overwrite",
                    replace_touched_partitions_only=False, options=opts)
    reader = spark.read.format("parquet").options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(uri)


def select_scan(
    spark: SparkSession,
    path: str,
    columns: list[str],
    where: Column | str | None = None,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read only ``columns`` of the rows meeting ``where``.

    The filter is applied to the raw scan before any projection, so Spark pushes it into the
    file reader (row-group and page skipping for Parquet and ORC) and reads only the named
    columns; ``explain()`` shows them as ``PushedFilters`` and ``ReadSchema``.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns)
