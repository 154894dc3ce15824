"""Parse till files dropped into a landing folder into typed order and line rows.

The input is the landing folder as rows of ``(file_path, line_no, raw)``: one row per physical
line of each file, without its newline. Order files are CSV with a header line; line files are
JSON lines (``.json``) or CSV with a header (``.csv``). Field names are the tills' own
(``orderNumber``, ``locationId``, ``dateId``; ``orderNumber``, ``rownum``, ``itemId``,
``number``, ``price``, ``amount``) and match ignoring case and underscores, in any column order.

Every line is parsed by built-in SQL expressions (quote-aware split, variants for JSON),
so parsing stays in the JVM and scales with the number of lines. Each file's header is joined to
its data lines on ``file_path``; Spark broadcasts the header table when it is small and
shuffles otherwise. Lines that do not parse are returned separately as quarantine rows with
their raw text, never silently dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.sources.tables import MONEY, SALES_LINE_SCHEMA

ORDER_FIELDS = ["orderNumber", "locationId", "dateId"]
LINE_FIELDS = ["orderNumber", "rownum", "itemId", "number", "price", "amount"]

# Split on commas that are followed by an even number of double quotes (so not inside quotes).
_CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_WHOLE = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


class MissingHeaderFieldError(ValueError):
    """Raised when a landed CSV file's header lacks a required field name."""


def _field_key(c: Column) -> Column:
    return F.lower(F.replace(c, F.lit("_"), F.lit("")))


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with ``columns`` added, each worked out once a row.

    Spark copies the expression of a plain column into every later filter and value that reads it, so
    a record would be parsed dozens of times. Columns that come out of a generator are not copied.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def _clean(raw: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(raw, "\r$", "")


def csv_fields(line: Column) -> Column:
    """Fields of a CSV line: quote-aware split, quotes removed, doubled quotes unescaped.

    Empty fields are NULL. The array's size is the line's field count.
    """
    unquoted = F.transform(
        F.split(line, _CSV_SPLIT, -1),
        lambda f: F.when(
            f.rlike(r'^".*"$'),
            F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"'),
        ).otherwise(f),
    )
    # Most lines have no quotes and need only the plain split.
    fields = F.when(line.contains('"'), unquoted).otherwise(F.split(line, ",", -1))
    return F.transform(fields, lambda f: F.when(f != "", f))


def _filled(line: Column) -> Column:
    """Whether the line holds anything but white space."""
    return line.rlike(r"\S")


def json_entries(line: Column) -> Column:
    """Keys and values of a line that is exactly one JSON object, else NULL.

    Numbers keep their digits as written: a variant holds them as decimals, not as doubles.
    """
    single = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.when(single, F.map_entries(F.try_parse_json(line).try_cast("map<string,string>")))


def _landed_lines(rows: DataFrame, marker: str) -> DataFrame:
    found = rows.where(F.col("file_path").contains(marker)).select("file_path", "line_no", "raw")
    return _once(found, _clean(F.col("raw")).alias("line"))


def _csv_headers(lines: DataFrame, fields: list[str]) -> DataFrame:
    """One row per file: the 1-based position of each field in its header line (0 if absent)."""
    names = F.transform(csv_fields(F.col("line")), lambda n: _field_key(F.trim(F.coalesce(n, F.lit("")))))
    header = _once(lines.where(F.col("line_no") == 1), names.alias("names"))
    return header.select(
        "file_path",
        *[
            F.array_position("names", _field_key(F.lit(f))).cast("int").alias(f"_pos_{f}")
            for f in fields
        ],
    )


def _with_positions(data: DataFrame, headers: DataFrame, fields: list[str]) -> DataFrame:
    """Data lines with the place of each field, and whether the file's header names them all."""
    places = [F.col(f"_pos_{f}") for f in fields]
    named = F.least(*[F.coalesce(place, F.lit(0)) for place in places]) > 0
    joined = data.join(headers, "file_path", "left").withColumn("_named", named)
    return joined.withColumns({f"_pos_{f}": F.nullif(place, F.lit(0)) for f, place in zip(fields, places)})


def _check_headers(headers: DataFrame, fields: list[str]) -> None:
    missing = headers.where(
        F.greatest(*[(F.col(f"_pos_{f}") == 0).cast("int") for f in fields]) == 1
    ).select("file_path").orderBy("file_path").limit(5).collect()
    if missing:
        paths = ", ".join(r.file_path for r in missing)
        raise MissingHeaderFieldError(
            f"header lacks a required field ({', '.join(fields)}) in: {paths}"
        )


def _quarantine(df: DataFrame) -> DataFrame:
    return df.select("file_path", "line_no", "raw")


def ingest_order_rows(rows: DataFrame, check_headers: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted order-header rows and quarantined lines from landed ``orders-`` CSV files.

    Accepted: data lines with exactly three fields, values as written (no trimming, no date
    check; an empty field is NULL). Blank lines are skipped; every other line is quarantined.
    Raises :class:`MissingHeaderFieldError` if a file's header lacks a required name; without
    ``check_headers``, all lines of such a file are quarantined.
    """
    lines = _landed_lines(rows, "/orders-")
    headers = _csv_headers(lines, ORDER_FIELDS)
    if check_headers:
        _check_headers(headers, ORDER_FIELDS)
    data = _once(
        lines.where((F.col("line_no") > 1) & _filled(F.col("line"))), csv_fields(F.col("line")).alias("_f")
    )
    data = _with_positions(data, headers, ORDER_FIELDS)
    ok = F.col("_named") & (F.size("_f") == 3)
    accepted = data.where(ok).select(
        "file_path",
        "line_no",
        F.try_element_at("_f", F.col("_pos_orderNumber")).alias("order_number"),
        F.try_element_at("_f", F.col("_pos_locationId")).alias("location_id"),
        F.try_element_at("_f", F.col("_pos_dateId")).alias("date_id"),
    )
    return accepted, _quarantine(data.where(~ok))


def _typed_lines(records: DataFrame, whole: Column, texts: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Accepted lines and quarantined records, from the text of each field in ``texts``.

    ``whole`` says whether the record has the right shape; its values must also be numbers that fit.
    """
    def cents(text: Column) -> Column:
        """The amount rounded half away from zero, or NULL if it is too large for the table."""
        return F.round(text.try_cast("decimal(38,18)"), 2).try_cast(MONEY)

    read = _once(records, whole.alias("_whole"), *[text.alias(f"_{f}") for f, text in texts.items()])
    typed = _once(
        read,
        F.col("_orderNumber").alias("order_number"),
        F.col("_rownum").try_cast("int").alias("row_num"),
        F.when(F.col("_itemId") != "", F.col("_itemId")).alias("item_id"),
        F.col("_number").try_cast("int").alias("quantity"),
        cents(F.col("_price")).alias("price"),
        cents(F.col("_amount")).alias("amount"),
    )
    fits = reduce(Column.__and__, [F.col(c).isNotNull() for c in ("row_num", "quantity", "price", "amount")])
    ok = F.coalesce(
        F.col("_whole")
        & fits
        & F.col("_rownum").rlike(_WHOLE)
        & F.col("_number").rlike(_WHOLE)
        & F.col("_price").rlike(_DECIMAL)
        & F.col("_amount").rlike(_DECIMAL),
        F.lit(False),
    )
    accepted = typed.where(ok).select("file_path", "line_no", *SALES_LINE_SCHEMA.names)
    return accepted, _quarantine(typed.where(~ok))


def ingest_line_rows(rows: DataFrame, check_headers: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted order-line rows and quarantined records from landed ``lines-`` files.

    A record is accepted when it is a complete JSON object (``.json``) or a CSV line of exactly
    six fields (``.csv``), rownum and number are whole numbers and price and amount are decimal
    numbers that fit the table. Price and amount are rounded half away from zero to cents; item ids keep their
    spaces (empty or JSON null is NULL).
    """
    lines = _landed_lines(rows, "/lines-")
    nonblank = _filled(F.col("line"))
    is_json = F.col("file_path").endswith(".json")

    # Fields are looked up among the object's entries by loose name; a record where two keys
    # name the same field is ambiguous and goes to quarantine (building a map keyed by the
    # loose names would instead fail the whole job on the duplicate key).
    js = _once(lines.where(is_json & nonblank), json_entries(F.col("line")).alias("_e"))
    js = _once(js, F.transform("_e", lambda entry: _field_key(entry["key"])).alias("_keys"))
    keys = {f: f.lower() for f in LINE_FIELDS}
    named = F.filter("_keys", lambda key: key.isin(list(keys.values())))
    place = {f: F.nullif(F.array_position("_keys", key).cast("int"), F.lit(0)) for f, key in keys.items()}
    js_accepted, js_rejected = _typed_lines(
        js,
        F.size(named) == F.size(F.array_distinct(named)),
        {f: F.try_element_at("_e", place[f])["value"] for f in LINE_FIELDS},
    )

    csv = lines.where(~is_json)
    headers = _csv_headers(csv, LINE_FIELDS)
    if check_headers:
        _check_headers(headers, LINE_FIELDS)
    data = _once(csv.where((F.col("line_no") > 1) & nonblank), csv_fields(F.col("line")).alias("_f"))
    csv_accepted, csv_rejected = _typed_lines(
        _with_positions(data, headers, LINE_FIELDS),
        F.col("_named") & (F.size("_f") == 6),
        {f: F.try_element_at("_f", F.col(f"_pos_{f}")) for f in LINE_FIELDS},
    )

    return js_accepted.unionByName(csv_accepted), js_rejected.unionByName(csv_rejected)


def audit_batches(rows: DataFrame) -> DataFrame:
    """What became of every landed batch: lines accepted and rejected, and halves without the other.

    A batch is an orders file and a lines file of the same name. Orders and lines are matched by their
    order number as written, within the batch; those without a number match nothing.
    """
    def batch(marker: str) -> Column:
        return F.regexp_extract("file_path", f"{marker}([^.]*)", 1).alias("batch")

    measures = ["orders_accepted", "orders_quarantined", "lines_accepted", "lines_quarantined"]
    orders, bad_orders = ingest_order_rows(rows, check_headers=False)
    lines, bad_lines = ingest_line_rows(rows, check_headers=False)
    none = F.lit(None)

    def counted(df: DataFrame, marker: str, measure: str | None, order: Column = none, amount: Column = none) -> DataFrame:
        return df.select(
            batch(marker), order.cast("string").alias("order_number"), amount.cast(MONEY).alias("amount"),
            *[F.lit(int(m == measure)).alias(m) for m in measures],
        )

    number = F.col("order_number")
    every = [
        counted(orders, "/orders-", "orders_accepted", number), counted(bad_orders, "/orders-", "orders_quarantined"),
        counted(lines, "/lines-", "lines_accepted", number, F.col("amount")), counted(bad_lines, "/lines-", "lines_quarantined"),
        # Header lines count nothing, but a file without any other still has its row.
        *[counted(rows.where((F.col("line_no") == 1) & F.col("file_path").contains(m)), m, None) for m in ("/orders-", "/lines-")],
    ]
    per_order = reduce(DataFrame.unionByName, every).groupBy("batch", "order_number").agg(
        F.sum("amount").alias("amount"), *[F.sum(m).alias(m) for m in measures]
    )

    def alone(measure: str, other: str) -> Column:
        return F.sum(F.when(F.col("order_number").isNull() | (F.col(other) == 0), F.col(measure)).otherwise(0))

    return per_order.groupBy("batch").agg(
        *[F.sum(m).alias(m) for m in measures],
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("accepted_amount"),
        alone("orders_accepted", "lines_accepted").alias("orders_without_lines"),
        alone("lines_accepted", "orders_accepted").alias("lines_without_order"),
    )
