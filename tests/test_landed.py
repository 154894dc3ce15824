"""Landed till files: loose headers, quoting, carriage returns, bad rows and quarantine."""

from __future__ import annotations

import csv
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from support import data_root, plan_text

from tillscope.sources.landed import (
    MissingHeaderFieldError,
    audit_batches,
    ingest_line_rows,
    ingest_order_rows,
)

# Made-up till files for the test, with the kinds of damage seen in landing folders.
ORDER_FILE = [
    "DateId,ORDER_NUMBER,locationid\r",
    "2024-11-7,SO1,ST0001\r",
    '2024-11-08,SO2,"ST0002, annex 3"\r',
    "",
    "2024-11-08,SO3\r",
    "2024-11-08,SO4,ST0004,extra\r",
    "2024-11-08,SO5,\r",
    "2024-11-7,SO1,ST0001\r",
]
LINE_JSON = [
    '{"OrderNumber": "SO1", "rownum": 1, "itemId": "SKU1 ", "number": 2, "price": 1.005, "amount": 2.01}',
    '{"orderNumber": "SO1", "rownum": 2, "itemId": null, "number": -1, "price": 3.5, "amount": -3.5}',
    '{"orderNumber": "SO1", "rownum": 3, "itemId": "SKU2", "number": "1O", "price": 1, "amount": 1}',
    '{"orderNumber": "SO1", "rownum": ',
    "   ",
    '{"orderNumber": "SO1", "order_number": "SO9", "rownum": 5, "itemId": "A", "number": 1, "price": 1, "amount": 1}',
]
LINE_CSV = [
    "amount,price,NUMBER,item_id,rownum,orderNumber",
    "12.5,2.50,5,SKU3,1,SO2",
    "4.90,2.45,2,,2,SO2\r",
    "1.00,1.00,3 pcs,SKU4,3,SO2",
    "1.00,1.00,1,SKU5,4",
]


def landed(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, raw) for path, lines in files.items() for i, raw in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, raw string")


def test_order_files(spark):
    df = landed(spark, {"landing/2024-11-08/orders-b1.csv": ORDER_FILE})
    accepted, rejected = ingest_order_rows(df)
    got = sorted(tuple(r)[1:] for r in accepted.collect())
    assert got == [
        (2, "SO1", "ST0001", "2024-11-7"),
        (3, "SO2", "ST0002, annex 3", "2024-11-08"),
        (7, "SO5", None, "2024-11-08"),
        (8, "SO1", "ST0001", "2024-11-7"),
    ]
    assert sorted(r.line_no for r in rejected.collect()) == [5, 6]


def test_order_file_without_required_header_fails(spark):
    df = landed(spark, {"landing/x/orders-b9.csv": ["orderNumber,dateId", "SO1,2024-01-01"]})
    with pytest.raises(MissingHeaderFieldError, match="orders-b9"):
        ingest_order_rows(df)


def test_line_files(spark):
    df = landed(
        spark,
        {"landing/d/lines-b1.json": LINE_JSON, "landing/d/lines-b1.csv": LINE_CSV},
    )
    accepted, rejected = ingest_line_rows(df)
    got = sorted((r.file_path[-4:], *tuple(r)[1:]) for r in accepted.collect())
    assert got == [
        (".csv", 2, "SO2", 1, "SKU3", 5, Decimal("2.50"), Decimal("12.50")),
        (".csv", 3, "SO2", 2, None, 2, Decimal("2.45"), Decimal("4.90")),
        ("json", 1, "SO1", 1, "SKU1 ", 2, Decimal("1.01"), Decimal("2.01")),
        ("json", 2, "SO1", 2, None, -1, Decimal("3.50"), Decimal("-3.50")),
    ]
    assert sorted((r.file_path[-4:], r.line_no) for r in rejected.collect()) == [
        (".csv", 4), (".csv", 5), ("json", 3), ("json", 4), ("json", 6),
    ]


def _python_reference(rows):
    """An independent parser of the same rules with the csv and json modules."""
    whole, dec = re.compile(r"^-?[0-9]+$"), re.compile(r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$")

    def key(name):
        return name.replace("_", "").lower()

    def cents(v):
        return Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)

    files: dict[str, list] = {}
    for r in rows:
        files.setdefault(r["file_path"], []).append(r)
    orders, lines = set(), set()
    names = ["ordernumber", "rownum", "itemid", "number", "price", "amount"]
    for fp, rs in files.items():
        rs.sort(key=lambda r: r["line_no"])
        hdr = [key(x.strip()) for x in rs[0]["raw"].rstrip("\r").split(",")]
        for r in rs:
            line = r["raw"][:-1] if r["raw"].endswith("\r") else r["raw"]
            if not line.strip() or (r["line_no"] == 1 and not fp.endswith(".json")):
                continue
            if "/orders-" in fp:
                f = next(csv.reader([line]))
                if len(f) == 3:
                    f = [x or None for x in f]
                    orders.add((fp, r["line_no"], *[f[hdr.index(k)] for k in ["ordernumber", "locationid", "dateid"]]))
                continue
            vals = None
            if fp.endswith(".json"):
                try:
                    o = json.loads(line)
                except ValueError:
                    o = None
                if isinstance(o, dict):
                    m = {key(k): v for k, v in o.items()}
                    vals = [json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else v for v in (m.get(k) for k in names)]
            else:
                f = next(csv.reader([line]))
                if len(f) == 6:
                    vals = [f[hdr.index(k)] for k in names]
            if (
                vals is not None
                and all(isinstance(v, str) for v in (vals[1], vals[3], vals[4], vals[5]))
                and whole.match(vals[1]) and whole.match(vals[3]) and dec.match(vals[4]) and dec.match(vals[5])
            ):
                lines.add((fp, r["line_no"], vals[0] or None, int(vals[1]), vals[2] or None, int(vals[3]), cents(vals[4]), cents(vals[5])))
    return orders, lines


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_landed_tables_match_python_parser(spark, sf):
    path = os.path.join(data_root(), sf, "landed_rows.parquet")
    want_orders, want_lines = _python_reference(pq.read_table(path).to_pylist())
    df = spark.read.parquet(path)
    orders, _ = ingest_order_rows(df)
    lines, _ = ingest_line_rows(df)
    assert set(tuple(r) for r in orders.collect()) == want_orders
    assert set(tuple(r) for r in lines.collect()) == want_lines


@pytest.mark.parametrize("digits", [16, 17, 20, 30])
def test_an_amount_that_does_not_fit_is_quarantined_alone(spark, digits):
    # Made-up records with a damaged price or amount.
    huge = "9" * digits
    record = '{"orderNumber": "SO1", "rownum": 1, "itemId": "A", "number": 1, "price": %s, "amount": %s}'
    df = landed(spark, {
        "landing/lines-b1.json": [record % (huge, 1), record % (1, "-" + huge), record % (1, 1)],
        "landing/lines-b2.csv": [LINE_CSV[0], f"{huge},1,1,A,1,SO2", f"1,{huge}.25,1,A,1,SO2", "1,1,1,A,1,SO2"],
    })
    accepted, rejected = ingest_line_rows(df)
    fits = digits == 16
    assert accepted.count() == (6 if fits else 2) and rejected.count() == (0 if fits else 4)
    assert accepted.where("price IS NULL OR amount IS NULL").isEmpty()


def test_every_batch_is_accounted_for(spark):
    df = landed(spark, {
        "landing/orders-b1.csv": ORDER_FILE, "landing/lines-b1.json": LINE_JSON, "landing/lines-b2.csv": LINE_CSV,
        "landing/orders-b3.csv": ["orderNumber,locationId", "SO1,ST1", "", "SO2,ST1"],  # no day in its header
        "landing/lines-b3.csv": [LINE_CSV[0], "1,1,1,A,1,SO1", "1,1,1,A,1,"], "landing/orders-b4.csv": [ORDER_FILE[0]],
    })
    got = {r.batch: tuple(r)[1:] for r in audit_batches(df).collect()}
    assert got == {
        "b1": (4, 2, 2, 3, Decimal("-1.49"), 2, 0),
        "b2": (0, 0, 2, 2, Decimal("17.40"), 0, 2),
        "b3": (0, 2, 2, 0, Decimal("2.00"), 0, 2),
        "b4": (0, 0, 0, 0, Decimal("0.00"), 0, 0),
    }


def test_each_record_is_parsed_once(spark):
    record = '{"orderNumber":"SO1","rownum":1,"itemId":"x","number":1,"price":2,"amount":2}'  # made up for the test
    rows = [("landing/d/lines-b1.json", 1, record), ("landing/d/lines-b1.json", 2, "{")]
    for part, line_no in zip(ingest_line_rows(spark.createDataFrame(rows, "file_path string, line_no int, raw string")), (1, 2)):
        assert plan_text(part).count("parseJson") == 1
        assert [r.line_no for r in part.collect()] == [line_no]
