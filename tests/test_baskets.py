"""Frequent item sets, rules and suggestions against brute-force counting."""

from __future__ import annotations

import itertools
import os
import random

import duckdb
import pytest
from support import assert_same_rows, data_root

from tillscope.operators import baskets
from tillscope.operators.calendar import build_calendar

# Made-up baskets for the test: one order has a NULL item, one only NULL items.
LINES = [
    ("O1", 1, "a"), ("O1", 2, "b"), ("O1", 3, "c"),
    ("O2", 1, "a"), ("O2", 2, "b"),
    ("O3", 1, "a"), ("O3", 2, "c"), ("O3", 3, None),
    ("O4", 1, "b"), ("O4", 2, "b"),
    ("O5", 1, None),
]


def lines_df(spark):
    return spark.createDataFrame(
        [(o, r, i, 1, "1.00", "1.00") for o, r, i in LINES],
        "order_number string, row_num int, item_id string, quantity int, price string, amount string",
    ).selectExpr("order_number", "row_num", "item_id", "quantity", "CAST(price AS decimal(18,2)) price",
                 "CAST(amount AS decimal(18,2)) amount")


def brute_force(basket_sets, min_count):
    items = sorted(set().union(*basket_sets))
    out = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            f = sum(1 for b in basket_sets if set(combo) <= b)
            if f >= min_count:
                out[combo] = f
    return out


def test_small_baskets_match_brute_force(spark):
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_item_sets(lines_df(spark), 0.5).collect()}
    sets = [{"a", "b", "c"}, {"a", "b"}, {"a", "c"}, {"b"}]
    assert got == brute_force(sets, 2)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in baskets.item_association_rules(lines_df(spark), 0.5, 0.6).collect()}
    assert set(rules) == {(("a",), "b"), (("a",), "c"), (("b",), "a"), (("c",), "a")}
    r = rules[(("a",), "b")]
    assert r["confidence"] == pytest.approx(2 / 3) and r["support"] == pytest.approx(0.5)
    assert r["lift"] == pytest.approx((2 / 3) * 4 / 3)
    sug = {r["order_number"]: r["suggestions"] for r in baskets.basket_item_suggestions(lines_df(spark), 0.5, 0.6).collect()}
    assert sug == {"O1": [], "O2": ["c"], "O3": ["b"], "O4": ["a"]}


def test_pairs_match_sql_self_join(spark):
    d = os.path.join(data_root(), "sf0.01")
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_item_sets(spark.read.parquet(f"{d}/sales_line.parquet"), 0.01).collect()}
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW b AS SELECT DISTINCT order_number o, item_id i FROM '{d}/sales_line.parquet' WHERE item_id IS NOT NULL"
    )
    n = con.execute("SELECT count(DISTINCT o) FROM b").fetchone()[0]
    want = {(i,): f for i, f in con.execute("SELECT i, count(*) FROM b GROUP BY i HAVING count(*) >= ?", [0.01 * n]).fetchall()}
    want.update(
        {(a, c): f for a, c, f in con.execute(
            "SELECT x.i, y.i, count(*) FROM b x JOIN b y ON x.o = y.o AND x.i < y.i GROUP BY 1, 2 HAVING count(*) >= ?",
            [0.01 * n],
        ).fetchall()}
    )
    assert {k: v for k, v in got.items() if len(k) <= 2} == want
    assert all(len(k) <= 2 for k in got) or all(
        tuple(sorted(s)) in got for k in got for s in itertools.combinations(k, len(k) - 1)
    )


def test_sets_in_baskets_equal_brute_force(spark):
    # Made-up baskets with sets of up to four items.
    rng = random.Random(3)
    held = {f"O{i}": set(rng.sample("abcdefg", rng.randint(0, 6))) | {"z"} for i in range(60)}
    frequent = brute_force(list(held.values()), 12)
    assert max(map(len, frequent)) >= 4
    b = spark.createDataFrame([(o, list(items)) for o, items in held.items()], "order_number string, items array<string>")
    sets = spark.createDataFrame([(list(s),) for s in frequent], "items array<string>")
    got = sorted((r.order_number, tuple(r["set"])) for r in baskets.contained_sets(b, sets).collect())
    assert got == sorted((o, s) for o, items in held.items() for s in frequent if set(s) <= items)


def test_basket_mix_per_store_and_month(spark):
    orders = [("O1", "S1", "2024-01-05"), ("O1", "S1", "2024-1-6"), ("O1", None, "2024-02-01"), ("O2", "S1", "2024-01-31"),
              ("O3", "S2", "2024-01-01"), ("O4", "S1", "2024-01-01"), ("O5", "S1", "2024-01-01"), ("O2", "S1", "nonsense")]
    got = baskets.store_basket_mix(
        spark.createDataFrame(orders, "order_number string, location_id string, date_id string"),
        lines_df(spark), build_calendar(spark, "2024-01-01", "2024-02-28"), min_support=0.5,
    )
    # Of four baskets, a, b and c are in 3, 3 and 2, a with b and a with c in 2 each.
    want = [
        ("S1", 202401, ["a"], 3, 2), ("S1", 202401, ["b"], 3, 3), ("S1", 202401, ["c"], 3, 1), ("S1", 202401, ["a", "b"], 3, 2),
        ("S1", 202401, ["a", "c"], 3, 1), ("S2", 202401, ["a"], 1, 1), ("S2", 202401, ["c"], 1, 1), ("S2", 202401, ["a", "c"], 1, 1),
        *[(None, 202402, s, 1, 1) for s in (["a"], ["b"], ["c"], ["a", "b"], ["a", "c"])],
    ]
    assert_same_rows(got, [(*row, row[4] / row[3]) for row in want])
