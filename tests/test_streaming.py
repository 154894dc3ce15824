"""Streaming jobs on small made-up feeds landed file by file, including stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillscope.operators.calendar import build_calendar
from tillscope.operators.joins import join_order_calendar
from tillscope.sources.tables import SALES_ORDER_SCHEMA
from tillscope.streaming import feeds, late_lines

T0 = dt.datetime(2024, 10, 1, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


class Landing:
    """A watched folder receiving one Parquet file per call, oldest first."""

    def __init__(self, path: str, schema):
        self.path, self.count = path, 0
        self.arrow = pa.schema(
            [
                (f.name, {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
                          "decimal(18,2)": pa.decimal128(18, 2), "timestamp": pa.timestamp("us", tz="UTC")}[f.dataType.simpleString()])
                for f in schema.fields
            ]
        )
        os.makedirs(path, exist_ok=True)

    def land(self, rows: list[tuple]) -> None:
        cols = list(zip(*rows)) if rows else [[] for _ in self.arrow]
        table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(self.arrow, cols)})
        target = f"{self.path}/{self.count:05d}.parquet"
        pq.write_table(table, target)
        os.utime(target, (1_700_000_000 + self.count, 1_700_000_000 + self.count))
        self.count += 1


def line(msg_id, order, item, amount, sold, received, qty=1):
    """A made-up feed message for the test."""
    return (msg_id, order, 1, item, qty, Decimal(amount), Decimal(amount), sold, received)


def stream(spark, path, schema=feeds.LINE_FEED_SCHEMA):
    return feeds.read_feed(spark, path, schema, max_files_per_trigger=1)


def run(query):
    query.awaitTermination()


def test_window_totals_emit_closed_windows_and_tolerate_lateness(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    land.land([line(1, "O1", "A", "1.00", at(5), at(6)), line(2, "O1", "B", "2.00", at(50), at(51))])
    land.land([line(3, "O2", "A", "4.00", at(200), at(201))])
    # Late by more than two hours behind the largest event time seen: may be left out.
    land.land([line(4, "O3", "A", "8.00", at(10), at(202)), line(5, "O4", "A", "16.00", at(190), at(203))])
    # A far-future row moves the watermark past every real window; its own window stays open.
    land.land([line(6, "O5", "A", "0.00", at(10_000), at(10_000))])
    out = f"{tmp_out}/out"
    run(feeds.append_to_files(feeds.window_totals(stream(spark, land.path)), out, f"{tmp_out}/ck"))
    got = {r["window_start"].replace(tzinfo=dt.timezone.utc): (r["line_count"], r["total_amount"])
           for r in spark.read.parquet(out).collect()}
    assert got[T0] in [(2, Decimal("3.00")), (3, Decimal("11.00"))]
    assert got[at(180)] == (2, Decimal("20.00"))
    assert at(10_000 - 40) not in got


def test_dedup_keeps_first_arrival_within_a_day(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    land.land([line(1, "O1", "A", "1.00", at(0), at(1)), line(2, "O2", "B", "1.00", at(0), at(2))])
    land.land([line(1, "O1", "A", "1.00", at(0), at(60))])
    land.land([line(1, "O1", "A", "1.00", at(0), at(60 + 25 * 60)), line(3, "O3", "C", "1.00", at(0), at(60 + 25 * 60))])
    land.land([line(1, "O1", "A", "1.00", at(0), at(60 + 26 * 60))])
    out = f"{tmp_out}/out"
    run(feeds.append_to_files(feeds.dedup_messages(stream(spark, land.path)), out, f"{tmp_out}/ck"))
    got = sorted((r["msg_id"], r["received_at"].replace(tzinfo=dt.timezone.utc)) for r in spark.read.parquet(out).collect())
    # msg 1: kept at +1m, dropped at +60m, kept at +25h (more than 24h after +60m), dropped at +26h.
    assert got == [(1, at(1)), (1, at(60 + 25 * 60)), (2, at(2)), (3, at(60 + 25 * 60))]


def test_dedup_keeps_new_messages_read_late(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    land.land([line(1, "O1", "A", "1.00", at(0), at(300))])
    land.land([line(2, "O2", "B", "1.00", at(0), at(301))])
    land.land([line(3, "O3", "C", "1.00", at(0), at(5)), line(1, "O1", "A", "1.00", at(0), at(4))])
    out = f"{tmp_out}/out"
    run(feeds.append_to_files(feeds.dedup_messages(stream(spark, land.path)), out, f"{tmp_out}/ck"))
    assert sorted(r["msg_id"] for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_running_totals_survive_restart(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    out, ck = f"{tmp_out}/out", f"{tmp_out}/ck"
    land.land([line(1, "O1", "A", "1.00", at(0), at(1), 2), line(2, "O1", None, "5.00", at(0), at(1))])
    run(feeds.write_batches(feeds.item_running_totals(stream(spark, land.path)), out, ck, "update"))
    land.land([line(3, "O2", "A", "-1.00", at(0), at(2), -1), line(1, "O1", "A", "1.00", at(0), at(3), 2)])
    run(feeds.write_batches(feeds.item_running_totals(stream(spark, land.path)), out, ck, "update"))
    got = {r["item_id"]: (r["line_count"], r["units"], r["total_amount"])
           for r in feeds.latest_per_key(spark.read.parquet(out), ["item_id"]).collect()}
    assert got == {"A": (3, 3, Decimal("1.00")), None: (1, 1, Decimal("5.00"))}


class StopAfterWrite(Exception):
    """Raised by the test to stop a job between a batch's write and its commit."""


def test_sink_lands_rows_exactly_once_across_a_crash(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    out, ck = f"{tmp_out}/out", f"{tmp_out}/ck"
    land.land([line(1, "O1", "A", "1.00", at(0), at(1)), line(1, "O1", "A", "1.00", at(0), at(9))])
    run(feeds.write_batches(stream(spark, land.path), out, ck))
    land.land([line(2, "O2", "B", "2.00", at(0), at(10))])
    write = feeds.batch_writer(out)

    def write_then_stop(batch, batch_id):
        write(batch, batch_id)
        raise StopAfterWrite()

    q = stream(spark, land.path).writeStream.option("checkpointLocation", ck).foreachBatch(
        write_then_stop
    ).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        q.awaitTermination()
    run(feeds.write_batches(stream(spark, land.path), out, ck))
    got = sorted((r["msg_id"], r["received_at"].minute) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1), (1, 9), (2, 10)]


def test_order_line_join_pairs_within_the_hour(spark, tmp_out):
    orders = Landing(f"{tmp_out}/orders", feeds.ORDER_FEED_SCHEMA)
    lines = Landing(f"{tmp_out}/lines", feeds.LINE_FEED_SCHEMA)
    orders.land([(10, "O1", "S1", "2024-10-01", at(0), at(1)), (11, "O2", None, "2024-10-01", at(0), at(1))])
    lines.land([line(1, "O1", "A", "1.00", at(30), at(31)), line(2, "O1", "B", "1.00", at(61), at(62))])
    lines.land([line(3, "O2", "A", "1.00", at(60), at(63)), line(4, "O3", "A", "1.00", at(5), at(64))])
    out = f"{tmp_out}/out"
    joined = feeds.join_orders_to_lines(
        stream(spark, orders.path, feeds.ORDER_FEED_SCHEMA), stream(spark, lines.path)
    )
    run(feeds.append_to_files(joined, out, f"{tmp_out}/ck"))
    got = sorted((r["order_msg_id"], r["line_msg_id"], r["location_id"]) for r in spark.read.parquet(out).collect())
    assert got == [(10, 1, "S1"), (11, 3, None)]


def test_enrichment_with_a_kept_static_side(spark, tmp_out):
    from tillscope.operators.calendar import build_calendar

    orders = spark.createDataFrame(
        [("O1", "S1", "2024-10-1"), ("O1", "S2", "2024-10-01"), ("O2", "S3", "2024-02-30")],
        "order_number string, location_id string, date_id string",
    )
    calendar = build_calendar(spark, "2024-09-01", "2024-10-31")
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    land.land([line(1, "O1", "A", "1.00", at(0), at(1)), line(2, "O2", "A", "1.00", at(0), at(1))])
    land.land([line(3, "O3", "A", "1.00", at(0), at(2)), line(4, "O1", "B", "2.00", at(0), at(2))])
    out = f"{tmp_out}/out"
    enriched = feeds.enrich_lines(stream(spark, land.path), orders, calendar, refresh_static=False)
    run(feeds.append_to_files(enriched, out, f"{tmp_out}/ck"))
    got = sorted((r["msg_id"], r["location_id"], r["date_id"]) for r in spark.read.parquet(out).collect())
    assert got == [(1, "S1", "2024-10-01"), (1, "S2", "2024-10-01"), (4, "S1", "2024-10-01"), (4, "S2", "2024-10-01")]


def test_late_lines_leave_the_totals_but_not_the_audit(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    out, ck = f"{tmp_out}/audit", f"{tmp_out}/ck"
    hour, late = line(1, "O1", "A", "1.00", at(10), at(11)), line(2, "O2", "B", "2.50", at(59), at(200))
    land.land([hour, hour, line(3, "O3", "C", "4.00", at(179), at(180))])
    land.land([late[:-1] + (at(181),), line(4, "O4", "C", "8.00", at(180), at(181))])  # the first hour is open still
    run(late_lines.audit_late_lines(stream(spark, land.path), out, ck))
    land.land([late, late, line(5, "O5", "C", "-1.00", at(60), at(201))])  # the second hour is open still
    write = late_lines.audit_batch(out)

    def write_then_stop(batch, batch_id):
        write(batch, batch_id)
        raise StopAfterWrite()

    query = stream(spark, land.path).writeStream.option("checkpointLocation", ck).foreachBatch(write_then_stop)
    with pytest.raises(Exception):
        query.trigger(availableNow=True).start().awaitTermination()
    run(late_lines.audit_late_lines(stream(spark, land.path), out, ck))  # the batch is replayed

    assert sorted(map(tuple, late_lines.left_out_lines(spark, out).collect())) == sorted(
        tuple(v.astimezone().replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in late) for _ in range(2)
    )
    minute = F.floor((F.unix_seconds("window_start") - int(T0.timestamp())) / 60)
    totals = {r[0]: tuple(r)[1:] for r in late_lines.hourly_totals(spark, out).select(minute, "line_count", "total_amount").collect()}
    assert totals == {0: (3, Decimal("4.50")), 60: (1, Decimal("-1.00")), 120: (1, Decimal("4.00")), 180: (1, Decimal("8.00"))}
    report = late_lines.late_line_report(spark, out)
    got = {r[0]: tuple(r)[1:] for r in report.select(minute, *report.columns[2:]).collect()}
    assert got.pop(0) == (5, Decimal("9.50"), 2, Decimal("5.00"))
    assert got == {m: (*t, 0, Decimal("0.00")) for m, t in totals.items() if m}


def test_dedup_handles_many_messages_in_few_calls(spark, tmp_out):
    n, rng = 3000, random.Random(5)
    sent = sorted((rng.randrange(0, 4 * 1440), m) for m in range(n) for _ in range(rng.choice((1, 1, 2, 4))))
    sent = sorted(set(sent))
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    for k in range(0, len(sent), 2000):
        land.land([line(m, f"O{m}", "A", "1.00", at(0), at(t)) for t, m in sent[k : k + 2000]])
    query = feeds.append_to_files(feeds.dedup_messages(stream(spark, land.path), buckets=16), f"{tmp_out}/out", f"{tmp_out}/ck")
    run(query)
    last, want = {}, []
    for t, m in sent:
        if m not in last or t - last[m] > 1440:
            want.append((m, at(t)))
        last[m] = t
    got = spark.read.parquet(f"{tmp_out}/out").collect()
    assert sorted((r.msg_id, r.received_at.replace(tzinfo=dt.timezone.utc)) for r in got) == sorted(want)
    assert all(r.order_number == f"O{r.msg_id}" for r in got)
    updated = [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]]
    assert 0 < max(updated) <= 16


def test_dedup_state_is_released_after_a_day_of_received_at(spark, tmp_out):
    land = Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    for day in range(5):
        land.land([line(10 * day + i, "O", "A", "1.00", at(0), at(day * 1500 + i)) for i in range(10)])
    query = feeds.append_to_files(feeds.dedup_messages(stream(spark, land.path)), f"{tmp_out}/out", f"{tmp_out}/ck")
    run(query)
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert max(kept) <= 30 and kept[-1] <= 10 and spark.read.parquet(f"{tmp_out}/out").count() == 50


def test_headers_that_arrive_later_are_seen_and_earlier_ones_not_read_again(spark, tmp_out):
    headers, land = Landing(f"{tmp_out}/headers", SALES_ORDER_SCHEMA), Landing(f"{tmp_out}/in", feeds.LINE_FEED_SCHEMA)
    headers.land([("O1", "S1", "2024-10-1"), ("O3", None, "2024-10-01")])
    calendar = build_calendar(spark, "2024-10-01", "2024-10-02")
    read = []

    def prepare(orders):
        read.append(orders.count())
        return join_order_calendar(orders, calendar)

    kept = feeds.KeptHeaders(spark, headers.path, prepare)
    for day, order in enumerate(("O1", "O2", "O2")):
        land.land([line(10 * day + i, o, "A", "1.50", at(day), at(day)) for i, o in enumerate((order, "O3"))])
        run(feeds.enrich_arriving(stream(spark, land.path), kept, f"{tmp_out}/out", f"{tmp_out}/ck"))
        run(feeds.total_arriving(stream(spark, land.path), kept, f"{tmp_out}/totals", f"{tmp_out}/ck2"))
        if day == 1:
            headers.land([("O2", "S2", "2024-10-02")])
    assert read == [2, 1]
    assert sorted(r.msg_id for r in spark.read.parquet(f"{tmp_out}/out").collect()) == [0, 1, 11, 20, 21]
    totals = feeds.summed_store_totals(spark.read.parquet(f"{tmp_out}/totals")).collect()
    assert {r.location_id: (r.line_count, r.total_amount) for r in totals} == {
        "S1": (1, Decimal("1.50")), "S2": (1, Decimal("1.50")), None: (3, Decimal("4.50"))
    }
