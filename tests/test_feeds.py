"""Tables that follow the shop's feeds, on rows made up and worked out by hand, and over whole tables in several batches."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from mercantile.operators import core, feeds, marts, sellers
from mercantile.plans import jobs
from mercantile.sources.raw import FEED_SCHEMAS, read_raw
from mercantile.streaming import feeds as streams


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _write(folder, table, data, chunks, keep=None) -> None:
    """``data`` as a folder of files, the first ``keep`` of ``chunks``."""
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    size = -(-data.num_rows // chunks)
    for i in range(chunks if keep is None else keep):
        pq.write_table(data.slice(i * size, size), folder / f"{table}.parquet" / f"part-{i}.parquet")


def test_changes_by_hand(spark):
    at = dt.datetime(2023, 5, 1)
    orders = spark.createDataFrame(
        [("a", "c1", "shipped", at), ("b", "c2", "created", at), ("gone", "c3", "created", at)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"):
        orders = orders.selectExpr("*", f"cast(null as timestamp_ntz) {c}")
    change = lambda order, no, kind, customer=None, status=None, seen=None: (order, no, kind, at, customer, status, None, None, None, seen, None)
    changes = feeds.order_changes(spark.createDataFrame([
        change("a", 3, "update", seen=at), change("a", 2, "update", status="lost"), change("a", 1, "update", status="found", seen=dt.datetime(2020, 1, 1)),
        change("new", 2, "update", status="paid"), change("new", 1, "create", "c9", "created"), change("new", 2, "update", status="paid"),
        change("gone", 1, "delete"), change("gone", 2, "create", "c3"), change("early", 4, "update", status="paid"), change("early", 4, "update", status="paid"),
    ], FEED_SCHEMAS["raw_order_changes"]))
    known = core.core_orders(orders)
    got = {r["order_id"]: (r["customer_id"], r["order_status"], r["delivered_customer_ts"]) for r in feeds.current_orders(known, changes).collect()}
    assert got == {"a": ("c1", "lost", at), "b": ("c2", "created", None), "new": ("c9", "paid", None)}
    assert [(r["order_id"], r["change_no"]) for r in feeds.changes_set_aside(known, changes).collect()] == [("early", 4)]


def test_cash_flow_by_hand(spark):
    day = dt.datetime(2023, 5, 1, 23, 59)
    events = feeds.payment_events(spark.createDataFrame([
        ("e1", "a", 1, "captured", day, 10.005), ("e1", "a", 1, "captured", day, 10.005), ("e2", "a", 1, "refunded", day, 4.0),
        ("e3", "a", 2, "charged_back", day, 1.0), ("e4", "a", 1, "noted", day + dt.timedelta(minutes=1), 5.0),
    ], FEED_SCHEMAS["raw_payment_events"]))
    payments = spark.sql("select 'a' order_id, 1L payment_seq, 'boleto' payment_type union all select 'a', 1L, 'boleto'")
    assert _rows(feeds.daily_cash_flow(events, payments)) == Counter([
        (dt.date(2023, 5, 1), "boleto", 2, Decimal("10.01"), Decimal("4.00"), Decimal("6.01")),
        (dt.date(2023, 5, 1), None, 1, Decimal("0.00"), Decimal("1.00"), Decimal("-1.00")),
        (dt.date(2023, 5, 2), "boleto", 1, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
    ])


def test_cash_flow_stream_resumes_and_repeats_batches(spark, data_dir, scratch, monkeypatch):
    """Payments arrive after most of their events, and one batch fails after it has written half of its tables."""
    source, raw, target = data_dir / "odd", scratch / "raw", str(scratch / "out")
    tables = {t: pq.read_table(source / f"{t}.parquet") for t in ("raw_payments", "raw_payment_events")}
    _write(raw, "raw_payment_events", tables["raw_payment_events"], 3, keep=2)
    _write(raw, "raw_payments", tables["raw_payments"], 3, keep=1)
    replace = streams.replace_parts

    def fail(*args):
        replace(*args)
        raise RuntimeError("stopped halfway")

    monkeypatch.setattr(streams, "replace_parts", fail)
    with pytest.raises(Exception, match="stopped halfway"):
        streams.daily_cash_flow_into(spark, str(raw), target)
    monkeypatch.setattr(streams, "replace_parts", replace)
    streams.daily_cash_flow_into(spark, str(raw), target)
    for t, data in tables.items():
        _write(raw, t, data, 3)
    got = streams.daily_cash_flow_into(spark, str(raw), target)
    events = spark.read.schema(FEED_SCHEMAS["raw_payment_events"]).parquet(f"{source}/raw_payment_events.parquet")
    expected = feeds.daily_cash_flow(feeds.payment_events(events), core.core_payments(read_raw(spark, str(source), "raw_payments")))
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_order_change_stream_resumes(spark, data_dir, scratch):
    source, raw, target = data_dir / "odd", scratch / "raw", str(scratch / "out")
    for t in ("raw_orders", "raw_order_items", "raw_reviews"):
        _write(raw, t, pq.read_table(source / f"{t}.parquet"), 1)
    changes = pq.read_table(source / "raw_order_changes.parquet")
    _write(raw, "raw_order_changes", changes, 3, keep=1)
    streams.order_changes_into(spark, str(raw), target, buckets=3)
    _write(raw, "raw_order_changes", changes, 3)
    got = streams.order_changes_into(spark, str(raw), target, max_files=1, buckets=3)

    all_changes = feeds.order_changes(spark.read.schema(FEED_SCHEMAS["raw_order_changes"]).parquet(f"{source}/raw_order_changes.parquet"))
    before = jobs.core_orders(spark, str(source))
    expected = feeds.current_orders(before, all_changes)
    assert _rows(got) == _rows(expected.select(*got.columns))
    aside = feeds.changes_set_aside(before, all_changes)
    assert _rows(spark.read.parquet(f"{target}/changes_set_aside").select(*aside.columns)) == _rows(aside)
    per_order = sellers.seller_orders(jobs.core_order_items(spark, str(source)), marts.orders_enriched(expected), jobs.reviews_latest(spark, str(source)))
    reliability = sellers.seller_reliability(per_order)
    assert _rows(spark.read.parquet(f"{target}/seller_reliability").select(*reliability.columns)) == _rows(reliability)
