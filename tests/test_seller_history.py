"""Causes of late deliveries, records at purchase and erased orders, on rows made up and worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercantile.operators import seller_history
from mercantile.plans import refresh
from mercantile.sources.raw import raw_path


def _day(n, hour=0):
    return dt.datetime(2023, 1, n, hour)


def test_causes_by_hand(spark):
    items = spark.createDataFrame(
        [("late", "s", _day(5)), ("late", "s", _day(3)), ("slow", "s", _day(4)), ("none", "s", None), ("good", "s", _day(1)), ("slow", "s", _day(4)), ("lost", "t", None)],
        "order_id string, seller_id string, shipping_limit_ts timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [("late", 2, _day(4)), ("slow", 1, _day(4)), ("none", 3, _day(4)), ("good", 0, _day(4))],
        "order_id string, delivery_delay_days bigint, delivered_carrier_ts timestamp_ntz",
    )
    assert [tuple(r) for r in seller_history.late_delivery_causes(items, orders).collect()] == [("s", 4, 3, 1, 1, 1, 0.25)]


def test_record_by_hand(spark):
    items = spark.createDataFrame([(o, "s") for o in ("a", "a", "b", "c", "d", "undated")], "order_id string, seller_id string")
    orders = spark.createDataFrame(
        [("a", _day(1), _day(9), 4), ("b", _day(9), _day(10), -2), ("c", _day(9), None, None), ("d", _day(10, 1), None, None), ("undated", None, _day(2), 9)],
        "order_id string, order_purchase_ts timestamp_ntz, delivered_customer_ts timestamp_ntz, delivery_delay_days bigint",
    )
    reviews = spark.createDataFrame(
        [("r1", "a", 5, _day(9, 1)), ("r2", "a", 1, _day(10, 1)), ("r0", "a", 2, _day(8)), ("r3", "b", 3, None), ("r0", "a", 2, _day(8)), ("r4", "c", 4, _day(2))],
        "review_id string, order_id string, review_score bigint, review_answered_ts timestamp_ntz",
    )
    latest = spark.createDataFrame([("a", 1)], "order_id string, review_score bigint")
    found = seller_history.seller_record_at_purchase(items, orders, latest, reviews)
    assert {r["order_id"]: tuple(r)[3:] for r in found.collect()} == {
        "a": (0, None, None, None, 4, 1),
        "b": (1, 0.0, None, 2.0, -2, None),  # the delivery of a at this very moment is not known yet
        "c": (1, 0.0, None, 2.0, None, None),
        "d": (3, 1 / 3, 1.0, 4.5, None, None),
        "undated": (0, None, None, None, 9, None),
    }


def test_erased_orders_leave_every_table(spark, data_dir, scratch):
    source, once, twice = str(data_dir / "odd"), str(scratch / "once"), str(scratch / "twice")
    gone = spark.read.parquet(raw_path(source, "raw_order_changes")).where("change_type = 'delete'").select("order_id").distinct()
    first = {r["table_name"]: r for r in refresh.erase_orders(spark, source, once).collect()}
    assert set(first) == set(refresh.ORDER_TABLES) and sum(r["rows_erased"] for r in first.values()) > 0
    for name, row in first.items():
        before, after = spark.read.parquet(raw_path(source, name)), spark.read.parquet(raw_path(once, name))
        stays = before.join(gone.withColumn("gone", F.lit(True)), "order_id", "left").where("gone is null").count()
        if name == "raw_order_changes":
            stays += before.where("change_type = 'delete' and order_id is not null").count()
        assert (after.columns, after.count(), row["rows_kept"], row["rows_before"]) == (before.columns, stays, stays, before.count())
    assert all(r["rows_erased"] == 0 for r in refresh.erase_orders(spark, once, twice).collect())
