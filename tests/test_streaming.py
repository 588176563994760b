"""Streaming jobs end equal to the batch jobs over the whole tables.

The raw tables are split, in stored row order, into several files that the
streams read one per micro-batch. A second case stops after part of the
input has arrived and resumes from the checkpoint once the rest is there.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercantile.plans import jobs
from mercantile.sources.raw import RAW_SCHEMAS, RAW_TABLES
from mercantile.streaming import jobs as streams

STREAMED = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")
CHUNKS = 4


def _split_tables(src: Path, dst: Path, chunks: int, keep: int | None = None) -> None:
    """Copy the raw tables; streamed ones become folders of ``chunks`` files (the first ``keep`` of them)."""
    dst.mkdir(parents=True, exist_ok=True)
    for table in RAW_TABLES:
        data = pq.read_table(src / f"{table}.parquet")
        if table not in STREAMED:
            pq.write_table(data, dst / f"{table}.parquet")
            continue
        folder = dst / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        size = -(-data.num_rows // chunks)
        for i in range(chunks if keep is None else keep):
            pq.write_table(data.slice(i * size, size), folder / f"part-{i:03d}.parquet")


def _same(a, b):
    cols = a.columns
    assert sorted(cols) == sorted(b.columns)
    b = b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


CASES = {
    "stream_order_ingest": (streams.order_ingest_into, jobs.core_orders),
    "stream_item_ingest": (streams.item_ingest_into, jobs.core_order_items),
    "stream_hourly_orders": (streams.hourly_orders_into, None),
    "stream_latest_review_upsert": (streams.latest_review_upsert_into, jobs.reviews_latest),
    "stream_daily_revenue": (streams.daily_revenue_into, None),
    "stream_seller_reliability": (streams.seller_reliability_into, jobs.seller_reliability),
    "stream_sales_rows": (streams.sales_rows_into, jobs.sales),
    "stream_seller_scores": (streams.seller_scores_into, jobs.seller_scores),
}


def _expected(spark, name, raw_dir):
    if name == "stream_hourly_orders":
        orders = spark.read.parquet(f"{raw_dir}/raw_orders.parquet")
        ts = F.col("order_purchase_timestamp")
        hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
        return orders.groupBy(hour.alias("hour_start")).agg(
            F.count(F.lit(1)).alias("orders"), F.count("order_delivered_customer_date").alias("delivered"))
    if name == "stream_daily_revenue":
        orders = jobs.orders_enriched(spark, raw_dir).select("order_id", "purchase_date")
        items = jobs.core_order_items(spark, raw_dir)
        return items.join(orders, "order_id").groupBy("purchase_date").agg(
            F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
            F.sum("price").alias("revenue"))
    return CASES[name][1](spark, raw_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_equals_batch(spark, data_dir, scratch, name):
    source = scratch / "raw"
    _split_tables(data_dir / "sf0.01", source, CHUNKS)
    result = CASES[name][0](spark, str(source), str(scratch / "out"), max_files=1)
    _same(result, _expected(spark, name, str(data_dir / "sf0.01")))


@pytest.mark.parametrize("name", ["stream_seller_reliability", "stream_sales_rows", "stream_item_ingest"])
def test_stream_resumes_after_stop(spark, data_dir, scratch, name):
    source = scratch / "raw"
    _split_tables(data_dir / "odd", source, CHUNKS, keep=2)
    run = CASES[name][0]
    run(spark, str(source), str(scratch / "out"), max_files=1)
    _split_tables(data_dir / "odd", source, CHUNKS)
    result = run(spark, str(source), str(scratch / "out"), max_files=1)
    _same(result, _expected(spark, name, str(data_dir / "odd")))


@pytest.mark.parametrize("name, table", [("stream_sales_rows", "sales"), ("stream_daily_revenue", "daily_revenue")])
def test_batch_that_fails_halfway_runs_again(spark, data_dir, scratch, monkeypatch, name, table):
    """The second batch loses rows of the parts it replaces and stops; its repetition mends them."""
    source, out, write, calls = scratch / "raw", str(scratch / "out"), streams.replace_parts, []
    _split_tables(data_dir / "sf0.001", source, 2)

    def fail_once(df, path, column, parts):
        if path.endswith(table):
            calls.append(path)
            if len(calls) == 2:
                write(df.limit(1), path, column, parts)
                raise RuntimeError("made up for the test")
        write(df, path, column, parts)

    monkeypatch.setattr(streams, "replace_parts", fail_once)
    with pytest.raises(Exception, match="made up for the test"):
        CASES[name][0](spark, str(source), out, max_files=1)
    result = CASES[name][0](spark, str(source), out, max_files=1)
    _same(result, _expected(spark, name, str(data_dir / "sf0.001")))
    assert spark.read.parquet(f"{out}/{table}").count() == result.count()


def _ts(text):
    return dt.datetime.fromisoformat(text)


# Made-up rows arriving out of order: per table, a list of micro-batch files in arrival order.
OUT_OF_ORDER = {
    "raw_orders": [
        [],
        [("o1", "c1", "delivered", _ts("2022-01-01 10:00"), None, None, _ts("2022-01-09 08:00"), _ts("2022-01-08 00:00"))],
        [("o2", "c2", "shipped", _ts("2022-01-02 11:00"), None, None, None, _ts("2022-01-12 00:00"))],
    ],
    "raw_order_items": [
        [("o1", 1, "p1", "s1", "2022-01-03 00:00:00", 10.0, 2.0), ("o1", 2, "p2", "s2", "n/a", 5.5, 1.0)],
        [("o1", 2, "p2", "s2", "n/a", 5.5, 1.0)],
        [("o2", 1, "p1", "s1", " 2022-1-4 9:5:0 ", 20.0, 3.0), ("o3", 1, "p1", "s1", None, 1.0, 1.0)],
    ],
    "raw_payments": [
        [],
        [("o1", 1, "voucher", 1, 8.0)],
        [("o1", 2, "credit_card", 3, 17.0)],
    ],
    "raw_reviews": [
        [("r1", "o1", 2, None, None, "2022-01-10 00:00:00", "2022-01-10 09:00:00")],
        [("r0", "o2", None, None, None, "2022-01-12 00:00:00", "2022-01-12 10:00:00")],
        [("r2", "o1", 5, None, None, "2022-01-11 00:00:00", "2022-01-11 09:00:00"),
         ("r3", "o1", 1, None, None, "2022-01-11 00:00:00", "bad")],
    ],
}
STATIC = {
    "raw_products": [("p1", "casa", 1, 100.0, 10.0, 10.0, 10.0), ("p2", None, None, None, None, None, None)],
    "raw_category_translation": [("casa", "home")],
    "raw_customers": [("c1", "u1", "01000", "a", "SP"), ("c2", "u2", "02000", "b", "RJ")],
    "raw_sellers": [("s1", "01000", "a", "SP"), ("s2", "03000", "c", "MG")],
    "raw_geolocation": [("01000", -23.5, -46.6, "a", "SP"), ("02000", -22.9, -43.2, "b", "RJ")],
}


ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(), "timestamp_ntz": pa.timestamp("us")}


def _arrow(table: str, rows: list[tuple]) -> pa.Table:
    fields = RAW_SCHEMAS[table].fields
    return pa.table({
        f.name: pa.array([r[i] for r in rows], type=ARROW_TYPES[f.dataType.simpleString()])
        for i, f in enumerate(fields)
    })


def _write_batches(root: Path, upto: int) -> None:
    """Static tables as single files; each streamed table as a folder of one file per micro-batch."""
    root.mkdir(parents=True, exist_ok=True)
    for table, rows in STATIC.items():
        pq.write_table(_arrow(table, rows), root / f"{table}.parquet")
    for table, batches in OUT_OF_ORDER.items():
        folder = root / f"{table}.parquet"
        folder.mkdir(exist_ok=True)
        for i, rows in enumerate(batches[:upto]):
            pq.write_table(_arrow(table, rows), folder / f"part-{i:03d}.parquet")


@pytest.mark.parametrize("name", ["stream_sales_rows", "stream_seller_reliability", "stream_daily_revenue",
                                  "stream_latest_review_upsert", "stream_item_ingest"])
def test_out_of_order_rows(spark, scratch, name):
    """Items before their order, a late review that wins, payments last; each stop resumes."""
    source, whole = scratch / "stream", scratch / "whole"
    expected_rows = {"stream_sales_rows": 4, "stream_item_ingest": 5, "stream_latest_review_upsert": 2}
    for upto in (1, 2, 3):
        _write_batches(source, upto)
        result = CASES[name][0](spark, str(source), str(scratch / "out"), max_files=1)
    _write_batches(whole, 3)
    expected = _expected(spark, name, str(whole))
    assert expected.count() == expected_rows.get(name, expected.count()) > 0
    _same(result, expected)


def test_hours_and_review_order_ignore_the_session_time_zone(spark, scratch):
    """A purchase inside a daylight-saving gap keeps its own clock hour in any session zone."""
    # Made-up orders and reviews; 2018-11-04 00:00-01:00 does not exist in America/Sao_Paulo.
    source = scratch / "raw"
    source.mkdir()
    rows = {
        "raw_orders": [("o1", "c1", "delivered", _ts("2018-11-04 00:30:00"), None, None, _ts("2018-11-05 00:00"),
                        _ts("2018-11-06 00:00"))],
        "raw_reviews": [("r1", "o1", 1, None, None, "2018-11-04 00:40:00", "2018-11-04 00:40:00"),
                        ("r2", "o1", 5, None, None, "2018-11-04 00:20:00", "2018-11-04 01:20:00")],
    }
    for table in RAW_TABLES:
        pq.write_table(_arrow(table, rows.get(table, [])), source / f"{table}.parquet")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        hours = streams.hourly_orders_into(spark, str(source), str(scratch / "hours")).collect()
        reviews = streams.latest_review_upsert_into(spark, str(source), str(scratch / "reviews")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r["hour_start"], r["orders"]) for r in hours] == [(dt.datetime(2018, 11, 4, 0, 0), 1)]
    assert [(r["order_id"], r["review_score"]) for r in reviews] == [("o1", 5)]
