"""Streaming jobs over raw tables that arrive as streams of files.

Each ``*_into`` function starts a streaming query on the raw tables under
``raw_dir``, processes everything available (``availableNow``) and returns
the maintained table as a DataFrame. Progress lives in
``<target_dir>/_checkpoints``: calling the function again with the same
target resumes where the previous run stopped, and the sinks are
idempotent per micro-batch, so no row is lost or counted twice.

The ``(spark, raw_dir)`` forms keep their state in a fixed folder per raw
folder under the warehouse, so a rerun resumes rather than starting over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.operators import core, marts, reports, sellers
from mercantile.operators.quality import unparseable_time_quarantine
from mercantile.plans.layers import Layers
from mercantile.plans.refresh import default_target
from mercantile.sources.raw import RAW_SCHEMAS, read_raw
from mercantile.sources.tables import replace_table
from mercantile.streaming.parts import BUCKETS, Arrived, among, bucket_of, follow_orders, part_values, read_parts, replace_parts
from mercantile.streaming.sources import latest_per_key, read_batches, run_available, stream_raw, tagged_stream, write_batch

STREAMED_TABLES = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews")


def _target(spark: SparkSession, job: str, raw_dir: str) -> str:
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return default_target(spark, f"streams/{job}/{tag}")


def _checkpoint(target_dir: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/_checkpoints/{name}"


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], RAW_SCHEMAS[table])


# --- appends -------------------------------------------------------------------------------

def order_ingest_into(spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Append each arriving raw order, cleaned, to the core orders table (exactly-once file sink)."""
    out = f"{target_dir.rstrip('/')}/core_orders"
    cleaned = core.core_orders(stream_raw(spark, raw_dir, "raw_orders", max_files))
    run_available(
        cleaned.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", _checkpoint(target_dir, "core_orders")).option("path", out)
    )
    return spark.read.parquet(out)


def item_ingest_into(spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean arriving items into the core items table; unparseable deadline text also goes to a quarantine."""
    items_path = f"{target_dir.rstrip('/')}/core_order_items"
    quarantine_path = f"{target_dir.rstrip('/')}/quarantine"
    empty_reviews = spark.createDataFrame([], RAW_SCHEMAS["raw_reviews"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read once for both tables
        write_batch(core.core_order_items(batch), items_path, batch_id)
        write_batch(unparseable_time_quarantine(batch, empty_reviews), quarantine_path, batch_id)
        batch.unpersist()

    run_available(
        stream_raw(spark, raw_dir, "raw_order_items", max_files).writeStream.foreachBatch(write)
        .option("checkpointLocation", _checkpoint(target_dir, "core_order_items"))
    )
    schema = core.core_order_items(spark.createDataFrame([], RAW_SCHEMAS["raw_order_items"])).schema
    return read_batches(spark, items_path, schema).drop("batch_id")


# --- keyed aggregates with state -------------------------------------------------------------

def hourly_orders_into(spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Orders and delivered orders per purchase hour; late rows update their hour.

    The state holds one row per clock hour, a few tens of thousands over
    years, so it needs no watermark and never drops a late order.
    """
    log = f"{target_dir.rstrip('/')}/hourly_changelog"
    orders = stream_raw(spark, raw_dir, "raw_orders", max_files)
    ts = F.col("order_purchase_timestamp")
    # Built from the timestamp's own fields, so no session time zone can move an hour.
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    counts = orders.groupBy(hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("delivered"),
    )
    run_available(
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, log, batch_id))
        .option("checkpointLocation", _checkpoint(target_dir, "hourly"))
    )
    rows = read_batches(spark, log, "hour_start timestamp_ntz, orders bigint, delivered bigint")
    return latest_per_key(rows, ["hour_start"]).select(
        F.col("hour_start").cast("timestamp_ntz"), "orders", "delivered"
    )


# --- current tables --------------------------------------------------------------------------

def latest_review_upsert_into(
    spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Keep the latest review of each order in the table ``reviews_latest``, one row per order."""
    target = target_dir.rstrip("/")
    path, bucket = f"{target}/reviews_latest", bucket_of("order_id", buckets)

    def latest(raw_reviews: DataFrame) -> DataFrame:
        return marts.reviews_latest(core.core_reviews(raw_reviews)).withColumn("bucket", bucket)

    follow_orders(
        spark, raw_dir, ("raw_reviews",), f"{target}/arrived", _checkpoint(target, "latest_reviews"),
        lambda arrived: replace_parts(latest(arrived.table("raw_reviews")), path, "bucket", arrived.buckets), max_files, buckets,
    )
    return read_parts(spark, path, latest(_empty(spark, "raw_reviews")).schema).drop("bucket")


def daily_revenue_into(
    spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Keep item revenue, units and orders per purchase day in the table ``daily_revenue``, while orders and items arrive.

    A table of what each order brought in lies between the rows and the days, so a late row costs the orders of its
    bucket and the days of its month.
    """
    target = target_dir.rstrip("/")
    orders_path, days_path = f"{target}/order_revenue", f"{target}/daily_revenue"
    month = F.date_format("purchase_date", "yyyy-MM")

    def per_order(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
        orders = marts.orders_enriched(core.core_orders(raw_orders))
        return reports.order_revenue(core.core_order_items(raw_items), orders).withColumn("bucket", bucket_of("order_id", buckets))

    order_kind = per_order(_empty(spark, "raw_orders"), _empty(spark, "raw_order_items")).schema

    def update(arrived: Arrived) -> None:
        replace_parts(per_order(arrived.table("raw_orders"), arrived.table("raw_order_items")), orders_path, "bucket", arrived.buckets)
        orders = read_parts(spark, orders_path, order_kind).withColumn("month", month)
        months = part_values(arrived.touched(orders), "month")
        if months:
            days = reports.daily_revenue(orders.where(among("month", months)))
            replace_parts(days.withColumn("month", month), days_path, "month", months)

    follow_orders(spark, raw_dir, ("raw_orders", "raw_order_items"), f"{target}/arrived", _checkpoint(target, "revenue_by_day"), update, max_files, buckets)
    day_kind = reports.daily_revenue(spark.createDataFrame([], order_kind)).withColumn("month", month).schema
    return read_parts(spark, days_path, day_kind).drop("month")


def seller_reliability_into(
    spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Keep the reliability of each seller in the table ``seller_reliability``, while orders, items and reviews arrive.

    The table ``seller_orders`` lies in between; sellers are computed anew from it if their bucket has a seller of an
    order that changed.
    """
    target = target_dir.rstrip("/")
    orders_path, sellers_path = f"{target}/seller_orders", f"{target}/seller_reliability"
    tables = ("raw_order_items", "raw_orders", "raw_reviews")

    def per_order(raw_items: DataFrame, raw_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
        orders, reviews = marts.orders_enriched(core.core_orders(raw_orders)), marts.reviews_latest(core.core_reviews(raw_reviews))
        return sellers.seller_orders(core.core_order_items(raw_items), orders, reviews).withColumn("bucket", bucket_of("order_id", buckets))

    order_kind = per_order(*[_empty(spark, t) for t in tables]).schema

    def update(arrived: Arrived) -> None:
        replace_parts(per_order(*[arrived.table(t) for t in tables]), orders_path, "bucket", arrived.buckets)
        rows = read_parts(spark, orders_path, order_kind).withColumn("bucket", bucket_of("seller_id", buckets))
        changed = part_values(arrived.touched(rows), "bucket")
        if changed:
            found = sellers.seller_reliability(rows.where(among("bucket", changed)))
            replace_parts(found.withColumn("bucket", bucket_of("seller_id", buckets)), sellers_path, "bucket", changed)

    follow_orders(spark, raw_dir, tables, f"{target}/arrived", _checkpoint(target, "reliability_of_sellers"), update, max_files, buckets)
    seller_kind = sellers.seller_reliability(spark.createDataFrame([], order_kind)).withColumn("bucket", F.lit(0)).schema
    return read_parts(spark, sellers_path, seller_kind).drop("bucket")


def sales_rows_into(
    spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None, buckets: int = BUCKETS,
) -> DataFrame:
    """Keep the item-level sales mart in the table ``sales``, while orders, items, payments and reviews arrive.

    Products and their categories come from the fixed tables beside the streams.
    """
    target = target_dir.rstrip("/")
    path = f"{target}/sales"
    products = core.core_products(read_raw(spark, raw_dir, "raw_products"), read_raw(spark, raw_dir, "raw_category_translation"))

    def rows(table: Callable[[str], DataFrame]) -> DataFrame:
        found = marts.sales(
            marts.orders_enriched(core.core_orders(table("raw_orders"))), core.core_order_items(table("raw_order_items")), products,
            marts.payments_by_order(core.core_payments(table("raw_payments"))), marts.reviews_latest(core.core_reviews(table("raw_reviews"))),
        )
        return found.withColumn("bucket", bucket_of("order_id", buckets))

    follow_orders(
        spark, raw_dir, STREAMED_TABLES, f"{target}/arrived", _checkpoint(target, "sales"),
        lambda arrived: replace_parts(rows(arrived.table), path, "bucket", arrived.buckets), max_files, buckets,
    )
    return read_parts(spark, path, rows(lambda t: _empty(spark, t)).schema).drop("bucket")


def seller_scores_into(spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the seller score table current while orders, items, payments and reviews arrive.

    Each batch appends the arrived rows to per-table stores (idempotently,
    one folder per batch) and replaces the score table with scores over
    everything stored so far plus the fixed tables: one new order can move
    every percent rank, so the scores are recomputed, not patched.
    """
    target = target_dir.rstrip("/")
    stores = {t: f"{target}/store/{t}" for t in STREAMED_TABLES}
    scores_path = f"{target}/seller_scores"
    tagged = tagged_stream(spark, raw_dir, STREAMED_TABLES, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read once for all tables
        for t in STREAMED_TABLES:
            rows = batch.where(F.col("_table") == t).select(*[f.name for f in RAW_SCHEMAS[t]])
            write_batch(rows, stores[t], batch_id)
        batch.unpersist()
        layers = Layers(spark, raw_dir, raw_overrides=stores)
        replace_table(layers.seller_scores(), scores_path)

    run_available(
        tagged.writeStream.foreachBatch(write).option("checkpointLocation", _checkpoint(target_dir, "seller_scores"))
    )
    return spark.read.parquet(scores_path)


# --- (spark, raw_dir) forms ------------------------------------------------------------------

def stream_order_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_ingest_into(spark, raw_dir, _target(spark, "order_ingest", raw_dir))


def stream_item_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return item_ingest_into(spark, raw_dir, _target(spark, "item_ingest", raw_dir))


def stream_hourly_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hourly_orders_into(spark, raw_dir, _target(spark, "hourly_orders", raw_dir))


def stream_latest_review_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    return latest_review_upsert_into(spark, raw_dir, _target(spark, "latest_review", raw_dir))


def stream_daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_revenue_into(spark, raw_dir, _target(spark, "daily_revenue", raw_dir))


def stream_seller_reliability(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seller_reliability_into(spark, raw_dir, _target(spark, "seller_reliability", raw_dir))


def stream_sales_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_rows_into(spark, raw_dir, _target(spark, "sales_rows", raw_dir))


def stream_seller_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seller_scores_into(spark, raw_dir, _target(spark, "seller_scores", raw_dir))
