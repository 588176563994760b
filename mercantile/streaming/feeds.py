"""Tables kept current from the shop's feeds.

Both jobs store what arrives, one folder per micro-batch, and then compute anew
only the parts of their tables that the batch touches: months, or buckets of orders
and sellers. Each such part is replaced as a whole. So the tables always hold one
current row per key, rows that come late or twice change nothing else, and a
micro-batch that is repeated after a failure ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.operators import core, feeds, marts, sellers
from mercantile.sources.raw import FEED_SCHEMAS, RAW_SCHEMAS, read_raw
from mercantile.streaming.jobs import _checkpoint, _target
from mercantile.streaming.parts import BUCKETS, among, bucket_of, part_values, replace_parts
from mercantile.streaming.sources import is_dir, read_batches, run_available, stream_raw, tagged_stream, write_batch


def daily_cash_flow_into(spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None) -> DataFrame:
    """Money captured and returned per day and payment type, while payments and their events arrive in any order."""
    target = target_dir.rstrip("/")
    event_log, payment_log, totals = f"{target}/events", f"{target}/payments", f"{target}/daily_cash_flow"
    month = F.date_format("event_date", "yyyy-MM")
    event_kind = feeds.payment_events(spark.createDataFrame([], FEED_SCHEMAS["raw_payment_events"])).withColumn("month", month).schema
    payment_kind = "order_id string, payment_seq bigint, payment_type string"

    def write(batch: DataFrame, batch_id: int) -> None:
        arrived = {t: batch.where(F.col("_table") == t) for t in ("raw_payments", "raw_payment_events")}
        write_batch(core.core_payments(arrived["raw_payments"]).select("order_id", "payment_seq", "payment_type"), payment_log, batch_id)
        write_batch(feeds.payment_events(arrived["raw_payment_events"]).withColumn("month", month), event_log, batch_id, partition_by="month")
        events, payments = read_batches(spark, event_log, event_kind), read_batches(spark, payment_log, payment_kind)
        new_payments = payments.where(F.col("batch_id") == batch_id)
        months = part_values(events.where(F.col("batch_id") == batch_id), "month")
        months += part_values(events.join(new_payments, ["order_id", "payment_seq"], "left_semi"), "month")  # waited for their payment
        if months:
            found = feeds.daily_cash_flow(events.where(among("month", months)), payments)
            replace_parts(found.withColumn("month", month), totals, "month", months)

    arriving = tagged_stream(spark, raw_dir, ("raw_payments", "raw_payment_events"), max_files)
    run_available(arriving.writeStream.foreachBatch(write).option("checkpointLocation", _checkpoint(target_dir, "daily_cash_flow")))
    schema = "event_date date, payment_type string, events bigint, captured decimal(28,2), returned decimal(28,2), net decimal(28,2)"
    if not is_dir(spark, totals):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, month string").parquet(totals).drop("month")


def order_changes_into(spark: SparkSession, raw_dir: str, target_dir: str, max_files: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Core orders after all changes that have arrived, with the seller reliability built on them.

    Writes three tables: ``orders`` (one row per order), ``seller_reliability`` and ``changes_set_aside``.
    """
    target = target_dir.rstrip("/")
    before, log, orders_path, sellers_path, aside_path = (f"{target}/{t}" for t in ("orders_before", "changes", "orders", "seller_reliability", "changes_set_aside"))
    change_kind = feeds.order_changes(spark.createDataFrame([], FEED_SCHEMAS["raw_order_changes"])).withColumn("bucket", F.lit(0)).schema
    order_kind = core.core_orders(spark.createDataFrame([], RAW_SCHEMAS["raw_orders"])).withColumn("bucket", F.lit(0)).schema
    items = core.core_order_items(read_raw(spark, raw_dir, "raw_order_items")).select("order_id", "seller_id").withColumn("bucket", bucket_of("seller_id", buckets))
    reviews = marts.reviews_latest(core.core_reviews(read_raw(spark, raw_dir, "raw_reviews")))

    def write_sellers(parts: list) -> None:
        orders = marts.orders_enriched(spark.read.schema(order_kind).parquet(orders_path).drop("bucket"))
        found = sellers.seller_reliability(sellers.seller_orders(items.where(among("bucket", parts)), orders, reviews))
        replace_parts(found.withColumn("bucket", bucket_of("seller_id", buckets)), sellers_path, "bucket", parts)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(feeds.order_changes(batch).withColumn("bucket", bucket_of("order_id", buckets)), log, batch_id, partition_by="bucket")
        changes = read_batches(spark, log, change_kind)
        new = changes.where(F.col("batch_id") == batch_id)
        parts = part_values(new, "bucket")
        known = spark.read.schema(order_kind).parquet(before).where(among("bucket", parts)).drop("bucket")
        changes = changes.where(among("bucket", parts)).drop("bucket", "batch_id")
        replace_parts(feeds.current_orders(known, changes).withColumn("bucket", bucket_of("order_id", buckets)), orders_path, "bucket", parts)
        replace_parts(feeds.changes_set_aside(known, changes).withColumn("bucket", bucket_of("order_id", buckets)), aside_path, "bucket", parts)
        write_sellers(part_values(items.join(new.select("order_id"), "order_id", "left_semi"), "bucket"))

    if not is_dir(spark, f"{target}/started"):  # written last, so a start that was cut short is made again
        every = list(range(buckets))
        known = core.core_orders(read_raw(spark, raw_dir, "raw_orders")).withColumn("bucket", bucket_of("order_id", buckets))
        for path in (before, orders_path):
            replace_parts(known, path, "bucket", every)
        write_sellers(every)
        replace_parts(spark.createDataFrame([], change_kind), aside_path, "bucket", every)
        spark.range(1).write.mode("overwrite").parquet(f"{target}/started")
    run_available(
        stream_raw(spark, raw_dir, "raw_order_changes", max_files).writeStream.foreachBatch(write)
        .option("checkpointLocation", _checkpoint(target_dir, "order_changes"))
    )
    return spark.read.schema(order_kind).parquet(orders_path).drop("bucket")


def stream_daily_cash_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    return daily_cash_flow_into(spark, raw_dir, _target(spark, "daily_cash_flow", raw_dir))


def stream_order_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_changes_into(spark, raw_dir, _target(spark, "order_changes", raw_dir))
