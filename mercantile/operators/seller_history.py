"""What stands behind a seller's late deliveries, and what was known of a seller at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.operators.sellers import seller_orders
from mercantile.sources.tables import materialize


def late_delivery_causes(core_order_items: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Per seller: orders, late ones, and how many of these were dispatched late, were slow on the way, or can't be told.

    An order was dispatched late if the carrier got it after the earliest deadline among the seller's items in it.
    """
    orders = orders_enriched.select("order_id", F.struct("delivery_delay_days", "delivered_carrier_ts").alias("o"))
    per_order = core_order_items.select("order_id", "seller_id", "shipping_limit_ts").join(orders, "order_id").groupBy("seller_id", "order_id").agg(
        F.any_value("o").alias("o"), F.min("shipping_limit_ts").alias("deadline"),
    )
    late, overdue = F.col("o.delivery_delay_days") > 0, F.col("o.delivered_carrier_ts") > F.col("deadline")
    counts = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders_served"), F.count_if(late).alias("late_orders"), F.count_if(late & overdue).alias("late_dispatch"),
        F.count_if(late & ~overdue).alias("slow_transport"), F.count_if(late & overdue.isNull()).alias("unknown_cause"),
    )
    return counts.withColumn("late_dispatch_rate", F.col("late_dispatch").cast("double") / F.col("orders_served"))


def _review_changes(core_reviews: DataFrame) -> DataFrame:
    """How each answered review changes the score and the number of scores of its order, when it is the latest."""
    rows = core_reviews.where("order_id is not null and review_answered_ts is not null")
    before = F.lag("review_score").over(Window.partitionBy("order_id").orderBy("review_answered_ts", "review_id", F.asc_nulls_first("review_score")))
    change = lambda of: of(F.col("review_score")) - of(before)
    return rows.select(
        "order_id", F.col("review_answered_ts").alias("answered"), change(lambda c: F.coalesce(c, F.lit(0))).alias("score"),
        change(lambda c: c.isNotNull().cast("bigint")).alias("scored"),
    )


def seller_record_at_purchase(core_order_items: DataFrame, orders_enriched: DataFrame, latest_reviews: DataFrame, core_reviews: DataFrame) -> DataFrame:
    """Each (seller, order) with the seller's reliability as it was known just before the purchase, and how the order went.

    Purchases, deliveries and answered reviews are events that add to a seller's record. The record at a time is the
    sum of all earlier days plus that of earlier moments of the same day, so no task holds more than one day of a seller.
    Purchases without a time see an empty record and enter none.
    """
    orders = orders_enriched.select("order_id", "order_purchase_ts", "delivered_customer_ts").dropDuplicates(["order_id"])
    rows = materialize(seller_orders(core_order_items, orders_enriched, latest_reviews).join(orders, "order_id"))
    bought, delay = F.col("order_purchase_ts"), F.col("delivery_delay_days")

    measures = ("orders", "late", "delay", "delayed", "score", "scored")
    event = lambda at, **adds: F.struct(at.alias("at"), *[adds.get(m, F.lit(0)).cast("bigint").alias(m) for m in measures])
    delivered = event(F.greatest(bought, "delivered_customer_ts"), late=(delay > 0), delay=delay, delayed=F.lit(1))
    own = F.array_compact(F.array(event(bought, orders=F.lit(1)), F.when(delay.isNotNull(), delivered)))
    reviewed = event(F.greatest(bought, "answered"), score=F.col("score"), scored=F.col("scored"))
    dated = rows.where(bought.isNotNull())
    events = dated.select("seller_id", F.inline(own)).union(
        dated.select("seller_id", "order_id", "order_purchase_ts").join(_review_changes(core_reviews), "order_id").select("seller_id", F.inline(F.array(reviewed)))
    )

    moments = events.groupBy("seller_id", "at").agg(*[F.sum(m).alias(m) for m in measures]).withColumn("day", F.to_date("at"))
    days = moments.groupBy("seller_id", "day").agg(*[F.sum(m).alias(m) for m in measures])
    earlier = lambda by, at: Window.partitionBy(*by).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    sums = lambda by, at, name: [F.coalesce(F.sum(m).over(earlier(by, at)), F.lit(0)).alias(f"{name}_{m}") for m in measures]
    days = days.select(F.col("seller_id").alias("_seller"), F.col("day").alias("_day"), *sums(["seller_id"], "day", "days"))
    moments = moments.select("seller_id", "at", "day", *sums(["seller_id", "day"], "at", "today"))
    known = moments.join(days, moments["seller_id"].eqNullSafe(days["_seller"]) & (moments["day"] == days["_day"]))
    known = known.select(F.col("seller_id").alias("_seller"), "at", *[(F.col(f"days_{m}") + F.col(f"today_{m}")).alias(m) for m in measures])

    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return rows.join(known, rows["seller_id"].eqNullSafe(known["_seller"]) & (bought == known["at"]), "left").select(
        "seller_id", "order_id", "order_purchase_ts", F.coalesce("orders", F.lit(0)).cast("bigint").alias("past_orders"),
        ratio("late", "orders").alias("past_late_rate"), ratio("delay", "delayed").alias("past_avg_delay_days"), ratio("score", "scored").alias("past_review"),
        "delivery_delay_days", "review_score",
    )
