"""Order features and the item-level sales marts.

The order-level inputs (orders, per-order payments, latest review) are all
keyed by ``order_id``, so the item fact joins them on one hash partitioning:
each side is shuffled once and the aggregated sides arrive already
partitioned by the key they were grouped on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.columns import haversine_km, sorted_distinct_list

SALES_COLUMNS = (
    "order_id", "customer_id", "purchase_date", "purchase_year", "purchase_month",
    "order_item_id", "product_id", "category_en", "seller_id", "price", "freight_value",
    "gross_item_value", "payment_total", "payment_types", "max_installments",
    "leadtime_days", "delivery_delay_days", "review_score",
)


def reviews_latest(core_reviews: DataFrame) -> DataFrame:
    """The most recently answered review of each order, one row per order.

    A NULL answer time loses to any real one; ties go to the larger
    review_id, then the larger score (NULL last). The winner's score is kept
    even when it is NULL. ``max`` over a struct aggregates partially before
    the shuffle, so no group is ever sorted.
    """
    rank_key = F.struct(
        F.col("review_answered_ts").isNotNull().alias("has_ts"),
        F.col("review_answered_ts").alias("ts"),
        F.col("review_id").alias("review_id"),
        F.col("review_score").isNotNull().alias("has_score"),
        F.col("review_score").alias("score"),
    )
    return (
        core_reviews.groupBy("order_id")
        .agg(F.max(rank_key).alias("best"))
        .select("order_id", F.col("best.score").alias("review_score"))
    )


def orders_enriched(core_orders: DataFrame) -> DataFrame:
    """Orders plus purchase date parts, lead time and delivery delay in calendar days."""
    purchase_date = F.to_date("order_purchase_ts")
    delivered_date = F.to_date("delivered_customer_ts")
    return core_orders.select(
        "*",
        purchase_date.alias("purchase_date"),
        F.year(purchase_date).cast("bigint").alias("purchase_year"),
        F.month(purchase_date).cast("bigint").alias("purchase_month"),
        F.datediff(delivered_date, purchase_date).cast("bigint").alias("leadtime_days"),
        F.datediff(delivered_date, F.to_date("estimated_delivery_ts")).cast("bigint").alias("delivery_delay_days"),
    )


def payments_by_order(core_payments: DataFrame) -> DataFrame:
    """Per order: exact total paid, sorted distinct payment types, most installments."""
    return core_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_total"),
        sorted_distinct_list("payment_type").alias("payment_types"),
        F.max("payment_installments").alias("max_installments"),
    )


def zip_locations(parties: DataFrame, key: str, geo_zip: DataFrame) -> DataFrame:
    """Attach the zip-prefix centroid (lat, lng) to each customer or seller row.

    A NULL or unknown prefix gives NULL coordinates. The centroid table has
    one row per zip prefix of a fixed national set, so Spark broadcasts it
    by its size estimate.
    """
    g = geo_zip.select(F.col("zip_prefix").alias("_g_zip"), "lat", "lng")
    return parties.join(g, parties["zip_prefix"] == g["_g_zip"], "left").select(key, "zip_prefix", "lat", "lng")


def customer_locations(core_customers: DataFrame, geo_zip: DataFrame) -> DataFrame:
    return zip_locations(core_customers, "customer_id", geo_zip)


def seller_locations(core_sellers: DataFrame, geo_zip: DataFrame) -> DataFrame:
    return zip_locations(core_sellers, "seller_id", geo_zip)


def sales(
    orders_enriched_df: DataFrame,
    core_order_items: DataFrame,
    core_products: DataFrame,
    payments: DataFrame,
    latest_reviews: DataFrame,
    customer_locs: DataFrame | None = None,
    seller_locs: DataFrame | None = None,
) -> DataFrame:
    """Item-level sales fact, optionally with the customer-to-seller distance.

    Items join their order (inner), then the order's payments and latest
    review (left), all on ``order_id``. With locations given, the customer's
    centroid is attached at order grain before the item join, so only the
    narrow order rows move by ``customer_id``; the seller's centroid joins
    on ``seller_id``. The product lookup comes last, so the finished rows are
    partitioned by ``product_id`` for the product KPIs.
    """
    orders = orders_enriched_df.select(
        "order_id", "customer_id", "purchase_date", "purchase_year", "purchase_month",
        "leadtime_days", "delivery_delay_days",
    )
    with_distance = customer_locs is not None and seller_locs is not None
    if with_distance:
        c = customer_locs.select(
            F.col("customer_id").alias("_c_id"), F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng")
        )
        orders = orders.join(c, orders["customer_id"] == c["_c_id"], "left").drop("_c_id")
    items = core_order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    fact = (
        items.join(orders, "order_id", "inner")
        .join(payments.select("order_id", "payment_total", "payment_types", "max_installments"), "order_id", "left")
        .join(latest_reviews.select("order_id", "review_score"), "order_id", "left")
    )
    if with_distance:
        s = seller_locs.select(
            F.col("seller_id").alias("_s_id"), F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng")
        )
        fact = fact.join(s, fact["seller_id"] == s["_s_id"], "left")
    p = core_products.select(F.col("product_id").alias("_p_id"), "category_en")
    fact = fact.join(p, fact["product_id"] == p["_p_id"], "left")
    columns = [c if c != "gross_item_value" else (F.col("price") + F.col("freight_value")).alias(c)
               for c in SALES_COLUMNS]
    if with_distance:
        columns.append(
            haversine_km(F.col("_c_lat"), F.col("_c_lng"), F.col("_s_lat"), F.col("_s_lng")).alias("distance_km")
        )
    return fact.select(*columns)
