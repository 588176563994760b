"""Business summaries over the marts and score tables.

Each report is one aggregation over a mart or score table; the hot keys of
a marketplace (a dominant seller, a popular category, a busy month) are
absorbed by partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.functions.columns import lower_median, mean, normalized_label, share
from mercantile.functions.ranking import percent_ranks, rank_column


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Per purchase month: distinct orders and customers, items, exact revenue and freight.

    DISTINCT counts are taken at (month, order) grain, where each order has
    one customer, so no item row is expanded per DISTINCT aggregate.
    """
    per_order = sales.groupBy("purchase_year", "purchase_month", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.any_value("customer_id").alias("customer_id"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )
    return per_order.groupBy("purchase_year", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").alias("items"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("freight").cast("decimal(28,2)").alias("freight"),
    ).select("purchase_year", "purchase_month", "orders", "items", "customers", "revenue", "freight")


def order_revenue(core_order_items: DataFrame, orders_enriched: DataFrame) -> DataFrame:
    """Per known order with items: purchase date, items and exact item revenue."""
    rows = core_order_items.select("order_id", "price").join(orders_enriched.select("order_id", "purchase_date"), "order_id")
    return rows.groupBy("order_id", "purchase_date").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))


def daily_revenue(order_revenue_df: DataFrame) -> DataFrame:
    """Items, orders and exact item revenue of each purchase date."""
    return order_revenue_df.groupBy("purchase_date").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )


def category_sales_summary(sales: DataFrame) -> DataFrame:
    """Per category (NULL is one group): items, distinct orders, revenue, mean review, late share."""
    per_order = sales.groupBy("category_en", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_rows"),
        F.sum(F.when(F.col("delivery_delay_days") > 0, 1).otherwise(0)).alias("late_items"),
    )
    return per_order.groupBy("category_en").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.try_divide(F.sum("review_sum").cast("double"), F.sum("review_rows").cast("double")).alias("avg_review"),
        (F.sum("late_items").cast("double") / F.sum("items").cast("double")).alias("late_rate"),
    )


def state_flows(sales_with_distance: DataFrame, core_customers: DataFrame, core_sellers: DataFrame) -> DataFrame:
    """Units shipped per (customer state, seller state), mean distance and freight."""
    c = core_customers.select(F.col("customer_id").alias("_c_id"), normalized_label("customer_state").alias("customer_state"))
    s = core_sellers.select(F.col("seller_id").alias("_s_id"), normalized_label("seller_state").alias("seller_state"))
    rows = (
        sales_with_distance.select("customer_id", "seller_id", "distance_km", "freight_value")
        .join(c, F.col("customer_id") == F.col("_c_id"), "left")
        .join(s, F.col("seller_id") == F.col("_s_id"), "left")
    )
    return rows.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("distance_km").alias("avg_distance_km"),
        mean("freight_value").alias("avg_freight"),
    )


def payment_type_mix(core_payments: DataFrame) -> DataFrame:
    """Per payment type as stored: payments, distinct orders, exact amount, mean installments."""
    per_order = core_payments.groupBy("payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("value"),
        F.sum("payment_installments").alias("inst_sum"),
        F.count("payment_installments").alias("inst_rows"),
    )
    return per_order.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").cast("decimal(28,2)").alias("total_value"),
        F.try_divide(F.sum("inst_sum").cast("double"), F.sum("inst_rows").cast("double")).alias("avg_installments"),
    )


def delivery_performance_by_month(orders_enriched: DataFrame) -> DataFrame:
    """Per purchase month: orders, delivered, late, late share of delivered, mean lead time."""
    return orders_enriched.groupBy("purchase_year", "purchase_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("delivered_customer_ts").alias("delivered"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late"),
        mean("leadtime_days").alias("avg_leadtime_days"),
    ).select(
        "purchase_year", "purchase_month", "orders", "delivered", "late",
        F.try_divide(F.col("late").cast("double"), F.col("delivered").cast("double")).alias("late_rate"),
        "avg_leadtime_days",
    )


def review_by_delay_days(orders_enriched: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Per delivery delay in days: reviewed orders, mean score, share of scores <= 2."""
    rows = (
        orders_enriched.where(F.col("delivery_delay_days").isNotNull())
        .select("order_id", "delivery_delay_days")
        .join(latest_reviews.where(F.col("review_score").isNotNull()), "order_id", "inner")
    )
    return rows.groupBy("delivery_delay_days").agg(
        F.count(F.lit(1)).alias("orders"),
        mean("review_score").alias("avg_review"),
        share(F.col("review_score") <= 2).alias("bad_review_share"),
    )


def top_products_per_category(product_scores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-scored products of each category (NULL is one group).

    A rank filter over a window lets Spark keep only the top ``k`` rows per
    category in each task before the shuffle.
    """
    w = Window.partitionBy("category_en").orderBy(F.desc("overall_product_score"), F.asc("product_id"))
    return (
        product_scores.select("category_en", "product_id", "overall_product_score", "product_tier")
        .withColumn("rank_in_category", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank_in_category") <= k)
        .select("category_en", "rank_in_category", "product_id", "overall_product_score", "product_tier")
    )


def customer_value_by_state(customer_scores: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Per customer state: accounts, mean value score, VIP and At Risk accounts."""
    c = core_customers.select(F.col("customer_id").alias("_c_id"), normalized_label("customer_state").alias("customer_state"))
    rows = customer_scores.join(c, F.col("customer_id") == F.col("_c_id"), "left")
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_value_score").alias("avg_value_score"),
        F.count_if(F.col("customer_segment") == "VIP").alias("vip"),
        F.count_if(F.col("customer_segment") == "At Risk").alias("at_risk"),
    )


def seller_tiers_by_state(seller_scores: DataFrame, core_sellers: DataFrame) -> DataFrame:
    """Scored sellers per (seller state, tier)."""
    s = core_sellers.select(F.col("seller_id").alias("_s_id"), normalized_label("seller_state").alias("seller_state"))
    rows = seller_scores.join(s, F.col("seller_id") == F.col("_s_id"), "left")
    return rows.groupBy("seller_state", "seller_tier").agg(F.count(F.lit(1)).alias("sellers"))


def late_delivery_by_route(
    seller_orders: DataFrame, core_customers: DataFrame, core_sellers: DataFrame, orders_enriched: DataFrame
) -> DataFrame:
    """Delivery per route (seller state -> customer state) over delivered (seller, order) pairs.

    A route's share of late deliveries and its mean delay show where slow
    shipping comes from; states are trimmed and upper-cased, NULL when the
    account or seller is unknown.
    """
    c = core_customers.select(F.col("customer_id").alias("_c_id"), normalized_label("customer_state").alias("customer_state"))
    s = core_sellers.select(F.col("seller_id").alias("_s_id"), normalized_label("seller_state").alias("seller_state"))
    orders = orders_enriched.select("order_id", "customer_id")
    rows = (
        seller_orders.where(F.col("delivery_delay_days").isNotNull())
        .join(orders, "order_id", "inner")
        .join(c, F.col("customer_id") == F.col("_c_id"), "left")
        .join(s, F.col("seller_id") == F.col("_s_id"), "left")
    )
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("deliveries"),
        share(F.col("delivery_delay_days") > 0).alias("late_rate"),
        mean("delivery_delay_days").alias("avg_delay_days"),
    )


def category_scores(product_scores: DataFrame) -> DataFrame:
    """Per category (NULL is one group): scored products, median overall score, HERO and RISKY shares."""
    return product_scores.groupBy("category_en").agg(
        F.count(F.lit(1)).alias("products"),
        lower_median("overall_product_score").alias("median_score"),
        share(F.col("product_tier") == "HERO").alias("hero_share"),
        share(F.col("product_tier") == "RISKY").alias("risky_share"),
    )


def item_price_percent_rank(core_order_items: DataFrame, rank_method: str = "parallel") -> DataFrame:
    """Every sold unit with the percent rank of its price among all sold units."""
    items = core_order_items.select("order_id", "order_item_id", "seller_id", "price")
    ranked = percent_ranks(items, ["price"], method=rank_method)
    return ranked.select(
        "order_id", "order_item_id", "seller_id", "price", F.col(rank_column("price")).alias("price_pct_rank")
    )
