"""Seller KPIs and the seller score.

KPIs are computed at three grains: seller and order (reliability), item
(quality, price) and located item (shipping). Each is aggregated on
``seller_id`` with partial aggregation before the shuffle, so the seller
that holds a large share of all items costs one row per task, not a hot
partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.functions.columns import approx_median, haversine_km, lower_median, mean, round_half_away, share
from mercantile.functions.ranking import percent_ranks
from mercantile.functions.scoring import SubScore, Term, Tiers, assign_tier, weighted_columns, weighted_score

SELLER_SCORE_COLUMNS = (
    "seller_id", "orders_served", "shipments", "reliability_score", "product_quality_score",
    "pricing_fairness_score", "shipping_fairness_score", "overall_seller_score", "seller_tier",
)


@dataclass(frozen=True)
class SellerScoreSpec:
    """Weights, tiers and the evidence minimum of the seller score."""

    min_orders: int = 20
    subscores: tuple[SubScore, ...] = (
        SubScore("reliability_score", (Term("late_rate", 0.60, True), Term("seller_overall_review", 0.40))),
        SubScore("product_quality_score", (Term("bad_review_rate", 0.60, True), Term("prod_avg_review", 0.40))),
        SubScore("pricing_fairness_score", (Term("avg_price_index", None, True),)),
        SubScore("shipping_fairness_score", (Term("avg_freight_per_km", 0.70, True), Term("ship_avg_review", 0.30))),
    )
    overall: tuple[tuple[str, float], ...] = (
        ("reliability_score", 0.35),
        ("product_quality_score", 0.30),
        ("pricing_fairness_score", 0.20),
        ("shipping_fairness_score", 0.15),
    )
    tiers: Tiers = Tiers(((80.0, "TOP SELLER"), (40.0, "OK / WATCH")), "RISKY")
    neutral_nulls: bool = False


def seller_orders(core_order_items: DataFrame, orders_enriched: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """One row per (seller, known order) with the order's delay and latest review.

    Items of unknown orders drop out at the inner join. All three inputs
    join on ``order_id``, and grouping by (seller_id, order_id) reuses that
    partitioning, so the items are shuffled once.
    """
    items = core_order_items.select("order_id", "seller_id")
    orders = orders_enriched.select("order_id", "delivery_delay_days")
    return (
        items.join(orders, "order_id", "inner")
        .join(latest_reviews.select("order_id", "review_score"), "order_id", "left")
        .groupBy("seller_id", "order_id")
        .agg(F.any_value("delivery_delay_days").alias("delivery_delay_days"),
             F.any_value("review_score").alias("review_score"))
    )


def seller_reliability(seller_orders_df: DataFrame) -> DataFrame:
    """Orders served, late share (NULL delay = on time), mean delay and mean review."""
    return seller_orders_df.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders_served"),
        share(F.col("delivery_delay_days") > 0).alias("late_rate"),
        mean("delivery_delay_days").alias("avg_delay_days"),
        mean("review_score").alias("seller_overall_review"),
    )


def seller_quality(core_order_items: DataFrame, latest_reviews: DataFrame) -> DataFrame:
    """Over every sold unit, known order or not: units, mean review, share of bad reviews."""
    items = core_order_items.select("order_id", "seller_id")
    rows = items.join(latest_reviews.select("order_id", "review_score"), "order_id", "left")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("units_sold"),
        mean("review_score").alias("prod_avg_review"),
        share(F.col("review_score") <= 2).alias("bad_review_rate"),
    )


def seller_unit_kpis(
    core_order_items: DataFrame, orders_enriched: DataFrame, latest_reviews: DataFrame, customer_locs: DataFrame, seller_locs: DataFrame,
    core_products: DataFrame, by: tuple[str, ...] = (),
) -> DataFrame:
    """Reliability, quality and shipping KPIs of every seller from one pass over its items.

    Items join their order (left, so items of unknown orders still count for quality) and the latest review on
    ``order_id``, then collapse to (seller, order) totals on that same partitioning. The distance is the same for all
    items of a seller in an order, so it joins these totals. Reliability reads the known orders, quality every item,
    shipping those with a distance; the results equal those of :func:`seller_reliability`, :func:`seller_quality` and
    :func:`seller_shipping`. Sellers with no known order get ``orders_served = 0``.

    The sales mart has a row for each English name of an item's category, and shipping counts those rows.

    ``by`` names columns of the orders, such as the purchase month; then there is a row per seller and group, and
    items of unknown orders are in none.
    """
    names = core_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("_names"))
    items = core_order_items.select("order_id", "seller_id", "product_id", "freight_value").join(names, "product_id", "left")
    items = items.withColumn("_rows", F.coalesce("_names", F.lit(1)))
    homes = customer_locs.select(F.col("customer_id").alias("_c_id"), F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng"))
    orders = orders_enriched.select("order_id", "customer_id", "delivery_delay_days", F.lit(True).alias("_known"), *by)
    orders = orders.join(homes, orders["customer_id"] == homes["_c_id"], "left")
    first = ("_known", "delivery_delay_days", "review_score", "_c_lat", "_c_lng")
    per_order = (
        items.join(orders, "order_id", "inner" if by else "left")
        .join(latest_reviews.select("order_id", "review_score"), "order_id", "left")
        .groupBy("seller_id", "order_id", *by)
        .agg(F.count(F.lit(1)).alias("items"), F.sum("_rows").alias("shipped"), F.sum(F.col("freight_value") * F.col("_rows")).alias("freight"), *[F.any_value(c).alias(c) for c in first])
    )
    places = seller_locs.select(F.col("seller_id").alias("_s_id"), F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng"))
    per_order = per_order.join(places, per_order["seller_id"] == places["_s_id"], "left")
    per_order = per_order.withColumn("km", haversine_km(F.col("_c_lat"), F.col("_c_lng"), F.col("_s_lat"), F.col("_s_lng")))

    known, delay, review, km = F.col("_known").isNotNull(), F.col("delivery_delay_days"), F.col("review_score"), F.col("km")

    def total(value: F.Column, where: F.Column) -> F.Column:
        return F.sum(F.when(where, value)).cast("double")

    def mean_review(weight: str, where: F.Column) -> F.Column:
        reviewed = where & review.isNotNull()
        return F.try_divide(total(review * F.col(weight), reviewed), total(F.col(weight), reviewed))

    return per_order.groupBy("seller_id", *by).agg(
        F.count_if(known).alias("orders_served"),
        F.try_divide(F.count_if(known & (delay > 0)).cast("double"), F.count_if(known).cast("double")).alias("late_rate"),
        F.try_divide(total(delay, known), F.count(F.when(known, delay)).cast("double")).alias("avg_delay_days"),
        F.try_divide(total(review, known), F.count(F.when(known, review)).cast("double")).alias("seller_overall_review"),
        F.sum("items").alias("units_sold"),
        mean_review("items", F.lit(True)).alias("prod_avg_review"),
        (F.coalesce(total(F.col("items"), review <= 2), F.lit(0.0)) / F.sum("items").cast("double")).alias("bad_review_rate"),
        F.sum(F.when(km.isNotNull(), F.col("shipped"))).alias("shipments"),
        round_half_away(F.try_divide(total(F.col("freight").cast("double") / km, km > 0), total(F.col("shipped"), km > 0)), 9).alias("avg_freight_per_km"),
        mean_review("shipped", known & km.isNotNull()).alias("ship_avg_review"),
    )


def seller_price_index(core_order_items: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """avg_price_index as :func:`seller_price_fairness` defines it, from one pass over the items.

    Items collapse to counts per seller, product and price first. Both the sellers' mean prices and the market's lower
    median come from these counts. Every item has a seller; any without one would be in no market. With ``by``, columns of the items, markets are separate for each group.
    """
    market = [*by, "product_id"]
    counts = core_order_items.where("seller_id is not null and price is not null").groupBy(*market, "seller_id", "price").agg(F.count(F.lit(1)).alias("n"))
    own = counts.groupBy(*market, "seller_id").agg((F.sum(F.col("price") * F.col("n")).cast("double") / F.sum("n").cast("double")).alias("seller_avg_price"))
    prices = counts.groupBy(*market, "price").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*market).orderBy("price"))
    every = F.sum("n").over(Window.partitionBy(*market))
    medians = prices.select(*market, "price", (2 * upto >= every).alias("_upper")).where("_upper")
    medians = medians.groupBy(*market).agg(F.min("price").cast("double").alias("market_median_price"))
    ratio = F.try_divide(F.col("seller_avg_price"), F.col("market_median_price"))
    return own.join(medians, market).groupBy("seller_id", *by).agg(round_half_away(F.avg(ratio), 9).alias("avg_price_index"))


def seller_product_prices(core_order_items: DataFrame) -> DataFrame:
    """Per seller and product: mean unit price and units sold."""
    return core_order_items.groupBy("seller_id", "product_id").agg(
        mean("price").alias("seller_avg_price"),
        F.count(F.lit(1)).alias("units_sold_product"),
    )


def market_median_prices(core_order_items: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per product: the market's median unit price over all sellers' items.

    Exact lower middle value by default. ``approximate=True`` uses a
    fixed-size quantile sketch per product, for products with very many
    distinct prices; its rank error is about m / ``accuracy``.
    """
    median = approx_median("price", accuracy) if approximate else lower_median("price")
    return core_order_items.groupBy("product_id").agg(median.alias("market_median_price"))


def seller_price_fairness(seller_prices: DataFrame, market_medians: DataFrame) -> DataFrame:
    """Unweighted mean over the seller's products of its mean price over the market median.

    A zero median gives no ratio. The index is rounded to 9 places so
    floating-point summation order cannot split a rank tie.
    """
    ratio = F.try_divide(F.col("seller_avg_price"), F.col("market_median_price"))
    return (
        seller_prices.join(market_medians, "product_id", "inner")
        .groupBy("seller_id")
        .agg(round_half_away(F.avg(ratio), 9).alias("avg_price_index"))
    )


def seller_shipping(sales_with_distance: DataFrame) -> DataFrame:
    """Over items with a known distance: shipments, mean freight per km (km > 0), mean review."""
    located = sales_with_distance.where(F.col("distance_km").isNotNull())
    per_km = F.when(
        F.col("distance_km") > 0, F.col("freight_value").cast("double") / F.col("distance_km")
    )
    return located.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        round_half_away(F.avg(per_km), 9).alias("avg_freight_per_km"),
        mean("review_score").alias("ship_avg_review"),
    )


def seller_metrics(unit_kpis: DataFrame, price: DataFrame, min_orders: int = 20, by: tuple[str, ...] = ()) -> DataFrame:
    """All seller KPIs side by side for sellers with at least ``min_orders`` orders.

    ``unit_kpis`` comes from :func:`seller_unit_kpis` and ``price`` from :func:`seller_price_index`, both with the same ``by``.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1: a seller needs an order to be rated")
    return unit_kpis.where(F.col("orders_served") >= min_orders).join(price, ["seller_id", *by], "left").select(
        *by, "seller_id", "orders_served", "late_rate", "avg_delay_days", "seller_overall_review",
        "units_sold", "prod_avg_review", "bad_review_rate", "avg_price_index",
        "shipments", "avg_freight_per_km", "ship_avg_review",
    )


def seller_scores(
    metrics: DataFrame, spec: SellerScoreSpec = SellerScoreSpec(), rank_method: str = "parallel", ordered: bool = True,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Score sellers 0 to 100 from their ranked KPIs; best first, ties by seller_id.

    ``ordered=False`` skips the global sort for consumers that aggregate the scores. With ``by``, sellers are ranked
    within each group only.
    """
    kpis = sorted({t.kpi for s in spec.subscores for t in s.terms})
    ranked = percent_ranks(metrics, kpis, neutral_nulls=spec.neutral_nulls, method=rank_method, by=by)
    scored = ranked.withColumns({s.name: weighted_score(s) for s in spec.subscores})
    scored = scored.withColumn("overall_seller_score", weighted_columns(spec.overall))
    scored = scored.withColumn("seller_tier", assign_tier(F.col("overall_seller_score"), spec.tiers))
    out = scored.select(*by, *SELLER_SCORE_COLUMNS)
    return out.orderBy(F.desc("overall_seller_score"), F.asc("seller_id")) if ordered else out
