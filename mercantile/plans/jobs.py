"""Batch jobs over a folder of raw tables.

Every function takes a SparkSession and the folder that holds the nine raw
tables (``<raw_dir>/<table>.parquet``) and returns a DataFrame; the caller
decides whether to show, count, write or export it. Jobs that read an
intermediate table several times, such as the scores, store it when called. Parameters such
as evidence minimums keep their business defaults.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from mercantile.functions.scoring import score_bands, tier_distribution
from mercantile.operators import drivers, loyalty, products, quality, reports, seller_history, sellers
from mercantile.plans.layers import Layers


def _layers(spark: SparkSession, raw_dir: str) -> Layers:
    return Layers(spark, raw_dir)


# Core tables.
def core_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_orders


def core_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_order_items


def core_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_payments


def core_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_reviews


def core_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_products


def core_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_customers


def core_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).core_sellers


def geo_zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).geo_zip_centroids


# Order features and marts.
def reviews_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).reviews_latest


def orders_enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).orders_enriched


def payments_by_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).payments_by_order


def sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).sales


def sales_with_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).sales_with_distance


def customer_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).customer_locations


def seller_locations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_locations


# Seller KPIs and scores.
def seller_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_orders


def seller_reliability(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_reliability


def seller_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_quality


def seller_product_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_product_prices


def market_median_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).market_median_prices


def market_median_prices_approx(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sellers.market_median_prices(_layers(spark, raw_dir).core_order_items, approximate=True)


def seller_price_fairness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_price_fairness


def seller_shipping(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_shipping


def seller_metrics(spark: SparkSession, raw_dir: str, min_orders: int = 20) -> DataFrame:
    return _layers(spark, raw_dir).seller_metrics(min_orders)


def seller_scores(spark: SparkSession, raw_dir: str, spec: sellers.SellerScoreSpec = sellers.SellerScoreSpec()) -> DataFrame:
    return _layers(spark, raw_dir).seller_scores(spec)


def seller_scores_no_minimum(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seller_scores(spark, raw_dir, replace(sellers.SellerScoreSpec(), min_orders=1))


def seller_scores_neutral_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return seller_scores(spark, raw_dir, replace(sellers.SellerScoreSpec(), neutral_nulls=True))


def _unordered_seller_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).seller_scores(ordered=False)


def seller_tier_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tier_distribution(_unordered_seller_scores(spark, raw_dir), "seller_tier")


def seller_score_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return score_bands(_unordered_seller_scores(spark, raw_dir), "overall_seller_score")


def seller_tiers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return reports.seller_tiers_by_state(layers.seller_scores(ordered=False), layers.core_sellers)


# Product KPIs and scores.
def product_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).product_sales


def product_customer_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).product_customer_orders


def product_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).product_kpis


def category_median_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).category_median_prices


def product_price_position(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).product_price_position


def product_scores(spark: SparkSession, raw_dir: str, spec: products.ProductScoreSpec = products.ProductScoreSpec()) -> DataFrame:
    return _layers(spark, raw_dir).product_scores(spec)


def product_scores_no_minimum(spark: SparkSession, raw_dir: str) -> DataFrame:
    return product_scores(spark, raw_dir, replace(products.ProductScoreSpec(), min_units=1))


def product_scores_neutral_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return product_scores(spark, raw_dir, replace(products.ProductScoreSpec(), neutral_nulls=True))


def _unordered_product_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).product_scores(ordered=False)


def product_tier_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tier_distribution(_unordered_product_scores(spark, raw_dir), "product_tier")


def product_score_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return score_bands(_unordered_product_scores(spark, raw_dir), "overall_product_score")


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.top_products_per_category(_unordered_product_scores(spark, raw_dir))


# Customer KPIs and scores.
def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).customer_rfm


def customer_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).customer_scores()


def customer_scores_by_person(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).customer_scores_by_person()


def _unordered_customer_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _layers(spark, raw_dir).customer_scores(ordered=False)


def customer_segment_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return tier_distribution(_unordered_customer_scores(spark, raw_dir), "customer_segment")


def customer_score_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    return score_bands(_unordered_customer_scores(spark, raw_dir), "customer_value_score")


def customer_value_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return reports.customer_value_by_state(layers.customer_scores(ordered=False), layers.core_customers)


# Business summaries.
def monthly_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_sales_summary(_layers(spark, raw_dir).sales)


def category_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_sales_summary(_layers(spark, raw_dir).sales)


def state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return reports.state_flows(layers.sales_with_distance, layers.core_customers, layers.core_sellers)


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_type_mix(_layers(spark, raw_dir).core_payments)


def delivery_performance_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.delivery_performance_by_month(_layers(spark, raw_dir).orders_enriched)


def review_by_delay_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return reports.review_by_delay_days(layers.orders_enriched, layers.reviews_latest)


def customer_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return loyalty.customer_retention_cohorts(layers.core_orders, layers.core_order_items, layers.core_customers)


def review_complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    return loyalty.review_complaint_words(_layers(spark, raw_dir).raw.reviews)


def late_delivery_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return reports.late_delivery_by_route(
        layers.seller_orders, layers.core_customers, layers.core_sellers, layers.orders_enriched
    )


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each seller's late deliveries come from late dispatch or from slow transport."""
    layers = _layers(spark, raw_dir)
    return seller_history.late_delivery_causes(layers.core_order_items, layers.orders_enriched)


def seller_record_at_purchase(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was known of a seller when each order was placed, to train predictions of late deliveries and bad reviews."""
    layers = _layers(spark, raw_dir)
    return seller_history.seller_record_at_purchase(layers.core_order_items, layers.orders_enriched, layers.reviews_latest, layers.core_reviews)


def category_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.category_scores(_unordered_product_scores(spark, raw_dir))


def item_price_percent_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.item_price_percent_rank(_layers(spark, raw_dir).core_order_items)


def review_driver_correlations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return drivers.review_driver_correlations(_layers(spark, raw_dir).sales_with_distance)


def review_drivers_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    return drivers.review_drivers_model(_layers(spark, raw_dir).sales_with_distance)


# Data quality.
def raw_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.raw_quality_report(_layers(spark, raw_dir).raw)


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return quality.orphan_order_items(layers.core_order_items, layers.raw.orders)


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _layers(spark, raw_dir).raw
    return quality.untranslated_categories(raw.products, raw.category_translation)


def unlocated_zip_prefixes(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return quality.unlocated_zip_prefixes(layers.core_customers, layers.core_sellers, layers.geo_zip_centroids)


def unparseable_time_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _layers(spark, raw_dir).raw
    return quality.unparseable_time_quarantine(raw.order_items, raw.reviews)


def review_id_reuse(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.review_id_reuse(_layers(spark, raw_dir).raw.reviews)


def order_payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    layers = _layers(spark, raw_dir)
    return quality.order_payment_reconciliation(layers.core_order_items, layers.payments_by_order)



# Recommendations.
def also_bought_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each product, the ten products that most of its buyers also bought."""
    return _layers(spark, raw_dir).also_bought_products


def customer_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Up to ten new products for each customer, suggested by what they have."""
    return _layers(spark, raw_dir).customer_recommendations
