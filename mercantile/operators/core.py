"""Raw to core: typed, renamed copies of the raw tables.

Nothing here filters or de-duplicates rows, except the grouping of the
geolocation points into one centroid per zip prefix. Numbers are cast
strictly (a malformed value fails the job), while time text that does not
parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.columns import geo_point, money, numeric_zip, parse_time_text, strict_cast


def _ntz(c: str) -> F.Column:
    return F.col(c).cast("timestamp_ntz")


def core_orders(raw_orders: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Orders with their five times renamed; values are copied unchanged, as are the columns in ``also``."""
    return raw_orders.select(
        *also,
        "order_id",
        "customer_id",
        "order_status",
        _ntz("order_purchase_timestamp").alias("order_purchase_ts"),
        _ntz("order_approved_at").alias("order_approved_ts"),
        _ntz("order_delivered_carrier_date").alias("delivered_carrier_ts"),
        _ntz("order_delivered_customer_date").alias("delivered_customer_ts"),
        _ntz("order_estimated_delivery_date").alias("estimated_delivery_ts"),
    )


def core_order_items(raw_items: DataFrame) -> DataFrame:
    """Items with a parsed dispatch deadline and price and freight in exact cents."""
    return raw_items.select(
        "order_id",
        strict_cast("order_item_id", "bigint", "order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        parse_time_text("shipping_limit_date").alias("shipping_limit_ts"),
        money("price", "price").alias("price"),
        money("freight_value", "freight_value").alias("freight_value"),
    )


def core_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments per order and sequence, value in exact cents."""
    return raw_payments.select(
        "order_id",
        strict_cast("payment_sequential", "bigint", "payment_sequential").alias("payment_seq"),
        "payment_type",
        strict_cast("payment_installments", "bigint", "payment_installments").alias("payment_installments"),
        money("payment_value", "payment_value").alias("payment_value"),
    )


def core_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews with parsed creation and answer times; comment text is dropped."""
    return raw_reviews.select(
        "review_id",
        "order_id",
        strict_cast("review_score", "bigint", "review_score").alias("review_score"),
        parse_time_text("review_creation_date").alias("review_created_ts"),
        parse_time_text("review_answer_timestamp").alias("review_answered_ts"),
    )


def core_products(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with the English category where a translation exists, else the raw name.

    The category name must match exactly. A name listed twice in the
    translation yields two rows for each of its products, as a lookup join
    does. The translation table is a small fixed lookup table; Spark's
    size estimate lets it broadcast it.
    """
    t = translation.select(
        F.col("product_category_name").alias("_t_name"),
        F.col("product_category_name_english").alias("_t_english"),
    )
    joined = raw_products.join(t, raw_products["product_category_name"] == t["_t_name"], "left")
    return joined.select(
        "product_id",
        F.coalesce("_t_english", "product_category_name").alias("category_en"),
        money("product_weight_g", "product_weight_g").alias("product_weight_g"),
        money("product_length_cm", "product_length_cm").alias("product_length_cm"),
        money("product_height_cm", "product_height_cm").alias("product_height_cm"),
        money("product_width_cm", "product_width_cm").alias("product_width_cm"),
    )


def core_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer accounts with a numeric zip prefix; a malformed prefix fails the job."""
    return raw_customers.select(
        "customer_id",
        "customer_unique_id",
        numeric_zip("customer_zip_code_prefix", "customer_zip_code_prefix").alias("zip_prefix"),
        "customer_city",
        "customer_state",
    )


def core_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with a numeric zip prefix; a malformed prefix fails the job."""
    return raw_sellers.select(
        "seller_id",
        numeric_zip("seller_zip_code_prefix", "seller_zip_code_prefix").alias("zip_prefix"),
        "seller_city",
        "seller_state",
    )


def geo_zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """One centroid per numeric zip prefix: the plain mean of all its points.

    Repeated rows and stray points count like any other. The aggregation is
    partial before the shuffle, so each task sends one row per prefix.
    """
    grouped = (
        raw_geolocation.groupBy(
            numeric_zip("geolocation_zip_code_prefix", "geolocation_zip_code_prefix").alias("zip_prefix")
        )
        .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))
    )
    return grouped.select("zip_prefix", "lat", "lng", geo_point(F.col("lng"), F.col("lat")).alias("geog"))


def core_tables(raw) -> dict[str, DataFrame]:
    """The eight core tables built from a :class:`~mercantile.sources.raw.RawTables`."""
    return {
        "core_orders": core_orders(raw.orders),
        "core_order_items": core_order_items(raw.order_items),
        "core_payments": core_payments(raw.payments),
        "core_reviews": core_reviews(raw.reviews),
        "core_products": core_products(raw.products, raw.category_translation),
        "core_customers": core_customers(raw.customers),
        "core_sellers": core_sellers(raw.sellers),
        "geo_zip_centroids": geo_zip_centroids(raw.geolocation),
    }
