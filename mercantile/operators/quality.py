"""Data-quality checks over the raw tables.

These jobs report what the cleaning layer tolerates silently: repeated
rows, dangling references, time text that does not parse, untranslated
categories and zip prefixes without a location. Every check is an
aggregation or an anti-join, so none of them funnels a table through one
task, and the report itself never fails a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.functions.columns import time_text_unparsed
from mercantile.sources.raw import RAW_TABLES, RawTables


def _check(table: str, name: str, bad_rows: DataFrame) -> DataFrame:
    return bad_rows.select(
        F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), F.col("bad_rows").cast("bigint")
    )


def _count_where(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count_if(predicate).alias("bad_rows"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("bad_rows"))


def _dangling(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``ref_column`` value (a NULL id is dangling too)."""
    keys = ref.select(F.col(ref_column).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return _count(df.select(column).join(keys, F.col(column) == F.col("_ref"), "left_anti"))


def raw_quality_report(raw: RawTables) -> DataFrame:
    """One row per (table, check) with the number of failing rows; zero counts included."""
    parts: list[DataFrame] = []
    tables = {name: raw[name] for name in RAW_TABLES}
    for name, df in tables.items():
        first = df.columns[0]
        stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(first).isNull()).alias("nulls"))
        parts.append(_check(name, "rows", stats.select(F.col("rows").alias("bad_rows"))))
        parts.append(_check(name, "repeated_rows", _repeated_rows(df)))
        parts.append(_check(name, "null_first_column", stats.select(F.col("nulls").alias("bad_rows"))))

    orders, items, reviews = tables["raw_orders"], tables["raw_order_items"], tables["raw_reviews"]
    products, translation = tables["raw_products"], tables["raw_category_translation"]
    customers, sellers, geo = tables["raw_customers"], tables["raw_sellers"], tables["raw_geolocation"]

    parts.append(_check("raw_orders", "unknown_customer", _dangling(orders, "customer_id", customers, "customer_id")))
    parts.append(_check("raw_orders", "delivered_before_purchase", _count_where(
        orders, F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))))
    parts.append(_check("raw_order_items", "unknown_order", _dangling(items, "order_id", orders, "order_id")))
    parts.append(_check("raw_order_items", "unknown_product", _dangling(items, "product_id", products, "product_id")))
    parts.append(_check("raw_order_items", "unknown_seller", _dangling(items, "seller_id", sellers, "seller_id")))
    parts.append(_check("raw_order_items", "unparsed_time", _count_where(items, time_text_unparsed("shipping_limit_date"))))
    parts.append(_check("raw_reviews", "unknown_order", _dangling(reviews, "order_id", orders, "order_id")))
    parts.append(_check("raw_reviews", "null_score", _count_where(reviews, F.col("review_score").isNull())))
    parts.append(_check("raw_reviews", "unparsed_time", _count_where(
        reviews, time_text_unparsed("review_creation_date") | time_text_unparsed("review_answer_timestamp"))))

    names = translation.select(F.col("product_category_name").alias("_name")).distinct()
    untranslated = products.where(F.col("product_category_name").isNotNull()).join(
        names, F.col("product_category_name") == F.col("_name"), "left_anti")
    parts.append(_check("raw_products", "untranslated_category", _count(untranslated)))

    # A malformed prefix has no place either; it is counted, not an error.
    geo_zips = geo.select(F.col("geolocation_zip_code_prefix").try_cast("bigint").alias("_zip")) \
        .where(F.col("_zip").isNotNull()).distinct()
    for table, df, column in (("raw_customers", customers, "customer_zip_code_prefix"),
                              ("raw_sellers", sellers, "seller_zip_code_prefix")):
        zips = df.select(F.col(column).try_cast("bigint").alias("zip"))
        unlocated = zips.join(geo_zips, F.col("zip") == F.col("_zip"), "left_anti")
        parts.append(_check(table, "unlocated_zip", _count(unlocated)))
    return reduce(DataFrame.unionByName, parts)


def _repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows: the extra copies of repeated rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("bad_rows"))


def orphan_order_items(core_order_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Items whose order_id matches no order; they are absent from the sales mart."""
    known = raw_orders.select(F.col("order_id").alias("_o_id")).where(F.col("_o_id").isNotNull())
    return core_order_items.join(known, F.col("order_id") == F.col("_o_id"), "left_anti")


def untranslated_categories(raw_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Raw category names (exact text) without a translation, with their product counts."""
    names = translation.select(F.col("product_category_name").alias("_name")).distinct()
    return (
        raw_products.where(F.col("product_category_name").isNotNull())
        .join(names, F.col("product_category_name") == F.col("_name"), "left_anti")
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def unlocated_zip_prefixes(core_customers: DataFrame, core_sellers: DataFrame, geo_zip: DataFrame) -> DataFrame:
    """Customer and seller zip prefixes (NULL included) with no centroid, and accounts per prefix."""
    known = geo_zip.select(F.col("zip_prefix").alias("_zip")).where(F.col("_zip").isNotNull())
    parties = core_customers.select(F.lit("customer").alias("party"), "zip_prefix").unionByName(
        core_sellers.select(F.lit("seller").alias("party"), "zip_prefix")
    )
    return (
        parties.join(known, F.col("zip_prefix") == F.col("_zip"), "left_anti")
        .groupBy("party", "zip_prefix")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def unparseable_time_quarantine(raw_items: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """One row per raw row and time column whose non-NULL text does not parse."""

    def rows(df: DataFrame, table: str, column: str, record: Column) -> DataFrame:
        return df.where(time_text_unparsed(column)).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("order_id"),
            record.cast("string").alias("record_id"),
            F.col(column).alias("raw_text"),
        )

    return reduce(DataFrame.unionByName, [
        rows(raw_items, "raw_order_items", "shipping_limit_date", F.col("order_item_id")),
        rows(raw_reviews, "raw_reviews", "review_creation_date", F.col("review_id")),
        rows(raw_reviews, "raw_reviews", "review_answer_timestamp", F.col("review_id")),
    ])


def review_id_reuse(raw_reviews: DataFrame) -> DataFrame:
    """Review ids found on more than one order, with distinct orders and rows."""
    per_order = raw_reviews.groupBy("review_id", "order_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_order.groupBy("review_id")
        .agg(F.count("order_id").alias("orders"), F.sum("rows").alias("review_rows"))
        .where(F.col("orders") > 1)
    )


def order_payment_reconciliation(core_order_items: DataFrame, payments_by_order: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight, or lack one side."""
    items = core_order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    pays = payments_by_order.select("order_id", "payment_total")
    both = items.join(pays, "order_id", "full_outer")
    differs = (
        (F.col("items_total").isNull() != F.col("payment_total").isNull())
        | (F.col("items_total") != F.col("payment_total"))
    )
    return both.where(differs).select(
        "order_id", "items_total", "payment_total",
        (F.col("payment_total") - F.col("items_total")).alias("difference"),
    )

