"""Raw marketplace tables: declared schemas and readers.

A raw table is stored as ``<raw_dir>/<table>.parquet`` (a file or a folder of
files). Readers select the declared columns by name, so extra columns in an
export are ignored and Catalyst prunes everything a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

# Declared column names and types of the nine raw tables.
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ),
    "raw_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "raw_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_photos_qty", L),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "raw_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Feeds that follow the raw tables.
FEED_SCHEMAS: dict[str, StructType] = {
    "raw_order_changes": _schema(
        ("order_id", S), ("change_no", L), ("change_type", S), ("changed_at", T), *[(f.name, f.dataType) for f in RAW_SCHEMAS["raw_orders"].fields[1:]],
    ),
    "raw_payment_events": _schema(
        ("event_id", S), ("order_id", S), ("payment_sequential", L), ("event_type", S), ("event_time", T), ("amount", D),
    ),
}


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table, keeping its declared columns in declared order."""
    return read_raw_path(spark, raw_path(raw_dir, table), table)


def read_raw_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read raw table ``table`` stored at ``path`` (a Parquet file or folder).

    The declared schema is given to the reader, so no file footer is read
    while the job is planned; Parquet matches columns by name.
    """
    if table not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}")
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


class RawTables:
    """Lazy access to the nine raw tables under one folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, overrides: dict[str, str] | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.overrides = dict(overrides or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.overrides:
            return read_raw_path(self.spark, self.overrides[table], table)
        return read_raw(self.spark, self.raw_dir, table)

    @property
    def orders(self) -> DataFrame:
        return self["raw_orders"]

    @property
    def order_items(self) -> DataFrame:
        return self["raw_order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["raw_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["raw_reviews"]

    @property
    def products(self) -> DataFrame:
        return self["raw_products"]

    @property
    def category_translation(self) -> DataFrame:
        return self["raw_category_translation"]

    @property
    def customers(self) -> DataFrame:
        return self["raw_customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["raw_sellers"]

    @property
    def geolocation(self) -> DataFrame:
        return self["raw_geolocation"]
