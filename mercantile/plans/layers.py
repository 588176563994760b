"""The layered model: raw -> core -> order features -> marts -> KPIs -> scores.

:class:`Layers` builds each DataFrame once, lazily, from a folder of raw
tables or from core tables already written by a refresh. Jobs that need
several layers share the same DataFrame objects, so Spark reuses identical
exchanges within one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.operators import core, customers, marts, products, recommendations, sellers
from mercantile.sources.raw import RawTables
from mercantile.sources.tables import materialize, replace_view

CORE_TABLES = (
    "core_orders", "core_order_items", "core_payments", "core_reviews",
    "core_products", "core_customers", "core_sellers", "geo_zip_centroids",
)
VIEWS = ("reviews_latest", "orders_enriched", "payments_by_order", "sales", "sales_with_distance")


class Layers:
    """Lazily built tables of one marketplace snapshot.

    ``raw_dir`` holds the nine raw tables; ``raw_overrides`` maps a raw
    table to another location. When ``core_dir`` is given, the core tables
    are read from the Parquet tables a refresh wrote there instead of being
    rebuilt from the raw tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str | None = None,
        core_dir: str | None = None,
        raw_overrides: dict[str, str] | None = None,
    ):
        if raw_dir is None and core_dir is None:
            raise ValueError("need raw_dir or core_dir")
        self.spark = spark
        self.raw_dir = raw_dir
        self.core_dir = core_dir
        self.raw_overrides = raw_overrides

    @cached_property
    def raw(self) -> RawTables:
        if self.raw_dir is None:
            raise ValueError("no raw_dir given")
        return RawTables(self.spark, self.raw_dir, self.raw_overrides)

    def _core(self, name: str, build) -> DataFrame:
        if self.core_dir is not None:
            return self.spark.read.parquet(f"{self.core_dir.rstrip('/')}/{name}")
        return build()

    # Core layer.
    @cached_property
    def core_orders(self) -> DataFrame:
        return self._core("core_orders", lambda: core.core_orders(self.raw.orders))

    @cached_property
    def core_order_items(self) -> DataFrame:
        return self._core("core_order_items", lambda: core.core_order_items(self.raw.order_items))

    @cached_property
    def core_payments(self) -> DataFrame:
        return self._core("core_payments", lambda: core.core_payments(self.raw.payments))

    @cached_property
    def core_reviews(self) -> DataFrame:
        return self._core("core_reviews", lambda: core.core_reviews(self.raw.reviews))

    @cached_property
    def core_products(self) -> DataFrame:
        return self._core(
            "core_products", lambda: core.core_products(self.raw.products, self.raw.category_translation)
        )

    @cached_property
    def core_customers(self) -> DataFrame:
        return self._core("core_customers", lambda: core.core_customers(self.raw.customers))

    @cached_property
    def core_sellers(self) -> DataFrame:
        return self._core("core_sellers", lambda: core.core_sellers(self.raw.sellers))

    @cached_property
    def geo_zip_centroids(self) -> DataFrame:
        return self._core("geo_zip_centroids", lambda: core.geo_zip_centroids(self.raw.geolocation))

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the core tables and the order and sales views as session views."""
        names = []
        for name in CORE_TABLES + VIEWS:
            replace_view(getattr(self, name), prefix + name)
            names.append(prefix + name)
        return names

    # Order features and marts.
    @cached_property
    def reviews_latest(self) -> DataFrame:
        return marts.reviews_latest(self.core_reviews)

    @cached_property
    def orders_enriched(self) -> DataFrame:
        return marts.orders_enriched(self.core_orders)

    @cached_property
    def payments_by_order(self) -> DataFrame:
        return marts.payments_by_order(self.core_payments)

    @cached_property
    def customer_locations(self) -> DataFrame:
        return marts.customer_locations(self.core_customers, self.geo_zip_centroids)

    @cached_property
    def seller_locations(self) -> DataFrame:
        return marts.seller_locations(self.core_sellers, self.geo_zip_centroids)

    @cached_property
    def sales(self) -> DataFrame:
        return marts.sales(
            self.orders_enriched, self.core_order_items, self.core_products,
            self.payments_by_order, self.reviews_latest,
        )

    @cached_property
    def sales_with_distance(self) -> DataFrame:
        return marts.sales(
            self.orders_enriched, self.core_order_items, self.core_products,
            self.payments_by_order, self.reviews_latest,
            customer_locs=self.customer_locations, seller_locs=self.seller_locations,
        )

    # Seller KPIs.
    @cached_property
    def seller_orders(self) -> DataFrame:
        return sellers.seller_orders(self.core_order_items, self.orders_enriched, self.reviews_latest)

    @cached_property
    def seller_reliability(self) -> DataFrame:
        return sellers.seller_reliability(self.seller_orders)

    @cached_property
    def seller_quality(self) -> DataFrame:
        return sellers.seller_quality(self.core_order_items, self.reviews_latest)

    @cached_property
    def seller_product_prices(self) -> DataFrame:
        return sellers.seller_product_prices(self.core_order_items)

    @cached_property
    def market_median_prices(self) -> DataFrame:
        return sellers.market_median_prices(self.core_order_items)

    @cached_property
    def seller_price_fairness(self) -> DataFrame:
        return sellers.seller_price_fairness(self.seller_product_prices, self.market_median_prices)

    @cached_property
    def seller_shipping(self) -> DataFrame:
        return sellers.seller_shipping(self.sales_with_distance)

    def seller_metrics(self, min_orders: int = 20) -> DataFrame:
        units = sellers.seller_unit_kpis(
            self.core_order_items, self.orders_enriched, self.reviews_latest, self.customer_locations, self.seller_locations,
            self.core_products,
        )
        return sellers.seller_metrics(units, sellers.seller_price_index(self.core_order_items), min_orders)

    def seller_score_history(self, spec: sellers.SellerScoreSpec = sellers.SellerScoreSpec()) -> DataFrame:
        """Scores within each purchase month of the sellers that have enough orders over all months."""
        month = ("purchase_year", "purchase_month")
        units = materialize(sellers.seller_unit_kpis(
            self.core_order_items, self.orders_enriched, self.reviews_latest, self.customer_locations, self.seller_locations,
            self.core_products, by=month,
        ))
        items = self.core_order_items.select("order_id", "product_id", "seller_id", "price").join(self.orders_enriched.select("order_id", *month), "order_id")
        metrics = sellers.seller_metrics(units, sellers.seller_price_index(items, by=month), min_orders=1, by=month).where("purchase_year is not null")
        listed = units.groupBy("seller_id").agg(F.sum("orders_served").alias("n")).where(F.col("n") >= spec.min_orders).select("seller_id")
        return sellers.seller_scores(metrics.join(listed, "seller_id", "left_semi"), spec, ordered=False, by=month)

    # Recommendations.
    @cached_property
    def bought_products(self) -> DataFrame:
        return materialize(recommendations.bought_products(self.core_orders, self.core_order_items, self.core_customers))

    @cached_property
    def also_bought_products(self) -> DataFrame:
        return recommendations.also_bought_products(self.bought_products)

    @cached_property
    def customer_recommendations(self) -> DataFrame:
        return recommendations.customer_recommendations(self.bought_products, self.also_bought_products, self.product_scores(ordered=False))

    # Product KPIs.
    @cached_property
    def product_sales(self) -> DataFrame:
        return products.product_sales(self.sales_with_distance, self.core_products)

    @cached_property
    def product_customer_orders(self) -> DataFrame:
        return products.product_customer_orders(self.product_sales)

    @cached_property
    def product_kpis(self) -> DataFrame:
        return products.product_kpis(self.product_sales)

    @cached_property
    def category_median_prices(self) -> DataFrame:
        return products.category_median_prices(self.product_kpis)

    @cached_property
    def product_price_position(self) -> DataFrame:
        return products.product_price_position(self.product_kpis)

    # Customer KPIs.
    @cached_property
    def customer_rfm(self) -> DataFrame:
        return customers.customer_rfm(self.core_orders, self.core_order_items)

    # Scores.
    def seller_scores(
        self, spec: sellers.SellerScoreSpec = sellers.SellerScoreSpec(), ordered: bool = True
    ) -> DataFrame:
        return sellers.seller_scores(self.seller_metrics(spec.min_orders), spec, ordered=ordered)

    def product_scores(
        self, spec: products.ProductScoreSpec = products.ProductScoreSpec(), ordered: bool = True
    ) -> DataFrame:
        return products.product_scores(self.product_price_position, spec, ordered=ordered)

    def customer_scores(
        self, spec: customers.CustomerScoreSpec = customers.CustomerScoreSpec(), ordered: bool = True
    ) -> DataFrame:
        return customers.customer_scores(self.customer_rfm, spec, ordered=ordered)

    def customer_scores_by_person(
        self, spec: customers.CustomerScoreSpec = customers.CustomerScoreSpec()
    ) -> DataFrame:
        person_orders = customers.orders_by_person(self.core_orders, self.core_customers)
        rfm = customers.customer_rfm(person_orders, self.core_order_items, key="customer_unique_id")
        return customers.customer_scores(rfm, spec, key="customer_unique_id")
