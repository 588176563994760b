"""Edge cases: evidence minimums, zero medians, orphan items, duplicate keys, rounding, empty input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercantile.functions.columns import round_cents
from mercantile.functions.scoring import assign_tier, score_bands, tier_distribution
from mercantile.operators import products, sellers
from mercantile.plans.layers import Layers
from mercantile.sources.raw import RAW_SCHEMAS, RAW_TABLES


def _write(spark, root, tables):
    for table in RAW_TABLES:
        spark.createDataFrame(tables.get(table, []), RAW_SCHEMAS[table]).coalesce(1).write.parquet(
            str(root / f"{table}.parquet"))
    return Layers(spark, str(root))


def _order(i, seller_late=False):
    day = dt.datetime(2022, 1, 1) + dt.timedelta(days=i)
    delivered = day + dt.timedelta(days=12 if seller_late else 5)
    return (f"o{i}", f"c{i}", "delivered", day, None, None, delivered, day + dt.timedelta(days=10))


def test_evidence_minimum_keeps_twenty_not_nineteen(spark, tmp_path):
    # Made-up sellers: s20 serves 20 orders, s19 serves 19.
    orders, items = [], []
    for i in range(39):
        orders.append(_order(i))
        items.append((f"o{i}", 1, "p1", "s20" if i < 20 else "s19", None, 10.0, 1.0))
    layers = _write(spark, tmp_path, {"raw_orders": orders, "raw_order_items": items})
    assert [r["seller_id"] for r in layers.seller_scores().collect()] == ["s20"]
    assert {r["seller_id"] for r in layers.seller_metrics(19).collect()} == {"s19", "s20"}
    units = {r["product_id"]: r["units_sold"] for r in layers.product_kpis.collect()}
    assert units == {"p1": 39}
    assert layers.product_scores().count() == 1


def test_zero_median_price_gives_no_ratio(spark, tmp_path):
    orders = [_order(i) for i in range(3)]
    items = [("o0", 1, "free", "s1", None, 0.0, 1.0), ("o1", 1, "free", "s2", None, 0.0, 1.0),
             ("o2", 1, "paid", "s1", None, 5.0, 1.0)]
    layers = _write(spark, tmp_path, {"raw_orders": orders, "raw_order_items": items})
    index = {r["seller_id"]: r["avg_price_index"] for r in layers.seller_price_fairness.collect()}
    assert index == {"s1": 1.0, "s2": None}


def test_orphan_items_count_in_quality_but_not_in_sales(spark, tmp_path):
    orders = [_order(0)]
    items = [("o0", 1, "p1", "s1", None, 5.0, 1.0), ("ghost", 1, "p1", "s1", None, 7.0, 1.0)]
    reviews = [("r1", "ghost", 1, None, None, "2022-01-02 00:00:00", "2022-01-02 00:00:00")]
    layers = _write(spark, tmp_path, {"raw_orders": orders, "raw_order_items": items, "raw_reviews": reviews})
    assert layers.sales.count() == 1
    quality = layers.seller_quality.first()
    assert (quality["units_sold"], quality["prod_avg_review"], quality["bad_review_rate"]) == (2, 1.0, 0.5)
    assert layers.seller_reliability.first()["orders_served"] == 1


def test_duplicate_translation_key_doubles_products(spark, tmp_path):
    orders = [_order(0)]
    items = [("o0", 1, "p1", "s1", None, 5.0, 1.0)]
    prods = [("p1", "casa", None, 1.0, 1.0, 1.0, 1.0)]
    translation = [("casa", "home"), ("casa", "home")]
    layers = _write(spark, tmp_path, {"raw_orders": orders, "raw_order_items": items, "raw_products": prods,
                                      "raw_category_translation": translation})
    assert layers.core_products.count() == 2
    assert layers.sales.count() == 2
    assert layers.product_sales.count() == 4


def test_tier_reads_unrounded_product_score(spark):
    # 79.996 shows as 80.0 once rounded but stays STRONG.
    scores = spark.createDataFrame([(79.996,)], "overall_product_score double")
    row = scores.select(
        round_cents("overall_product_score").alias("shown"),
        assign_tier(F.col("overall_product_score"), products.ProductScoreSpec().tiers).alias("tier"),
    ).first()
    assert (row["shown"], row["tier"]) == (80.0, "STRONG")


def test_empty_inputs_give_empty_scores(spark, tmp_path):
    layers = _write(spark, tmp_path, {})
    assert layers.seller_scores(sellers.SellerScoreSpec(min_orders=1)).count() == 0
    assert layers.product_scores(products.ProductScoreSpec(min_units=1)).count() == 0
    assert layers.customer_scores().count() == 0
    empty = layers.customer_scores()
    assert tier_distribution(empty, "customer_segment").count() == 0
    assert score_bands(empty, "customer_value_score").count() == 0


@pytest.mark.parametrize("score,band", [(0.0, 0), (9.999, 0), (10.0, 10), (99.99, 90), (100.0, 90)])
def test_score_bands_edges(spark, score, band):
    df = spark.createDataFrame([(score,)], "s double")
    assert score_bands(df, "s").first()["band_start"] == band
