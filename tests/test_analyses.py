"""Brute-force checks: the review model against least squares, the approximate median's rank bound, quality counts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercantile.operators.drivers import review_drivers_model
from mercantile.operators.sellers import market_median_prices
from mercantile.plans import jobs


def test_review_model_equals_least_squares(spark, data_dir):
    mart = jobs.sales_with_distance(spark, str(data_dir / "sf0.01"))
    features = ["distance_km", "freight_value", "delivery_delay_days"]
    rows = mart.select("review_score", *features).dropna().collect()
    x = np.array([[1.0] + [float(r[f]) for f in features] for r in rows])
    y = np.array([float(r["review_score"]) for r in rows])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["term"]: r for r in review_drivers_model(mart).collect()}
    for term, value in zip(["intercept"] + features, coef):
        assert got[term]["coefficient"] == pytest.approx(value, rel=1e-6, abs=1e-9)
        assert got[term]["training_rows"] == len(rows)


def test_review_model_on_exact_line(spark):
    # Made-up rows on an exact plane: review = 4 - 0.001*km + 0.02*freight - 0.1*delay.
    data = []
    for i in range(50):
        km, freight, delay = float(i * 37 % 900), float(i % 13) + 0.5, float(i % 7 - 3)
        data.append((4 - 0.001 * km + 0.02 * freight - 0.1 * delay, km, freight, delay))
    df = spark.createDataFrame(data, "review_score double, distance_km double, freight_value double, delivery_delay_days double")
    got = {r["term"]: r["coefficient"] for r in review_drivers_model(df).collect()}
    assert got == pytest.approx({"intercept": 4.0, "distance_km": -0.001, "freight_value": 0.02,
                                 "delivery_delay_days": -0.1}, abs=1e-9)


def test_approximate_median_rank_bound(spark):
    # Made-up prices: one product with many prices and a hot value, one tiny product, one without prices.
    rows = [("big", float(v)) for v in list(range(5000)) + [42.0] * 3000]
    rows += [("small", 10.0), ("small", 10.0), ("small", 20.0), ("small", 40.0), ("none", None)]
    items = spark.createDataFrame(rows, "product_id string, price double")
    got = {r["product_id"]: r["market_median_price"] for r in market_median_prices(items, approximate=True).collect()}
    exact = {r["product_id"]: r["market_median_price"] for r in market_median_prices(items).collect()}
    assert got["small"] == exact["small"] == 10.0
    assert got["none"] is None
    prices = np.array([p for k, p in rows if k == "big"])
    m, v = len(prices), got["big"]
    target = math.ceil(m / 2)
    assert (prices < v).sum() <= target - 1 + 0.01 * m
    assert (prices <= v).sum() >= target - 0.01 * m


def test_quality_report_counts(spark, data_dir):
    raw = str(data_dir / "odd")
    report = {(r["table_name"], r["check_name"]): r["bad_rows"] for r in jobs.raw_quality_report(spark, raw).collect()}
    items = spark.read.parquet(f"{raw}/raw_order_items.parquet")
    assert report[("raw_order_items", "rows")] == items.count()
    assert report[("raw_order_items", "repeated_rows")] == items.count() - items.distinct().count()
    orders = spark.read.parquet(f"{raw}/raw_orders.parquet")
    unknown = items.join(orders.select("order_id"), "order_id", "left_anti").count()
    assert report[("raw_order_items", "unknown_order")] == unknown
    assert report[("raw_order_items", "unparsed_time")] == jobs.unparseable_time_quarantine(spark, raw).where(
        F.col("table_name") == "raw_order_items").count()
    assert len(report) == 9 * 3 + 12
