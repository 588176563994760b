"""Products bought together and seller scores by month, against brute force and against runs over single months."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mercantile.operators import recommendations, sellers
from mercantile.plans import jobs
from mercantile.plans.layers import Layers


def _also_bought(owned: dict[str, set[str]], k: int) -> set[tuple]:
    buyers, shared = Counter(p for ps in owned.values() for p in ps), defaultdict(Counter)
    for ps in owned.values():
        for p in ps:
            shared[p].update(ps - {p})
    return {
        (p, i + 1, q, n, buyers[p], n / buyers[p])
        for p, others in shared.items() for i, (q, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:k])
    }


@pytest.mark.parametrize("block", [2, 256])
def test_also_bought_equals_brute_force(spark, data_dir, monkeypatch, block):
    """Blocks of two products split every buyer of more."""
    monkeypatch.setattr(recommendations.shared_buyers, "__defaults__", (block,))
    bought = Layers(spark, str(data_dir / "odd")).bought_products
    owned = defaultdict(set)
    for person, product in bought.collect():
        owned[person].add(product)
    assert {tuple(r) for r in recommendations.also_bought_products(bought).collect()} == _also_bought(owned, 10)


def test_recommendations_by_hand(spark):
    rows = [("ann", "a"), ("ann", "b"), ("bob", "a"), ("bob", "b"), ("bob", "c"), ("cas", "a"), ("cas", "c"), ("cas", "r"), ("dan", "x")]
    bought = spark.createDataFrame(rows, "customer_unique_id string, product_id string")
    scores = spark.createDataFrame([("r", "RISKY"), ("c", "HERO")], "product_id string, product_tier string")
    also = recommendations.also_bought_products(bought)
    assert [tuple(r)[:5] for r in also.where("product_id = 'a'").orderBy("rank").collect()] == [("a", 1, "b", 2, 3), ("a", 2, "c", 2, 3), ("a", 3, "r", 1, 3)]
    got = {tuple(r) for r in recommendations.customer_recommendations(bought, also, scores).collect()}
    # Ann gets c for a (2 shared buyers) and b (1); Cas gets b for a (2) and c (1).
    assert got == {("ann", 1, "c", 3, "a"), ("cas", 1, "b", 3, "a")}


def test_suggestions_move_to_each_person_once(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bought = spark.createDataFrame([("ann", "a"), ("bob", "b")], "customer_unique_id string, product_id string")
        also = spark.createDataFrame([("a", "b", 1)], "product_id string, other_product_id string, shared_customers long")
        scores = spark.createDataFrame([("r", "RISKY")], "product_id string, product_tier string")
        plan = recommendations.customer_recommendations(bought, also, scores)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("Exchange hashpartitioning(customer_unique_id" in line for line in plan.splitlines()) == 1


def test_score_history_equals_scores_of_single_months(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    whole = Layers(spark, folder)
    history = whole.seller_score_history().cache()
    listed = jobs.seller_scores(spark, folder).select("seller_id")
    for year, month in ((2022, 5), (2023, 1)):
        only = Layers(spark, folder)
        only.core_orders = whole.core_orders.where((F.year("order_purchase_ts") == year) & (F.month("order_purchase_ts") == month)).cache()
        for table in ("core_order_items", "core_reviews"):
            setattr(only, table, getattr(whole, table).join(only.core_orders.select("order_id"), "order_id", "left_semi"))
        expected = sellers.seller_scores(only.seller_metrics(1).join(listed, "seller_id", "left_semi"), rank_method="window")
        got = {r["seller_id"]: r for r in history.where(f"purchase_year = {year} and purchase_month = {month}").drop("purchase_year", "purchase_month").collect()}
        want = {r["seller_id"]: r for r in expected.collect()}
        assert got.keys() == want.keys() and len(want) > 10
        for seller, row in want.items():
            assert [x if isinstance(x, str) else pytest.approx(x, abs=1e-9) for x in row] == list(got[seller])
    assert {r["seller_id"] for r in history.select("seller_id").distinct().collect()} == {r["seller_id"] for r in listed.collect()}


def test_seller_metrics_read_items_twice(spark, data_dir):
    """With broadcasts off, as for large tables, both passes over the items appear once; other reads reuse their shuffles."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = Layers(spark, str(data_dir / "sf0.001")).seller_metrics()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("FileScan" in line and "raw_order_items" in line for line in plan.splitlines()) == 2
