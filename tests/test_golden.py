"""Five hand-checked orders through the marts and all three scores.

The rows are made up for the test. They cover a review that loses on an
unparseable answer time, an order without payment type, an undelivered
order, a canceled order without items, a zip prefix with and without a
leading zero, a seller without a location and a product without a category.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from mercantile.operators.products import ProductScoreSpec
from mercantile.operators.sellers import SellerScoreSpec
from mercantile.plans.layers import Layers
from mercantile.sources.raw import RAW_SCHEMAS


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


RAW = {
    "raw_orders": [
        ("o1", "c1", "delivered", ts("2018-01-01 10:00"), None, None, ts("2018-01-10 23:00"), ts("2018-01-10 00:00")),
        ("o2", "c1", "delivered", ts("2018-03-01 23:59"), None, None, ts("2018-03-12 00:01"), ts("2018-03-10 00:00")),
        ("o3", "c2", "delivered", ts("2018-02-01 00:00"), None, None, ts("2018-02-05 00:00"), ts("2018-02-10 00:00")),
        ("o4", "c3", "shipped", ts("2018-03-11 00:00"), None, None, None, ts("2018-03-20 00:00")),
        ("o5", "c4", "canceled", ts("2018-01-15 00:00"), None, None, None, ts("2018-01-30 00:00")),
    ],
    "raw_order_items": [
        ("o1", 1, "p1", "s1", None, 10.0, 5.0),
        ("o1", 2, "p1", "s1", None, 10.0, 5.0),
        ("o2", 1, "p1", "s1", None, 20.0, 5.0),
        ("o3", 1, "p1", "s2", None, 40.0, 8.0),
        ("o3", 2, "p2", "s2", None, 100.0, 12.0),
        ("o4", 1, "p3", "s3", None, 30.0, 6.0),
    ],
    "raw_payments": [
        ("o1", 1, "voucher", 1, 10.0), ("o1", 2, "card", 3, 15.0), ("o1", 3, "voucher", 1, 5.0),
        ("o2", 1, "slip", 1, 25.0), ("o3", 1, None, 2, 160.0),
    ],
    "raw_reviews": [
        ("r1", "o1", 2, None, None, "2018-01-11 00:00:00", "2018-01-11 00:00:00"),
        ("r2", "o1", 5, None, None, "2018-01-12 00:00:00", "2018-01-12 00:00:00"),
        ("r3", "o2", 1, None, None, "2018-03-13 00:00:00", "2018-03-13 00:00:00"),
        ("r4", "o2", 4, None, None, "2018-03-13 00:00:00", "junk"),
        ("r5", "o3", 3, None, None, "2018-02-06 00:00:00", "2018-02-06 00:00:00"),
        ("r6", "o3", 4, None, None, "2018-02-06 00:00:00", "2018-02-06 00:00:00"),
    ],
    "raw_products": [
        ("p1", "casa", None, None, 10.0, 10.0, 10.0),
        ("p2", "casa", None, None, 20.0, None, 5.0),
        ("p3", None, None, None, 2.0, 3.0, 4.0),
        ("p4", "jogos", None, None, 1.0, 1.0, 1.0),
    ],
    "raw_category_translation": [("casa", "home")],
    "raw_customers": [
        ("c1", "u1", "01000", "city a", "SP"), ("c2", "u2", "02000", "city b", "SP"),
        ("c3", "u3", "1000", "city a", "sp "), ("c4", "u2", "02000", "city b", "SP"),
    ],
    "raw_sellers": [("s1", "02000", "city b", "SP"), ("s2", "2000", "city b", "SP"), ("s3", "09999", "city c", "RJ")],
    "raw_geolocation": [
        ("01000", -1.0, 0.0, "city a", "SP"), ("1000", 1.0, 0.0, "city a", "SP"), ("02000", 0.0, 1.0, "city b", "SP"),
    ],
}


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for table, rows in RAW.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(str(root / f"{table}.parquet"))
    return Layers(spark, str(root))


def by_key(df, key):
    return {row[key]: row.asDict() for row in df.collect()}


def approx(value, rel=1e-6, abs_=1e-4):
    return pytest.approx(value, rel=rel, abs=abs_)


def test_marts(layers):
    latest = by_key(layers.reviews_latest, "order_id")
    assert {k: v["review_score"] for k, v in latest.items()} == {"o1": 5, "o2": 1, "o3": 4}
    orders = by_key(layers.orders_enriched, "order_id")
    assert [(orders[o]["leadtime_days"], orders[o]["delivery_delay_days"]) for o in ("o1", "o2", "o3", "o4")] == [
        (9, 0), (11, 2), (4, -5), (None, None)]
    pays = by_key(layers.payments_by_order, "order_id")
    assert (float(pays["o1"]["payment_total"]), pays["o1"]["payment_types"], pays["o1"]["max_installments"]) == (
        30.0, "card,voucher", 3)
    assert pays["o3"]["payment_types"] is None
    rows = layers.sales_with_distance.collect()
    assert len(rows) == 6 and {r["order_id"] for r in rows} == {"o1", "o2", "o3", "o4"}
    dist = {r["order_id"]: r["distance_km"] for r in rows}
    assert dist["o1"] == approx(111.195080) and dist["o2"] == approx(111.195080)
    assert dist["o3"] == 0.0 and dist["o4"] is None
    categories = {r["product_id"]: r["category_en"] for r in layers.core_products.collect()}
    assert categories == {"p1": "home", "p2": "home", "p3": None, "p4": "jogos"}


def test_customer_scores(layers):
    got = by_key(layers.customer_scores(), "customer_id")
    expected = {
        "c1": (10, 2, 40, 66.6667, 100, 66.6667, 76.6667, "Loyal"),
        "c3": (0, 1, 30, 100, 0, 33.3333, 50, "Active"),
        "c2": (38, 1, 140, 33.3333, 0, 100, 43.3333, "Active"),
        "c4": (55, 1, None, 0, 0, 0, 0, "At Risk"),
    }
    for cid, (rec, freq, mon, r, f, m, v, seg) in expected.items():
        row = got[cid]
        assert (row["recency_days"], row["freq_orders"]) == (rec, freq)
        assert (None if row["monetary"] is None else float(row["monetary"])) == mon
        assert row["recency_score"] == approx(r) and row["frequency_score"] == approx(f)
        assert row["monetary_score"] == approx(m) and row["customer_value_score"] == approx(v)
        assert row["customer_segment"] == seg
    order = [r["customer_id"] for r in layers.customer_scores().collect()]
    assert order == ["c1", "c3", "c2", "c4"]


def test_seller_scores(layers):
    scores = layers.seller_scores(replace(SellerScoreSpec(), min_orders=1))
    got = by_key(scores, "seller_id")
    expected = {
        "s2": (1, 2, 100, 100, 0, 100, 80, "TOP SELLER"),
        "s3": (1, None, 60, 60, 100, 70, 69.5, "OK / WATCH"),
        "s1": (2, 3, 20, 20, 50, 15, 25.25, "RISKY"),
    }
    for sid, (orders, ships, rel, qual, price, ship, overall, tier) in expected.items():
        row = got[sid]
        assert (row["orders_served"], row["shipments"]) == (orders, ships)
        assert row["reliability_score"] == approx(rel) and row["product_quality_score"] == approx(qual)
        assert row["pricing_fairness_score"] == approx(price) and row["shipping_fairness_score"] == approx(ship)
        assert row["overall_seller_score"] == approx(overall) and row["seller_tier"] == tier
    assert [r["seller_id"] for r in scores.collect()] == ["s2", "s3", "s1"]
    index = by_key(layers.seller_price_fairness, "seller_id")
    assert index["s2"]["avg_price_index"] == approx(2.5) and index["s1"]["avg_price_index"] == approx(1.333333333)
    assert layers.seller_scores().count() == 0


def test_product_scores(layers):
    scores = layers.product_scores(replace(ProductScoreSpec(), min_units=1))
    got = by_key(scores, "product_id")
    expected = {
        "p3": (1, 0, 30, None, 0, 60, 100, 100, 100, 71, "STRONG"),
        "p2": (1, 0, 100, None, 0, 100, 70, 0, 100, 59, "NICHE"),
        "p1": (4, 1.5, 10, 14.1421, 100, 20, 0, 50, 0, 32, "RISKY"),
    }
    for pid, (units, rep, med, vol, pop, sat, dlv, pos, ship, overall, tier) in expected.items():
        row = got[pid]
        assert row["units_sold"] == units and row["repeat_customer_rate"] == approx(rep)
        assert row["median_price"] == approx(med)
        assert (row["price_volatility"] is None) if vol is None else row["price_volatility"] == approx(vol)
        assert row["popularity_score"] == approx(pop) and row["satisfaction_score"] == approx(sat)
        assert row["delivery_score"] == approx(dlv) and row["price_position_score"] == approx(pos)
        assert row["shipping_score"] == approx(ship) and row["overall_product_score"] == approx(overall)
        assert row["product_tier"] == tier
    assert [r["product_id"] for r in scores.collect()] == ["p3", "p2", "p1"]
    assert layers.product_scores().count() == 0


def test_neutral_nulls_score_missing_kpis_at_half(layers):
    spec = replace(SellerScoreSpec(), min_orders=1, neutral_nulls=True)
    got = by_key(layers.seller_scores(spec), "seller_id")
    # s3 has no located shipment: freight per km and shipping review are both neutral (0.5).
    assert got["s3"]["shipping_fairness_score"] == approx((0.5 * 0.7 + 0.5 * 0.3) * 100)
    # s2's only shipment has zero distance: no freight per km (neutral), best shipping review.
    assert got["s2"]["shipping_fairness_score"] == approx((0.5 * 0.7 + 1.0 * 0.3) * 100)
