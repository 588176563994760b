"""Customer recency, frequency and monetary (RFM) KPIs and the customer score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.ranking import percent_ranks
from mercantile.functions.scoring import SubScore, Term, Tiers, assign_tier, weighted_score

RFM_KPIS = ("recency_days", "freq_orders", "monetary")


@dataclass(frozen=True)
class CustomerScoreSpec:
    """Weights and segments of the customer value score (segments read the 0-1 value)."""

    recency: SubScore = SubScore("recency_score", (Term("recency_days", None, True),))
    frequency: SubScore = SubScore("frequency_score", (Term("freq_orders"),))
    monetary: SubScore = SubScore("monetary_score", (Term("monetary"),))
    value: SubScore = SubScore(
        "customer_value",
        (Term("recency_days", 0.4, True), Term("freq_orders", 0.3), Term("monetary", 0.3)),
        scale=1.0,
    )
    segments: Tiers = Tiers(((0.80, "VIP"), (0.60, "Loyal"), (0.40, "Active")), "At Risk")


def order_revenue(core_order_items: DataFrame) -> DataFrame:
    """Exact item revenue (sum of price, freight excluded) per order."""
    return core_order_items.groupBy("order_id").agg(F.sum("price").alias("revenue"))


def customer_rfm(core_orders: DataFrame, core_order_items: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per entity ``key`` over all its orders (any status).

    last_purchase = latest purchase date; freq_orders = distinct orders;
    monetary = sum of its orders' item revenue (NULL when no order has
    items); recency_days = days from last_purchase to the latest purchase
    date in the data. That latest date is a scalar subquery, so the
    customer table is never funnelled through one task.
    """
    orders = core_orders.select(key, "order_id", F.to_date("order_purchase_ts").alias("purchase_date"))
    per_order = orders.join(order_revenue(core_order_items), "order_id", "left")
    latest = orders.select(F.max("purchase_date")).scalar()
    return (
        per_order.groupBy(key)
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            F.count_distinct("order_id").alias("freq_orders"),
            F.sum("revenue").alias("monetary"),
        )
        .select(
            key,
            "last_purchase",
            F.datediff(latest, F.col("last_purchase")).cast("bigint").alias("recency_days"),
            "freq_orders",
            F.col("monetary").cast("decimal(38,2)").alias("monetary"),
        )
    )


def customer_scores(
    rfm: DataFrame,
    spec: CustomerScoreSpec = CustomerScoreSpec(),
    key: str = "customer_id",
    rank_method: str = "parallel",
    ordered: bool = True,
) -> DataFrame:
    """Rank every entity on R, F and M; value score, segment; best first, ties by key.

    ``ordered=False`` skips the global sort for consumers that aggregate the scores.
    """
    ranked = percent_ranks(rfm, list(RFM_KPIS), method=rank_method)
    v = weighted_score(spec.value)
    scored = ranked.withColumns({
        "recency_score": weighted_score(spec.recency),
        "frequency_score": weighted_score(spec.frequency),
        "monetary_score": weighted_score(spec.monetary),
        "_value": v,
    })
    scored = scored.withColumns({
        "customer_value_score": F.col("_value") * F.lit(100.0),
        "customer_segment": assign_tier(F.col("_value"), spec.segments),
    })
    out = scored.select(
        key, "recency_days", "freq_orders", "monetary", "recency_score", "frequency_score",
        "monetary_score", "customer_value_score", "customer_segment",
    )
    return out.orderBy(F.desc("customer_value_score"), F.asc(key)) if ordered else out


def orders_by_person(core_orders: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Orders keyed by the person behind the account; orders of unknown accounts drop out."""
    people = core_customers.select("customer_id", "customer_unique_id")
    return core_orders.join(people, "customer_id", "inner")
