"""Product KPIs and the product score."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.functions.columns import lower_median, mean, round_cents, round_half_away, share
from mercantile.functions.ranking import percent_ranks
from mercantile.functions.scoring import SubScore, Term, Tiers, assign_tier, weighted_columns, weighted_score
from mercantile.sources.tables import materialize

PRODUCT_KPI_COLUMNS = (
    "product_id", "category_en", "units_sold", "orders", "customers", "repeat_customer_rate",
    "median_price", "avg_price", "price_volatility", "avg_review", "bad_review_rate",
    "avg_delay_days", "late_rate", "avg_freight_per_km", "avg_vol_cm3",
)

PRODUCT_SCORE_COLUMNS = (
    "product_id", "category_en", "units_sold", "customers", "repeat_customer_rate", "median_price",
    "avg_price", "price_volatility", "avg_review", "bad_review_rate", "avg_delay_days", "late_rate",
    "avg_freight_per_km", "avg_vol_cm3", "popularity_score", "satisfaction_score", "delivery_score",
    "price_position_score", "shipping_score", "overall_product_score", "product_tier",
)


@dataclass(frozen=True)
class ProductScoreSpec:
    """Weights, tiers and the evidence minimum of the product score."""

    min_units: int = 20
    subscores: tuple[SubScore, ...] = (
        SubScore("popularity_score", (Term("units_sold"),)),
        SubScore("satisfaction_score", (Term("bad_review_rate", 0.60, True), Term("avg_review", 0.40))),
        SubScore("delivery_score", (Term("avg_delay_days", 0.60, True), Term("late_rate", 0.40, True))),
        SubScore("price_position_score", (Term("price_position", None, True),)),
        SubScore("shipping_score", (Term("avg_freight_per_km", None, True),)),
    )
    overall: tuple[tuple[str, float], ...] = (
        ("popularity_score", 0.15),
        ("satisfaction_score", 0.35),
        ("delivery_score", 0.20),
        ("price_position_score", 0.20),
        ("shipping_score", 0.10),
    )
    tiers: Tiers = Tiers(((80.0, "HERO"), (60.0, "STRONG"), (40.0, "NICHE")), "RISKY")
    neutral_nulls: bool = False


def product_sales(sales_with_distance: DataFrame, core_products: DataFrame) -> DataFrame:
    """Item rows of the distance mart with the product's package volume in cm3.

    Each row is combined with every core product row of its product (a
    product listed twice appears twice), or kept once with a NULL volume.
    """
    p = core_products.select(
        F.col("product_id").alias("_p_id"),
        (F.col("product_length_cm").cast("double") * F.col("product_width_cm").cast("double")
         * F.col("product_height_cm").cast("double")).alias("vol_cm3"),
    )
    joined = sales_with_distance.join(p, sales_with_distance["product_id"] == p["_p_id"], "left")
    return joined.drop("_p_id")


def product_customer_orders(product_sales_df: DataFrame) -> DataFrame:
    """Per product and customer: distinct orders that bought the product."""
    return product_sales_df.groupBy("product_id", "customer_id").agg(
        F.count_distinct("order_id").alias("cust_orders_prod")
    )


def product_kpis(product_sales_df: DataFrame) -> DataFrame:
    """Thirteen KPIs per product over its item rows (repeated rows count), in one pass.

    The rows are spread by (product, customer), so a very popular product is
    split across its customers. Within each (product, customer) group a
    dense rank over ``order_id`` counts the distinct orders; the group's
    first row carries that count, which sums to the product's distinct
    orders because an order has one customer. One aggregation per product
    then yields every KPI; the item mart is computed once, not once per
    DISTINCT aggregate or per branch.
    """
    pc = Window.partitionBy("product_id", "customer_id")
    in_order = pc.orderBy("order_id")
    per_km = F.when(F.col("distance_km") > 0, F.col("freight_value").cast("double") / F.col("distance_km"))
    rows = (
        product_sales_df.repartition("product_id", "customer_id")
        .select(
            "product_id", "customer_id", "category_en", "price", "review_score", "delivery_delay_days",
            per_km.alias("_per_km"), "vol_cm3",
            F.dense_rank().over(in_order).alias("_order_rank"),
            F.row_number().over(in_order).alias("_row"),
        )
        .withColumn("_cust_orders", F.max("_order_rank").over(pc))
    )
    first_of_customer = F.col("_row") == 1
    kpis = rows.groupBy("product_id").agg(
        F.min("category_en").alias("category_en"),
        F.count(F.lit(1)).alias("units_sold"),
        F.sum(F.when(first_of_customer, F.col("_cust_orders"))).cast("bigint").alias("orders"),
        F.count(F.when(first_of_customer & F.col("customer_id").isNotNull(), F.lit(1))).alias("customers"),
        F.count(F.when(F.col("customer_id").isNotNull() & (F.col("_cust_orders") >= 2), F.lit(1))).alias("repeat_rows"),
        lower_median("price").alias("median_price"),
        mean("price").alias("avg_price"),
        F.stddev_samp(F.col("price").cast("double")).alias("price_volatility"),
        mean("review_score").alias("avg_review"),
        share(F.col("review_score") <= 2).alias("bad_review_rate"),
        mean("delivery_delay_days").alias("avg_delay_days"),
        share(F.col("delivery_delay_days") > 0).alias("late_rate"),
        F.avg("_per_km").alias("avg_freight_per_km"),
        F.avg("vol_cm3").alias("avg_vol_cm3"),
    )
    return kpis.withColumn(
        "repeat_customer_rate", F.try_divide(F.col("repeat_rows").cast("double"), F.col("customers").cast("double"))
    ).select(*PRODUCT_KPI_COLUMNS)


def category_median_prices(kpis: DataFrame) -> DataFrame:
    """Per category (NULL is one group): median of its products' median prices, one vote each."""
    return kpis.groupBy("category_en").agg(lower_median("median_price").alias("cat_median_of_medians"))


def product_price_position(kpis: DataFrame, category_medians: DataFrame | None = None) -> DataFrame:
    """Each product's median price over its category's median, rounded to 9 places.

    Without ``category_medians`` they are computed from ``kpis``, which is
    then checkpointed first: both branches read the product table, and the
    item mart behind it must not run twice. A NULL category matches no
    category row. The category table has one row per category, so it is
    small and Spark broadcasts it by its size estimate.
    """
    if category_medians is None:
        kpis = materialize(kpis)
        category_medians = category_median_prices(kpis)
    c = category_medians.select(F.col("category_en").alias("_c_cat"), "cat_median_of_medians")
    joined = kpis.join(c, kpis["category_en"] == c["_c_cat"], "left").drop("_c_cat")
    position = round_half_away(F.try_divide(F.col("median_price"), F.col("cat_median_of_medians")), 9)
    return joined.withColumn("price_position", position)


def product_scores(
    positions: DataFrame, spec: ProductScoreSpec = ProductScoreSpec(), rank_method: str = "parallel", ordered: bool = True
) -> DataFrame:
    """Score products 0 to 100; tier from the unrounded score, then scores rounded to cents.

    ``ordered=False`` skips the global sort for consumers that aggregate the scores.
    """
    eligible = positions.where(F.col("units_sold") >= spec.min_units)
    kpis = sorted({t.kpi for s in spec.subscores for t in s.terms})
    ranked = percent_ranks(eligible, kpis, neutral_nulls=spec.neutral_nulls, method=rank_method)
    scored = ranked.withColumns({s.name: weighted_score(s) for s in spec.subscores})
    scored = scored.withColumn("overall_product_score", weighted_columns(spec.overall))
    scored = scored.withColumn("product_tier", assign_tier(F.col("overall_product_score"), spec.tiers))
    rounded = [s.name for s in spec.subscores] + ["overall_product_score"]
    scored = scored.withColumns({c: round_cents(c) for c in rounded})
    out = scored.select(*PRODUCT_SCORE_COLUMNS)
    return out.orderBy(F.desc("overall_product_score"), F.asc("product_id")) if ordered else out
