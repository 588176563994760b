"""Who comes back, and what unhappy customers write about."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def customer_retention_cohorts(core_orders: DataFrame, core_order_items: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Per month of people's first order and month since: how many ordered again, and their item revenue.

    Orders collapse to one row per person and month first, so neither a busy account nor a busy month
    meets in one task; both windows run over such collapsed rows.
    """
    revenue = core_order_items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    people = core_customers.select("customer_id", "customer_unique_id")
    orders = core_orders.select("order_id", "customer_id", F.trunc("order_purchase_ts", "month").alias("month"))
    active = (
        orders.join(revenue, "order_id", "left").join(people, "customer_id")
        .groupBy("customer_unique_id", "month").agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    )
    months_since = F.round(F.months_between("month", "cohort_month")).cast("bigint")
    cells = active.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    # Everybody is active in their first month.
    everybody = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_customers", everybody).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention_rate"), "revenue",
    )


@F.arrow_udf(StringType())
def _decomposed(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, form="NFD")


def plain_words(text: Column) -> Column:
    """Runs of letters in ``text``, in lower case and without accents; none for NULL."""
    letters = F.lower(F.regexp_replace(_decomposed(text), r"\p{Mn}+", ""))
    return F.coalesce(F.regexp_extract_all(letters, F.lit(r"(\p{L}+)"), F.lit(1)), F.array().cast("array<string>"))


def review_complaint_words(raw_reviews: DataFrame) -> DataFrame:
    """Per word of the comments: scored reviews that hold it, and how many of them are bad (score 1 or 2).

    Repeated rows of a review count once. Only reviews with a comment are moved to find them.
    """
    reviews = (
        raw_reviews.where("review_score is not null and (review_comment_title is not null or review_comment_message is not null)")
        .select("order_id", "review_id", "review_score", "review_comment_title", "review_comment_message")
        .dropDuplicates(["order_id", "review_id"])
    )
    words = F.array_distinct(F.concat(plain_words(F.col("review_comment_title")), plain_words(F.col("review_comment_message"))))
    found = reviews.select(F.explode(words).alias("word"), (F.col("review_score") <= 2).cast("bigint").alias("bad"))
    return found.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("bad").alias("bad_reviews"), F.avg("bad").alias("bad_rate"),
    )
