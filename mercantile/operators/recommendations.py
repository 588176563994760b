"""Products bought by the same people, and what to recommend to each of them.

Counting pairs is the expensive step, as a person with n products adds n * (n - 1) / 2 pairs. The products of heavy
buyers are dealt into blocks, and every two blocks meet in a task of their own; so no task counts all pairs of one
person. Each pair is counted once for both directions, within tasks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.sources.tables import materialize

#: Products of a person that meet in one place.
BLOCK = 256


def bought_products(core_orders: DataFrame, core_order_items: DataFrame, core_customers: DataFrame) -> DataFrame:
    """Each person's distinct products; items of unknown orders or accounts are left out."""
    orders = core_orders.select("order_id", "customer_id").join(core_customers.select("customer_id", "customer_unique_id"), "customer_id")
    rows = core_order_items.select("order_id", "product_id").join(orders, "order_id").select("customer_unique_id", "product_id")
    return rows.where("customer_unique_id is not null and product_id is not null").distinct()


def shared_buyers(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_id, other_product_id and shared_customers of every two products with a buyer in common, the smaller id first."""
    sizes = bought.groupBy("customer_unique_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = bought.join(sizes, "customer_unique_id").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = [F.col("customer_unique_id").alias("person"), F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "product_id"]
    a, b = dealt.select(*meeting).alias("a"), dealt.select(*meeting).alias("b")
    # Two products of one block meet only where it is paired with itself.
    together = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("person", "i", "j")]
    once = (F.col("a.product_id") < F.col("b.product_id")) & ((F.col("a.i") == F.col("a.j")) | (F.col("a.block") != F.col("b.block")))
    pairs = a.join(b, [*together, once]).groupBy(F.col("a.product_id").alias("product_id"), F.col("b.product_id").alias("other_product_id"))
    return pairs.agg(F.count(F.lit(1)).alias("shared_customers"))


def also_bought_products(bought: DataFrame, top_k: int = 10) -> DataFrame:
    """The ``top_k`` products that most buyers of each product also bought; ties go to the smaller id.

    Pairs are counted by the products' numbers, which have the order of their ids and are a fraction of their size.
    """
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    products = materialize(buyers.orderBy("product_id").withColumn("number", F.monotonically_increasing_id()))
    numbers = products.select("product_id", "number")
    pairs = shared_buyers(bought.join(numbers, "product_id").select("customer_unique_id", F.col("number").alias("product_id")))
    both = F.array(F.struct("product_id", "other_product_id"), F.struct(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id")))
    directed = pairs.select(F.explode(both).alias("p"), "shared_customers").select("p.*", "shared_customers")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "other_product_id")
    kept = directed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_k)
    kept = kept.withColumnsRenamed({"product_id": "number", "other_product_id": "other_number"})
    others = numbers.select(F.col("product_id").alias("other_product_id"), F.col("number").alias("other_number"))
    return kept.join(products, "number").join(others, "other_number").select(
        "product_id", F.col("rank").cast("bigint").alias("rank"), "other_product_id", "shared_customers", "customers",
        (F.col("shared_customers") / F.col("customers")).alias("confidence"),
    )


def customer_recommendations(bought: DataFrame, also_bought: DataFrame, product_scores: DataFrame, max_products: int = 10) -> DataFrame:
    """Products that buyers of a person's products also bought, without those the person has and without risky ones.

    A product's score adds up the shared customers of all products that suggest it. What a product suggests moves as
    one row to each person who has it; everything about a person is then settled in one place.
    """
    risky = product_scores.where("product_tier = 'RISKY'").select(F.col("product_id").alias("other_product_id"))
    rules = also_bought.join(risky, "other_product_id", "left_anti").select("product_id", "other_product_id", "shared_customers")
    lists = rules.groupBy("product_id").agg(F.collect_list(F.struct("other_product_id", "shared_customers")).alias("suggested"))
    own = F.array(F.struct(F.col("product_id").alias("other_product_id"), F.lit(None).cast("bigint").alias("shared_customers")))
    moved = bought.join(lists, "product_id", "left").repartition("customer_unique_id")
    rows = moved.select("customer_unique_id", "product_id", F.inline(F.concat(own, F.coalesce("suggested", F.array()))))
    because = F.when(F.col("shared_customers").isNotNull(), F.struct((-F.col("shared_customers")).alias("n"), "product_id"))
    suggested = rows.groupBy("customer_unique_id", "other_product_id").agg(
        F.sum("shared_customers").alias("score"), F.min(because).alias("because"), F.max(F.col("shared_customers").isNull()).alias("owned"),
    )
    best = Window.partitionBy("customer_unique_id").orderBy(F.desc("score"), "other_product_id")
    new = suggested.where(~F.col("owned")).withColumn("rank", F.row_number().over(best))
    return new.where(F.col("rank") <= max_products).select(
        "customer_unique_id", F.col("rank").cast("bigint").alias("rank"), F.col("other_product_id").alias("product_id"), "score",
        F.col("because.product_id").alias("because_product_id"),
    )
