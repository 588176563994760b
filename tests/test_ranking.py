"""The parallel percent rank equals Spark's window rank, ties and NULLs included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mercantile.functions.ranking import percent_ranks, value_histogram


def _rows(n: int, seed: int = 7):
    """Made-up entities with heavily tied, spread-out and hot KPI values."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        tied = rnd.choice([None, 1.0, 2.0, 2.0, 3.0, 5.5])  # heavy ties and NULLs
        spread = None if rnd.random() < 0.1 else rnd.uniform(-1000, 1000)
        hot = 42 if rnd.random() < 0.35 else rnd.randint(0, 10_000)  # one value holds a third of rows
        rows.append((f"e{i}", tied, spread, hot))
    return rows


@pytest.mark.parametrize("neutral", [False, True])
def test_parallel_equals_window(spark, neutral):
    df = spark.createDataFrame(_rows(3000), "id string, tied double, spread double, hot long")
    cols = ["tied", "spread", "hot"]
    window = percent_ranks(df, cols, neutral_nulls=neutral, method="window")
    parallel = percent_ranks(df, cols, neutral_nulls=neutral, method="parallel")
    a = {r["id"]: tuple(r[f"p_{c}"] for c in cols) for r in window.collect()}
    b = {r["id"]: tuple(r[f"p_{c}"] for c in cols) for r in parallel.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], abs=1e-12), key


def test_parallel_without_broadcast_equals_window(spark):
    df = spark.createDataFrame(_rows(800, seed=3), "id string, tied double, spread double, hot long")
    window = percent_ranks(df, ["spread"], method="window")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = percent_ranks(df, ["spread"], method="parallel")
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        b = {r["id"]: r["p_spread"] for r in shuffled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    a = {r["id"]: r["p_spread"] for r in window.collect()}
    assert a == pytest.approx(b, abs=1e-12)


def test_single_entity_and_empty(spark):
    one = spark.createDataFrame([("a", 3.0)], "id string, x double")
    assert percent_ranks(one, ["x"], method="parallel").first()["p_x"] == 0.0
    empty = spark.createDataFrame([], "id string, x double")
    assert percent_ranks(empty, ["x"], method="parallel").count() == 0


def test_parallel_plan_has_no_single_partition_step(spark):
    df = spark.createDataFrame(_rows(500), "id string, tied double, spread double, hot long")
    ranked = percent_ranks(df, ["tied", "spread"], method="parallel")
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rank_never_decreases_with_value(spark):
    df = spark.createDataFrame(_rows(1000), "id string, tied double, spread double, hot long")
    rows = percent_ranks(df, ["spread"], method="parallel").where(F.col("spread").isNotNull()).collect()
    rows.sort(key=lambda r: r["spread"])
    ranks = [r["p_spread"] for r in rows]
    assert ranks == sorted(ranks)


@pytest.mark.parametrize("parts", [4, 16])
def test_no_range_of_values_is_far_above_the_average(spark, parts):
    df = spark.range(20_000).select((F.col("id") * 7 % 20_000).alias("x"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in value_histogram(df, ["x"]).groupBy("part").count().collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(sizes) > parts / 2 and max(sizes) < 2.5 * sum(sizes) / len(sizes)
