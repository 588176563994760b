"""Plan checks: the physical plans keep the properties the jobs rely on at scale.

Broadcasts are switched off, as they would be for tables far above the
broadcast threshold, so the plans show the shuffles a large run performs.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mercantile.operators import customers, products, sellers
from mercantile.plans import jobs
from mercantile.plans.layers import Layers

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas")
JOBS = ("sales_with_distance", "seller_metrics", "product_price_position", "customer_rfm",
        "monthly_sales_summary", "raw_quality_report", "order_payment_reconciliation", "state_flows")


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_rows_or_cross_products(no_broadcast, data_dir, name):
    plan = _plan(getattr(jobs, name)(no_broadcast, str(data_dir / "sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(no_broadcast, data_dir):
    text = _formatted(jobs.sales_with_distance(no_broadcast, str(data_dir / "sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert len(schemas) >= 8, text
    joined = ",".join(schemas)
    for unused in ("review_comment_message", "review_comment_title", "geolocation_city", "product_photos_qty",
                   "order_approved_at"):
        assert unused not in joined


def test_product_kpis_run_the_item_mart_once(no_broadcast, data_dir):
    plan = _plan(jobs.product_kpis(no_broadcast, str(data_dir / "sf0.01")))
    assert plan.count("raw_order_items.parquet") == 1


@pytest.mark.parametrize("which", ["customers", "sellers", "products"])
def test_parallel_scores_have_no_global_window(no_broadcast, data_dir, which):
    layers = Layers(no_broadcast, str(data_dir / "sf0.01"))
    if which == "customers":
        df = customers.customer_scores(layers.customer_rfm, rank_method="parallel")
    elif which == "sellers":
        df = sellers.seller_scores(layers.seller_metrics(1), sellers.SellerScoreSpec(min_orders=1),
                                   rank_method="parallel")
    else:
        df = products.product_scores(layers.product_price_position, products.ProductScoreSpec(min_units=1),
                                     rank_method="parallel")
    plan = _plan(df)
    assert "percent_rank" not in plan
    assert "Exchange SinglePartition" not in plan


def test_parallel_scores_equal_window_scores(spark, data_dir):
    layers = Layers(spark, str(data_dir / "sf0.01"))
    window = customers.customer_scores(layers.customer_rfm, rank_method="window").collect()
    parallel = customers.customer_scores(layers.customer_rfm, rank_method="parallel").collect()
    assert [tuple(r) for r in window] == [tuple(r) for r in parallel]


def test_price_position_reads_the_checkpointed_kpis(no_broadcast, data_dir):
    plan = _plan(jobs.product_price_position(no_broadcast, str(data_dir / "sf0.01")))
    assert "raw_order_items.parquet" not in plan
