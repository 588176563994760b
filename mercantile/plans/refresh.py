"""Table-writing jobs: the core layer and the full refresh.

A refresh replaces every table it writes, in dependency order. Later steps
read the tables earlier steps wrote, which cuts the lineage: a lost
executor late in the run recomputes from the written core tables, not from
the raw exports. A run stopped at any point and started again rewrites
every table from the same inputs, so it ends with the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.operators import core, quality
from mercantile.plans.layers import CORE_TABLES, Layers
from mercantile.sources.raw import RawTables, raw_path
from mercantile.sources.tables import export_scores, replace_table, table_counts

SCORE_TABLES = ("seller_scores", "product_scores", "customer_scores")
# Best first: score descending, then entity id.
SCORE_ORDER = {
    "seller_scores": ("overall_seller_score", "seller_id"),
    "product_scores": ("overall_product_score", "product_id"),
    "customer_scores": ("customer_value_score", "customer_id"),
}


def default_target(spark: SparkSession, name: str) -> str:
    """Where a job writes its tables when no folder is given: under the warehouse folder."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/mercantile/{name}"


def write_core_layer(spark: SparkSession, raw_dir: str, target_dir: str) -> dict[str, str]:
    """Write the eight core tables under ``target_dir``; returns table name -> path."""
    built = core.core_tables(RawTables(spark, raw_dir))
    written = {}
    for name in CORE_TABLES:
        path = f"{target_dir.rstrip('/')}/{name}"
        replace_table(built[name], path)
        written[name] = path
    return written


def core_layer_refresh(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Clean the nine raw tables into the eight core tables; one row count per table."""
    return table_counts(spark, write_core_layer(spark, raw_dir, target_dir))


def full_refresh(spark: SparkSession, raw_dir: str, target_dir: str, export_dir: str | None = None) -> DataFrame:
    """Rebuild the core layer, the distance mart and the three score tables.

    The score tables are written best first and exported as Parquet and as
    CSV with a header row under ``export_dir`` (default
    ``<target_dir>/exports``). Returns one row count per written table.
    """
    target = target_dir.rstrip("/")
    written = write_core_layer(spark, raw_dir, target)
    layers = Layers(spark, core_dir=target)
    mart_path = f"{target}/sales_with_distance"
    # Score from the written mart, so the item joins run once per refresh.
    layers.sales_with_distance = replace_table(layers.sales_with_distance, mart_path)
    written["sales_with_distance"] = mart_path

    scores = {
        "seller_scores": layers.seller_scores(),
        "product_scores": layers.product_scores(),
        "customer_scores": layers.customer_scores(),
    }
    exports = (export_dir or f"{target}/exports").rstrip("/")
    for name in SCORE_TABLES:
        path = f"{target}/{name}"
        table = replace_table(scores[name], path)
        written[name] = path
        score, key = SCORE_ORDER[name]
        order = [F.desc(score), F.asc(key)]
        export_scores(table, f"{exports}/{name}.parquet", "parquet", order)
        export_scores(table, f"{exports}/{name}.csv", "csv", order)
    return table_counts(spark, written)


#: Tables that hold rows of single orders.
ORDER_TABLES = ("raw_orders", "raw_order_items", "raw_payments", "raw_reviews", "raw_order_changes", "raw_payment_events")


def erase_orders(spark: SparkSession, raw_dir: str, target_dir: str) -> DataFrame:
    """Write the order tables anew without deleted orders; one row per table with its rows before, erased and kept.

    An order is erased if any of its changes is a 'delete'. These changes themselves stay, so that the next run knows
    rows of the order that come late. ``target_dir`` must be another folder than ``raw_dir``, which stays as it is.
    """
    if target_dir.rstrip("/") == raw_dir.rstrip("/"):
        raise ValueError("the tables can't be written over those that are read")
    deletes = F.col("change_type").eqNullSafe("delete")
    erased = spark.read.parquet(raw_path(raw_dir, "raw_order_changes")).where(deletes).select("order_id").distinct()
    counts = []
    for name in ORDER_TABLES:
        before = spark.read.parquet(raw_path(raw_dir, name))
        kept = before.join(erased, "order_id", "left_anti").select(before.columns)
        if name == "raw_order_changes":
            kept = kept.union(before.where(deletes & F.col("order_id").isNotNull()))
        after = replace_table(kept, raw_path(target_dir, name))
        totals = before.agg(F.count(F.lit(1)).alias("rows_before")).join(after.agg(F.count(F.lit(1)).alias("rows_kept")))
        counts.append(totals.select(F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - F.col("rows_kept")).alias("rows_erased"), "rows_kept"))
    return reduce(DataFrame.union, counts)


def erase_orders_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Erase deleted orders, writing into the default folder under the warehouse."""
    return erase_orders(spark, raw_dir, default_target(spark, "without_erased_orders"))


def core_layer_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Core-layer refresh into the default folder under the warehouse."""
    return core_layer_refresh(spark, raw_dir, default_target(spark, "core_layer"))


def full_refresh_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh into the default folder under the warehouse."""
    return full_refresh(spark, raw_dir, default_target(spark, "full_refresh"))


def write_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the stored validation report on the raw tables and return it."""
    report = quality.raw_quality_report(RawTables(spark, raw_dir))
    return replace_table(report, default_target(spark, "raw_quality_report"))


def write_time_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the stored list of raw time text that does not parse and return it."""
    raw = RawTables(spark, raw_dir)
    rows = quality.unparseable_time_quarantine(raw.order_items, raw.reviews)
    return replace_table(rows, default_target(spark, "unparseable_time_quarantine"))


def write_seller_score_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the seller scores of each purchase month, replacing earlier contents."""
    return replace_table(Layers(spark, raw_dir).seller_score_history(), default_target(spark, "seller_score_history"))
