"""Applying the shop's feeds: changes of orders and movements of money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.functions.columns import money
from mercantile.operators import core

ORDER_COLUMNS = (
    "customer_id", "order_status", "order_purchase_ts", "order_approved_ts", "delivered_carrier_ts", "delivered_customer_ts", "estimated_delivery_ts",
)


def order_changes(raw_changes: DataFrame) -> DataFrame:
    """Changes with their values named as in the core orders; NULL means unchanged."""
    return core.core_orders(raw_changes, also=("change_no", "change_type"))


def current_orders(core_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Core orders after all ``changes``, whatever order these are in and however often they repeat.

    Each column holds the value of the latest change that fills it, else the one the order had. Orders exist if they
    did before or have a 'create' change, unless they also have a 'delete' change.
    """
    filled = lambda c: F.when(F.col(c).isNotNull(), F.struct("change_no", c))
    latest = changes.groupBy("order_id").agg(
        F.bool_or(F.col("change_type") == "create").alias("created"), F.bool_or(F.col("change_type") == "delete").alias("deleted"),
        *[F.max(filled(c))[c].alias(f"new_{c}") for c in ORDER_COLUMNS],
    )
    both = core_orders.withColumn("known", F.lit(True)).join(latest, "order_id", "full")
    there = (F.coalesce("known", F.lit(False)) | F.coalesce("created", F.lit(False))) & ~F.coalesce("deleted", F.lit(False))
    return both.where(there).select("order_id", *[F.coalesce(f"new_{c}", c).alias(c) for c in ORDER_COLUMNS])


def changes_set_aside(core_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changes of orders that nobody has heard of yet: neither known before nor created."""
    heard_of = core_orders.select("order_id").union(changes.where("change_type = 'create'").select("order_id"))
    return changes.join(heard_of, "order_id", "left_anti").distinct()


def payment_events(raw_events: DataFrame) -> DataFrame:
    """Events with their calendar date and their amount in exact cents."""
    return raw_events.select(
        "event_id", "order_id", F.col("payment_sequential").alias("payment_seq"), "event_type",
        money("amount", "amount").alias("amount"), F.to_date("event_time").alias("event_date"),
    )


def daily_cash_flow(events: DataFrame, core_payments: DataFrame) -> DataFrame:
    """Events and money captured and returned per day and payment type; repeated events and payments count once.

    Events without a payment have no payment type.
    """
    types = core_payments.groupBy("order_id", "payment_seq").agg(F.min("payment_type").alias("payment_type"))
    rows = events.dropDuplicates(["event_id"]).join(types, ["order_id", "payment_seq"], "left")
    amount = lambda *kinds: F.coalesce(F.sum(F.when(F.col("event_type").isin(*kinds), F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    totals = rows.groupBy("event_date", "payment_type").agg(
        F.count(F.lit(1)).alias("events"), amount("captured").alias("captured"), amount("refunded", "charged_back").alias("returned"),
    )
    return totals.withColumn("net", (F.col("captured") - F.col("returned")).cast("decimal(28,2)"))
