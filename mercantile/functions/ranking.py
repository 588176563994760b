"""Exact table-wide percent ranks, computed in parallel.

``p(x) = (rows with a smaller x) / (n - 1)``, 0 when ``n = 1``; equal values
share a rank. Two ways to treat NULL:

* ``neutral_nulls=False``: NULL counts as the smallest value and is ranked
  with the rest (it gets p = 0 and counts in n), as SQL's ascending
  ``PERCENT_RANK`` with NULLS FIRST does.
* ``neutral_nulls=True``: only non-NULL values are ranked (n is their
  count) and a NULL gets p = 0.5.

Spark's built-in ``percent_rank`` over an unpartitioned window moves every
row into one task; it stays available as ``method="window"``. The default
has no such step:

1. Every ranked column is unpivoted and aggregated to a histogram of
   ``(column, value) -> rows``; the aggregation is partial before the
   shuffle, so a value held by a third of all rows costs one row per task.
2. The histogram is partitioned by ranges of column and value. Equal values
   share a partition, and the partitions hold about as many values each.
3. Running sums over partitions and within each of them give the number of
   smaller values, which is the exact rank.
4. The ranks join back to the entities on the value. NULLs have a rank of
   their own and match nothing, so they are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercantile.sources.tables import materialize


def rank_column(name: str) -> str:
    return f"p_{name}"


def percent_ranks(
    df: DataFrame, columns: Sequence[str], *, neutral_nulls: bool = False, method: str = "parallel", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``p_<column>``, the ascending percent rank of each column over all rows, or over those with the same ``by``.

    ``method`` is ``"parallel"`` (the default) or ``"window"`` (built-in window, one task for all rows or for each
    group). The columns in ``by`` must not be NULL.
    """
    if method == "window":
        return _window_ranks(df, list(columns), neutral_nulls, list(by))
    if method == "parallel":
        return _parallel_ranks(materialize(df), list(columns), neutral_nulls, list(by))
    raise ValueError(f"unknown method {method!r}")


def _window_ranks(df: DataFrame, columns: list[str], neutral_nulls: bool, by: list[str]) -> DataFrame:
    ranks = {}
    for c in columns:
        if neutral_nulls:
            w = Window.partitionBy(*by, F.col(c).isNull()).orderBy(F.col(c).asc())
            ranks[rank_column(c)] = F.when(F.col(c).isNull(), F.lit(0.5)).otherwise(F.percent_rank().over(w))
        else:
            w = Window.partitionBy(*by).orderBy(F.col(c).asc_nulls_first())
            ranks[rank_column(c)] = F.percent_rank().over(w)
    return df.withColumns(ranks)


def value_histogram(base: DataFrame, columns: list[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per group, column number ``k`` and non-NULL value ``v``, and the range ``part`` that holds the value."""
    entries = F.array(*[F.struct(F.lit(i).alias("k"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])
    long = base.select(*by, F.explode(entries).alias("e")).select(*by, "e.k", "e.v").where(F.col("v").isNotNull())
    counts = materialize(long.groupBy(*by, "k", "v").agg(F.count(F.lit(1)).alias("c")))
    return materialize(counts.repartitionByRange(*by, "k", "v").withColumn("part", F.spark_partition_id()))


def _parallel_ranks(base: DataFrame, columns: list[str], neutral_nulls: bool, by: list[str]) -> DataFrame:
    hist = value_histogram(base, columns, by)
    before = lambda w: F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = hist.groupBy(*by, "k", "part").agg(F.sum("c").alias("c"))
    parts = parts.select(*by, "k", "part", before(Window.partitionBy(*by, "k").orderBy("part")).alias("_before"))
    ranked = hist.join(parts, [*by, "k", "part"]).select(
        *by, "k", "v", (F.col("_before") + before(Window.partitionBy(*by, "k", "part").orderBy("v"))).alias("smaller")
    )
    counts = [F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)]]
    if by:
        ranked = ranked.join(base.groupBy(*by).agg(*counts), by)
    else:
        totals = base.agg(*counts).first()
        ranked = ranked.withColumns({name: F.lit(n) for name, n in totals.asDict().items()})
    ranked = materialize(ranked)
    out, spread = base, F.xxhash64(*base.columns)
    for i, c in enumerate(columns):
        nulls = F.lit(0) if neutral_nulls else F.col("rows") - F.col(f"n{i}")
        others = F.greatest(F.lit(1), F.col(f"n{i}") + nulls - 1)
        side = ranked.where(F.col("k") == i).select(
            *[F.col(g).alias(f"_by_{g}") for g in by],
            F.col("v").alias("_v"), F.lit(0).cast("bigint").alias("_s"), ((F.col("smaller") + nulls) / others).alias(rank_column(c))
        )
        own = F.when(F.col(c).isNull(), spread).otherwise(F.lit(0))
        value = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        out = out.withColumns({"_own": own, "_value": value})
        same = [(out["_value"] == side["_v"]) & (out["_own"] == side["_s"]), *[out[g] == side[f"_by_{g}"] for g in by]]
        out = out.join(side, same, "left").drop("_own", "_value", "_v", "_s", *[f"_by_{g}" for g in by])
        out = out.withColumn(rank_column(c), F.coalesce(rank_column(c), F.lit(0.5 if neutral_nulls else 0.0)))
    return out
