"""What drives review scores: correlations and a least-squares model.

Both are single-pass aggregations over the item mart. Spark's covariance
aggregates merge partial moments, so they are numerically stable and run in
parallel; the 3x3 normal equations are then solved with column expressions
on the one-row result, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRELATION_DRIVERS = ("distance_km", "freight_value", "price", "delivery_delay_days", "leadtime_days")
MODEL_FEATURES = ("distance_km", "freight_value", "delivery_delay_days")


def review_driver_correlations(sales_with_distance: DataFrame, drivers=CORRELATION_DRIVERS) -> DataFrame:
    """Per driver: rows with both values and their Pearson correlation with the review score.

    NULL when fewer than two rows remain or either side is constant.
    """
    y = F.col("review_score").cast("double")
    aggs = []
    for d in drivers:
        x = F.col(d).cast("double")
        both = y.isNotNull() & x.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [
            F.count_if(both).alias(f"{d}__n"),
            F.corr(xs, ys).alias(f"{d}__r"),
            F.var_pop(xs).alias(f"{d}__vx"),
            F.var_pop(ys).alias(f"{d}__vy"),
        ]
    stats = sales_with_distance.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(d).alias("driver"),
            F.col(f"{d}__n").cast("bigint").alias("rows"),
            F.when(
                (F.col(f"{d}__n") >= 2) & (F.col(f"{d}__vx") > 0) & (F.col(f"{d}__vy") > 0)
                & ~F.isnan(F.col(f"{d}__r")),
                F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"{d}__r"))),
            ).alias("correlation"),
        )
        for d in drivers
    ])
    return stats.select(F.inline(rows))


def _det3(m: list[list[Column]]) -> Column:
    return (
        m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
        - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
        + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0])
    )


def review_drivers_model(sales_with_distance: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Ordinary least squares of review_score on the three features, with an intercept.

    With centred data the slopes solve ``Cov(X) b = Cov(X, y)``; the
    intercept is ``mean(y) - sum(b_i * mean(x_i))``. Cramer's rule solves the
    3x3 system in column expressions.
    """
    if len(features) != 3:
        raise ValueError("the closed-form solve covers exactly three features")
    cols = {f: F.col(f).cast("double") for f in features}
    y = F.col("review_score").cast("double")
    rows = sales_with_distance.where(y.isNotNull())
    for c in cols.values():
        rows = rows.where(c.isNotNull())
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my")]
    for i, a in enumerate(features):
        aggs.append(F.avg(cols[a]).alias(f"m{i}"))
        aggs.append(F.covar_pop(cols[a], y).alias(f"cy{i}"))
        for j, b in enumerate(features):
            if j >= i:
                aggs.append(F.covar_pop(cols[a], cols[b]).alias(f"c{i}{j}"))
    stats = rows.agg(*aggs)

    def c(i: int, j: int) -> Column:
        return F.col(f"c{min(i, j)}{max(i, j)}")

    matrix = [[c(i, j) for j in range(3)] for i in range(3)]
    rhs = [F.col(f"cy{i}") for i in range(3)]
    det = _det3(matrix)
    slopes = []
    for k in range(3):
        replaced = [[rhs[i] if j == k else matrix[i][j] for j in range(3)] for i in range(3)]
        slopes.append(F.when(det != 0, _det3(replaced) / det))
    intercept = F.col("my") - (slopes[0] * F.col("m0") + slopes[1] * F.col("m1") + slopes[2] * F.col("m2"))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), intercept.alias("coefficient")),
        *[F.struct(F.lit(f).alias("term"), slopes[i].alias("coefficient")) for i, f in enumerate(features)],
    )
    return stats.select(F.inline(terms), F.col("n").cast("bigint").alias("training_rows"))
