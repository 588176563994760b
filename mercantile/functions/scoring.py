"""Weighted scores, tiers and score summaries shared by all three scores.

Every score has one shape: KPIs per entity -> optional evidence filter ->
table-wide percent rank per KPI -> weighted sub-scores -> overall score ->
tier. The weights and thresholds live in frozen specifications so a team can
tune them without touching the jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercantile.functions.ranking import rank_column


@dataclass(frozen=True)
class Term:
    """One ranked KPI in a sub-score; ``inverted`` scores ``1 - p`` (lower is better)."""

    kpi: str
    weight: float | None = None
    inverted: bool = False


@dataclass(frozen=True)
class SubScore:
    """A sub-score: the weighted sum of its terms, times ``scale``."""

    name: str
    terms: tuple[Term, ...]
    scale: float = 100.0


@dataclass(frozen=True)
class Tiers:
    """Label of the first threshold the score reaches, else ``default``."""

    thresholds: tuple[tuple[float, str], ...]
    default: str


def term_value(term: Term) -> Column:
    p = F.col(rank_column(term.kpi))
    x = (F.lit(1.0) - p) if term.inverted else p
    return x * F.lit(term.weight) if term.weight is not None else x


def weighted_sum(parts: Sequence[Column]) -> Column:
    """Sum in the given term order, so results are reproducible to the last bit."""
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total


def weighted_score(score: SubScore) -> Column:
    value = weighted_sum([term_value(t) for t in score.terms])
    return value * F.lit(score.scale) if score.scale != 1.0 else value


def weighted_columns(weights: Sequence[tuple[str, float]]) -> Column:
    """Weighted sum of existing score columns, e.g. the overall score."""
    return weighted_sum([F.col(c) * F.lit(w) for c, w in weights])


def assign_tier(score: Column, tiers: Tiers) -> Column:
    thresholds = list(tiers.thresholds)
    threshold, label = thresholds[0]
    expr = F.when(score >= F.lit(threshold), F.lit(label))
    for threshold, label in thresholds[1:]:
        expr = expr.when(score >= F.lit(threshold), F.lit(label))
    return expr.otherwise(F.lit(tiers.default))


def tier_distribution(scores: DataFrame, tier: str) -> DataFrame:
    """Entities and share per tier label present in ``scores``.

    The total comes from a window over the aggregated labels, a handful of
    rows, so the score table is read once.
    """
    counts = scores.groupBy(tier).agg(F.count(F.lit(1)).alias("entities"))
    total = F.sum("entities").over(Window.partitionBy())
    return counts.select(tier, "entities", (F.col("entities") / total).cast("double").alias("share"))


def score_bands(scores: DataFrame, score: str, width: float = 10.0, top: float = 100.0) -> DataFrame:
    """Entities per score band of ``width``; the top score falls in the last band."""
    last_band = top - width
    band = F.least(F.floor(F.col(score) / width) * width, F.lit(last_band)).cast("bigint")
    return (
        scores.where(F.col(score).isNotNull())
        .groupBy(band.alias("band_start"))
        .agg(F.count(F.lit(1)).alias("entities"))
    )
