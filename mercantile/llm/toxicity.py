"""Scoring texts for toxicity with gradient-boosted trees over dense features.

The features are densities of insulting words, how often a second-person pronoun
stands near them, and rates of capitals, punctuation and obfuscated spellings.
Besides a short list of insults, the lexicon holds word beginnings that labelled
toxic texts use far more often than others, so it covers inflected forms and
languages without a list. Lexicon, trees and calibration learn from different
labelled rows, as words that fit by chance would mislead the trees otherwise.
Isotonic regression turns the trees' output into a probability.

NULL and empty texts have no words; they get the score of a text without any
signs. If the labels lack one of the two classes, nothing tells toxic texts from
others, and every text gets the labels' mean, but 0.5 at most. Repeated rows each get their score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercantile.llm.toxicity_features import with_features, word_beginnings

#: Labelled rows to learn from, picked by a hash of their ids.
TRAINING_ROWS = 24_000
#: Word beginnings kept in the lexicon, and what they need: toxic texts with them, and how much likelier they are there.
LEXICON_SIZE = 5000
MIN_TEXTS = 4
MIN_RATIO = 8.0


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Word beginnings typical of toxic texts; ``labelled`` has text and toxic (0 or 1)."""
    totals = labelled.agg(F.count("toxic").alias("n"), F.sum("toxic").alias("t")).first()
    if not totals["t"] or totals["t"] == totals["n"]:
        return {}
    counts = labelled.select("toxic", F.explode(word_beginnings("text")).alias("b")).groupBy("b").agg(F.sum("toxic").alias("t"), F.count("b").alias("n"))
    ratio = (F.col("t") + 0.5) / (totals["t"] + 1) / ((F.col("n") - F.col("t") + 0.5) / (totals["n"] - totals["t"] + 1))
    best = counts.where((F.col("t") >= MIN_TEXTS) & (ratio >= MIN_RATIO)).orderBy(F.desc("t"), "b").limit(size)
    return {row["b"]: math.log(row["ratio"]) for row in best.withColumn("ratio", ratio).collect()}


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    mean: float


def _local(spark: SparkSession, rows: list[tuple[list[float], float]]) -> DataFrame:
    return spark.createDataFrame(rows, "_features array<double>, toxic double").select("toxic", array_to_vector("_features").alias("_vector")).coalesce(2)


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit lexicon, trees and calibration on about ``rows`` labelled texts, a third of them each."""
    labels = labels.select(F.col(doc_id).alias("_id"), F.col(toxic).cast("double").alias("toxic")).where("_id is not null and toxic in (0, 1)").dropDuplicates(["_id"])
    share = min(1.0, rows / max(1, labels.count()))
    at = F.pmod(F.xxhash64("_id"), F.lit(3_000_000))
    chosen = labels.where(at < share * 3_000_000).withColumn("fold", F.pmod(at, F.lit(3)))
    told = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")  # at most about ``rows`` ids
    lexicon = learn_lexicon(told.where("fold = 0"))
    measured = with_features(told.where("fold > 0"), lexicon, "text").select("fold", "_features", "toxic").collect()
    folds = {k: [(r["_features"], r["toxic"]) for r in measured if r["fold"] == k] for k in (1, 2)}
    known = [t for fold in folds.values() for _, t in fold]
    mean = min(0.5, sum(known) / len(known)) if known else 0.0
    if any(len({t for _, t in fold}) < 2 for fold in folds.values()):
        return ToxicityModel(lexicon, None, None, mean)
    spark = docs.sparkSession
    trees = GBTClassifier(featuresCol="_vector", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(_local(spark, folds[1]))
    raw = trees.transform(_local(spark, folds[2])).select("toxic", vector_to_array("probability")[1].alias("_raw"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration, mean)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of being toxic in column ``score``."""
    if model.trees is None or model.calibration is None:
        return docs.withColumn(score, F.lit(model.mean))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(text).alias("_text"))
    measured = with_features(row, model.lexicon, "_text").select("_row", array_to_vector("_features").alias("_vector"))
    raw = model.trees.transform(measured).select("_row", vector_to_array("probability")[1].alias("_raw"))
    scored = model.calibration.transform(raw)
    value = F.least(F.greatest(F.col("_score"), F.lit(0.0)), F.lit(1.0))
    return scored.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != score], value.alias(score))
