"""Language identification with a string kernel.

Two texts are similar if they contain the same byte n-grams: the blended
spectrum kernel is the number of n-grams of length 2 to 4 present in both,
divided by the root of the two numbers of n-grams. Kernel values against a fixed
set of landmark texts (the Nyström approximation) are the features of one ridge
regression per language. Texts are scored in batches: one matrix product gives
the kernel values, a second the languages' scores.

A text that is NULL or has no letter is ``und`` with score 0, and so is every
text if there is nothing to learn from. Rows without a language teach nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from mercantile.llm.words import blocks, text_bytes

LENGTHS = (2, 3, 4)
#: Slots that n-grams are hashed to.
SLOTS = 8192
#: Labelled texts to learn from, in equal shares per language, and those of them that serve as landmarks.
TRAINING_ROWS = 8000
LANDMARKS = 256
RIDGE = 1e-3


def present_n_grams(texts: list[bytes]) -> np.ndarray:
    """For each text, which slots its n-grams take; A-Z count as a-z."""
    joined = np.frombuffer((b"\n".join(texts) + b"\n").lower(), dtype=np.uint8).astype(np.uint32)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * SLOTS, lengths)
    present = np.zeros(len(texts) * SLOTS, dtype=bool)
    code = joined
    for n in range(2, max(LENGTHS) + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ joined[n - 1 :]
        if n in LENGTHS:
            slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
            present[row[: len(slot)] + slot] = True
    return present.reshape(len(texts), SLOTS)


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams of each pair of texts, as a share of their own."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    own = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))
    return (a @ b.T) / own


class LanguageModel:
    """Kernel ridge regressions, one per language against the rest, over landmark texts."""

    def __init__(self, present: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE):
        self.languages = sorted(set(languages))
        self.landmarks = present[:: max(1, len(present) // landmarks)][:landmarks]
        values, vectors = np.linalg.eigh(kernel(self.landmarks, self.landmarks).astype(np.float64))
        keep = values > 1e-6 * values.max()
        whiten = vectors[:, keep] / np.sqrt(values[keep])
        features = kernel(present, self.landmarks) @ whiten
        target = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
        weight = 1 / np.sqrt((target > 0).sum(0))[np.argmax(target, 1)][:, None]  # languages count alike
        features, target = features * weight, target * weight
        gram = features.T @ features
        solved = np.linalg.solve(gram + ridge * np.trace(gram) / len(gram) * np.eye(len(gram)), features.T @ target)
        self.weights = (whiten @ solved).astype(np.float32)

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        margins = kernel(present_n_grams(texts), self.landmarks) @ self.weights
        best = margins.argmax(1)
        return [self.languages[i] for i in best], np.clip((margins.max(1) + 1) / 2, 0, 1)


@F.arrow_udf(BinaryType())
def _packed(text: pa.Array) -> pa.Array:
    return pa.array([np.packbits(row).tobytes() for _, some in blocks(text_bytes(text)) for row in present_n_grams(some)], type=pa.binary())


def learn_languages(docs: DataFrame, *, text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit the model on about ``rows`` labelled texts, picked by a hash of the text in equal shares per language."""
    labelled = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows / len(counts) / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
    sample = chosen.select("lang", F.xxhash64("text").alias("at"), _packed("text").alias("bits")).toPandas().sort_values(["at", "lang"])
    if sample.empty:
        return None
    present = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), dtype=np.uint8)).reshape(len(sample), SLOTS)
    return LanguageModel(present, sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None, *, text: str = "text") -> Column:
    """A struct column for ``docs``: lang and score."""
    und = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return und
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for _, some in blocks(text_bytes(texts)):
            languages, scores = shared.value.predict(some)
            out += [{"lang": a, "score": float(b)} for a, b in zip(languages, scores, strict=True)]
        return pa.array(out, type=kind)

    return F.when(F.col(text).rlike(r"\p{L}"), predict(F.col(text))).otherwise(und)
