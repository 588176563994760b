"""Keeping documents that read like a trusted target corpus, by hashed n-gram likelihood ratios.

Words and word pairs are hashed to ``SLOTS`` slots. Two multinomials over the
slots, one from trusted documents and one from the whole corpus, give each slot
the logarithm of how much likelier it is in trusted text. A document's score is
the mean over its n-grams, so length doesn't matter, and the verdict is a plain
threshold: the same document always gets the same one. Documents that are too
short or repeat themselves fail before that.

Words are what white space separates. NULL and empty texts have no words and
fail; repeated rows each get a verdict. Without trusted documents every slot
counts alike and only the base rules decide.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15
#: Trusted documents to learn the target from, picked by a hash of their ids.
TRUSTED_ROWS = 20_000
#: Trusted documents score about 0; below this, most n-grams are rarer in trusted text than in the corpus.
MIN_SCORE = -0.12
MIN_WORDS = 20
#: Words of a repeated window, and the share of a text's words (in per cent) that such windows may hold.
WINDOW = 8
MAX_REPEATED = 30

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: str) -> Column:
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), _SPACE), lambda w: w != "")


def _slots(hashes: Column) -> Column:
    """Slots of all words and of all pairs of neighbours."""
    pairs = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.concat(
        F.transform(hashes, lambda h: F.pmod(h, F.lit(SLOTS)).cast("int")),
        F.zip_with(
            F.slice(hashes, 1, pairs), F.slice(hashes, 2, pairs),
            lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(SLOTS)).cast("int"),
        ),
    )


def slot_weights(docs: DataFrame, trusted: DataFrame, *, doc_id: str = "doc_id", text: str = "text", rows: int = TRUSTED_ROWS) -> list[float]:
    """Log-likelihood ratio of each slot between trusted documents and all.

    ``trusted`` lists ids in column ``doc_id``. About ``rows`` of them teach the target; ``docs`` count in full.
    """
    ids = trusted.select(F.col(doc_id).alias("_id")).where("_id is not null").distinct()
    share = min(1.0, rows / max(1, ids.count()))
    ids = ids.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003).withColumn("_trusted", F.lit(1))
    hashed = docs.select(F.col(doc_id).alias("_id"), F.transform(_words(text), lambda w: F.xxhash64(w)).alias("h"))
    told = hashed.join(F.broadcast(ids), "_id", "left")  # at most about ``rows`` ids
    counts = told.select("_trusted", F.explode(_slots(F.col("h"))).alias("slot")).groupBy("slot").agg(F.count("slot").alias("n"), F.count("_trusted").alias("t")).collect()
    raw, target = [1.0] * SLOTS, [1.0] * SLOTS
    for row in counts:
        raw[row["slot"]] += row["n"]
        target[row["slot"]] += row["t"]
    if sum(target) == SLOTS:
        return [0.0] * SLOTS
    shift = math.log(sum(raw)) - math.log(sum(target))
    return [round(math.log(t) - math.log(r) + shift, 5) for t, r in zip(target, raw, strict=True)]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more in the text."""

    def covered(sorted_windows: Column) -> Column:
        def start(x: Column, i: Column) -> Column:
            same = (F.get(sorted_windows, i - 1)["h"] == x["h"]) | (F.get(sorted_windows, i + 1)["h"] == x["h"])
            return F.when(same, x["at"])

        starts = F.sort_array(F.filter(F.transform(sorted_windows, start), F.isnotnull))
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

        def add(s: Column, at: Column) -> Column:
            return F.struct((at + WINDOW).alias("end"), (s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n"))

        return F.aggregate(starts, nothing, add, lambda s: s["n"])

    def counted(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(ordered, covered)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
    return F.when(F.size(hashes) > WINDOW, _let(windows, counted)).otherwise(0)


def judge(docs: DataFrame, weights: list[float], *, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without ``text``, with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, score and kept."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    split = docs.select(
        *others, _words(text).alias("_words"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )
    hashed = split.select(
        *others, "n_symbols", "n_dup_lines", F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"),
    )
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")  # folded to one literal
    total = F.aggregate(_slots(F.col("_h")), F.lit(0.0), lambda s, slot: s + F.get(table, slot))
    counted = hashed.select(
        *others, F.size("_h").cast("bigint").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        _repeated_words(F.col("_h")).cast("bigint").alias("n_repeat_words"),
        F.when(F.size("_h") > 0, total / (2 * F.size("_h") - 1)).otherwise(0.0).alias("score"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))
