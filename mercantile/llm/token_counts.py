"""Counting SentencePiece tokens by looking up pre-tokens instead of encoding texts.

No piece of the model holds a word boundary behind another character, so a text
may be cut before every space that follows something else, and its tokens are
those of the cuts. Counts come from two tiers: a broadcast table of the corpus's
most frequent pre-tokens, and a cache in each Python worker for what that table
lacks. Only texts are read and only counts returned; pre-tokens are never
shuffled, apart from one fixed-size summary for the table.

NULL and empty texts have no tokens. Repeated rows each get their count.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries of the broadcast table.
FREQUENT = 4_000
#: Sketches that a task merges.
MERGED = 256
#: Pre-tokens that a worker keeps besides; beyond it, the cache starts anew.
CACHED = 500_000
#: A space that ends a pre-token; further spaces belong to the next one.
_CUT = re.compile(r"(?<=[^ ]) ")


class PieceCounts(dict):
    """Token counts by pre-token. What is missing is encoded once and kept."""

    def __init__(self, model: bytes):
        super().__init__()
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("pieces of this model span word boundaries; its texts can't be cut at spaces")
        self.frequent: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        if not word:
            raise KeyError(word)
        if len(self) >= CACHED + len(self.frequent):
            self.clear()
            self.update(self.frequent)
        count = self[word] = len(self.encoder.encode(word))
        return count

    def start_with(self, frequent: dict[str, int]) -> None:
        if frequent is not self.frequent:
            self.frequent = frequent
            self.update(frequent)

    def of(self, text: str) -> int:
        if "▁" in text:  # the model's own sign for a space
            return len(self.encoder.encode(text))
        try:
            return sum(map(self.__getitem__, text.split(" ")))
        except KeyError:  # several spaces in a row, or at an end
            return sum(self[word] if word else 1 for word in _CUT.split(text)) if text else 0


@functools.lru_cache(maxsize=2)
def _counts(model: bytes) -> PieceCounts:
    return PieceCounts(model)


def frequent_counts(docs: DataFrame, model: bytes, *, text: str = "text", size: int = FREQUENT) -> dict[str, int]:
    """Token counts of about the ``size`` most frequent pre-tokens of all texts.

    Each task keeps a frequent-items sketch of fixed size. Only sketches are merged, those of at most ``MERGED`` tasks
    or groups of tasks at a time. The table decides where a count is looked up, never what it is.
    """
    words = docs.select(F.spark_partition_id().alias("part"), F.explode(F.split(F.col(text), " ")).alias("w")).where("length(w) between 1 and 64")
    merged = lambda rows, how: rows.groupBy(F.floor(F.col("part") / MERGED).alias("part")).agg(F.expr(how).alias("s"))
    sketches = merged(merged(words, f"approx_top_k_accumulate(w, {5 * size})"), f"approx_top_k_combine(s, {5 * size})")
    estimate = F.expr(f"approx_top_k_estimate(approx_top_k_combine(s, {5 * size}), {size})")
    last = sketches.groupBy(F.lit("all")).agg(estimate.alias("top")).first()  # no row if there are no words
    top = last["top"] if last else []
    counts = _counts(model)
    return {row["item"]: counts.of(row["item"]) for row in top}


def count_tokens(docs: DataFrame, model_path: str, *, text: str = "text", frequent: int = FREQUENT) -> Column:
    """A column for ``docs``: the number of tokens of ``text`` under the SentencePiece model at ``model_path``."""
    with open(model_path, "rb") as file:
        model = file.read()
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model, frequent_counts(docs, model, text=text, size=frequent)))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        counts = _counts(shared.value[0])
        counts.start_with(shared.value[1])
        return pa.array([counts.of(t) if t else 0 for t in texts.to_pylist()], type=pa.int64())

    return tokens(F.col(text))
