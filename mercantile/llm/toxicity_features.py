"""Features of toxic texts.

They live apart from the model, so that the Python workers that measure texts need not load a machine-learning
library each, and look at a few texts at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

#: Words between an insult and a pronoun that may refer to its target.
NEAR = 5
#: Texts that a worker turns into Python objects at a time.
TEXTS = 256

INSULTS = frozenset((
    "idiot moron stupid dumb trash scum loser pathetic disgusting worthless clown bastard bitch asshole retard "
    "idiota imbécil estúpido basura mierda imbécile stupide connard ordure salaud "
    "dummkopf arschloch blödmann abschaum widerlich wertlos"
).split())
SECOND_PERSON = frozenset("you your yours youre yourself u ur tu te toi ton ta tes vous votre du dich dir dein deine ihr euch usted tú ti tus vosotros".split())

_WORD = re.compile(r"[^\W\d_]+")
_OBFUSCATED = re.compile(r"[^\W\d_]+(?:[0134578@$!*]+[^\W\d_]+)+")
_DISGUISES = str.maketrans("0134578@$!", "oieastbasi", "*")
_CAPITAL_WORD = re.compile(r"\b[A-Z]{3,}\b")
_PUNCTUATION = re.compile(r"[^\w\s]")

NAMES = ("insults", "learned", "strength", "near_you", "capitals", "capital_words", "exclamations", "punctuation", "obfuscated", "length")


def beginnings(word: str) -> tuple[str, str]:
    return word[:4], word[:5]


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values named in ``NAMES``; ``lexicon`` has the log-likelihood ratio of word beginnings."""
    words = _WORD.findall(text.lower())
    n, chars = max(1, len(words)), max(1, len(text))
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    learned = [i for i, w in enumerate(words) if w[:4] in lexicon or w[:5] in lexicon]
    strength = sum({b: lexicon.get(b, 0.0) for i in learned for b in beginnings(words[i])}.values())
    hits = {*insults, *learned}
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    hidden = [w.translate(_DISGUISES) for w in _OBFUSCATED.findall(text.lower())]
    obfuscated = sum(w in INSULTS or w[:4] in lexicon or w[:5] in lexicon for w in hidden)
    return [
        len(insults) / n, len(learned) / n, min(strength, 50.0), near / n,
        sum(map(len, re.findall("[A-Z]+", text))) / chars, len(_CAPITAL_WORD.findall(text)) / n,
        text.count("!") / chars, len(_PUNCTUATION.findall(text)) / chars, obfuscated / n, math.log1p(len(words)),
    ]


def _texts(column: pa.Array) -> Iterator[str]:
    for start in range(0, len(column), TEXTS):
        for text in column.slice(start, TEXTS).to_pylist():
            yield text or ""


@F.arrow_udf(ArrayType(StringType()))
def word_beginnings(text: pa.Array) -> pa.Array:
    """Distinct beginnings of the words of each text."""
    return pa.array([sorted({b for w in _WORD.findall(t.lower()) for b in beginnings(w)}) for t in _texts(text)], type=pa.list_(pa.string()))


def with_features(docs: DataFrame, lexicon: dict[str, float], text: str) -> DataFrame:
    """``docs`` with the values named in ``NAMES`` in column ``_features``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([features(t, shared.value) for t in _texts(texts)], type=pa.list_(pa.float64()))

    return docs.withColumn("_features", measure(F.col(text)))
