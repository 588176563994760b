"""Token ids of a corpus in ORC files, ordered by document.

Ids are integer lists, which ORC stores run-length encoded in stripes that
readers can split. Each stripe has row indexes and a Bloom filter on the
document id, so a lookup of single documents skips nearly all stripes.

Columns: the document id, ``part`` (the file's place in the whole order),
``first`` (ids of the documents before it in that part), ``n_tokens`` and
``ids``. NULL and empty texts hold the end id only. Documents with equal ids
follow each other in the order of their texts; NULL ids come first.
"""

from __future__ import annotations

import functools
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

#: Words that a worker keeps with their ids; beyond it, the cache starts anew.
CACHED = 400_000
#: Python counts these as white space, the tokenizer doesn't.
_ODD = ("\x1c", "\x1d", "\x1e", "\x1f", "<|")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words in which the tokenizer starts anew between letters and other characters.
_PLAIN = re.compile(f"[!-&(-~{_LETTERS}]+")
_PARTS = re.compile(f"[{_LETTERS}]+|[^{_LETTERS}]+")
_WORD = re.compile(f"[{_LETTERS}]+")


class WordIds(dict):
    """Ids by word, as bytes of unsigned 32-bit integers, for tokenizers that drop white space and start anew behind it."""

    def __init__(self, model: str):
        super().__init__()
        self.encoder = Tokenizer.from_str(model)
        # How the model spells each letter, so that words of letters need neither normaliser nor splitter.
        letters = filter(re.compile(f"[{_LETTERS}]").match, map(chr, range(256)))
        self.spelling = str.maketrans({c: self._spell(c) for c in letters})

    def _spell(self, letter: str) -> str:
        plain = self.encoder.normalizer.normalize_str(letter) if self.encoder.normalizer else letter
        return "".join(piece for piece, _ in self.encoder.pre_tokenizer.pre_tokenize_str(plain))

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoder.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED:
            self.clear()
        if _WORD.fullmatch(word):
            ids = array("I", [token.id for token in self.encoder.model.tokenize(word.translate(self.spelling))]).tobytes()
        elif _PLAIN.fullmatch(word) and len(parts := _PARTS.findall(word)) > 1:
            ids = b"".join([self[part] for part in parts])
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if any(sign in text for sign in _ODD):
            return self._encode(text)
        return b"".join(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def _word_ids(model: str) -> WordIds:
    return WordIds(model)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, *, end_id: int, doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode every text, append ``end_id`` and write the ids to a new folder at ``path`` in ascending ``doc_id`` order."""
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, first = _word_ids(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [words.of(t or "") + end for t in batch.column(1).to_pylist()]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            offsets = np.concatenate([[0], np.cumsum(counts)])
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values)
            parts = pa.array(np.full(len(ids), part, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), parts, pa.array(first + offsets[:-1]), pa.array(counts), lists], names=names)
            first += int(offsets[-1])

    names = ["doc_id", "part", "first", "n_tokens", "ids"]
    one = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ordered = one.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    schema = f"doc_id {one.schema['doc_id'].dataType.simpleString()}, part int, first bigint, n_tokens bigint, ids array<int>"
    writer = ordered.mapInArrow(encode, schema).write.mode("errorifexists")
    writer.options(**{"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "2000"}).orc(path)


@F.arrow_udf(LongType())
def _crc32(ids: pa.Array) -> pa.Array:
    values, offsets = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_pylist()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], type=pa.int64())


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents at ``path`` with ``start``, the number of ids of all documents before each."""
    files = spark.read.orc(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # Two numbers for each file are sent everywhere, so that the ids stay where they are read.
    return files.join(F.broadcast(parts), "part").select("doc_id", (F.col("_before") + F.col("first")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of the ids: the CRC-32 of a document's ids as little-endian unsigned 32-bit integers."""
    return tokens.withColumn("ids_crc32", _crc32("ids")).drop("ids")
