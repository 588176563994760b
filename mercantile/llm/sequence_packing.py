"""Packing documents into training sequences next to texts on the same subject.

Documents are tokenised once and dealt into shards so that texts which share
phrases tend to meet. Each shard has a BM25 index over token ids. Whatever
document opens a sequence is the query; the best unused neighbours follow it
until the sequence is full, the last one is cut there, and its rest opens the
next sequence. So only the last sequence of a task can have padding, and every
token lies in exactly one piece.

Document frequencies are counted over the whole corpus. Terms are token ids,
which bounds that table by the vocabulary. NULL and empty texts consist of the
end id; repeated rows are packed each.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.llm.words import mix
from mercantile.sources.tables import materialize

SEQUENCE = 2048
#: Tokens of a shard, which one task holds at a time.
SHARD_TOKENS = 4_000_000
#: Terms of a document that are looked up at a time, rarest first.
QUERY_TERMS = 24
K1, B = 1.2, 0.75
#: Pieces that a task returns at a time; a piece has up to 8 KB of ids.
BATCH_ROWS = 256

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@functools.lru_cache(maxsize=2)
def byte_bpe(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file; the end-of-text sign inside a text is its special token, behind all ranks."""
    tokens = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={END_OF_TEXT: len(tokens)})


def _tokenise(docs: DataFrame, ranks: bytes, end_id: int) -> DataFrame:
    """id, ids (two bytes each) and route, a hash that texts with common phrases are likely to share."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(shared.value)
        if encoding.max_token_value >= 1 << 16:
            raise ValueError("ids of this tokenizer don't fit two bytes")
        for batch in batches:
            ids, routes = [], []
            for text in (t for at in range(0, len(batch), 256) for t in batch.column(1).slice(at, 256).to_pylist()):
                own = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype(np.uint64)
                phrases = own if len(own) < 4 else own[:-3] + (own[1:-2] << np.uint64(16)) + (own[2:-1] << np.uint64(32))
                ids.append(own.astype("<u2").tobytes())
                routes.append(int(mix(phrases).min() >> np.uint64(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, type=pa.binary()), pa.array(routes, type=pa.int64())], names=["id", "ids", "route"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, ids binary, route bigint")


def document_frequencies(tokens: DataFrame) -> np.ndarray:
    """In how many documents each token id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                found[np.unique(np.frombuffer(ids, dtype="<u2"))] += 1
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms.astype(np.int32)), pa.array(found[terms])], names=["term", "n"])

    out = np.zeros(1 << 16, dtype=np.int64)
    for row in tokens.select("ids").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


class Bm25:
    """Inverted index of one shard."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean_length: float):
        found = (np.unique(d, return_counts=True) for d in docs)
        terms, counts = zip(*((t, n.astype(np.float32)) for t, n in found), strict=True)
        lengths = np.array([len(d) for d in docs], dtype=np.float32)
        sizes = np.array([len(t) for t in terms])
        term, owner = np.concatenate(terms), np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
        tf = np.concatenate(counts)
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[owner] / mean_length))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange((1 << 16) + 1))
        self.terms, self.idf, self.size = terms, idf, len(docs)

    def neighbours(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share any term with ``doc``: the best by its rarest terms, then by the next ones.

        The caller marks in ``unused`` what it takes; the rest of the terms is looked up only if it asks for more.
        """
        query = self.terms[doc]
        query = query[self.starts[query + np.int64(1)] - self.starts[query] > 1]
        query = query[np.argsort(-self.idf[query], kind="stable")].astype(np.int64)
        for at in range(0, len(query), QUERY_TERMS):
            lists = [slice(self.starts[t], self.starts[t + 1]) for t in query[at : at + QUERY_TERMS]]
            score = np.bincount(np.concatenate([self.owner[x] for x in lists]), np.concatenate([self.weight[x] for x in lists]), self.size)
            found = np.flatnonzero((score > 0) & unused)
            yield from found[np.argsort(-score[found], kind="stable")].tolist()


def packing_order(docs: list[np.ndarray], index: Bm25, filled: int, length: int = SEQUENCE) -> list[int]:
    """The order in which to lay out a shard's documents, ``filled`` tokens into a sequence."""
    unused = np.ones(len(docs), dtype=bool)
    order: list[int] = []
    for first in range(len(docs)):
        seed = first if unused[first] else -1
        while seed >= 0:
            if unused[seed]:
                order.append(seed)
                unused[seed] = False
                filled += len(docs[seed])
            room, last = -filled % length, -1
            for last in index.neighbours(seed, unused) if room else ():
                order.append(last)
                unused[last] = False
                filled += len(docs[last])
                room -= len(docs[last])
                if room <= 0:
                    break
            seed = last if room < 0 else -1
    return order


def pack_documents(
    docs: DataFrame, ranks_path: str, *, end_id: int, doc_id: str = "doc_id", text: str = "text", length: int = SEQUENCE, shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset and ids.

    ``ids`` are little-endian unsigned 32-bit integers; ``offset`` is the piece's place in its sequence.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()
    tokens = materialize(_tokenise(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), ranks, end_id))
    totals = tokens.agg(F.count("ids").alias("n"), F.sum(F.octet_length("ids") / 2).alias("t")).first()
    df = document_frequencies(tokens)
    idf = np.log1p((totals["n"] - df + 0.5) / (df + 0.5)).astype(np.float32)
    mean_length = (totals["t"] or 1) / max(1, totals["n"])
    shared = docs.sparkSession.sparkContext.broadcast(idf)
    kind = tokens.schema["id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def lay_out(keys: list, shard: list[np.ndarray], position: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """Pieces of a shard that begins ``position`` tokens into the task's sequences."""
        first = TaskContext.get().partitionId() << 36
        types = [key_type, *[pa.int64()] * 5, pa.binary()]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        rows: list[tuple] = []
        for at in packing_order(shard, Bm25(shard, shared.value, mean_length), position, length):
            ids, start = shard[at], 0
            while start < len(ids):
                size = min(len(ids) - start, length - position % length)
                rows.append((keys[at], start, size, len(ids), first + position // length, position % length, ids[start : start + size].astype("<u4").tobytes()))
                start, position = start + size, position + size
                if len(rows) == BATCH_ROWS:
                    yield batch(rows)
                    rows = []
        if rows:
            yield batch(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, shard, size, position, key_type = [], [], 0, 0, pa.int64()
        for batch in batches:
            key_type = batch.column(0).type
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.append(key)
                shard.append(np.frombuffer(ids, dtype="<u2"))
                size += len(shard[-1])
                if size >= shard_tokens:
                    yield from lay_out(keys, shard, position, key_type)
                    keys, shard, size, position = [], [], 0, position + size
        if shard:
            yield from lay_out(keys, shard, position, key_type)

    dealt = tokens.repartitionByRange("route", "id").sortWithinPartitions("route", "id", "ids").select("id", "ids")
    return dealt.mapInArrow(pack, f"doc_id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")
