"""Near copies of documents: an exact Jaccard join on word shingles.

Two documents link when their sets of ``SHINGLE``-word runs overlap to
``PER_CENT`` or more of their union. Sets that must overlap that much share
tokens even in a small prefix of each, whatever order of tokens both use: at
least ``k`` of them if the prefixes are ``k - 1`` tokens longer than needed for
one. The join uses this twice:

1. Equal sets are one class. Each class sends the prefix of its set, ordered by
   hash, to a count of tokens. Classes with too few tokens that anybody else has
   are done; in most corpora that is nearly all of them.
2. For the rest, whole sets are read again and ordered by frequency, rarest
   first. Each prefix grows with the estimated number of candidates it would
   bring, and pairs have to share correspondingly more of it. Prefixes with
   common tokens form neighbourhoods, in which pairs that pass are verified
   exactly. Large neighbourhoods are split into blocks, and every pair of blocks
   is a task of its own.

Words are what white space separates, with A-Z as a-z. A text with fewer words
than a shingle is one shingle. Texts that are NULL or have no words link with
nothing. Repeated ids are one document if their texts link, else each its own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.llm.components import connected_components
from mercantile.llm.words import blocks, few_rows, find_words, mix, n_gram_hashes, text_bytes
from mercantile.sources.tables import materialize

SHINGLE = 4
PER_CENT = 85
#: One more shared token is asked for with every so many tokens of a set, in the first step.
EXTRA_EVERY = 12
#: Classes of a block; a task compares two blocks at most.
BLOCK = 4096
#: Bits that tell all tasks which rows to pick: 8 MB, however many keys there are.
FILTER_BITS = 1 << 26
#: Bits of one row of such a filter.
PART_BITS = 1 << 15


def shingle_sets(texts: list[bytes], shingle: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out = []
    for _, some in blocks(texts):
        values, owner = n_gram_hashes(find_words(some), shingle, len(some))
        ends = np.searchsorted(owner, np.arange(len(some) + 1))
        out += [np.unique(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return out


def _set_keys(s: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit hashes of a set."""
    return int(np.add.reduce(mix(s)).view(np.int64)), int(np.bitwise_xor.reduce(mix(s + np.uint64(77))).view(np.int64))


def _least_overlap(n: int, per_cent: int) -> int:
    return -(-per_cent * n // 100)


def _read_sets(docs: DataFrame, shingle: int, per_cent: int, whole: bool) -> DataFrame:
    """id, text_hash, n, k1, k2 and tokens (the whole set or its prefix in the order of hashes) of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = shingle_sets(text_bytes(batch.column(2)), shingle)
            sizes = [len(s) for s in sets]
            keys = [_set_keys(s) if len(s) else (0, 0) for s in sets]
            if not whole:
                sets = [s[: n - _least_overlap(n, per_cent) + 1 + n // EXTRA_EVERY] for n, s in zip(sizes, sets, strict=True)]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
            tokens = pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values))
            columns = [batch.column(0), batch.column(1), pa.array(sizes, type=pa.int64()), *(pa.array([k[i] for k in keys], type=pa.int64()) for i in (0, 1)), tokens]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text_hash", "n", "k1", "k2", "tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_hash", "text").mapInArrow(read, f"id {kind}, text_hash bigint, n bigint, k1 bigint, k2 bigint, tokens array<bigint>")


def _with_company(members: DataFrame, prefixes: DataFrame, per_cent: int) -> DataFrame:
    """One row's id and text_hash for each class that shares enough tokens of its prefix with any others."""
    tokens = prefixes.select("k1", F.explode("tokens").alias("t"))
    common = tokens.groupBy("t").agg(F.min("k1").alias("a"), F.max("k1").alias("b")).where("a < b").select("t")
    shared = tokens.join(common, "t").groupBy("k1").agg(F.count("t").alias("shared"))
    classes = members.groupBy("k1").agg(F.min("n").alias("n"), F.count("n").alias("copies"), F.min(F.struct("text_hash", "id")).alias("first"))
    smallest = F.floor(F.ceil(F.col("n") * per_cent / 100) / EXTRA_EVERY)  # of a partner's extra tokens
    return shared.join(classes, "k1").where(F.col("shared") > smallest * F.col("copies")).select("first.text_hash", "first.id")


def likely_rows(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """All rows whose values in ``columns`` are among ``keys``, and a few others whose hashes share a bit with a key.

    No row moves, and no machine holds the keys.
    """
    place = F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))
    parts = keys.select(F.floor(place / PART_BITS).alias("part"), (place % PART_BITS).alias("bit"))
    bits = parts.repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = place % PART_BITS
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    held = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(bits), (F.floor(place / PART_BITS) == F.col("part")) & held, "left_semi")


def _adaptive_prefixes(sets: DataFrame, per_cent: int) -> DataFrame:
    """Add ``prefix``, the rarest tokens that others have too, ``need``, how many of them a partner shares, and ``sure``, how many hold one."""
    tokens = sets.select("k1", F.explode("tokens").alias("t"))
    common = tokens.groupBy("t").agg(F.count("t").alias("c")).where("c > 1")
    shared = tokens.join(common, "t").groupBy("k1").agg(F.sort_array(F.collect_list(F.struct("c", "t"))).alias("s"))
    shared = shared.join(sets.select("k1", "n"), "k1").dropDuplicates(["k1"])
    overlap = F.ceil(F.col("n") * per_cent / 100)
    first = (F.size("s") - overlap + 1).cast("int")  # tokens that nobody else has come before these
    shared = shared.where(F.size("s") >= overlap).withColumn("sure", first)
    cost = F.aggregate(F.slice("s", 1, F.col("sure")), F.lit(0).cast("bigint"), lambda a, x: a + x["c"])
    need = F.least(1 + F.floor(F.log2(1 + cost / F.col("sure"))), overlap).cast("int")
    shared = shared.withColumn("need", need)
    prefix = F.transform(F.slice("s", 1, F.col("sure") + F.col("need") - 1), lambda x: x["t"])
    shared = materialize(shared.select("k1", "sure", "need", prefix.alias("prefix")))
    return likely_rows(sets, shared.select("k1"), "k1").join(shared, "k1").dropDuplicates(["k1"])


def _verify(per_cent: int):
    """Links that connect the classes of a block pair as far as they link at all."""
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def postings(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lists = lists.combine_chunks()
        offsets = lists.offsets.to_numpy()
        _, token = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(lists)), np.diff(offsets))
        order = np.argsort(token, kind="stable")
        return offsets - offsets[0], token, owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])

    def matches(of: int, index: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
        """How many tokens of class ``of`` each class has."""
        offsets, token, members, starts = index
        mine = token[offsets[of] : offsets[of + 1]]
        return np.bincount(np.concatenate([members[starts[t] : starts[t + 1]] for t in mine]), minlength=n)

    def links(group: pa.Table) -> pa.Table:
        node, size, need, side = (group.column(c).to_numpy() for c in ("k1", "n", "need", "block"))
        n, apart = len(node), group.column("i")[0] != group.column("j")[0]
        prefixes, sets = postings(group.column("prefix")), postings(group.column("tokens"))
        root = np.arange(n)
        found: list[tuple[int, int]] = []
        for x in np.lexsort((node, -need)):  # whatever order the rows came in, the links are the same
            possible = matches(x, prefixes, n) >= np.minimum(need[x], need)
            possible &= (root != root[x]) & (100 * np.minimum(size, size[x]) >= per_cent * np.maximum(size, size[x]))
            if apart:
                possible &= side != side[x]
            if not possible.any():
                continue
            overlap = matches(x, sets, n)
            linked = np.flatnonzero(possible & (100 * overlap >= per_cent * (size + size[x] - overlap)))
            for y in linked[np.argsort(node[linked])]:
                if root[x] != root[y]:
                    found.append((int(node[x]), int(node[y])))
                    root[root == root[y]] = root[x]
        return pa.Table.from_arrays([pa.array([f[i] for f in found], type=pa.int64()) for i in (0, 1)], schema=kind)

    return links


def link_classes(sets: DataFrame, per_cent: int, block: int = BLOCK) -> DataFrame:
    """Pairs a, b of set keys that link and connect everything that does; ``sets`` has k1, n and tokens."""
    ready = materialize(_adaptive_prefixes(sets, per_cent))
    holders = ready.select("k1", F.explode(F.slice("prefix", 1, F.col("sure"))).alias("t"))
    first = holders.groupBy("t").agg(F.min("k1").alias("b"), F.count("t").alias("c")).where("c > 1").select("t", "b")
    near = connected_components(holders.join(first, "t").select(F.col("k1").alias("a"), "b").distinct())
    sizes = near.groupBy("component").agg(F.ceil(F.count("node") / block).cast("int").alias("blocks"))
    placed = ready.join(near.withColumnRenamed("node", "k1"), "k1").join(sizes.where("blocks > 0"), "component")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("k1"), F.col("blocks")).cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    return pairs.select("component", "i", "j", "block", "k1", "n", "need", "prefix", "tokens").groupBy("component", "i", "j").applyInArrow(_verify(per_cent), "a bigint, b bigint")


def near_copy_groups(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, per_cent: int = PER_CENT, block: int = BLOCK,
) -> DataFrame:
    """One row per row of ``docs``: id, text_hash, n_shingles and component_id, the smallest id it is linked with."""
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    read = _read_sets(rows, shingle, per_cent, whole=False)  # prefixes are cheaper to read again than to keep
    members = materialize(read.drop("tokens"))
    chosen = materialize(_with_company(members.where("n > 0"), read.where("n > 0"), per_cent))
    sets = materialize(_read_sets(likely_rows(rows, chosen, "text_hash", "id"), shingle, per_cent, whole=True).select("k1", "n", "tokens"))
    groups = connected_components(link_classes(sets, per_cent, block)).select(F.col("node").alias("k1"), "component")
    linked = members.where("n > 0").join(groups, "k1", "left")
    linked = linked.withColumn("k2", F.when(F.col("component").isNull(), F.col("k2"))).withColumn("k1", F.coalesce("component", "k1"))
    smallest = linked.groupBy("k1", "k2").agg(F.min("id").alias("component_id"))
    linked = linked.join(smallest, linked["k1"].eqNullSafe(smallest["k1"]) & linked["k2"].eqNullSafe(smallest["k2"]))
    alone = members.where("n = 0").select("id", "text_hash", "n", F.col("id").alias("component_id"))
    return linked.select("id", "text_hash", "n", "component_id").unionByName(alone).withColumnRenamed("n", "n_shingles")
