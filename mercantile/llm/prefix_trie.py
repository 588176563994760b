"""The tree of common beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, so a
trainer or an inference cache has to read each common beginning only once. The
tree is built from its tips: starting at the greatest depth, conversations that
end there are merged with the nodes found one level deeper, whose last turn has
been taken off. Equal beginnings are grouped again, and their counts add up on the
way. Only digests of turns are moved, and every grouping adds up within its tasks
first, so a beginning that a third of all conversations share is no hot spot.

Below the last turn that different conversations have in common there is nothing to
merge, so these nodes are made in one step, however long a conversation goes on.
From there up, each turn is one step. A missing role or text is
empty. A missing list of turns is a conversation without turns, which ends at the
root. Each row is one conversation, also if its id is repeated or missing. Without
conversations there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from mercantile.sources.tables import materialize

#: Name of the node where all conversations start.
ROOT = b""


def gather_turns(rows: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """conv_id and ``turns`` (role and text) in ascending order of ``turn``, those without a number first.

    Turns with equal numbers are ordered by role and text, and repeated rows are repeated turns.
    """
    said = F.struct(F.col(turn).alias("turn"), _filled(F.col(role)).alias("role"), _filled(F.col(text)).alias("text"))
    lists = rows.select(F.col(conv_id).alias("conv_id"), said.alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return lists.select("conv_id", F.transform("said", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


_PATH = pa.list_(pa.struct([("node", pa.binary()), ("size", pa.int64())]))


@F.arrow_udf(ArrayType(StructType().add("node", BinaryType()).add("size", LongType())))
def _path(turns: pa.Array) -> pa.Array:
    """Name of the node that each turn leads to, a digest of all turns so far, and the bytes of its text."""
    paths = []
    for talk in turns.to_pylist():
        node, path = ROOT, []
        for turn in talk or []:
            role, text = ((turn[c] or "").encode() for c in ("role", "text"))
            node = hashlib.blake2b(node + len(role).to_bytes(8) + role + text, digest_size=16).digest()
            path.append({"node": node, "size": len(text)})
        paths.append(path)
    return pa.array(paths, type=_PATH)


def _node(depth: int | Column) -> Column:
    """Name of the node of a path at ``depth``."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(ROOT)).otherwise(F.try_element_at("path", F.greatest(depth, F.lit(1)))["node"])


def _last_shared_depth(classes: DataFrame, deepest: int) -> int:
    """The greatest depth at which different conversations still have a node in common."""
    low, high = 0, deepest
    while low < high:
        depth = (low + high + 1) // 2
        if classes.where(F.size("path") >= depth).groupBy(_node(depth)).count().where("count > 1").isEmpty():
            high = depth - 1
        else:
            low = depth
    return low


def _own_ends(classes: DataFrame, shared: int) -> DataFrame:
    """Nodes deeper than ``shared``, which only equal conversations have."""
    turns = classes.where(F.size("path") > shared).withColumn("depth", F.explode(F.sequence(F.lit(shared + 1), F.size("path"))))
    turns = turns.select(_node(F.size("path")).alias("end"), _node(F.col("depth")).alias("node"), _node(F.col("depth") - 1).alias("parent"), "depth",
                         "conv_id", "n_convs", (F.col("depth") < F.size("path")).cast("bigint").alias("n_children"), F.element_at("path", F.col("depth"))["size"].alias("size"))
    below = F.sum("size").over(Window.partitionBy("end").orderBy(F.desc("depth")))
    return turns.select("node", "parent", F.col("depth").cast("bigint"), "conv_id", "n_convs", "n_children", F.lit(1).cast("bigint").alias("n_leaves"),
                        ((F.col("n_convs") - 1) * below).alias("saved_bytes"))


def build_trie(conversations: DataFrame, *, conv_id: str = "conv_id", turns: str = "turns") -> tuple[DataFrame, DataFrame]:
    """Nodes and ends of the tree; ``conversations`` has an id and a list of turns (role and text) in each row.

    Nodes have: node and parent (names), depth, conv_id (smallest member) and parent_conv_id, n_convs (members),
    n_children, n_leaves (nodes without children from here on) and saved_bytes (text that members share, from here
    on). Ends have node and conv_id of each conversation that has no more turns there.
    """
    paths = materialize(conversations.select(F.col(conv_id).alias("conv_id"), _path(turns).alias("path")))
    ends = paths.select(_node(F.size("path")).alias("node"), "conv_id")
    classes = materialize(paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))
    deepest = classes.agg(F.max(F.size("path"))).first()[0]
    shared = _last_shared_depth(classes, deepest or 0)
    tree = _own_ends(classes, shared)
    size = F.aggregate(F.slice("path", shared + 1, F.size("path")), F.lit(0).cast("bigint"), lambda a, t: a + t["size"])
    nodes = classes.where(F.size("path") > shared).select("path", "conv_id", "n_convs", F.lit(1).cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * size).alias("saved_bytes"))
    none = F.lit(0).cast("bigint")
    for depth in range(shared, -1, -1):
        ended = classes.where(F.size("path") == depth).select("path", "conv_id", "n_convs", none.alias("child"), none.alias("leaves"), none.alias("saved"))
        longer = nodes.select(F.slice("path", 1, depth), "conv_id", "n_convs", F.lit(1).cast("bigint"), "n_leaves", "saved_bytes")
        merged = ended.union(longer).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("below"),
        )
        own = (F.col("n_convs") - 1) * F.coalesce(F.try_element_at("path", F.lit(-1))["size"], F.lit(0))
        nodes = materialize(merged.withColumn("saved_bytes", F.col("below") + own).drop("below"))
        parent = _node(depth - 1) if depth else F.lit(None).cast("binary")
        tree = tree.union(nodes.select(_node(depth), parent, F.lit(depth).cast("bigint"), "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"))
    above = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return tree.join(above, "parent", "left"), ends


def _sha256_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each node's chunks joined by commas; chunks of a node follow each other."""
    node, running = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": running.hexdigest()}])

    for batch in batches:
        for name, ids in zip(*(batch.column(k).to_pylist() for k in range(2)), strict=True):
            if name == node:
                running.update(b",")
            else:
                if running:
                    yield done()
                node, running = name, hashlib.sha256()
            running.update(ids.encode())
    if running:
        yield done()


def digest_ends(ends: DataFrame) -> DataFrame:
    """node and ``ends_sha256``: SHA-256 of the ascending ids that end there, joined by commas; missing ids are left out.

    Ids are put in order by all tasks together. What is left to one task is to read the finished pieces of text of a
    node one after the other.
    """
    ordered = ends.where("conv_id is not null").select("node", "conv_id").repartitionByRange("node", "conv_id")
    chunks = ordered.withColumn("chunk", F.spark_partition_id()).groupBy("node", "chunk").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    chunks = chunks.select("node", F.array_join(F.col("ids").cast("array<string>"), ",").alias("text"), F.col("ids")[0].alias("first"))
    chunks = chunks.repartition("node").sortWithinPartitions("node", "first").select("node", "text")
    return chunks.mapInArrow(_sha256_of_chunks, "node binary, ends_sha256 string")


def trie_report(conversations: DataFrame) -> DataFrame:
    """One row per node of the tree of ``conversations`` (conv_id and turns), with a digest of the conversations that end there."""
    nodes, ends = build_trie(conversations)
    return nodes.join(digest_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
