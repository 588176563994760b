"""k-means clustering that looks again only at vectors whose cluster may have changed.

For each vector the distances to its own and to the next nearest centroid are
known from its last exact look. Their difference is its gap. When centroids move,
no gap of a cluster can shrink by more than that cluster's centroid moved plus the
most that any other did, so one number per cluster, the drift, keeps count for all
its vectors. Each cluster keeps its vectors in a heap by gap plus the drift at that
time: only those at the top whose gap has expired are popped, compared with all
centroids and pushed onto the heap of their new cluster.

Vectors and heaps lie in blocks of rows. Tasks report how the sums of the clusters
changed, so only k small sums reach Spark's driver in each round.

Components are turned into whole numbers, so that all results are exact. Vectors
are left out if they are missing, have another number of components, or hold a
NULL, NaN or infinite one, or one beyond ``LARGEST`` after scaling, for which
squared distances would not fit a 64-bit number. Repeated rows count as often as
they occur; a missing id is kept. Without vectors there are no clusters, and with
fewer than ``k`` each starts one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercantile.sources.tables import materialize

#: Vectors of a block, whose heaps are kept together.
BLOCK = 4096
LARGEST = 1 << 27
#: Products of numbers up to this size add up exactly as doubles.
EXACT_DOUBLE = 1 << 20


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest <= EXACT_DOUBLE and vectors.shape[1] <= 1024 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equal ones, and a lower bound of how much farther all others are."""
    squared = _squared_distances(vectors, centroids)
    own = squared.argmin(axis=1)
    if squared.shape[1] == 1:
        return own, np.full(len(own), np.inf)
    two = np.sqrt(np.partition(squared, 1, axis=1)[:, :2].astype(np.float64))
    return own, two[:, 1] - two[:, 0] - 1e-9 * (1 + two.sum(axis=1))


class _Block:
    """Vectors and, for each cluster, a heap of (gap plus drift, position of the vector)."""

    def __init__(self, ids: pa.Array, vectors: np.ndarray, heaps: list[list[tuple[float, int]]] | None = None):
        self.ids, self.vectors, self.heaps = ids, vectors, heaps

    @classmethod
    def unpack(cls, row: dict[str, pa.Scalar], dim: int) -> _Block:
        ids, data = row["ids"].values, row["vectors"].as_buffer()
        vectors = np.frombuffer(data, dtype=f"<i{data.size // (len(ids) * dim)}").reshape(-1, dim)
        keys, places = (np.frombuffer(row[c].as_buffer(), dtype=kind).tolist() for c, kind in (("keys", "<f8"), ("places", "<i4")))
        ends = np.cumsum(np.frombuffer(row["sizes"].as_buffer(), dtype="<i4")).tolist()
        entries = list(zip(keys, places, strict=True))
        return cls(ids, vectors, [entries[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)])

    def pack(self) -> dict[str, object]:
        entries = [e for heap in self.heaps for e in heap]
        small = np.int16 if np.abs(self.vectors).max(initial=0) < 1 << 15 else np.int32
        return {
            "ids": self.ids.to_pylist(), "vectors": self.vectors.astype(small).tobytes(), "sizes": np.array([len(h) for h in self.heaps], dtype="<i4").tobytes(),
            "keys": np.array([k for k, _ in entries], dtype="<f8").tobytes(), "places": np.array([p for _, p in entries], dtype="<i4").tobytes(),
        }

    def assign(self, centroids: np.ndarray, drift: np.ndarray, sums: np.ndarray) -> None:
        """Move vectors to their nearest centroids, and add what changes to ``sums`` (count and components per cluster)."""
        fresh = self.heaps is None
        if fresh:
            self.heaps = [[] for _ in centroids]
            popped, before = np.arange(len(self.vectors)), np.zeros(len(self.vectors), dtype=np.int64)
        else:
            taken = []
            for c, heap in enumerate(self.heaps):
                while heap and heap[0][0] <= drift[c]:
                    taken.append((heapq.heappop(heap)[1], c))
            popped, before = np.array(taken, dtype=np.int64).reshape(-1, 2).T
        own, gap = nearest(self.vectors[popped], centroids)
        for key, place, c in zip((gap + drift[own]).tolist(), popped.tolist(), own.tolist(), strict=True):
            heapq.heappush(self.heaps[c], (key, place))
        moved = np.ones(len(popped), dtype=bool) if fresh else own != before
        rows = np.insert(self.vectors[popped[moved]].astype(np.int64), 0, 1, axis=1)
        np.add.at(sums, own[moved], rows)
        if not fresh:
            np.subtract.at(sums, before[moved], rows)

    def clusters(self) -> np.ndarray:
        out = np.zeros(len(self.vectors), dtype=np.int32)
        for c, heap in enumerate(self.heaps):
            out[[place for _, place in heap]] = c
        return out


def _read_vectors(batches: Iterator[pa.RecordBatch], dim: int, scale: float) -> Iterator[_Block]:
    for batch in batches:
        for a in range(0, len(batch), BLOCK):
            part = batch.slice(a, BLOCK)
            values = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield _Block(part.column(0), np.floor(values * scale).astype(np.int32).reshape(-1, dim))


def _read_blocks(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[_Block]:
    for batch in batches:
        for i in range(len(batch)):
            yield _Block.unpack({name: batch.column(name)[i] for name in batch.schema.names}, dim)


def _whole(vector: Column, dim: int, scale: float) -> Column:
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    return vector.isNotNull() & (F.size(vector) == dim) & F.forall(vector, usable)


def cluster_vectors(
    vectors: DataFrame, *, k: int, rounds: int, dim: int, vec_id: str = "vec_id", embedding: str = "embedding", scale: float = 256.0, seed: int = 0,
) -> tuple[DataFrame, list[list[int]]]:
    """id, cluster and distance (squared) of each vector, and the final centroids.

    Components become ``floor(scale * x)``. The vectors with the smallest SHA-256 of "seed:id" are the first centroids.
    Each round assigns all vectors and moves centroids to the floor of their mean; empty clusters stay where they are.
    """
    kept = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector")).where(_whole(F.col("vector"), dim, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    id_type = vectors.schema[vec_id].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"id {id_type}, cluster int, distance bigint"), []
    centroids = np.floor(np.array([r["vector"] for r in first], dtype=np.float64) * scale).astype(np.int64)
    drift, sums = np.zeros(len(centroids)), np.zeros((len(centroids), dim + 1), dtype=object)
    state, columns = None, pa.schema([("ids", pa.list_(pa.null())), *((c, pa.binary()) for c in ("vectors", "sizes", "keys", "places")), ("sums", pa.list_(pa.int64()))])

    def blocks(batches: Iterator[pa.RecordBatch], started: bool) -> Iterator[_Block]:
        return _read_blocks(batches, dim) if started else _read_vectors(batches, dim, scale)

    def step(centroids: np.ndarray, drift: np.ndarray, started: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            changes, schema = np.zeros((len(centroids), dim + 1), dtype=np.int64), columns
            for block in blocks(batches, started):
                block.assign(centroids, drift, changes)
                schema = columns.set(0, pa.field("ids", pa.list_(block.ids.type)))
                yield pa.RecordBatch.from_pylist([block.pack() | {"sums": None}], schema=schema)
            if changes.any():
                yield pa.RecordBatch.from_pylist([dict.fromkeys(columns.names) | {"sums": changes.ravel().tolist()}], schema=schema)
        return run

    def finish(centroids: np.ndarray, drift: np.ndarray, started: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, started):
                block.assign(centroids, drift, np.zeros((len(centroids), dim + 1), dtype=np.int64))
                own = block.clusters()
                away = block.vectors.astype(np.int64) - centroids[own]
                yield pa.RecordBatch.from_arrays([block.ids, pa.array(own), pa.array((away * away).sum(axis=1))], names=["id", "cluster", "distance"])
        return run

    source = kept
    for _ in range(rounds):
        run = step(centroids, drift, state is not None)
        state = materialize(source.mapInArrow(run, f"ids array<{id_type}>, vectors binary, sizes binary, keys binary, places binary, sums array<bigint>"))
        changes = state.where("sums is not null").select(F.posexplode("sums").alias("at", "by")).groupBy("at").agg(F.sum(F.col("by").cast("decimal(38,0)")).alias("by"))
        for row in changes.collect():  # k times dim + 1
            sums[divmod(row["at"], dim + 1)] += int(row["by"])
        moved = np.array([[x // s[0] for x in s[1:]] if s[0] else list(c) for s, c in zip(sums, centroids, strict=True)], dtype=np.int64)
        steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, c).max(initial=0.0) for c in range(len(steps))])
        centroids, drift = moved, drift + (steps + others) * (1 + 1e-9)
        source = state.where("sums is null")
    found = source.mapInArrow(finish(centroids, drift, state is not None), f"id {id_type}, cluster int, distance bigint")
    return found, centroids.tolist()


def cluster_report(vectors: DataFrame, *, k: int = 40, rounds: int = 5, dim: int = 64, seed: int = 2) -> DataFrame:
    """Cluster, squared distance, inertia and a digest of the final centroid for each vector of ``vectors`` (vec_id and embedding)."""
    found, centroids = cluster_vectors(vectors, k=k, rounds=rounds, dim=dim, seed=seed)
    found = materialize(found)
    inertia = {r["cluster"]: int(r["inertia"]) for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # k rows
    rows = [(c, inertia[c], sum(inertia.values()), ",".join(map(str, centroids[c]))) for c in inertia]
    clusters = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"),
    )
