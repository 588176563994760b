"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercantile.sources.tables import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (columns a and b).

    Each round every node takes the smallest label among its neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of the longest path.
    """
    # Edges are read once: a second reading could bring others, if they are some of many that connect the same nodes.
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(edges.where("a is not null and b is not null").select(F.inline(ways)).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near"))
        next_labels = labels.join(near, "node").select("node", F.least("component", "_near").alias("_next"), "component")
        jump = labels.select(F.col("node").alias("_next"), F.col("component").alias("_jump"))
        moved = next_labels.join(jump, "_next").select("node", F.least("_next", "_jump").alias("component"), (F.col("component") != F.least("_next", "_jump")).alias("_moved"))
        moved = materialize(moved)
        labels = moved.select("node", "component")
        if moved.where("_moved").isEmpty():
            return labels
