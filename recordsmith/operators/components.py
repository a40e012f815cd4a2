"""Connected components of a graph held as an edge table.

Large-star and small-star steps alternate (each node re-attaches its larger,
then its smaller neighbours to the smallest one it sees), so the number of
rounds grows with the logarithm of the longest chain, not with its length. A
round is a few joins and aggregations; it is checkpointed to the shared
checkpoint folder, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith import session


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node of the component. Edges with a null end,
    self-links and repeated edges are allowed and change nothing; a node without
    a link to another node has no row.
    """
    session.checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    pairs = (edges.filter(a != b)
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .distinct().checkpoint())
    seen = _signature(pairs)
    while seen[0]:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        now = _signature(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("component").alias("node"), "component").distinct()
    return pairs.unionByName(roots)


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("lowest"))
    return (both.filter(F.col("component") > F.col("node")).join(least, "node")
            .select(F.col("component").alias("node"), F.col("lowest").alias("component")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = (pairs.join(least, "node").filter(F.col("component") != F.col("lowest"))
             .select(F.col("component").alias("node"), F.col("lowest").alias("component")))
    return moved.unionByName(least.withColumnRenamed("lowest", "component")).distinct()


def _signature(pairs: DataFrame) -> tuple:
    """Row count and an order-free hash: equal for two rounds only when nothing moved."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first())
