"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hangs neighbours on the smallest neighbour: the larger ones of each node, or the smaller ones and the node itself."""
    seen = edges.union(edges.select("root", "node")) if large else edges
    least = seen.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    joined = seen.join(least, "node")
    if large:
        moved = joined.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = joined.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    return moved.where("node > root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (node, root) that isn't the smallest of its component: (node, root), root being that one.

    Alternates large and small stars until nothing changes, which takes a number of
    rounds that grows with the logarithm of the graph.  Each round is a reliable checkpoint.
    """
    ordered = edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    current = ordered.where("node > root").distinct().checkpoint()
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.xxhash64("root", "node") % 1_000_003)).first()
        if state == before or not state[0]:
            return current
        before = state
        current = _stars(_stars(current, large=True), large=False).checkpoint()
