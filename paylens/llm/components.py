"""Connected components of a graph given as edges, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import materialize


def _toward_least(pairs: DataFrame) -> DataFrame:
    """For each ``a``, link its ``b`` and itself to the least of them all."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return pairs.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its least node.

    Large-star steps hang larger neighbours on the least one, small-star steps hang smaller ones;
    the two alternate until every node hangs on the least of its component. A node's edges are
    only ever reduced to a minimum, never gathered in a task.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _toward_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _toward_least(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        edges = materialize(small.where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
