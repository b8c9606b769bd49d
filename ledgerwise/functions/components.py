"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_min(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node it knows."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both if larger else both.where("b < a")
    least = known.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = known.join(least, "a")
    if larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node on an edge with its ``component``, the smallest node that it reaches.

    Each step replaces edges by edges towards smaller nodes until only stars are left, which
    takes a number of steps logarithmic in the longest chain. Minima are aggregated before
    they are shuffled and edges are joined back, so a node with very many edges is never
    gathered in one task. Edges with a NULL end and loops connect nothing and are left out.
    """
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        left = _towards_min(_towards_min(left, larger=True), larger=False).checkpoint()
        state = left.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = left.select(F.col("b").alias("node")).distinct()
    return left.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
