"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them; ``a > b`` in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    nodes = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return nodes.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for each node with an edge.

    ``edges`` has two columns of node ids; their names, order and repeats do not
    matter. Nulls and loops are left out. Each step aggregates before it joins,
    so a node with very many edges is no single task's work.
    """
    first, second = edges.columns
    pairs = edges.where(f"`{first}` != `{second}`")
    current = stored(pairs.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct())
    state = None
    while True:
        # The edges are stars around the smallest nodes once a step leaves them as they are.
        now = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(current.select("b", "b").distinct())
        state = now
        current = stored(_small_star(_large_star(current)))
