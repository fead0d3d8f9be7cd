"""Connected components of a graph given as pairs, by alternating star contractions.

Each round links every node's larger neighbours to its smallest one (large star), then every
node's smaller neighbours to the smallest of them (small star). Components shrink to stars
around their smallest node in a number of rounds that grows with the logarithm of the graph
size. All of it is grouping and joining, so no component ever meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlab.llm.tables import written


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``edges`` other than the roots themselves, where root is
    the smallest node that can be reached. Pairs with a NULL and loops are ignored."""
    edges = written(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                    .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                    .distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.filter("v > u").join(nearest, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        linked = large.join(smallest, "hi")
        small = linked.select("hi", F.col("m").alias("lo")).union(
            linked.filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))).distinct()
        edges = written(small, "links")

        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
