"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimstore.session import reliable_checkpoint


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is named by its smallest node.

    Edges are rewired in turns: first every larger neighbour of a node to the smallest one
    around, then every smaller neighbour.  The graph ends as one star for each component.  All
    minima are combined before they are shuffled, and the number of edges never grows.
    """
    own = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    own = reliable_checkpoint(own)
    before = _state(own)
    while True:
        both = own.union(own.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        own = reliable_checkpoint(smaller.select(F.col("b").alias("a"), F.col("low").alias("b"))
                                  .union(lowest.select("a", "low")).where("a <> b").distinct())
        after = _state(own)
        if after == before:
            break
        before = after
    return own.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own.select("b", "b").distinct())
