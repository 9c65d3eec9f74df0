"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.workspace import shared_root


def _with_least(edges: DataFrame, keep: Column) -> DataFrame:
    """Link each edge's ``b`` (where ``keep`` holds) and the node ``a`` itself to the least neighbour of ``a``.

    The least neighbours are moved off their key before the join, so that both of its
    sides are shuffled and adaptive execution can split a node with very many edges.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).hint("rebalance")
    met = edges.join(least, "a")
    return met.where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Component of every node that has an edge: (node, component), the least node reachable.

    Alternates two steps until the edges stop changing: every node links its larger
    neighbours to its least one, then its smaller neighbours and itself to that one.
    Paths shrink by a constant factor each round, so the number of rounds grows with
    the logarithm of the longest chain.  Edges are undirected, may repeat and may be
    loops; edges with a null end are ignored.  Each round is checkpointed.
    """
    shared_root(edges.sparkSession)
    current = (
        edges.where(F.col(source).isNotNull() & F.col(target).isNotNull())
        .select(F.greatest(source, target).alias("a"), F.least(source, target).alias("b"))
        .distinct()
        .checkpoint()
    )
    loops = current.where("a = b")
    current = current.where("a != b")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both, F.col("b") > F.col("a")).where("a != b")
        # a node without smaller neighbours keeps its edges in the first step
        down = larger.distinct()
        smaller = _with_least(down, F.lit(True)).unionByName(
            down.groupBy("a").agg(F.min("b").alias("b"))
        )
        current = smaller.where("a != b").distinct().checkpoint()
        state = current.agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
        ).first()
        if state == before:
            break
        before = state
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
