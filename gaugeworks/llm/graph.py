"""Connected components of a graph kept as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of the edges (a, b), as (node, component).

    Each round a node joins its smallest neighbour, or the node which that one joins,
    and edges go on between the joined nodes.  Most edges then lie within one node and
    are dropped, so later rounds are small.  Every round is written out, so a lost
    executor costs one round at most.
    """
    rounds = []
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while not rounds or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("near"))
        ahead = near.select(F.col("node").alias("via"), F.col("near").alias("component"))
        joined = stored(near.join(ahead, near.near == ahead.via).select("node", "component"), "joined")
        rounds.append(joined)
        ends = edges.join(joined, edges.a == joined.node).select(F.col("component").alias("from"), "b")
        ends = ends.join(joined, ends.b == joined.node).where(F.col("from") != F.col("component"))
        edges = stored(ends.select(F.least("from", "component").alias("a"), F.greatest("from", "component").alias("b")).distinct(), "edges")
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("via"), F.col("component").alias("last"))
        earlier = rounds.pop()
        found = earlier.join(later, earlier.component == later.via, "left").select("node", F.coalesce("last", "component").alias("component"))
    return stored(found, "components")


def thinned(pairs: DataFrame) -> DataFrame:
    """Fewer edges (a, b) that connect the same nodes.

    Each ``a`` keeps its smallest ``b``, with which its others are joined in its stead.
    So members of a group that know the same few nodes add one edge each.  An ``a``
    should have few partners; a ``b`` may have any number.
    """
    known = pairs.groupBy("a").agg(F.collect_set("b").alias("known"))
    first = F.array_min("known")
    edges = F.transform("known", lambda b: F.struct(F.when(b == first, F.col("a")).otherwise(b).alias("a"), first.alias("b")))
    return known.select(F.explode(edges).alias("edge")).select("edge.a", "edge.b").distinct()
