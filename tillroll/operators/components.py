"""Connected components of an edge table, in rounds that grow with log(size).

Alternates two steps until nothing changes.  The large-star step links every
neighbour above a node to the smallest node around it; the small-star step
does the same with the neighbours below.  Both keep the components intact and
together they turn each one into a star around its smallest node.  A long
chain therefore needs a handful of rounds, not one per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    # Stored first: joined in the same stage, a hub's links could not be split over tasks.
    low = cut_lineage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    return (both.where("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    low = cut_lineage(edges.groupBy("a").agg(F.min("b").alias("low")))
    moved = (edges.join(low, "a").where("b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.union(low.select("a", F.col("low").alias("b"))).distinct()


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)),
                     F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node of ``edges``.

    ``edges`` holds two columns of one orderable type, in any direction;
    repeated edges, loops and edges with a null end are allowed.  A null end
    links nothing.  A node without an edge to another node is its own
    component.  There is no limit on the rounds: the loop ends when a round
    leaves the edges as they were.
    """
    left, right = edges.columns
    pairs = cut_lineage(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
                        .where("a IS NOT NULL AND b IS NOT NULL"))
    nodes = pairs.select("a").union(pairs.select("b")).distinct()
    links = cut_lineage(pairs.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = _state(links)
    while before[0]:
        links = cut_lineage(_small_star(_large_star(links)))
        after = _state(links)
        if after == before:
            break
        before = after
    return (nodes.join(links, "a", "left")
            .select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component")))
