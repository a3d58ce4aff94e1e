"""Connected components of a table of links, as repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.session import materialize


def _hook(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself, beside every edge that leaves the node."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return edges.join(lowest.hint("merge"), "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has a link to another.

    Every round first ties a node's larger neighbours to its smallest one, then
    ties the node and its smaller neighbours together, until each component is a
    star.  The number of rounds grows with the logarithm of the longest chain.
    A round's edges are written to the shared checkpoint folder; a node with very
    many links only ever meets them in a minimum and in a join that can be split.
    Joins merge sorted rows, so that no table of nodes passes through the driver.
    Links with a null end are left out.
    """
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = materialize(ends.where("u > v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        far = _hook(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
        near = _hook(far.distinct())
        own = near.select("u", F.col("low").alias("v"))
        edges = materialize(own.union(near.select("v", "low")).where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )
