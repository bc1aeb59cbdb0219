"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.tables import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex, component``: every vertex that has an edge, and the least vertex of its component.

    Alternates two steps until every component is a star around its least
    vertex: the large-star step links the larger neighbours of each vertex to
    its least neighbour, the small-star step does so for the smaller ones.
    Paths shorten by a constant factor each time, so a path of n vertices
    takes about log n steps, and the loop ends only when nothing is left to
    join.  Each step is written to the shared folder, so none is computed
    twice.  Joins are plain equality joins, which Spark splits where one hub
    has very many neighbours.  Edges with a NULL end and loops are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = stored(links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), "links")
    while not _all_stars(links):
        arcs = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = arcs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = arcs.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = links.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(roots)


def _all_stars(links: DataFrame) -> bool:
    """Whether every vertex has one smaller neighbour at most, and none below that."""
    ends = links.select(F.col("u").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("v").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    ends = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()
