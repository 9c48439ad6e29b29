"""Connected components of large graphs as iterated DataFrame joins.

Edges are rewired until every component is a star around its smallest vertex.
Each round first moves a vertex's larger neighbours to the smallest one it
knows, then its smaller neighbours and itself; both keep the components as
they are, and long chains shorten by about half each round. Every round is
written to the shared work folder, so the plan never grows.

Groups are linked as stars (every member to one member of the group), never
as all pairs, so a group of a million members adds a million edges, not 10^12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.session import written


def star_edges(members: DataFrame, group_cols, member_col: str = "id") -> DataFrame:
    """Edges linking each member of a group to the group's smallest member."""
    group_cols = list(group_cols)
    hub = members.groupBy(*group_cols).agg(F.min(member_col).alias("hub"))
    joined = members.join(hub, group_cols)
    return joined.select(F.col(member_col).alias("src"), F.col("hub").alias("dst")).filter(
        F.col("src") != F.col("dst")).distinct()


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over edges ``(src, dst)`` with ``src > dst``."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = both.join(lowest, "src").filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    lowest = moved.groupBy("src").agg(F.min("dst").alias("low"))
    return moved.join(lowest, "src").select(
        F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"),
        F.col("low").alias("dst")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``src`` has one edge, to a vertex that is no ``src`` itself."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).filter(
        "out > 1 or (out = 1 and into = 1)").isEmpty()


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, component)`` for every vertex; ``component`` is the smallest id in its component.

    ``edges`` has ``src`` and ``dst`` columns of the same type as ``id_col``;
    they are taken as undirected. Runs until every component is a star.
    """
    ends = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    stars = written(edges.select(*ends).filter("src > dst").distinct(), "edges")
    while not _are_stars(stars):
        stars = written(_rewired(stars), "edges")
    ids = vertices.select(F.col(id_col).alias("src")).distinct()
    return ids.join(stars, "src", "left").select(
        F.col("src").alias(id_col), F.coalesce("dst", "src").alias("component"))
