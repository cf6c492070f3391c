"""Connected components of a link table, by alternating large-star and small-star steps.

Each step hangs the neighbours of a node under their smallest member. Nodes never
meet in one task or on the driver: a step is one aggregation and one join, and the
smallest neighbours are stored in between so that Spark can split the join of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def _hang(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return edges.join(smallest, "u").where(F.col("v") != F.col("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "star")
    larger = both.where(F.col("v") > F.col("u"))
    return _hang(larger, smallest).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, is linked to the smallest of them."""
    smallest = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "star")
    rest = _hang(edges, smallest).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Links may repeat, run either way or join a node to itself; links with a null end are ignored.
    Nodes without a link to another node are not returned.
    """
    a, b = F.col("a"), F.col("b")
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    before, now = None, _state(edges)
    while now != before and now[0]:
        edges = stored(_small_star(stored(_large_star(edges), "links")), "links")
        before, now = now, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
