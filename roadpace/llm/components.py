"""Connected components of links too many for one machine, by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpace.session import reliable_checkpoint


def _relink(edges: DataFrame, large: bool) -> DataFrame:
    """Links the neighbours of each node to the smallest of them: those above the node (large star), or itself and those below it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    met = both.join(least, "a")
    if large:
        return met.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return met.select("b", "m").filter("b <> m").union(least.select("a", "m")).toDF("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it reaches) of every id in ``links`` (``a``, ``b``) but the smallest ones themselves.

    Links may repeat, go either way or join an id to itself; those with a null
    are left out.  Each round is written to the shared checkpoint folder.  It ends when
    every id has a single link, to an id that has none.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(f"`{a}` <> `{b}`").distinct()
    edges = reliable_checkpoint(edges, "links")
    while True:
        unsettled = edges.groupBy("a").count().filter("count > 1").select("a").union(edges.select(F.col("b").alias("a")).distinct().join(edges.select("a"), "a", "left_semi"))
        if unsettled.isEmpty():
            return edges.toDF("id", "component")
        edges = reliable_checkpoint(_relink(_relink(edges, large=True), large=False), "links")
