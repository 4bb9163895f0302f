"""Groups of things that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group``, the smallest id in reach, of every id in ``links`` (``a``, ``b``).

    An id may be of any type that has an order.  In each round an id, and the one that it holds for the smallest so far,
    take over what the neighbours hold; following these steps twice as far each time, long chains need few rounds.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a is not null and b is not null")
    both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).distinct()
    both = reliable_checkpoint(both, "links")
    groups = reliable_checkpoint(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("group")), "groups")
    while True:
        near = both.join(groups.toDF("b", "held"), "b").groupBy(F.col("a").alias("id")).agg(F.min("held").alias("held"))
        found = groups.join(near, "id")
        lower = found.select("id", "held").union(found.select("group", "held")).groupBy("id").agg(F.min("held").alias("held"))
        further = lower.join(groups.toDF("held", "next"), "held")
        new = reliable_checkpoint(further.select("id", F.least("held", "next").alias("group")), "groups")
        if new.join(groups.withColumnRenamed("group", "before"), "id").filter(F.col("group") != F.col("before")).isEmpty():
            return new
        groups = new
