"""How long readings take from the road to the consumers that poll them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import timecols
from . import polls as pl
from . import readings as rd
from .progress import GROUP_PARTITION

OFFSET = [*GROUP_PARTITION, "offset"]


def percentile(column: str, percent: int) -> Column:
    """The smallest value of ``column`` that at least ``percent`` of its values don't exceed."""
    # A hair below the percentage, so that rounding never asks for one value more.
    return F.expr(f"percentile_disc({(percent - 1e-9) / 100!r}D) WITHIN GROUP (ORDER BY `{column}`)")


def delivery_delay(records: DataFrame, polls: DataFrame) -> DataFrame:
    """Per consumer group, partition and minute of arrival at the broker, how late its readings were.

    ``records`` are distinct; those count whose value begins with an instant.  A group receives a reading with the first poll that returned its offset.  ``send`` is the
    way to the broker, ``wait`` the time there, both in seconds.
    """
    stamped = records.select("topic", "partition", "offset", "timestamp", rd.event_time(F.col("value")).alias("ts"))
    readings = rd.keep_where(stamped, F.col("ts").isNotNull(), ["topic", "partition", "offset", "timestamp", "ts"])
    polls = pl.distinct_polls(polls)
    received = pl.delivered_offsets(polls).groupBy(*OFFSET).agg(F.min("polled_at").alias("received_at"))
    # Partitions are few, offsets are many: Spark takes the latter for as small as the table of polls, but they are never gathered for a broadcast.
    expected = readings.join(F.broadcast(polls.select(*GROUP_PARTITION).distinct()), ["topic", "partition"]).join(received.hint("merge"), OFFSET, "left")
    seconds = lambda later, earlier: F.when(F.col("received_at").isNotNull(), (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6)
    return expected.select(
        *GROUP_PARTITION, timecols.floor_to(F.col("timestamp"), 60_000_000).alias("minute"), "received_at",
        seconds("timestamp", "ts").alias("send"), seconds("received_at", "timestamp").alias("wait"), seconds("received_at", "ts").alias("total"),
    ).groupBy(*GROUP_PARTITION, "minute").agg(
        F.count("*").alias("n_readings"), F.count(F.when(F.col("received_at").isNull(), 1)).alias("n_undelivered"),
        *[percentile(name, p).alias(f"{name}_p{p}") for name, p in (("send", 95), ("wait", 95), ("total", 50), ("total", 95))])
