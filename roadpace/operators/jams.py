"""Lasting traffic jams: runs of windows in which a sensor's average stays far below its free-flow speed.

A sensor has one row for each window, however many samples it sends, so the
ordered steps below work on a table that is small beside the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint
from .linked import linked_groups
from .travel import placed_sites

#: Free flow is the smallest window average that this percentage of them doesn't exceed.
FREE_FLOW_PERCENT = 85
RATIO = 0.5


def with_free_flow(averages: DataFrame, percent: int = FREE_FLOW_PERCENT) -> DataFrame:
    """Add ``free_flow``: the smallest of the sensor's averages that at least ``percent`` of them don't exceed.

    The rank is compared in whole numbers, so no rounding moves it by one.
    """
    sensor = Window.partitionBy("sensor_id")
    high_enough = F.row_number().over(sensor.orderBy("avg_speed")) * 100 >= F.count("*").over(sensor) * percent
    return averages.withColumn("_high", F.when(high_enough, F.col("avg_speed"))).withColumn("free_flow", F.min("_high").over(sensor)).drop("_high")


def jam_periods(averages: DataFrame, ratio: float = RATIO, percent: int = FREE_FLOW_PERCENT) -> DataFrame:
    """One row for each longest run of a sensor's windows with an average strictly below ``ratio`` times its free flow.

    ``averages`` has a row per sensor and window with samples; windows without any neither end nor start a run.
    """
    judged = with_free_flow(averages, percent).withColumn("_jammed", F.col("avg_speed") < F.col("free_flow") * F.lit(float(ratio)))
    # All windows of a run have the same number of free-flowing windows before them.
    so_far = Window.partitionBy("sensor_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    runs = judged.withColumn("_run", F.count(F.when(~F.col("_jammed"), 1)).over(so_far)).filter("_jammed")
    return runs.groupBy("sensor_id", "_run").agg(
        F.min("window_start").alias("jam_start"), F.max("window_end").alias("jam_end"), F.count("*").alias("n_windows"),
        F.avg("avg_speed").alias("avg_speed"), F.min("avg_speed").alias("min_speed"), F.min("free_flow").alias("free_flow"),
    ).drop("_run")


def route_jams(averages: DataFrame, sites: DataFrame, ratio: float = RATIO, percent: int = FREE_FLOW_PERCENT) -> DataFrame:
    """One row for each traffic jam on a route: the jams of neighbouring sensors that overlap in time, joined.

    ``averages`` is that of :func:`jam_periods`; ``sites`` says on which route and where each sensor stands.  Sensors without a place are left out.
    Two sensors are neighbours if no other one with averages stands between them, so those at one place and at the next
    are all neighbours.  Their jams, in order of time, fall into stretches without a gap, and each jam belongs to two such stretches: no pairs need to be compared.
    """
    standing = placed_sites(sites).select(F.col("sensor_id").alias("_site"), "route_code", F.col("km_marker").alias("km"))
    placed = averages.join(standing, F.col("sensor_id").cast("string") == F.col("_site")).drop("_site")
    along = Window.partitionBy("route_code").orderBy("km")
    places = placed.select("route_code", "km").distinct().withColumn("place", F.row_number().over(along))
    where = placed.select("sensor_id", "route_code", "km").distinct().join(places, ["route_code", "km"])
    # Ordered by what makes a jam the first of those joined.
    name = F.struct("jam_start", "km", "sensor_id").alias("jam")
    found = reliable_checkpoint(jam_periods(placed, ratio, percent).join(where, "sensor_id").select(name, "jam_end", "route_code", "place"), "sensor-jams")

    nearby = found.withColumn("place", F.explode(F.array(F.col("place") - 1, "place")))
    in_time = Window.partitionBy("route_code", "place").orderBy("jam")
    so_far = F.max("jam_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = nearby.withColumn("_first", F.when(so_far.isNull() | (F.col("jam.jam_start") >= so_far), F.col("jam")))
    links = starts.select("jam", F.last("_first", ignorenulls=True).over(in_time).alias("first"))
    return found.join(linked_groups(links), F.col("jam") == F.col("id")).groupBy("route_code", "group").agg(
        F.max("jam_end").alias("jam_end"), F.min("jam.km").alias("km_from"), F.max("jam.km").alias("km_to"), F.countDistinct("jam.sensor_id").alias("n_sensors"),
    ).select("route_code", F.col("group.sensor_id").alias("first_sensor_id"), F.col("group.jam_start").alias("jam_start"), "jam_end", "km_from", "km_to", "n_sensors")
