"""Travel times along a route, from where its sensors stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def placed_sites(sites: DataFrame) -> DataFrame:
    """Register rows that say where their sensor stands: those with a finite ``km_marker``."""
    return sites.filter(F.col("km_marker").isNotNull() & ~F.isnan("km_marker") & (F.abs("km_marker") < float("inf")))


def route_travel_time(averages: DataFrame, sites: DataFrame) -> DataFrame:
    """Travel time and speed along each route and window.

    ``averages`` has a row per sensor and window, ``sites`` the route and place of each sensor.  Every point of a route, from its
    first to its last site, is driven at the average of the nearest sensor that has one in the window: a sensor
    covers the road up to half-way to the next on each side, and the outer ones as far as the route reaches.  Sensors at one place
    count as one, with the mean of their averages.  Routes without length are left out.
    """
    placed = placed_sites(sites)
    ends = placed.groupBy("route_code").agg(F.min("km_marker").alias("km_from"), F.max("km_marker").alias("km_to")).filter("km_to > km_from")
    standing = placed.select(F.col("sensor_id").alias("_site"), "route_code", "km_marker").join(ends, "route_code")
    places = (
        averages.join(standing, F.col("sensor_id").cast("string") == F.col("_site"))
        .groupBy("route_code", "window_start", "window_end", "km_from", "km_to", "km_marker")
        .agg(F.avg("avg_speed").alias("speed"), F.count("*").alias("sensors"))
    )
    along = Window.partitionBy("route_code", "window_start").orderBy("km_marker")
    half_way = lambda other: (F.col("km_marker") + other) / 2
    covered = F.coalesce(half_way(F.lead("km_marker").over(along)), F.col("km_to")) - F.coalesce(half_way(F.lag("km_marker").over(along)), F.col("km_from"))
    timed = places.withColumn("seconds", covered / F.col("speed") * 3600)
    return timed.groupBy("route_code", "window_start", "window_end").agg(
        F.first(F.col("km_to") - F.col("km_from")).alias("length_km"), F.sum("seconds").alias("travel_time_s"), F.sum("sensors").alias("n_sensors"),
    ).withColumn(
        "route_speed", F.when(F.col("travel_time_s") == 0, F.lit(float("inf"))).otherwise(F.try_divide(F.col("length_km") * 3600, "travel_time_s"))
    ).select("route_code", "window_start", "window_end", "length_km", "travel_time_s", "route_speed", "n_sensors")
