"""Window aggregations over km/h samples.

Samples are rows ``(ts, sensor_id, speed, ...)``.  Tumbling windows are
epoch-aligned buckets computed per row; anchored windows start at the earliest
valid reading (per ``by`` group) and are open at both ends, as the event-time
consumer has them.  Every aggregate is a ``groupBy`` with partial (map-side)
aggregation, so a busy sensor is pre-summed in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timecols
from ..functions.timecols import WINDOW
from . import readings as rd

#: Windows that one row expands into: a day of 30 seconds each.
RUN_WINDOWS = 2880


def typed_samples(readings: DataFrame, keep: Sequence[str] = ("reading_id", "ts", "sensor_id")) -> DataFrame:
    """km/h samples of the valid typed readings, one row per speed with ``pos``."""
    valid = rd.valid_typed(readings).select(*keep, "speeds")
    return rd.explode_speeds(valid, list(keep)).withColumn("speed", rd.to_kmh(F.col("speed")))


def reading_samples(parsed: DataFrame, keep: Sequence[str]) -> DataFrame:
    """km/h samples of parsed wire readings whose status is ``ok``.

    The status test sits inside the generator rather than in a Filter: a Filter
    on a parsed column would be pushed below the parse and inline the whole
    parse expression into its condition, evaluating it several times per row.
    """
    speeds = F.when(F.col("status") == "ok", F.col("speeds"))
    return parsed.select(*keep, F.posexplode(speeds).alias("pos", "speed")).withColumn(
        "speed", rd.to_kmh(F.col("speed"))
    )


def with_window(samples: DataFrame, size: str | int = WINDOW, ts: str = "ts") -> DataFrame:
    """Add the epoch-aligned ``[window_start, window_end)`` holding each row's ``ts``."""
    size_us = timecols.duration_micros(size)
    start = timecols.floor_to(F.col(ts), size_us)
    return samples.withColumns({"window_start": start, "window_end": timecols.plus_micros(start, size_us)})


def tumbling_average(samples: DataFrame, size: str | int = WINDOW, by: Sequence[str] = ()) -> DataFrame:
    """Mean speed per epoch-aligned window and sensor; windows without samples give no row."""
    return (
        with_window(samples, size)
        .groupBy("window_start", "window_end", *by, "sensor_id")
        .agg(F.avg("speed").alias("avg_speed"))
    )


def collect_window_speeds(samples: DataFrame, size: str | int = WINDOW) -> DataFrame:
    """Each sensor's samples per window as one ascending list, duplicates kept."""
    return (
        with_window(samples, size)
        .groupBy("window_start", "window_end", "sensor_id")
        .agg(F.sort_array(F.collect_list("speed")).alias("speeds"), F.count("*").alias("n"))
    )


def sensor_average(samples: DataFrame, by: Sequence[str] = ("sensor_id",)) -> DataFrame:
    """Mean of all of a sensor's samples, pooled: readings with more speeds weigh more."""
    return samples.groupBy(*by).agg(
        F.avg("speed").alias("avg_speed"),
        F.count("*").alias("n_samples"),
        F.count_distinct("reading_id").alias("n_readings"),
    )


def route_average(averages: DataFrame, by: Sequence[str] = (), keys: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Unweighted mean of the sensor means per window: each sensor counts once,
    however many samples it had."""
    return averages.groupBy(*by, *keys).agg(
        F.avg("avg_speed").alias("route_avg"), F.count("*").alias("n_sensors")
    )


def averages_by_window(averages: DataFrame) -> DataFrame:
    """One row per window holding a sensor-id -> average map."""
    entries = F.struct(F.col("sensor_id").cast("string").alias("k"), F.col("avg_speed").alias("v"))
    return averages.groupBy("window_start").agg(
        F.map_from_entries(F.sort_array(F.collect_list(entries))).alias("averages")
    )


def time_bounds(readings: DataFrame, by: Sequence[str] = (), ts: str = "ts", latest: str | None = None) -> DataFrame:
    """Earliest and latest event time, compared as instants.

    Where rows stand for several readings each, ``ts`` is their earliest time and ``latest`` their latest.
    """
    aggs = [F.min(ts).alias("t0"), F.max(latest or ts).alias("t1")]
    if by:
        return readings.groupBy(*by).agg(*aggs)
    return readings.agg(*aggs)


def window_count(t0: str = "t0", t1: str = "t1", size_us: int = 30_000_000):
    """``max(1, ceil((t1 - t0) / size))`` anchored windows."""
    span = F.unix_micros(F.col(t1)) - F.unix_micros(F.col(t0))
    return F.greatest(F.lit(1), F.ceil(span / F.lit(size_us))).cast("long")


def _join_bounds(samples: DataFrame, bounds: DataFrame | None, by: Sequence[str]) -> DataFrame:
    if bounds is None:
        return samples
    if by:
        return samples.join(bounds, list(by))
    # A single-row table of bounds: attach it on a constant key.
    return samples.withColumn("_one", F.lit(1)).join(F.broadcast(bounds.withColumn("_one", F.lit(1))), "_one").drop("_one")


def anchored_samples(samples: DataFrame, bounds: DataFrame | None, size: str | int = WINDOW,
                     closed: str = "neither", by: Sequence[str] = ()) -> DataFrame:
    """Tag samples with anchored window ``k``; windows are ``(t0+k*size, t0+(k+1)*size)``.

    Without ``bounds``, samples have their own ``t0`` and ``t1``.

    With ``closed="neither"`` a sample exactly on a boundary, including the
    first reading at ``t0``, belongs to no window; ``closed="left"`` keeps it
    in the window it starts.
    """
    if closed not in ("neither", "left"):
        raise ValueError("closed must be 'neither' or 'left'")
    size_us = timecols.duration_micros(size)
    joined = _join_bounds(samples, bounds, by)
    d = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("t0"))
    k = F.floor(d / F.lit(size_us)).cast("long")
    keep = (d >= 0) & (k < window_count(size_us=size_us))
    if closed == "neither":
        keep = keep & (F.pmod(d, F.lit(size_us)) != 0)
    return (
        joined.withColumn("k", k)
        .filter(keep)
        .withColumn("window_start", timecols.plus_micros(F.col("t0"), F.col("k") * F.lit(size_us)))
    )


def anchored_average(samples: DataFrame, bounds: DataFrame | None, size: str | int = WINDOW,
                     closed: str = "neither", by: Sequence[str] = ()) -> DataFrame:
    """Per-sensor mean over windows anchored at the earliest reading."""
    tagged = anchored_samples(samples, bounds, size, closed, by)
    return tagged.groupBy(*by, "k", "window_start", "sensor_id").agg(F.avg("speed").alias("avg_speed"))


def dense_route_average(sensor_averages: DataFrame, bounds: DataFrame, size: str | int = WINDOW,
                        fill: float = 0.0, by: Sequence[str] = ()) -> DataFrame:
    """Route average over every anchored window, an empty one reporting ``fill``.

    The window list is generated from the bounds (one row per group and window,
    bounded by the time span, not the data), then left-joined with the route
    averages.
    """
    size_us = timecols.duration_micros(size)
    # In two steps, so that a far-off timestamp makes many rows rather than one huge array.
    runs = bounds.filter(F.col("t0").isNotNull()).select(*by, "t0", window_count(size_us=size_us).alias("_n")).withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(RUN_WINDOWS).cast("long"))))
    last = F.least(F.col("_from") + RUN_WINDOWS - 1, F.col("_n") - 1)
    windows = runs.select(*by, "t0", F.explode(F.sequence("_from", last)).alias("k")).withColumn(
        "window_start", timecols.plus_micros(F.col("t0"), F.col("k") * F.lit(size_us)))
    route = route_average(sensor_averages, by=by, keys=("k",))
    return (
        windows.join(route, [*by, "k"], "left")
        .select(
            *by, "k", "window_start",
            F.coalesce(F.col("route_avg"), F.lit(float(fill))).alias("route_avg"),
            F.coalesce(F.col("n_sensors"), F.lit(0).cast("long")).alias("n_sensors"),
        )
    )
