"""Text reports in the monitor's and the batch job's print formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text, timecols


def alert_lines(alerts: DataFrame) -> DataFrame:
    """``SpeedDrop: <epoch ms>;<sensor>;<min>;<max>;<difference>`` per alert."""
    line = F.concat(
        F.lit("SpeedDrop: "),
        F.concat_ws(
            ";",
            timecols.epoch_ms(F.col("ts")).cast("string"),
            F.col("sensor_id").cast("string"),
            text.double_text(F.col("min_speed")),
            text.double_text(F.col("max_speed")),
            text.double_text(F.col("speed_difference")),
        ),
    )
    return alerts.withColumn("line", line)


def sensor_average_lines(averages: DataFrame) -> DataFrame:
    """``Average for <sensor>: <average>`` per window and sensor."""
    line = F.concat(F.lit("Average for "), F.col("sensor_id").cast("string"), F.lit(": "), text.double_text(F.col("avg_speed")))
    return averages.withColumn("line", line)


def route_lines(route: DataFrame) -> DataFrame:
    """``Time: <window end - 1 ms>, Average: <route average> |`` per window."""
    label = text.iso_millis(timecols.plus_micros(F.col("window_end"), -1_000))
    line = F.concat(F.lit("Time: "), label, F.lit(", Average: "), text.double_text(F.col("route_avg")), F.lit(" |"))
    return route.withColumn("line", line)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Append report lines to a text sink."""
    lines.select(column).write.mode("append").text(path)
