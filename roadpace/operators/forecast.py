"""Forecasts of a sensor's next average speed from its earlier ones."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Windows that make up what a sensor reported recently.
RECENT_WINDOWS = 3
FEATURES = ["previous_speed", "recent_speed", "usual_speed", "highest_speed"]


def with_history(averages: DataFrame) -> DataFrame:
    """Add to each sensor's window averages what its earlier windows with samples say; a sensor's first window is left out.

    ``previous_speed`` is the latest earlier average, ``recent_speed`` the mean of the latest three, ``usual_speed`` the mean and ``highest_speed`` the highest of all.
    """
    order = Window.partitionBy("sensor_id").orderBy("window_start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return averages.withColumns({
        "previous_speed": F.lag("avg_speed").over(order),
        "recent_speed": F.avg("avg_speed").over(order.rowsBetween(-RECENT_WINDOWS, -1)),
        "usual_speed": F.avg("avg_speed").over(earlier),
        "highest_speed": F.max("avg_speed").over(earlier),
    }).filter("previous_speed is not null")


def learn(history: DataFrame) -> list[float] | None:
    """Weights of a constant and the features with the least squared error over ``history``; none if it doesn't tell.

    Spark sums the products of all columns in one pass, and only these few sums reach the driver.
    """
    columns = [F.lit(1.0), *[F.col(c) for c in FEATURES], F.col("avg_speed")]
    n = len(columns)
    sums = history.agg(*[F.sum(columns[i] * columns[j]).alias(f"_{i}_{j}") for i in range(n) for j in range(i, n)]).first()
    products = np.array([[sums[f"_{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)], float)
    if not np.isfinite(products).all():
        return None
    return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0].tolist()


def speed_forecast(averages: DataFrame, split: Column | dt.datetime) -> DataFrame:
    """Each window average from ``split`` on, beside the one before it and the forecast made when the window began.

    The weights come from windows that end by ``split``, the features from windows before the one forecast.  Without anything to learn from, the forecast is
    the mean of the sensor's earlier averages.  It is never below zero.
    """
    split = split if isinstance(split, Column) else F.lit(split)
    history = with_history(averages)
    weights = learn(history.filter(F.col("window_end") <= split))
    if weights is None:
        predicted = F.col("usual_speed")
    else:
        predicted = sum((F.col(c) * w for c, w in zip(FEATURES, weights[1:])), F.lit(weights[0]))
    return history.filter(F.col("window_start") >= split).select(
        "window_start", "sensor_id", F.col("avg_speed").alias("actual_speed"), "previous_speed", F.greatest(predicted, F.lit(0.0)).alias("predicted_speed"))
