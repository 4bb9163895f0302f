"""The average store: per-sensor window averages written by successive runs.

Each row carries the ``batch_id`` of the run that wrote it; the newest batch
wins.  Merges are expressed as joins on (window_start, sensor_id) and an
anti-join on the recomputed windows, so a merge shuffles on its keys and never
rewrites windows it does not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_KEY = ["window_start", "sensor_id"]


def current_store(store: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
    """One row per (window, sensor): the row of the highest batch_id.

    ``replaced`` optionally lists (window_start, batch_id) of windows that a
    batch replaced whole; rows of such a window older than its latest
    replacement are gone.
    """
    latest = F.max_by(F.struct("window_end", "avg_speed", "batch_id"), "batch_id")
    current = store.groupBy(*STORE_KEY).agg(latest.alias("_row")).select(
        "window_start", "_row.window_end", "sensor_id", "_row.avg_speed", "_row.batch_id"
    )
    if replaced is None:
        return current
    cut = replaced.groupBy("window_start").agg(F.max("batch_id").alias("_cut"))
    return (
        current.join(cut, "window_start", "left")
        .filter(F.col("_cut").isNull() | (F.col("batch_id") >= F.col("_cut")))
        .drop("_cut")
    )


def upsert_averages(new: DataFrame, store: DataFrame) -> DataFrame:
    """New averages replace stored ones for the same (window, sensor); others stay."""
    cur = current_store(store).select(*STORE_KEY, "window_end", "avg_speed")
    fresh = new.select(*STORE_KEY, "window_end", "avg_speed")
    kept = cur.join(fresh.select(*STORE_KEY), STORE_KEY, "left_anti")
    return fresh.withColumn("source", F.lit("new")).unionByName(kept.withColumn("source", F.lit("stored")))


def replace_windows(new: DataFrame, store: DataFrame) -> DataFrame:
    """Each window that has any new average is replaced whole by the new rows, so
    a sensor absent from the new result disappears from that window."""
    cur = current_store(store).select(*STORE_KEY, "window_end", "avg_speed")
    fresh = new.select(*STORE_KEY, "window_end", "avg_speed")
    touched = fresh.select("window_start").distinct()
    kept = cur.join(touched, "window_start", "left_anti")
    return fresh.withColumn("source", F.lit("new")).unionByName(kept.withColumn("source", F.lit("stored")))


def refresh_route_averages(store: DataFrame) -> DataFrame:
    """Route averages per window from the current store; NaN averages left out."""
    cur = current_store(store).filter(~F.isnan("avg_speed"))
    return cur.groupBy("window_start", "window_end").agg(
        F.avg("avg_speed").alias("route_avg"), F.count("*").alias("n_sensors")
    )


def write_store_batch(averages: DataFrame, path: str, batch_id: int) -> None:
    """Append one merge's rows to the store, tagged with its batch id.

    The batch lands in its own ``batch_id=`` folder, written in one job, so a
    reader that keeps the highest batch per key never sees half a merge.
    """
    (
        averages.select(*STORE_KEY, "window_end", "avg_speed")
        .withColumn("written_at", F.current_timestamp())
        .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("append").partitionBy("batch_id").parquet(path)
    )


def next_batch_id(store: DataFrame) -> int:
    """The batch id a new merge into ``store`` takes: one past the highest so far."""
    row = store.agg(F.max("batch_id")).first()
    return int(row[0]) + 1 if row and row[0] is not None else 1
