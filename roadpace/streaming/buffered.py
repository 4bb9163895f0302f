"""Streaming form of the event-time consumer: per-route buffers flushed into
anchored, open 30-second windows.

Each micro-batch plays the part of one poll.  Valid readings join their
route's buffer in arrival order; after the batch, a buffer whose latest event
time is at least 30 s past the event time of its first-arrived reading is
flushed: windows start at the buffer's earliest event time, are open at both
ends, and each sensor's mean km/h speed per window is emitted; the buffer is
then cleared and the next reading starts a new anchor.

State lives in ``applyInPandasWithState``, keyed by route, so routes flush
independently and in parallel; a buffer holds at most about one window of
readings per route plus any stragglers, so state stays small.  Results are
appended to a Parquet sink under the query's checkpoint, which makes the
output exactly-once across restarts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions import timecols, wire
from ..operators import readings as rd
from ..plans import common
from ..sources import tables
from .jobs import record_stream
from .runner import StreamSink

WINDOW_US = timecols.duration_micros("30 seconds")

OUTPUT = T.StructType([
    T.StructField("route_code", T.StringType()),
    T.StructField("flush_no", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("n_samples", T.LongType()),
])

#: What is left of a buffered reading: its event time, its sensor, and the sum and number of its speeds.
STATE = T.StructType([
    T.StructField("anchor_us", T.LongType()),
    T.StructField("flush_no", T.LongType()),
    T.StructField("ts_us", T.ArrayType(T.LongType())),
    T.StructField("sensor_id", T.ArrayType(T.StringType())),
    T.StructField("total", T.ArrayType(T.DoubleType())),
    T.StructField("n", T.ArrayType(T.LongType())),
])


def buffer_step(window_us: int, columns: list[str]):
    """The per-route state function.  Built in a closure so it ships to the
    Python workers by value, together with everything it calls."""
    kept = ["ts_us", "sensor_id", "total", "n"]

    def flush(route, flush_no, buffer):
        start = buffer["ts_us"].min()
        since = buffer["ts_us"] - start
        windows = max(1, -(-since.max() // window_us))
        inside = buffer.assign(k=since // window_us)[(since % window_us != 0) & (since // window_us < windows)]
        sums = inside.groupby(["k", "sensor_id"], as_index=False)[["total", "n"]].sum()
        return pd.DataFrame({
            "route_code": route, "flush_no": flush_no, "window_start": pd.to_datetime(start + sums["k"] * window_us, unit="us"),
            "sensor_id": sums["sensor_id"], "avg_speed": sums["total"] / sums["n"], "n_samples": sums["n"],
        }, columns=columns)

    def step(key, batches, state):
        anchor, flush_no, buffer = None, 1, pd.DataFrame({c: [] for c in kept})
        if state.exists:
            anchor, flush_no, *held = state.get
            buffer = pd.DataFrame(dict(zip(kept, held)))
        arrived = pd.concat(list(batches), ignore_index=True)
        if anchor is None:
            anchor = int(arrived.sort_values(["arrival_us", "partition", "offset"], kind="stable")["ts_us"].iloc[0])
        buffer = pd.concat([buffer, arrived[kept]], ignore_index=True) if len(buffer) else arrived[kept]
        if buffer["ts_us"].max() >= anchor + window_us:
            yield flush(key[0], flush_no, buffer)
            anchor, flush_no, buffer = None, flush_no + 1, buffer.iloc[:0]
        state.update((anchor, flush_no, *[buffer[c].tolist() for c in kept]))

    return step


def buffered_readings(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Valid readings of a record stream, summed up in km/h, with their route; ``""`` for those of unregistered sensors."""
    parsed = rd.parse_wire(records).filter(F.col("status") == wire.STATUS_OK)
    return parsed.join(sites, "sensor_id", "left").select(
        F.coalesce("route_code", F.lit("")).alias("route_code"),
        F.unix_micros("timestamp").alias("arrival_us"),
        "partition", "offset",
        F.unix_micros("ts").alias("ts_us"),
        "sensor_id",
        F.aggregate("speeds", F.lit(0.0), lambda total, v: total + rd.to_kmh(v)).alias("total"),
        F.size("speeds").cast("long").alias("n"),
    )


def stream_buffered_average(spark: SparkSession, base: str, folder: str | None = None,
                            max_files: int | None = None, trigger: dict | None = None) -> DataFrame:
    """Per-route buffered, anchored 30 s sensor averages, flushed as polls arrive.

    Sensors that the register doesn't know share a buffer of their own, with an empty route.
    """
    sink = StreamSink(spark, "stream_buffered_average", folder)
    readings = buffered_readings(record_stream(spark, base, max_files).dropDuplicates(tables.RECORD_KEY), common.sites(spark, base))
    step = buffer_step(WINDOW_US, [f.name for f in OUTPUT.fields])
    flushed = readings.groupBy("route_code").applyInPandasWithState(
        step, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout
    )
    query = (
        flushed.writeStream.format("parquet")
        .option("path", sink.path("averages"))
        .option("checkpointLocation", sink.checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(OUTPUT).parquet(sink.path("averages"))
