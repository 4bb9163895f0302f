"""What a streaming job keeps between micro-batches and when it emits.

* :class:`ClosedWindows` keeps the sums of each open (window, sensor)
  and emits a window once the watermark has passed its end;
  late readings of a closed window were already dropped, so an emitted window
  is final and is emitted exactly once.
* :class:`RollingEmitter` keeps the latest samples and emits a sample's rolling
  statistics once no later sample can precede it, i.e. once its millisecond is
  below the watermark; it recomputes over just the emitted span plus the
  look-back, with the batch operator of :mod:`roadpace.operators.rolling`.

Both write their whole state with every batch, as Parquet under the job's sink, and
read only what the batch before wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timecols
from ..functions.timecols import WINDOW
from ..operators import reports, rolling
from ..operators import windows as win
from .runner import StreamSink

class ClosedWindows:
    """Per-sensor window averages (or sorted speed lists) emitted once closed."""

    def __init__(self, sink: StreamSink, sensor_type: T.DataType, size: str | int = WINDOW, lists: bool = False):
        self.sink = sink
        self.size = size
        self.lists = lists
        fields = [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("sensor_id", sensor_type),
            T.StructField("s", T.DoubleType()),
            T.StructField("n", T.LongType()),
        ]
        if lists:
            fields.append(T.StructField("speeds", T.ArrayType(T.DoubleType())))
        fields.append(T.StructField("open", T.BooleanType()))
        self.schema = T.StructType(fields)

    def advance(self, samples: DataFrame, batch_id: int, before_us: int | None, after_us: int | None) -> None:
        """Take in a batch's samples and emit the windows that end up to the watermark ``after_us``.

        Every batch writes the windows it knows, those it closes apart from those still
        open, and reads the open ones of the batch before it.
        """
        keys = ["window_start", "window_end", "sensor_id"]
        aggs = [F.sum("speed").alias("s"), F.count("*").alias("n")]
        merge = [F.sum("s").alias("s"), F.sum("n").alias("n")]
        if self.lists:
            aggs.append(F.collect_list("speed").alias("speeds"))
            merge.append(F.flatten(F.collect_list("speeds")).alias("speeds"))
        new = win.with_window(samples, self.size).groupBy(*keys).agg(*aggs)
        held = self.sink.snapshot("windows", self.schema, batch_id).filter("open").drop("open")
        is_open = F.lit(True) if after_us is None else F.unix_micros("window_end") > after_us
        self.sink.write(held.unionByName(new).groupBy(*keys).agg(*merge).withColumn("open", is_open), "windows", batch_id, ["open"])
        if after_us is not None and (before_us is None or after_us > before_us):
            self._emit(self.sink.batch("windows", self.schema, batch_id).filter("not open"), batch_id)

    def finish(self) -> None:
        """Emit the windows still open, as the input has ended."""
        self._emit(self.sink.snapshot("windows", self.schema).filter("open"), "final")

    def _emit(self, windows: DataFrame, batch_id: int | str) -> None:
        columns = [F.col(c) for c in ("window_start", "window_end", "sensor_id")] + [(F.col("s") / F.col("n")).alias("avg_speed")]
        if self.lists:
            columns.append(F.sort_array("speeds").alias("speeds"))
        self.sink.write(windows.select(*columns), "sensor_windows", batch_id)
        if not self.lists:
            self.sink.write(win.route_average(self.sink.batch("sensor_windows", self.sensor_schema(), batch_id)), "route_windows", batch_id)

    def sensor_schema(self) -> T.StructType:
        fields = [f for f in self.schema.fields if f.name in ("window_start", "window_end", "sensor_id")]
        fields.append(T.StructField("avg_speed", T.DoubleType()))
        if self.lists:
            fields.append(T.StructField("speeds", T.ArrayType(T.DoubleType())))
        return T.StructType(fields)

    def route_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("route_avg", T.DoubleType()),
            T.StructField("n_sensors", T.LongType()),
        ])


class RollingEmitter:
    """Per-sample rolling averages (and spreads) emitted once final."""

    def __init__(self, sink: StreamSink, sample_schema: T.StructType, order: Sequence[str],
                 with_spread: bool, size: str | int = WINDOW, bucket: str | int = rolling.BUCKET,
                 threshold: float = 20.0):
        self.sink = sink
        self.order = list(order)
        self.with_spread = with_spread
        self.size = size
        self.bucket = bucket
        self.threshold = threshold
        self.lookback_us = timecols.duration_micros(size) * (2 if with_spread else 1)
        self.schema = sample_schema
        self.carry = [f.name for f in sample_schema.fields if f.name not in ("ts", "sensor_id", "pos", "speed")]

    def advance(self, samples: DataFrame, batch_id: int, before_us: int | None, after_us: int | None) -> None:
        """Take in a batch's samples and emit those that the watermark ``after_us`` has passed.

        Every batch writes the samples that later ones can still need.  A sensor that has
        been silent for longer than the look-back has none left.
        """
        held = self.sink.snapshot("samples", self.schema, batch_id)
        if before_us is not None:
            held = held.filter(F.unix_micros("ts") >= self._first_needed(before_us))
        self.sink.write(held.unionByName(samples).repartition("sensor_id", "ts"), "samples", batch_id)
        if after_us is not None and (before_us is None or after_us // 1000 > before_us // 1000):
            self._emit(self.sink.batch("samples", self.schema, batch_id), batch_id, before_us, after_us)

    def finish(self, watermark_us: int | None) -> None:
        """Emit the samples that no watermark has passed, as the input has ended."""
        self._emit(self.sink.snapshot("samples", self.schema), "final", watermark_us, None)

    def _first_needed(self, from_us: int) -> int:
        return from_us // 1000 * 1000 - self.lookback_us

    def _emit(self, samples: DataFrame, batch_id: int | str, from_us: int | None, before_us: int | None) -> None:
        """Emit samples whose millisecond lies in ``[from, before)`` (None: unbounded)."""
        lo_ms = None if from_us is None else from_us // 1000
        hi_ms = None if before_us is None else before_us // 1000
        if from_us is not None:
            samples = samples.filter(F.unix_micros("ts") >= self._first_needed(from_us))
        if hi_ms is not None:
            samples = samples.filter(F.unix_millis("ts") < hi_ms)
        if self.with_spread:
            stats = rolling.rolling_spread(samples, self.order, self.size, self.bucket, self.carry)
        else:
            stats = rolling.rolling_average(samples, self.order, self.size, self.bucket, self.carry)
        t_out = F.unix_millis("ts")
        if lo_ms is not None:
            stats = stats.filter(t_out >= lo_ms)
        if hi_ms is not None:
            stats = stats.filter(t_out < hi_ms)
        self.sink.write(stats, "rolling", batch_id)
        if self.with_spread:
            emitted = self.sink.batch("rolling", self.rolling_schema(), batch_id)
            alerts = rolling.speed_change_alerts(emitted, self.threshold)
            self.sink.write(alerts, "alerts", batch_id)
            self.sink.write(reports.alert_lines(alerts).select("line"), "alert_lines", batch_id)

    def rolling_schema(self) -> T.StructType:
        fields = [f for f in self.schema.fields if f.name != "speed"]
        fields.append(T.StructField("avg_speed", T.DoubleType()))
        if self.with_spread:
            fields += [
                T.StructField("min_speed", T.DoubleType()),
                T.StructField("max_speed", T.DoubleType()),
                T.StructField("speed_difference", T.DoubleType()),
            ]
        return T.StructType(fields)

    def alert_schema(self) -> T.StructType:
        return self.rolling_schema()
