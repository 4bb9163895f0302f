"""Streaming jobs.

Each job reads a table's files as a stream and hands every micro-batch, less what
earlier ones delivered, to a handler that applies
the per-record watermark, stores what later batches need and emits what can
no longer change.  ``finish=True`` declares the input complete after the run
and emits the rest (the open windows, the newest samples), as a stream that
has reached its end does.  Each job returns its final output table.

Keyword arguments common to all jobs: ``folder`` (sink and checkpoint folder;
a fresh one under the session's checkpoint folder by default, reuse it to
resume), ``max_files`` (files per micro-batch) and ``finish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timecols, wire
from ..operators import readings as rd
from ..operators import watermark as wm
from ..plans import common, sql_parts
from ..plans.consumer import raw_speeds
from ..sources import tables
from .clock import EventClock
from .emitters import ClosedWindows, RollingEmitter
from .runner import StreamSink, run, stream_table

DELAY = "5 seconds"
TYPED_ORDER = ["arrived_at", "reading_id"]
RECORD_ORDER = ["timestamp", "partition", "offset"]


def typed_stream(spark: SparkSession, base: str, max_files: int | None) -> DataFrame:
    """Typed readings as a stream, repeats included."""
    return stream_table(spark, base, "typed_readings", max_files)


def record_stream(spark: SparkSession, base: str, max_files: int | None, topic: str | None = common.MAIN_TOPIC) -> DataFrame:
    """Broker records as a stream (one topic by default), redeliveries included."""
    stream = stream_table(spark, base, "sensor_records", max_files)
    if topic is not None:
        stream = stream.filter(F.col("topic") == topic)
    return stream


def _key(stream: DataFrame) -> list[str]:
    """What names one delivery: the reading id, or the record's place in the broker's log."""
    return tables.READING_KEY if "reading_id" in stream.columns else tables.RECORD_KEY


def _window_end(ts: str = "ts"):
    return timecols.plus_micros(timecols.window_start(F.col(ts)), timecols.duration_micros("30 seconds"))


def _tumbling_job(spark, name, stream, prepare, order, sensor_type, lists=False, delay=DELAY,
                  folder=None, finish=True, extra=None):
    """Shared body of the closed-window jobs: ``prepare`` turns a batch into rows
    with ``ts``, ``sensor_id``, ``speeds`` (m/s) and a ``_used`` flag."""
    sink = StreamSink(spark, name, folder)
    clock = EventClock(sink, delay)
    windows = ClosedWindows(sink, sensor_type, lists=lists)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch).persist()
        if extra is not None:
            extra(batch, batch_id, sink)
        stamped, before, after = clock.stamp(batch, batch_id, order, "ts", F.col("_used"))
        kept = stamped.filter(F.col("_used") & ~wm.late_for_window(_window_end(), F.col("watermark")))
        samples = rd.explode_speeds(kept.select("ts", "sensor_id", "speeds"), ["ts", "sensor_id"])
        windows.advance(samples.withColumn("speed", rd.to_kmh(F.col("speed"))), batch_id, before, after)
        batch.unpersist()

    run(stream, handle, sink, key=_key(stream))
    if finish:
        sink.finished = True
        windows.finish()
    return sink, windows


def _typed_prepare(batch: DataFrame) -> DataFrame:
    return batch.withColumn("_used", rd.is_valid_typed())


def stream_tumbling_average(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                            max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Per-sensor 30 s window averages with a 5 s watermark, each window emitted once."""
    sink, windows = _tumbling_job(spark, "stream_tumbling_average", typed_stream(spark, base, max_files),
                                  _typed_prepare, TYPED_ORDER, T.IntegerType(), delay=delay, folder=folder, finish=finish)
    return sink.read("sensor_windows", windows.sensor_schema()).drop("batch")


def stream_route_average(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                         max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Route average per 30 s window from the per-sensor window averages as they close."""
    sink, windows = _tumbling_job(spark, "stream_route_average", typed_stream(spark, base, max_files),
                                  _typed_prepare, TYPED_ORDER, T.IntegerType(), delay=delay, folder=folder, finish=finish)
    return sink.read("route_windows", windows.route_schema()).drop("batch")


def _int_id_prepare(batch: DataFrame) -> DataFrame:
    parsed = rd.parse_wire(batch, id_type="int")
    return parsed.withColumn("_used", F.col("status") == wire.STATUS_OK)


def windowed_speed_lists_stream(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                                max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Sorted km/h speed lists per closed window and integer sensor id."""
    sink, windows = _tumbling_job(spark, "windowed_speed_lists_stream", record_stream(spark, base, max_files),
                                  _int_id_prepare, RECORD_ORDER, T.IntegerType(), lists=True, delay=delay,
                                  folder=folder, finish=finish)
    return sink.read("sensor_windows", windows.sensor_schema()).drop("batch", "avg_speed")


def _report_prepare(batch: DataFrame) -> DataFrame:
    parsed = common.report_readings(batch)
    return parsed.withColumn("_used", F.col("status") == wire.STATUS_OK)


def _write_rejects(batch: DataFrame, batch_id: int, sink: StreamSink) -> None:
    rejects = batch.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason")
    sink.write(rejects, "rejects", batch_id)


def route_speed_report_stream(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                              max_files: int | None = None, finish: bool = True) -> DataFrame:
    """The route report as a stream: closed windows appended to a sensor table and
    a route table, rejects written per batch, restartable from the checkpoint."""
    sink, windows = _tumbling_job(spark, "route_speed_report_stream", record_stream(spark, base, max_files),
                                  _report_prepare, RECORD_ORDER, T.StringType(), delay=delay, folder=folder,
                                  finish=finish, extra=_write_rejects)
    return sink.read("route_windows", windows.route_schema()).drop("batch")


# ----------------------------------------------------------------- rolling monitor

TYPED_SAMPLE_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("speed", T.DoubleType()),
])

RECORD_SAMPLE_SCHEMA = T.StructType([
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("speed", T.DoubleType()),
])


def _rolling_job(spark, name, stream, prepare, order, sample_cols, sample_schema, sample_order, with_spread,
                 delay=DELAY, folder=None, finish=True):
    sink = StreamSink(spark, name, folder)
    clock = EventClock(sink, delay)
    emitter = RollingEmitter(sink, sample_schema, sample_order, with_spread)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = prepare(batch).persist()
        stamped, before, after = clock.stamp(batch, batch_id, order, "ts", F.col("_used"))
        kept = stamped.filter(F.col("_used") & ~wm.late_for_sample(F.col("ts"), F.col("watermark")))
        samples = rd.explode_speeds(kept.select(*sample_cols, "speeds"), sample_cols)
        samples = samples.withColumn("speed", rd.to_kmh(F.col("speed"))).select(*sample_schema.fieldNames())
        emitter.advance(samples, batch_id, before, after)
        batch.unpersist()

    run(stream, handle, sink, key=_key(stream))
    if finish:
        sink.finished = True
        emitter.finish(clock.last_watermark())
    return sink, emitter


def stream_rolling_average(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                           max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Per-sample 30 s rolling sensor averages over a stream, late samples dropped."""
    sink, emitter = _rolling_job(spark, "stream_rolling_average", typed_stream(spark, base, max_files),
                                 _typed_prepare, TYPED_ORDER, ["reading_id", "ts", "sensor_id"],
                                 TYPED_SAMPLE_SCHEMA, ["reading_id"], False, delay, folder, finish)
    return sink.read("rolling", emitter.rolling_schema()).select("reading_id", "pos", "ts", "sensor_id", "avg_speed")


ALERT_COLUMNS = ["ts", "sensor_id", "min_speed", "max_speed", "speed_difference"]


def stream_speed_change_alerts(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                               max_files: int | None = None, finish: bool = True) -> DataFrame:
    """Traffic-jam alerts over a stream of typed readings."""
    sink, emitter = _rolling_job(spark, "stream_speed_change_alerts", typed_stream(spark, base, max_files),
                                 _typed_prepare, TYPED_ORDER, ["reading_id", "ts", "sensor_id"],
                                 TYPED_SAMPLE_SCHEMA, ["reading_id"], True, delay, folder, finish)
    return sink.read("alerts", emitter.alert_schema()).select("reading_id", "pos", *ALERT_COLUMNS)


def _monitor_prepare(batch: DataFrame) -> DataFrame:
    return _int_id_prepare(batch).withColumn("arrival_ts", F.col("timestamp"))


def traffic_jam_monitor_stream(spark: SparkSession, base: str, delay: str = DELAY, folder: str | None = None,
                               max_files: int | None = None, finish: bool = True) -> DataFrame:
    """The continuous monitor on the broker topic: rolling averages, alerts and
    alert report lines appended per batch."""
    sink, emitter = _rolling_job(spark, "traffic_jam_monitor_stream", record_stream(spark, base, max_files),
                                 _monitor_prepare, RECORD_ORDER, ["arrival_ts", "partition", "offset", "ts", "sensor_id"],
                                 RECORD_SAMPLE_SCHEMA, ["arrival_ts", "partition", "offset"], True, delay, folder, finish)
    return sink.read("alerts", emitter.alert_schema()).select("partition", "offset", "pos", *ALERT_COLUMNS)


# ----------------------------------------------------------------- landing streams

PARSED_COLUMNS = ["ts", "sensor_id", "speeds", "status"]


def ingest_sensor_records_stream(spark: SparkSession, base: str, folder: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Broker records landed continuously as typed readings with a status."""
    sink = StreamSink(spark, "ingest_sensor_records_stream", folder)
    stream = record_stream(spark, base, max_files, topic=None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = rd.parse_wire(batch)
        sink.write(parsed.select("topic", "partition", "offset", *PARSED_COLUMNS), "readings", batch_id)
        _write_rejects(parsed, batch_id, sink)

    run(stream, handle, sink, key=_key(stream))
    schema = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()), T.StructField("speeds", T.ArrayType(T.DoubleType())),
        T.StructField("status", T.StringType()),
    ])
    return sink.read("readings", schema).drop("batch")


def ingest_line_files_stream(spark: SparkSession, base: str, folder: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Newly landed wire-line files processed once each, across stops and restarts.

    The file source records processed files in the checkpoint; a line that
    reappears (a file landed twice) is dropped by its
    (file_path, line_no).
    """
    sink = StreamSink(spark, "ingest_line_files_stream", folder)
    stream = stream_table(spark, base, "line_files", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = rd.parse_wire(batch, value="line")
        sink.write(parsed.select("file_path", "line_no", *PARSED_COLUMNS), "readings", batch_id)
        rejects = parsed.filter(F.col("status") == wire.STATUS_MALFORMED).select("file_path", "line_no", "line", "reason")
        sink.write(rejects, "rejects", batch_id)

    run(rd.clean_file_lines(stream), handle, sink, key=tables.LINE_KEY)
    schema = T.StructType([
        T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("ts", T.TimestampType()), T.StructField("sensor_id", T.StringType()),
        T.StructField("speeds", T.ArrayType(T.DoubleType())), T.StructField("status", T.StringType()),
    ])
    return sink.read("readings", schema).drop("batch")


def stream_processing_time_average(spark: SparkSession, base: str, interval: str | None = None,
                                   folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per trigger of wall-clock time (``interval``, e.g. ``"30 seconds"``), each
    sensor's mean raw m/s speed over the records fetched in it, unvalidated.

    With no interval the available input is processed and the query stops.
    """
    sink = StreamSink(spark, "stream_processing_time_average", folder)
    stream = stream_table(spark, base, "sensor_records", max_files)
    samples = stream.select(*raw_speeds(F.col("value")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.groupBy("sensor_id").agg(F.avg("speed").alias("avg_speed"), F.count("*").alias("n_speeds"))
        out = out.select(F.lit(batch_id).cast("long").alias("fetch_no"), F.current_timestamp().alias("fetched_at"),
                         "sensor_id", "avg_speed", "n_speeds")
        sink.write(out, "averages", batch_id)

    run(samples, handle, sink, trigger={"processingTime": interval} if interval else None)
    schema = T.StructType([
        T.StructField("fetch_no", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()), T.StructField("avg_speed", T.DoubleType()),
        T.StructField("n_speeds", T.LongType()),
    ])
    return sink.read("averages", schema).drop("batch")



# ----------------------------------------------------------------- the same results in DuckDB SQL (for tests)
# The final tables of the streams, stated over the whole input: the watermark
# of a row is a running maximum over the arrival order.

_TYPED_KEPT = f"""{sql_parts.DISTINCT_TYPED},
f AS (SELECT *, (sensor_id IS NOT NULL AND ts IS NOT NULL AND speeds IS NOT NULL AND len(speeds) > 0
                 AND len(list_filter(speeds, lambda x: x IS NULL OR isnan(x) OR x <= 0)) = 0) AS used FROM dt),
w AS (SELECT *, max(CASE WHEN used THEN ts END) OVER (ORDER BY arrived_at, reading_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECONDS AS wm FROM f)"""

_WINDOW_END = "make_timestamp(epoch_us(ts) - epoch_us(ts) % 30000000 + 30000000)"

_TYPED_WINDOW_SAMPLES = f"""{_TYPED_KEPT},
k AS (SELECT * FROM w WHERE used AND (wm IS NULL OR {_WINDOW_END} > wm)),
s AS (SELECT ts, sensor_id, unnest(speeds) * 3.6 AS speed FROM k),
sw AS (SELECT {sql_parts.window_cols()}, sensor_id, avg(speed) AS avg_speed FROM s GROUP BY ALL)"""

STREAM_TUMBLING_AVERAGE_SQL = f"WITH {_TYPED_WINDOW_SAMPLES} SELECT * FROM sw"

STREAM_ROUTE_AVERAGE_SQL = f"WITH {_TYPED_WINDOW_SAMPLES} {sql_parts.route_of('sw')}"

_RECORD_USED = f"""{sql_parts.DISTINCT_RECORDS}, {sql_parts.MAIN_RECORDS}"""

WINDOWED_SPEED_LISTS_STREAM_SQL = f"""WITH {_RECORD_USED}, {sql_parts.parse_cte("p", "mr", int_ids=True)},
w AS (SELECT *, max(CASE WHEN status = 'ok' THEN ts END) OVER (ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECONDS AS wm FROM p),
k AS (SELECT * FROM w WHERE status = 'ok' AND (wm IS NULL OR {_WINDOW_END} > wm)),
s AS (SELECT ts, sensor_id, unnest(speeds) * 3.6 AS speed FROM k)
SELECT {sql_parts.window_cols()}, sensor_id, list_sort(list(speed)) AS speeds FROM s GROUP BY ALL"""

ROUTE_SPEED_REPORT_STREAM_SQL = f"""WITH {_RECORD_USED}, {sql_parts.parse_cte("p", "mr", trim=True)},
u AS (SELECT *, status = 'ok' AND epoch_us("timestamp") - epoch_us(ts) <= 5000000 AS used FROM p),
w AS (SELECT *, max(CASE WHEN used THEN ts END) OVER (ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECONDS AS wm FROM u),
k AS (SELECT * FROM w WHERE used AND (wm IS NULL OR {_WINDOW_END} > wm)),
s AS (SELECT ts, sensor_id, unnest(speeds) * 3.6 AS speed FROM k),
sw AS (SELECT {sql_parts.window_cols()}, sensor_id, avg(speed) AS avg_speed FROM s GROUP BY ALL)
{sql_parts.route_of("sw")}"""

_TYPED_ROLL = f"""{_TYPED_KEPT},
k AS (SELECT * FROM w WHERE used AND (wm IS NULL OR ts >= wm)),
sm AS (SELECT reading_id, generate_subscripts(speeds, 1) - 1 AS pos, epoch_us(ts) // 1000 AS t,
              sensor_id, unnest(speeds) * 3.6 AS speed FROM k),
roll AS (
  SELECT a.reading_id, a.pos, a.t, a.sensor_id, avg(b.speed) AS avg_speed
  FROM sm a JOIN sm b ON a.sensor_id = b.sensor_id AND b.t > a.t - 30000 AND b.t <= a.t
   AND (b.t, b.reading_id, b.pos) <= (a.t, a.reading_id, a.pos)
  GROUP BY ALL
)"""

STREAM_ROLLING_AVERAGE_SQL = f"""WITH {_TYPED_ROLL}
SELECT reading_id, CAST(pos AS INTEGER) AS pos, make_timestamp(t * 1000) AS ts, sensor_id, avg_speed FROM roll"""

STREAM_SPEED_CHANGE_ALERTS_SQL = f"""WITH {_TYPED_ROLL},
spread AS (
  SELECT a.reading_id, a.pos, a.t, a.sensor_id, min(b.avg_speed) AS min_speed, max(b.avg_speed) AS max_speed
  FROM roll a JOIN roll b ON a.sensor_id = b.sensor_id AND b.t > a.t - 30000 AND b.t <= a.t
   AND (b.t, b.reading_id, b.pos) <= (a.t, a.reading_id, a.pos)
  GROUP BY ALL
)
SELECT reading_id, CAST(pos AS INTEGER) AS pos, make_timestamp(t * 1000) AS ts, sensor_id,
       min_speed, max_speed, max_speed - min_speed AS speed_difference FROM spread WHERE max_speed - min_speed > 20 AND NOT isnan(max_speed - min_speed)"""

TRAFFIC_JAM_MONITOR_STREAM_SQL = f"""WITH {_RECORD_USED}, {sql_parts.parse_cte("p", "mr", int_ids=True)},
w AS (SELECT *, max(CASE WHEN status = 'ok' THEN ts END) OVER (ORDER BY "timestamp", "partition", "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECONDS AS wm FROM p),
k AS (SELECT * FROM w WHERE status = 'ok' AND (wm IS NULL OR ts >= wm)),
sm AS (SELECT "partition", "offset", "timestamp" AS arr, generate_subscripts(speeds, 1) - 1 AS pos,
              epoch_us(ts) // 1000 AS t, sensor_id, unnest(speeds) * 3.6 AS speed FROM k),
roll AS (
  SELECT a."partition", a."offset", a.arr, a.pos, a.t, a.sensor_id, avg(b.speed) AS avg_speed
  FROM sm a JOIN sm b ON a.sensor_id = b.sensor_id AND b.t > a.t - 30000 AND b.t <= a.t
   AND (b.t, b.arr, b."partition", b."offset", b.pos) <= (a.t, a.arr, a."partition", a."offset", a.pos)
  GROUP BY ALL
),
spread AS (
  SELECT a."partition", a."offset", a.pos, a.t, a.sensor_id, min(b.avg_speed) AS min_speed, max(b.avg_speed) AS max_speed
  FROM roll a JOIN roll b ON a.sensor_id = b.sensor_id AND b.t > a.t - 30000 AND b.t <= a.t
   AND (b.t, b.arr, b."partition", b."offset", b.pos) <= (a.t, a.arr, a."partition", a."offset", a.pos)
  GROUP BY ALL
)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, make_timestamp(t * 1000) AS ts, sensor_id,
       min_speed, max_speed, max_speed - min_speed AS speed_difference FROM spread WHERE max_speed - min_speed > 20 AND NOT isnan(max_speed - min_speed)"""

INGEST_SENSOR_RECORDS_STREAM_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.parse_cte("p", "dr")}
SELECT topic, "partition", "offset", ts, sensor_id, speeds, status FROM p"""

INGEST_LINE_FILES_STREAM_SQL = f"""WITH dl AS (SELECT DISTINCT file_path, line_no, line FROM line_files),
cl AS (SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS line FROM dl),
kept AS (SELECT * FROM cl WHERE NOT regexp_full_match(line, '\\s*') AND NOT starts_with(line, '#')),
{sql_parts.parse_cte("p", "kept", value="line")}
SELECT file_path, line_no, ts, sensor_id, speeds, status FROM p"""
