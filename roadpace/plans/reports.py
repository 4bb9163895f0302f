"""Window-average jobs: sensor and route averages over tumbling and anchored
windows, from typed readings, broker records or text files.

The route average is the unweighted mean of the sensor means: sensors are
averaged per window first (partial aggregation keeps that shuffle small), and
only those per-sensor rows are grouped again by window or joined to the
sensor register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import WINDOW
from ..operators import readings as rd
from ..operators import reports as text_reports
from ..operators import travel
from ..operators import windows as win
from ..session import reliable_checkpoint
from ..sources import tables
from ..sources.files import read_line_files
from . import common, ingest, sql_parts


SAMPLE_INPUT = ["sensor_id", "ts", "speeds"]


def _typed_samples(spark: SparkSession, base: str) -> DataFrame:
    return win.typed_samples(common.typed(spark, base, SAMPLE_INPUT))


def collect_window_speeds(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's km/h samples per epoch-aligned window as a sorted list."""
    common.open_tables(spark)
    return win.collect_window_speeds(_typed_samples(spark, base)).select(
        "window_start", "window_end", "sensor_id", "speeds", "n"
    )


def sensor_average(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's pooled mean speed in km/h over all its valid samples.

    Summed per reading first (no explode), so the shuffle carries one small
    row per sensor and task.
    """
    common.open_tables(spark)
    valid = rd.valid_typed(common.typed(spark, base, SAMPLE_INPUT))
    per_reading = valid.select(
        "sensor_id",
        F.aggregate("speeds", F.lit(0.0), lambda acc, v: acc + rd.to_kmh(v)).alias("s"),
        F.size("speeds").alias("n"),
    )
    return per_reading.groupBy("sensor_id").agg(
        (F.sum("s") / F.sum("n")).alias("avg_speed"),
        F.sum("n").cast("long").alias("n_samples"),
        F.count("*").alias("n_readings"),
    )


def tumbling_sensor_average(spark: SparkSession, base: str, size: str = WINDOW) -> DataFrame:
    """Per-sensor mean km/h per epoch-aligned window with samples."""
    common.open_tables(spark)
    return win.tumbling_average(_typed_samples(spark, base), size).select(
        "window_start", "window_end", "sensor_id", "avg_speed"
    )


def typed_route_speed_report(spark: SparkSession, base: str) -> DataFrame:
    """Route average per window from typed readings."""
    common.open_tables(spark)
    sensors = win.tumbling_average(_typed_samples(spark, base))
    return win.route_average(sensors).select("window_start", "window_end", "route_avg", "n_sensors")


def _route_of_int_sensor(averages: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach the route of an integer sensor id through its decimal text."""
    keyed = averages.withColumn("site_id", F.col("sensor_id").cast("string"))
    return keyed.join(sites.withColumnRenamed("sensor_id", "site_id"), "site_id").drop("site_id")


def route_average_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Route average per window for every registered route."""
    common.open_tables(spark)
    sensors = win.tumbling_average(_typed_samples(spark, base))
    routed = _route_of_int_sensor(sensors, common.sites(spark, base))
    return win.route_average(routed, by=["route_code"]).select(
        "route_code", "window_start", "window_end", "route_avg", "n_sensors"
    )


def averages_by_window(spark: SparkSession, base: str) -> DataFrame:
    """One row per window: sensor id -> average speed."""
    common.open_tables(spark)
    return win.averages_by_window(win.tumbling_average(_typed_samples(spark, base)))


def time_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Earliest and latest event time of valid readings, and their count."""
    common.open_tables(spark)
    valid = rd.valid_typed(common.typed(spark, base, SAMPLE_INPUT))
    return valid.agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"), F.count("*").alias("n_readings"))


def anchored_sensor_average(spark: SparkSession, base: str, closed: str = "neither") -> DataFrame:
    """Per-sensor means over 30 s windows anchored at the earliest reading, open ends."""
    common.open_tables(spark)
    samples = _typed_samples(spark, base)
    bounds = win.time_bounds(samples)
    return win.anchored_average(samples, bounds, closed=closed).select("window_start", "sensor_id", "avg_speed")


def dense_route_average(spark: SparkSession, base: str) -> DataFrame:
    """Route average over every anchored window; an empty window reports 0.0."""
    common.open_tables(spark)
    samples = _typed_samples(spark, base)
    bounds = win.time_bounds(samples)
    sensors = win.anchored_average(samples, bounds)
    return win.dense_route_average(sensors, bounds).select("window_start", "route_avg", "n_sensors")


def dense_route_average_by_route(spark: SparkSession, base: str) -> DataFrame:
    """Anchored, gap-filled route averages per registered route, each route
    anchored at its own earliest reading."""
    common.open_tables(spark)
    samples = _typed_samples(spark, base)
    routed = _route_of_int_sensor(samples, common.sites(spark, base))
    # Written down, its size is known: Spark broadcasts it while it is small and leaves the samples where they are.
    bounds = reliable_checkpoint(win.time_bounds(routed, by=["route_code"]), "route-bounds")
    sensors = win.anchored_average(routed, bounds, by=["route_code"])
    return win.dense_route_average(sensors, bounds, by=["route_code"]).select(
        "route_code", "window_start", "route_avg", "n_sensors"
    )


def route_travel_time(spark: SparkSession, base: str) -> DataFrame:
    """Travel time and length-weighted speed along each registered route per 30-second window."""
    common.open_tables(spark)
    sites = tables.read_table(spark, base, "sensor_sites").select("sensor_id", "route_code", "km_marker")
    return travel.route_travel_time(win.tumbling_average(_typed_samples(spark, base)), sites)


# ----------------------------------------------------------------- broker records

def report_samples(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(km/h samples, rejects) of the batch report over broker records."""
    recs = common.records(spark, base, common.MAIN_TOPIC, columns=["topic", "partition", "offset", "timestamp", "value"])
    parsed = common.report_readings(recs)
    samples = win.reading_samples(parsed, ["ts", "sensor_id"])
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reason"
    )
    return samples, rejects


def route_speed_report(spark: SparkSession, base: str) -> DataFrame:
    """Broker records -> route average speed per 30 s epoch-aligned window."""
    common.open_tables(spark)
    samples, _ = report_samples(spark, base)
    return win.route_average(win.tumbling_average(samples)).select(
        "window_start", "window_end", "route_avg", "n_sensors"
    )


def run_route_speed_report(spark: SparkSession, base: str, out: str) -> None:
    """The full batch job: rejects, per-sensor window averages and route averages
    written side by side; the sensor averages are computed once and reused."""
    common.open_tables(spark)
    samples, rejects = report_samples(spark, base)
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    sensors = _write_sensor_averages(samples, out)
    win.route_average(sensors).write.mode("overwrite").parquet(f"{out}/route_averages")


def route_speed_report_by_route(spark: SparkSession, base: str) -> DataFrame:
    """The batch route report for all registered routes at once."""
    common.open_tables(spark)
    samples, _ = report_samples(spark, base)
    sensors = win.tumbling_average(samples)
    routed = sensors.join(common.sites(spark, base), "sensor_id")
    return win.route_average(routed, by=["route_code"]).select(
        "route_code", "window_start", "window_end", "route_avg", "n_sensors"
    )


def windowed_speed_lists(spark: SparkSession, base: str) -> DataFrame:
    """Sorted km/h speed lists per window and integer sensor id."""
    common.open_tables(spark)
    recs = common.records(spark, base, common.MAIN_TOPIC, columns=["value"])
    samples = win.reading_samples(rd.parse_wire(recs, id_type="int"), ["ts", "sensor_id"])
    return win.collect_window_speeds(samples).select("window_start", "window_end", "sensor_id", "speeds")


def file_samples(spark: SparkSession, base: str) -> DataFrame:
    """km/h samples of the valid lines of the text files (trailing ';' trimmed)."""
    parsed = ingest.file_readings(common.lines(spark, base), trim_trailing=True)
    return win.reading_samples(parsed, ["ts", "sensor_id"])


def file_route_speed_report(spark: SparkSession, base: str) -> DataFrame:
    """The route report over wire lines landed as text files."""
    common.open_tables(spark)
    return win.route_average(win.tumbling_average(file_samples(spark, base))).select(
        "window_start", "window_end", "route_avg", "n_sensors"
    )


# ----------------------------------------------------------------- text reports

def sensor_average_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """``Average for <id>: <avg>`` per window and sensor."""
    common.open_tables(spark)
    sensors = win.tumbling_average(_typed_samples(spark, base))
    return text_reports.sensor_average_lines(sensors).select("window_start", "sensor_id", "line")


def route_report_lines(spark: SparkSession, base: str) -> DataFrame:
    """``Time: <last ms of window>, Average: <route avg> |`` per window."""
    common.open_tables(spark)
    route = win.route_average(win.tumbling_average(_typed_samples(spark, base)))
    return text_reports.route_lines(route).select("window_start", "line")



# ----------------------------------------------------------------- jobs that write their tables

def _write_sensor_averages(samples: DataFrame, out: str) -> DataFrame:
    """Write the per-sensor window averages, and read them back for what builds on them."""
    path = f"{out}/sensor_averages"
    win.tumbling_average(samples).write.mode("overwrite").parquet(path)
    return samples.sparkSession.read.parquet(path)


def run_typed_route_speed_report(spark: SparkSession, base: str, out: str) -> None:
    """Per-sensor window averages and route averages of the typed readings."""
    common.open_tables(spark)
    win.route_average(_write_sensor_averages(_typed_samples(spark, base), out)).write.mode("overwrite").parquet(f"{out}/route_averages")


def run_route_speed_report_by_route(spark: SparkSession, base: str, out: str) -> None:
    """Per-sensor window averages of the broker records, and the averages of every registered route."""
    common.open_tables(spark)
    sensors = _write_sensor_averages(report_samples(spark, base)[0], out)
    routed = sensors.join(common.sites(spark, base), "sensor_id")
    win.route_average(routed, by=["route_code"]).write.mode("overwrite").parquet(f"{out}/route_averages")


def run_file_route_speed_report(spark: SparkSession, files: str, out: str) -> None:
    """The route report over text files under ``files``: rejected lines (path,
    line number, reason), per-sensor window averages and route averages."""
    common.open_tables(spark)
    lines = tables.distinct_lines(read_line_files(spark, files))
    parsed = ingest.file_readings(lines, trim_trailing=True)
    rd.keep_where(parsed, F.col("reason").isNotNull(), ["file_path", "line_no", "line", "reason"]).write.mode(
        "overwrite").parquet(f"{out}/rejects")
    sensors = _write_sensor_averages(win.reading_samples(parsed, ["ts", "sensor_id"]), out)
    win.route_average(sensors).write.mode("overwrite").parquet(f"{out}/route_averages")


def write_report_lines(spark: SparkSession, base: str, out: str) -> None:
    """Write the sensor-average and route-average print formats to text sinks."""
    text_reports.write_lines(sensor_average_report_lines(spark, base), f"{out}/sensor_averages")
    text_reports.write_lines(route_report_lines(spark, base), f"{out}/route_averages")


# ----------------------------------------------------------------- the same results in DuckDB SQL (for tests)

_TYPED = f"{sql_parts.DISTINCT_TYPED}, {sql_parts.VALID_TYPED}, {sql_parts.TYPED_SAMPLES}"
_SENSOR_WINDOWS = f"""sw AS (
  SELECT {sql_parts.window_cols()}, sensor_id, avg(speed) AS avg_speed FROM ts_samples GROUP BY ALL
)"""

COLLECT_WINDOW_SPEEDS_SQL = f"""WITH {_TYPED}
SELECT {sql_parts.window_cols()}, sensor_id, list_sort(list(speed)) AS speeds, count(*) AS n FROM ts_samples GROUP BY ALL"""

SENSOR_AVERAGE_SQL = f"""WITH {_TYPED}
SELECT sensor_id, avg(speed) AS avg_speed, count(*) AS n_samples, count(DISTINCT reading_id) AS n_readings
FROM ts_samples GROUP BY ALL"""

TUMBLING_SENSOR_AVERAGE_SQL = f"""WITH {_TYPED}, {_SENSOR_WINDOWS} SELECT * FROM sw"""

TYPED_ROUTE_SPEED_REPORT_SQL = f"""WITH {_TYPED}, {_SENSOR_WINDOWS} {sql_parts.route_of("sw")}"""

ROUTE_AVERAGE_BY_ROUTE_SQL = f"""WITH {_TYPED}, {_SENSOR_WINDOWS}
SELECT s.route_code, window_start, window_end, avg(avg_speed) AS route_avg, count(*) AS n_sensors
FROM sw JOIN sensor_sites s ON s.sensor_id = CAST(sw.sensor_id AS VARCHAR) GROUP BY ALL"""

AVERAGES_BY_WINDOW_SQL = f"""WITH {_TYPED}, {_SENSOR_WINDOWS}
SELECT window_start, map_from_entries(list((CAST(sensor_id AS VARCHAR), avg_speed))) AS averages FROM sw GROUP BY ALL"""

TIME_BOUNDS_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}, {sql_parts.VALID_TYPED}
SELECT min(ts) AS t0, max(ts) AS t1, count(*) AS n_readings FROM vt"""

_ANCHORED = f"""b AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM vt),
n AS (SELECT t0, greatest(1, CAST(ceil((epoch_us(t1) - epoch_us(t0)) / 30000000.0) AS BIGINT)) AS n FROM b),
tagged AS (
  SELECT s.*, n.t0, (epoch_us(s.ts) - epoch_us(n.t0)) // 30000000 AS k FROM ts_samples s, n
  WHERE (epoch_us(s.ts) - epoch_us(n.t0)) % 30000000 <> 0 AND epoch_us(s.ts) > epoch_us(n.t0)
),
anch AS (SELECT t0, k, sensor_id, avg(speed) AS avg_speed FROM tagged GROUP BY ALL)"""

ANCHORED_SENSOR_AVERAGE_SQL = f"""WITH {_TYPED}, {_ANCHORED}
SELECT make_timestamp(epoch_us(t0) + k * 30000000) AS window_start, sensor_id, avg_speed FROM anch"""

DENSE_ROUTE_AVERAGE_SQL = f"""WITH {_TYPED}, {_ANCHORED},
ks AS (SELECT t0, unnest(range(n)) AS k FROM n),
r AS (SELECT k, avg(avg_speed) AS route_avg, count(*) AS n_sensors FROM anch GROUP BY k)
SELECT make_timestamp(epoch_us(ks.t0) + ks.k * 30000000) AS window_start,
       coalesce(r.route_avg, 0.0) AS route_avg, coalesce(r.n_sensors, 0) AS n_sensors
FROM ks LEFT JOIN r USING (k)"""

DENSE_ROUTE_AVERAGE_BY_ROUTE_SQL = f"""WITH {_TYPED},
rs AS (SELECT s.*, x.route_code FROM ts_samples s JOIN sensor_sites x ON x.sensor_id = CAST(s.sensor_id AS VARCHAR)),
b AS (SELECT route_code, min(ts) AS t0, max(ts) AS t1 FROM rs GROUP BY ALL),
n AS (SELECT route_code, t0, greatest(1, CAST(ceil((epoch_us(t1) - epoch_us(t0)) / 30000000.0) AS BIGINT)) AS n FROM b),
tagged AS (
  SELECT s.*, n.t0, (epoch_us(s.ts) - epoch_us(n.t0)) // 30000000 AS k FROM rs s JOIN n USING (route_code)
  WHERE (epoch_us(s.ts) - epoch_us(n.t0)) % 30000000 <> 0 AND epoch_us(s.ts) > epoch_us(n.t0)
),
anch AS (SELECT route_code, k, sensor_id, avg(speed) AS avg_speed FROM tagged GROUP BY ALL),
r AS (SELECT route_code, k, avg(avg_speed) AS route_avg, count(*) AS n_sensors FROM anch GROUP BY ALL),
ks AS (SELECT route_code, t0, unnest(range(n)) AS k FROM n)
SELECT ks.route_code, make_timestamp(epoch_us(ks.t0) + ks.k * 30000000) AS window_start,
       coalesce(r.route_avg, 0.0) AS route_avg, coalesce(r.n_sensors, 0) AS n_sensors
FROM ks LEFT JOIN r USING (route_code, k)"""

_REPORT_SAMPLES = f"""{sql_parts.DISTINCT_RECORDS}, {sql_parts.MAIN_RECORDS}, {sql_parts.parse_cte("p", "mr", trim=True)},
used AS (SELECT * FROM p WHERE status = 'ok' AND epoch_us("timestamp") - epoch_us(ts) <= 5000000),
rsamples AS (SELECT ts, sensor_id, unnest(speeds) * 3.6 AS speed FROM used),
rsw AS (SELECT {sql_parts.window_cols()}, sensor_id, avg(speed) AS avg_speed FROM rsamples GROUP BY ALL)"""

ROUTE_SPEED_REPORT_SQL = f"""WITH {_REPORT_SAMPLES} {sql_parts.route_of("rsw")}"""

ROUTE_SPEED_REPORT_BY_ROUTE_SQL = f"""WITH {_REPORT_SAMPLES}
SELECT s.route_code, window_start, window_end, avg(avg_speed) AS route_avg, count(*) AS n_sensors
FROM rsw JOIN sensor_sites s ON s.sensor_id = rsw.sensor_id GROUP BY ALL"""

WINDOWED_SPEED_LISTS_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.MAIN_RECORDS},
{sql_parts.parse_cte("p", "mr", int_ids=True)},
s AS (SELECT ts, sensor_id, unnest(speeds) * 3.6 AS speed FROM p WHERE status = 'ok')
SELECT {sql_parts.window_cols()}, sensor_id, list_sort(list(speed)) AS speeds FROM s GROUP BY ALL"""

FILE_ROUTE_SPEED_REPORT_SQL = f"""WITH dl AS (SELECT DISTINCT file_path, line_no, line FROM line_files),
cl AS (SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS line FROM dl),
kept AS (SELECT * FROM cl WHERE NOT regexp_full_match(line, '\\s*') AND NOT starts_with(line, '#')),
{sql_parts.parse_cte("p", "kept", value="line", trim=True)},
s AS (SELECT ts, sensor_id, unnest(speeds) * 3.6 AS speed FROM p WHERE status = 'ok'),
fw AS (SELECT {sql_parts.window_cols()}, sensor_id, avg(speed) AS avg_speed FROM s GROUP BY ALL)
{sql_parts.route_of("fw")}"""

# Each sensor's stretch is bounded by the nearest reporting places before and behind it, found by a self-join.
ROUTE_TRAVEL_TIME_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}, {sql_parts.VALID_TYPED}, {sql_parts.TYPED_SAMPLES},
w AS (SELECT {sql_parts.window_cols()}, sensor_id, avg(speed) AS avg_speed FROM ts_samples GROUP BY ALL),
st AS (SELECT sensor_id, route_code, km_marker FROM sensor_sites WHERE isfinite(km_marker)),
ends AS (SELECT route_code, min(km_marker) AS a, max(km_marker) AS b FROM st GROUP BY 1 HAVING min(km_marker) < max(km_marker)),
p AS (SELECT route_code, window_start, window_end, a, b, km_marker AS km, avg(avg_speed) AS speed, count(*) AS n
      FROM w JOIN st ON st.sensor_id = CAST(w.sensor_id AS VARCHAR) JOIN ends USING (route_code) GROUP BY ALL),
c AS (SELECT p.*, coalesce((p.km + min(o.km) FILTER (o.km > p.km)) / 2, p.b) - coalesce((p.km + max(o.km) FILTER (o.km < p.km)) / 2, p.a) AS covered
      FROM p JOIN p o USING (route_code, window_start) GROUP BY p.route_code, p.window_start, p.window_end, p.a, p.b, p.km, p.speed, p.n)
SELECT route_code, window_start, window_end, max(b - a) AS length_km, sum(covered / speed) * 3600 AS travel_time_s,
       CASE WHEN sum(covered / speed) = 0 THEN 'Infinity'::DOUBLE ELSE max(b - a) / sum(covered / speed) END AS route_speed, sum(n)::BIGINT AS n_sensors
FROM c GROUP BY route_code, window_start, window_end"""
