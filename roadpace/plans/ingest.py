"""Landing jobs: broker records, text files and typed readings become typed
readings with a status, plus the reading-level views over them.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the
feed's Parquet tables, and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wire
from ..operators import quality
from ..operators import readings as rd
from ..sources import tables
from . import common, sql_parts

PARSED_COLUMNS = ["ts", "sensor_id", "speeds", "status"]


def parse_readings(spark: SparkSession, base: str, trim_trailing: bool = False) -> DataFrame:
    """Wire lines of broker records -> instant, exact-text id, speeds, status."""
    common.open_tables(spark)
    recs = common.records(spark, base, columns=["topic", "partition", "offset", "value"])
    return rd.parse_wire(recs, trim_trailing=trim_trailing).select("topic", "partition", "offset", *PARSED_COLUMNS)


def parse_readings_int_ids(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`parse_readings` with integer ids: ``017`` is 17, ``S17`` is malformed."""
    common.open_tables(spark)
    recs = common.records(spark, base, columns=["topic", "partition", "offset", "value"])
    return rd.parse_wire(recs, id_type="int").select("topic", "partition", "offset", *PARSED_COLUMNS)


def assign_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Each record stamped with the event time of its first field and its lag."""
    common.open_tables(spark)
    return rd.assign_event_time(common.records(spark, base))


def ingest_sensor_records(spark: SparkSession, base: str) -> DataFrame:
    """Broker records landed as typed readings with a status per record."""
    common.open_tables(spark)
    recs = common.records(spark, base, columns=["topic", "partition", "offset", "timestamp", "value"])
    return rd.parse_wire(recs).select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"), *PARSED_COLUMNS
    )


def land_sensor_records(spark: SparkSession, base: str, out: str) -> None:
    """Write the readings table and the reject table (raw value and reason)."""
    common.open_tables(spark)
    recs = common.records(spark, base)
    parsed = rd.parse_wire(recs).withColumnRenamed("timestamp", "record_ts").cache()
    good, rejects = quality.split_malformed(parsed)
    good.select("topic", "partition", "offset", "record_ts", *PARSED_COLUMNS).write.mode("overwrite").parquet(f"{out}/readings")
    rejects.select("topic", "partition", "offset", "record_ts", "value", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    parsed.unpersist()


def file_readings(lines: DataFrame, trim_trailing: bool = False) -> DataFrame:
    """Cleaned file lines parsed as wire lines (BOM, CR, blanks, comments handled)."""
    return rd.parse_wire(rd.clean_file_lines(lines), value="line", trim_trailing=trim_trailing)


def ingest_line_files(spark: SparkSession, base: str) -> DataFrame:
    """Text-file wire lines landed as typed readings with a status per line."""
    common.open_tables(spark)
    return file_readings(common.lines(spark, base)).select("file_path", "line_no", *PARSED_COLUMNS)


def land_line_files(spark: SparkSession, base: str, out: str) -> None:
    """Write file lines as typed readings, and malformed lines with their raw text and reason to a reject table."""
    common.open_tables(spark)
    parsed = file_readings(common.lines(spark, base)).cache()
    good, rejects = quality.split_malformed(parsed)
    good.select("file_path", "line_no", *PARSED_COLUMNS).write.mode("overwrite").parquet(f"{out}/readings")
    rejects.select("file_path", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    parsed.unpersist()


def ingest_typed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Upstream typed readings validated, repeats dropped, with a status."""
    common.open_tables(spark)
    return rd.typed_status(common.typed(spark, base)).select(
        "reading_id", "sensor_id", "ts", "speeds", "arrived_at", "status"
    )


def dedupe_redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per (topic, partition, offset); producer retries at new offsets stay."""
    common.open_tables(spark)
    return common.records(spark, base, columns=["topic", "partition", "offset", "timestamp", "key", "value"])


def drop_empty_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings that carry at least one speed (a null element still counts as one)."""
    common.open_tables(spark)
    return rd.drop_empty(common.typed(spark, base)).select("reading_id", "sensor_id", "ts", "speeds")


def keep_all_positive_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings whose speeds are all present, not NaN and above zero; one bad speed drops the reading."""
    common.open_tables(spark)
    return rd.keep_all_positive(common.typed(spark, base)).select("reading_id", "sensor_id", "ts", "speeds")


def explode_speeds(spark: SparkSession, base: str) -> DataFrame:
    """One row per speed of each typed reading, with its position, as stored and unvalidated."""
    common.open_tables(spark)
    readings = common.typed(spark, base).select("reading_id", "ts", "sensor_id", "speeds")
    return rd.explode_speeds(readings, ["reading_id", "ts", "sensor_id"]).select(
        "reading_id", "pos", "ts", "sensor_id", "speed"
    )


def speeds_to_kmh(spark: SparkSession, base: str) -> DataFrame:
    """Each typed reading with its speeds converted from m/s to km/h, order and nulls kept."""
    common.open_tables(spark)
    return common.typed(spark, base).select(
        "reading_id", "sensor_id", "ts", rd.speeds_to_kmh(F.col("speeds")).alias("speeds_kmh")
    )


def encodable(readings: DataFrame) -> DataFrame:
    """Readings that have everything a wire line needs."""
    return readings.filter(
        F.col("sensor_id").isNotNull() & F.col("ts").isNotNull() & F.col("speeds").isNotNull()
        & ~F.exists("speeds", lambda v: v.isNull())
    )


def encode_wire_lines(spark: SparkSession, base: str, decimals: int | str = 2) -> DataFrame:
    """Typed readings written back as wire lines."""
    common.open_tables(spark)
    return rd.encode_readings(encodable(common.typed(spark, base)), decimals).select("reading_id", "line")


def quarantine_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Malformed broker records with the reason, for inspection."""
    common.open_tables(spark)
    return quality.quarantine(common.records(spark, base))


def status_counts_by_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Readings per hour, sensor and status: the feed's data-quality summary."""
    common.open_tables(spark)
    recs = common.records(spark, base, columns=["timestamp", "value"])
    return quality.status_counts(rd.parse_wire(recs))


def skew_check(spark: SparkSession, base: str, max_skew: str = "5 seconds") -> DataFrame:
    """Records whose event time is more than ``max_skew`` behind the broker time."""
    common.open_tables(spark)
    return quality.skew_breaches(common.records(spark, base), max_skew)


def record_audit(spark: SparkSession, base: str) -> DataFrame:
    """Envelope of the records the event-time consumer accepts."""
    common.open_tables(spark)
    return quality.record_audit(common.records(spark, base))


def append_audit(spark: SparkSession, base: str, out: str) -> None:
    """Append the envelopes of accepted records to a durable audit table."""
    record_audit(spark, base).write.mode("append").parquet(out)


# ----------------------------------------------------------------- jobs that write their tables

def land_typed_readings(spark: SparkSession, base: str, out: str) -> None:
    """Write validated typed readings, and the malformed ones to a reject table."""
    common.open_tables(spark)
    landed = ingest_typed_readings(spark, base)
    landed.write.mode("overwrite").parquet(f"{out}/readings")
    landed.filter(F.col("status") == wire.STATUS_MALFORMED).write.mode("overwrite").parquet(f"{out}/rejects")


def write_deduplicated(spark: SparkSession, base: str, out: str) -> None:
    """Write the broker records once per (topic, partition, offset)."""
    dedupe_redelivered_records(spark, base).write.mode("overwrite").parquet(out)


def run_quarantine(spark: SparkSession, base: str, out: str, on_error: str = "reject") -> None:
    """Write malformed records with their reason to a reject table.

    With ``on_error="fail"`` the job stops at the first malformed record, as a
    pipeline that cannot parse its input does.
    """
    common.open_tables(spark)
    rejects = quarantine_malformed(spark, base)
    if on_error == "fail":
        message = F.concat(F.lit("malformed record at offset "), F.col("offset").cast("string"),
                           F.lit(": "), F.col("reason"))
        rejects = rejects.filter(F.raise_error(message).isNull())
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    rejects.write.mode("overwrite").parquet(out)


def run_skew_check(spark: SparkSession, base: str, out: str, max_skew: str = "5 seconds",
                   on_error: str = "reject") -> None:
    """Write skew breaches to a reject table, or fail on the first one."""
    common.open_tables(spark)
    breaches = skew_check(spark, base, max_skew)
    if on_error == "fail":
        breaches = quality.fail_on_breach(breaches)
    elif on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    breaches.write.mode("overwrite").parquet(out)


def sensor_register_check(spark: SparkSession, base: str) -> DataFrame:
    """Which readings the reports by route leave out, which sensors are silent, and which report outside their time of service."""
    common.open_tables(spark)
    return quality.register_check(common.records(spark, base, columns=["value"]), tables.read_table(spark, base, "sensor_sites"))


def merge_reading_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings of broker records, gateway files and typed readings in one table, each counted once however often and by whichever way it came."""
    common.open_tables(spark)
    valid = lambda parsed: rd.keep_where(parsed, F.col("status") == wire.STATUS_OK, ["sensor_id", "ts", "speeds"])
    return rd.merged_feeds(
        records=valid(rd.parse_wire(common.records(spark, base, columns=["value"]), id_type="int")),
        lines=valid(rd.parse_wire(rd.clean_file_lines(common.lines(spark, base)), value="line", id_type="int")),
        typed=rd.valid_typed(common.typed(spark, base, ["sensor_id", "ts", "speeds"])),
    )


def run_merge_reading_feeds(spark: SparkSession, base: str, out: str) -> None:
    """Write the merged readings as a new table."""
    merge_reading_feeds(spark, base).write.parquet(out)


# ----------------------------------------------------------------- the same results in DuckDB SQL (for tests)

PARSE_READINGS_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.parse_cte("p", "dr")}
SELECT topic, "partition", "offset", ts, sensor_id, speeds, status FROM p"""

PARSE_READINGS_INT_IDS_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.parse_cte("p", "dr", int_ids=True)}
SELECT topic, "partition", "offset", ts, sensor_id, speeds, status FROM p"""

INGEST_SENSOR_RECORDS_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.parse_cte("p", "dr")}
SELECT topic, "partition", "offset", "timestamp" AS record_ts, ts, sensor_id, speeds, status FROM p"""

ASSIGN_EVENT_TIME_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS},
s AS (SELECT topic, "partition", "offset", "timestamp" AS record_ts,
             {sql_parts.instant_expr("split_part(value, ';', 1)")} AS event_ts FROM dr)
SELECT *, CAST(trunc((epoch_us(record_ts) - epoch_us(event_ts)) / 1000) AS BIGINT) AS lag_ms FROM s"""

INGEST_LINE_FILES_SQL = f"""WITH dl AS (SELECT DISTINCT file_path, line_no, line FROM line_files),
cl AS (SELECT file_path, line_no, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', '') AS line FROM dl),
kept AS (SELECT * FROM cl WHERE NOT regexp_full_match(line, '\\s*') AND NOT starts_with(line, '#')),
{sql_parts.parse_cte("p", "kept", value="line")}
SELECT file_path, line_no, ts, sensor_id, speeds, status FROM p"""

INGEST_TYPED_READINGS_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}
SELECT reading_id, sensor_id, ts, speeds, arrived_at,
  CASE WHEN sensor_id IS NULL OR ts IS NULL OR speeds IS NULL OR len(list_filter(speeds, lambda x: x IS NULL)) > 0 THEN 'malformed'
       WHEN len(speeds) = 0 THEN 'empty'
       WHEN len(list_filter(speeds, lambda x: x <= 0 OR isnan(x))) > 0 THEN 'non_positive'
       ELSE 'ok' END AS status
FROM dt"""

DEDUPE_REDELIVERED_RECORDS_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS} SELECT * FROM dr"""

DROP_EMPTY_READINGS_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}
SELECT reading_id, sensor_id, ts, speeds FROM dt WHERE speeds IS NOT NULL AND len(speeds) > 0"""

KEEP_ALL_POSITIVE_READINGS_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}
SELECT reading_id, sensor_id, ts, speeds FROM dt
WHERE speeds IS NOT NULL AND len(speeds) > 0 AND len(list_filter(speeds, lambda x: x IS NULL OR isnan(x) OR x <= 0)) = 0"""

EXPLODE_SPEEDS_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}
SELECT reading_id, CAST(generate_subscripts(speeds, 1) - 1 AS INTEGER) AS pos, ts, sensor_id, unnest(speeds) AS speed
FROM dt WHERE speeds IS NOT NULL AND len(speeds) > 0"""

SPEEDS_TO_KMH_SQL = f"""WITH {sql_parts.DISTINCT_TYPED}
SELECT reading_id, sensor_id, ts, list_transform(speeds, lambda x: x * 3.6) AS speeds_kmh FROM dt"""

QUARANTINE_MALFORMED_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS},
f AS (SELECT *, string_split(value, ';') AS fs FROM dr),
r AS (SELECT *, CASE WHEN len(fs) > 2 THEN fs[3:] ELSE []::VARCHAR[] END AS rest0 FROM f),
r2 AS (SELECT *, CASE WHEN rest0 = [''] THEN []::VARCHAR[] ELSE rest0 END AS rest FROM r)
SELECT topic, "partition", "offset", "timestamp", value, reason FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN len(fs) < 2 THEN 'too_few_fields'
                 WHEN ({sql_parts.instant_expr("fs[1]")}) IS NULL THEN 'bad_instant'
                 WHEN len(list_filter(rest, lambda x: NOT regexp_full_match(x, '{sql_parts.NUMBER_SQL}'))) > 0 THEN 'bad_speed'
            END AS reason FROM r2)
WHERE reason IS NOT NULL"""

STATUS_COUNTS_BY_SENSOR_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.parse_cte("p", "dr")}
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour,
       CASE WHEN contains(value, ';') THEN split_part(value, ';', 2) END AS sensor_id, status, count(*) AS n
FROM p GROUP BY ALL"""

SKEW_CHECK_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS},
s AS (SELECT topic, "partition", "offset", {sql_parts.instant_expr("split_part(value, ';', 1)")} AS event_ts,
             "timestamp" AS record_ts FROM dr WHERE value IS NOT NULL)
SELECT *, CAST(trunc((epoch_us(record_ts) - epoch_us(event_ts)) / 1000) AS BIGINT) AS skew_ms FROM s
WHERE event_ts IS NOT NULL AND epoch_us(record_ts) - epoch_us(event_ts) > 5000000"""

RECORD_AUDIT_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS},
f AS (SELECT *, string_split(value, ';') AS fs FROM dr WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", key, value FROM f
WHERE len(fs) >= 3
  AND len(list_filter(fs[3:], lambda x: x <> '')) > 0
  AND len(list_filter(fs[3:], lambda x: NOT regexp_full_match(x, '{sql_parts.NUMBER_SQL}')
                              OR TRY_CAST(x AS DOUBLE) <= 0 OR isnan(TRY_CAST(x AS DOUBLE)))) = 0"""

SENSOR_REGISTER_CHECK_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS},
r AS (SELECT {sql_parts.instant_expr("string_split(value, ';')[1]")} AS ts, string_split(value, ';')[2] AS sensor_id FROM dr WHERE contains(value, ';')),
n AS (SELECT sensor_id, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts FROM r WHERE ts IS NOT NULL GROUP BY 1),
o AS (SELECT sensor_id, count(*) AS n FROM r JOIN sensor_sites USING (sensor_id) WHERE ts < installed_at OR ts >= retired_at GROUP BY 1),
i AS (SELECT sensor_id FROM n UNION SELECT sensor_id FROM sensor_sites)
SELECT i.sensor_id, s.route_code, CASE WHEN s.sensor_id IS NULL THEN t.sensor_id END AS same_as, coalesce(n_readings, 0) AS n_readings,
       coalesce(o.n, 0) AS n_out_of_service, first_ts, last_ts
FROM i LEFT JOIN n USING (sensor_id) LEFT JOIN o USING (sensor_id) LEFT JOIN sensor_sites s USING (sensor_id)
LEFT JOIN sensor_sites t ON regexp_full_match(i.sensor_id, '[+-]?[0-9]+') AND t.sensor_id = CAST(TRY_CAST(i.sensor_id AS HUGEINT) AS VARCHAR)"""

MERGE_READING_FEEDS_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {sql_parts.DISTINCT_TYPED}, {sql_parts.VALID_TYPED}, {sql_parts.parse_cte("p", "dr", int_ids=True)},
l AS (SELECT DISTINCT file_path, line_no, regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '') AS value FROM line_files),
{sql_parts.parse_cte("q", "l", int_ids=True)},
a AS (SELECT sensor_id, ts, speeds, 'r' AS feed FROM p WHERE status = 'ok' UNION ALL SELECT sensor_id, ts, speeds, 'l' FROM q WHERE status = 'ok'
      UNION ALL SELECT sensor_id, ts, speeds, 't' FROM vt)
SELECT sensor_id, make_timestamp(epoch_us(ts) // 1000 * 1000) AS ts, speeds, count(*) FILTER (feed = 'r') AS n_records,
       count(*) FILTER (feed = 'l') AS n_lines, count(*) FILTER (feed = 't') AS n_typed FROM a GROUP BY ALL"""
