"""DuckDB building blocks for the SQL statements of the jobs' results.

This SQL restates each job's result in plain SQL over the same
tables, so tests can check the Spark plans against an independent engine.
These helpers produce the common CTEs: wire-line parsing, typed validity and
the sample explode.
"""

from __future__ import annotations

ISO_INSTANT_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z"
NUMBER_SQL = r"[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"
INT_ID_SQL = r"[+-]?[0-9]+"


def parse_cte(name: str, source: str, value: str = "value", trim: bool = False, int_ids: bool = False) -> str:
    """CTE ``name`` with every column of ``source`` plus ts, sensor_id, speeds, status."""
    v = f"regexp_replace({value}, ';+$', '')" if trim else value
    sensor = (
        "CASE WHEN regexp_full_match(_f[2], '" + INT_ID_SQL + "') "
        "AND TRY_CAST(_f[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647 "
        "THEN CAST(TRY_CAST(_f[2] AS BIGINT) AS INTEGER) END"
        if int_ids else "_f[2]"
    )
    bad_id = "OR (_id IS NULL)" if int_ids else ""
    return f"""
{name}_a AS (
  SELECT *, CASE WHEN {value} IS NULL THEN NULL ELSE string_split({v}, ';') END AS _f FROM {source}
),
{name}_b AS (
  SELECT *,
    CASE WHEN len(_f) > 2 THEN _f[3:] ELSE []::VARCHAR[] END AS _rest0,
    CASE WHEN regexp_full_match(_f[1], '{ISO_INSTANT_SQL}')
              AND try_strptime(substr(_f[1], 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL
         THEN try_strptime(substr(_f[1], 1, 19), '%Y-%m-%dT%H:%M:%S')
              + to_microseconds(CASE WHEN regexp_extract(_f[1], '\\.([0-9]+)Z$', 1) = '' THEN 0
                    ELSE CAST(rpad(substr(regexp_extract(_f[1], '\\.([0-9]+)Z$', 1), 1, 6), 6, '0') AS BIGINT) END)
    END AS _ts,
    {sensor} AS _id
  FROM {name}_a
),
{name}_c AS (
  SELECT *, CASE WHEN _rest0 = [''] THEN []::VARCHAR[] ELSE _rest0 END AS _rest FROM {name}_b
),
{name}_d AS (
  SELECT *,
    ({value} IS NULL OR len(_f) < 2 OR _ts IS NULL {bad_id}
      OR len(list_filter(_rest, lambda x: NOT regexp_full_match(x, '{NUMBER_SQL}'))) > 0) AS _bad
  FROM {name}_c
),
{name} AS (
  SELECT * EXCLUDE (_f, _rest0, _rest, _ts, _id, _bad),
    CASE WHEN NOT _bad THEN _ts END AS ts,
    CASE WHEN NOT _bad THEN _id END AS sensor_id,
    CASE WHEN NOT _bad THEN list_transform(_rest, lambda x: CAST(x AS DOUBLE)) END AS speeds,
    CASE WHEN _bad THEN 'malformed'
         WHEN len(_rest) = 0 THEN 'empty'
         WHEN len(list_filter(list_transform(_rest, lambda x: CAST(x AS DOUBLE)), lambda x: x <= 0 OR isnan(x))) > 0 THEN 'non_positive'
         ELSE 'ok' END AS status
  FROM {name}_d
)"""


DISTINCT_RECORDS = "dr AS (SELECT DISTINCT topic, \"partition\", \"offset\", \"timestamp\", key, value FROM sensor_records)"
MAIN_RECORDS = "mr AS (SELECT * FROM dr WHERE topic = 'speed-readings')"
DISTINCT_TYPED = "dt AS (SELECT DISTINCT reading_id, sensor_id, ts, speeds, arrived_at FROM typed_readings)"
VALID_TYPED = """vt AS (
  SELECT * FROM dt
  WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND speeds IS NOT NULL AND len(speeds) > 0
    AND len(list_filter(speeds, lambda x: x IS NULL OR isnan(x) OR x <= 0)) = 0
)"""
TYPED_SAMPLES = """ts_samples AS (
  SELECT reading_id, ts, sensor_id, generate_subscripts(speeds, 1) - 1 AS pos, unnest(speeds) * 3.6 AS speed FROM vt
)"""


def window_cols(ts: str = "ts", size_us: int = 30_000_000) -> str:
    """DuckDB: epoch-aligned window start and end of ``ts``."""
    start = f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {size_us} + {size_us}) % {size_us})"
    return f"{start} AS window_start, {start} + INTERVAL {size_us} MICROSECONDS AS window_end"


def instant_expr(text: str) -> str:
    """DuckDB: ISO-8601 UTC instant text -> timestamp (microseconds), else null."""
    return (
        f"CASE WHEN regexp_full_match({text}, '{ISO_INSTANT_SQL}') "
        f"AND try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL "
        f"THEN try_strptime(substr({text}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds("
        f"CASE WHEN regexp_extract({text}, '\\.([0-9]+)Z$', 1) = '' THEN 0 "
        f"ELSE CAST(rpad(substr(regexp_extract({text}, '\\.([0-9]+)Z$', 1), 1, 6), 6, '0') AS BIGINT) END) END"
    )


def route_of(sensor_avgs: str) -> str:
    """DuckDB: route average and sensor count per window of a sensor-average relation."""
    return f"SELECT window_start, window_end, avg(avg_speed) AS route_avg, count(*) AS n_sensors FROM {sensor_avgs} GROUP BY ALL"
