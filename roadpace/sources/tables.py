"""Explicit schemas and readers for the sensor-feed tables.

Every reader passes its schema to ``spark.read`` so no job depends on
inference, and only the columns a job selects reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LINE_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TYPED_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("speeds", T.ArrayType(T.DoubleType())),
    T.StructField("arrived_at", T.TimestampType()),
])

CONSUMER_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("member_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

AVERAGE_STORE = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

SENSOR_SITES = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("route_code", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("km_marker", T.DoubleType()),
    T.StructField("lanes", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
])

SCHEMAS = {
    "sensor_records": SENSOR_RECORDS,
    "line_files": LINE_FILES,
    "typed_readings": TYPED_READINGS,
    "consumer_polls": CONSUMER_POLLS,
    "offset_commits": OFFSET_COMMITS,
    "average_store": AVERAGE_STORE,
    "sensor_sites": SENSOR_SITES,
}

# Columns that identify one row; rows sharing them are copies of each other.
RECORD_KEY = ["topic", "partition", "offset"]
LINE_KEY = ["file_path", "line_no"]
READING_KEY = ["reading_id"]


def table_path(base: str, name: str) -> str:
    """Location of one table of the feed under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of the feed from ``<base>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def _distinct(df: DataFrame, key: list[str], columns) -> DataFrame:
    """One row per key.  Rows sharing a key are whole-row copies, so a hash
    ``distinct`` over the key and the needed columns is exact, and prunes the
    other columns before the shuffle."""
    if columns is not None:
        df = df.select(*key, *[c for c in columns if c not in key])
    return df.distinct()


def distinct_records(records: DataFrame, columns=None) -> DataFrame:
    """One row per (topic, partition, offset): broker redeliveries count once.

    Producer retries carry the same value at a new offset; they are distinct
    records and stay.
    """
    return _distinct(records, RECORD_KEY, columns)


def distinct_lines(lines: DataFrame, columns=None) -> DataFrame:
    """One row per (file_path, line_no): files read twice count once."""
    return _distinct(lines, LINE_KEY, columns)


def distinct_readings(readings: DataFrame, columns=None) -> DataFrame:
    """One row per reading_id: whole-row repeats count once."""
    return _distinct(readings, READING_KEY, columns)
