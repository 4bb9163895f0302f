"""Shared input steps of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timecols
from ..operators import readings as rd
from ..session import use_utc
from ..sources import tables

MAIN_TOPIC = "speed-readings"
BACKFILL_TOPIC = "speed-readings-backfill"
MAX_SKEW = "5 seconds"


def open_tables(spark: SparkSession) -> None:
    """Prepare a session for the jobs: event times are UTC instants."""
    use_utc(spark)


def records(spark: SparkSession, base: str, topic: str | None = None, columns=None) -> DataFrame:
    """Distinct broker records (key plus ``columns``, all by default), optionally
    of one topic; the topic filter and the column list reach the Parquet scan."""
    df = tables.read_table(spark, base, "sensor_records")
    if topic is not None:
        df = df.filter(F.col("topic") == topic)
    return tables.distinct_records(df, columns)


def typed(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """Distinct typed readings (reading_id plus ``columns``, all by default)."""
    return tables.distinct_readings(tables.read_table(spark, base, "typed_readings"), columns)


def lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct file lines: a file read twice counts once."""
    return tables.distinct_lines(tables.read_table(spark, base, "line_files"))


def sites(spark: SparkSession, base: str) -> DataFrame:
    """The sensor register's id-to-route mapping."""
    return tables.read_table(spark, base, "sensor_sites").select("sensor_id", "route_code")


def report_readings(recs: DataFrame, check_skew: bool = True) -> DataFrame:
    """The batch report's view of broker records: trailing ';' trimmed, text ids,
    and a record whose event time is more than 5 s behind its broker timestamp
    marked ``skew`` and set aside with the malformed ones."""
    parsed = rd.parse_wire(recs, trim_trailing=True)
    if check_skew:
        behind = F.unix_micros("timestamp") - F.unix_micros("ts")
        skewed = F.col("ts").isNotNull() & (behind > timecols.duration_micros(MAX_SKEW))
        parsed = parsed.withColumns({
            "reason": F.when(F.col("reason").isNull() & skewed, F.lit("skew")).otherwise(F.col("reason")),
            "status": F.when(skewed & (F.col("status") != "malformed"), F.lit("rejected")).otherwise(F.col("status")),
        })
    return parsed
