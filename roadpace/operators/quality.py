"""Data-quality operators: rejects, skew, status summaries, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timecols, wire
from . import readings as rd


def split_malformed(parsed: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """(good, rejects) of a parsed table.  ``on_error="fail"`` makes the good side
    fail on the first malformed row instead."""
    malformed = F.col("status") == wire.STATUS_MALFORMED
    rejects = parsed.filter(malformed)
    if on_error == "fail":
        message = F.concat(F.lit("malformed record: "), F.coalesce(F.col("reason"), F.lit("?")))
        return parsed.filter(F.when(malformed, F.raise_error(message)).otherwise(F.lit(True))), rejects
    if on_error != "reject":
        raise ValueError("on_error must be 'reject' or 'fail'")
    return parsed.filter(~malformed), rejects


def quarantine(records: DataFrame) -> DataFrame:
    """Malformed broker records with their envelope and the first reason that applies."""
    parsed = rd.parse_wire(records)
    return rd.keep_where(parsed, F.col("reason").isNotNull(),
                         ["topic", "partition", "offset", "timestamp", "value", "reason"])


def skew_breaches(records: DataFrame, max_skew: str | int = "5 seconds") -> DataFrame:
    """Records whose event time lies more than ``max_skew`` before the broker's
    timestamp; exactly ``max_skew`` passes."""
    skew_us = timecols.duration_micros(max_skew)
    stamped = records.select(
        "topic", "partition", "offset",
        rd.event_time(F.col("value")).alias("event_ts"),
        F.col("timestamp").alias("record_ts"),
    )
    behind = F.unix_micros("record_ts") - F.unix_micros("event_ts")
    return stamped.filter(F.col("event_ts").isNotNull() & (behind > skew_us)).withColumn(
        "skew_ms", timecols.lag_ms(F.col("record_ts"), F.col("event_ts"))
    )


def fail_on_breach(breaches: DataFrame) -> DataFrame:
    """Make a job fail on the first skew breach, as a pipeline with a skew bound does."""
    message = F.concat(F.lit("event time too far behind record time at offset "), F.col("offset").cast("string"))
    return breaches.filter(F.raise_error(message).isNull())


def status_counts(parsed: DataFrame) -> DataFrame:
    """Readings per record hour, sensor text and status."""
    hour = timecols.floor_to(F.col("timestamp"), 3_600_000_000)
    sensor = F.when(F.col("value").contains(";"), F.get(F.split(F.col("value"), ";", -1), 1))
    return (
        parsed.select(hour.alias("hour"), sensor.alias("sensor_id"), "status")
        .groupBy("hour", "sensor_id", "status")
        .agg(F.count("*").alias("n"))
    )


def accepted_by_consumer(value_col: str = "value"):
    """The event-time consumer's acceptance test: at least three fields, some
    field from the third on non-empty, and every one of them a number > 0 (NaN
    is not; the instant is not checked)."""
    value = F.col(value_col)
    part = wire.speed_part(value)
    speeds = wire.speed_texts(part).cast("array<double>")
    numeric = value.isNotNull() & (part != "") & wire.speed_list_ok(part)
    return F.when(numeric, ~wire.any_non_positive_dense(speeds)).otherwise(F.lit(False))


def record_audit(records: DataFrame) -> DataFrame:
    """Accepted records with their envelope, for a durable audit table."""
    return records.filter(accepted_by_consumer()).select("topic", "partition", "offset", "key", "value")


def register_check(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Sensor ids in the feed and in the register, set against each other.

    ``records`` are distinct broker records; those count whose value has an instant and an id, whatever its speeds.  One row for each id
    on either side: its route, for an unregistered integer the registered id of equal value, its readings, those from outside its time of
    service, and its first and last event time.
    """
    value, site = F.col("value"), F.struct("route_code", "installed_at", "retired_at").alias("_site")
    stamped = records.filter(F.contains(value, F.lit(";"))).select(rd.event_time(value).alias("ts"), F.get(F.split(value, ";", 3), 1).alias("sensor_id"))
    readings = rd.keep_where(stamped, F.col("ts").isNotNull(), ["ts", "sensor_id"])
    registered = sites.select("sensor_id", site)
    outside = (F.col("ts") < F.col("_site.installed_at")) | F.coalesce(F.col("ts") >= F.col("_site.retired_at"), F.lit(False))
    seen = readings.join(registered, "sensor_id", "left").groupBy("sensor_id").agg(
        F.count("*").alias("n_readings"), F.count(F.when(outside, 1)).alias("n_out_of_service"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    both = seen.join(registered, "sensor_id", "full")
    digits = F.regexp_extract("sensor_id", r"^[+-]?0*([0-9]+)\z", 1)
    plain = F.when(digits == "", None).when(F.col("sensor_id").startswith("-") & (digits != "0"), F.concat(F.lit("-"), digits)).otherwise(digits)
    same = sites.select(F.col("sensor_id").alias("same_as"))
    unregistered = F.when(F.col("_site").isNull(), plain)
    return both.withColumn("_plain", unregistered).join(same, F.col("_plain") == F.col("same_as"), "left").select(
        "sensor_id", "_site.route_code", "same_as", F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("n_out_of_service", F.lit(0)).alias("n_out_of_service"), "first_ts", "last_ts")
