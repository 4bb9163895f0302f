"""Consumer-side jobs: offsets, resume points, re-polls, the wall-clock consumer
and the replay of the event-time consumer's buffered flushes."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import wire
from ..operators import delays
from ..operators import polls as pl
from ..operators import progress
from ..operators import readings as rd
from ..operators import windows as win
from ..session import reliable_checkpoint
from ..sources import tables
from . import common, sql_parts

EVENT_GROUP = "jam-monitor"
#: When the groups came back after the stop.
RESTART_AT = dt.datetime(2026, 5, 4, 10, 17, tzinfo=dt.timezone.utc)
REALTIME_GROUP = "realtime-avg"


def _polls(spark: SparkSession, base: str, group: str | None = None) -> DataFrame:
    polls = tables.read_table(spark, base, "consumer_polls")
    if group is not None:
        polls = polls.filter(F.col("group_id") == group)
    return pl.distinct_polls(polls)


def _deliveries(spark: SparkSession, base: str, group: str) -> DataFrame:
    """The values that the group's polls returned."""
    recs = tables.read_table(spark, base, "sensor_records").select(*tables.RECORD_KEY, "value")
    polls = tables.read_table(spark, base, "consumer_polls").filter(F.col("group_id") == group)
    return pl.deliveries(polls, tables.distinct_records(pl.by_offset_block(recs)))


def repolled_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Offsets each group received in two or more polls."""
    common.open_tables(spark)
    return pl.repolled_offsets(_polls(spark, base))


def resume_after_stop(spark: SparkSession, base: str, group: str = EVENT_GROUP) -> DataFrame:
    """Records at or after the group's last committed offset per partition."""
    common.open_tables(spark)
    commits = tables.read_table(spark, base, "offset_commits")
    recs = common.records(spark, base, columns=["topic", "partition", "offset", "timestamp", "value"])
    return pl.records_to_resume(recs, commits, group)


def run_resume_after_stop(spark: SparkSession, base: str, out: str, group: str = EVENT_GROUP, member: str = "batch") -> None:
    """Write the records a restarted group has still to read, then commit its progress.

    The commits, rows like those of the table ``offset_commits``, come last: a stop in
    between makes the next run repeat records, never miss any.
    """
    resume_after_stop(spark, base, group).write.mode("overwrite").parquet(f"{out}/records")
    pl.progress(spark.read.parquet(f"{out}/records"), group, member).write.mode("append").parquet(f"{out}/commits")


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Minute by minute, how many appended records each consumer group had not yet committed."""
    common.open_tables(spark)
    return progress.consumer_lag(tables.read_table(spark, base, "sensor_records"), tables.read_table(spark, base, "offset_commits"))


def delivery_delay(spark: SparkSession, base: str) -> DataFrame:
    """How long readings took from the road to each consumer group, minute by minute."""
    common.open_tables(spark)
    return delays.delivery_delay(common.records(spark, base, columns=["timestamp", "value"]), _polls(spark, base))


def restart_and_commit(spark: SparkSession, base: str, restart_at: dt.datetime = RESTART_AT) -> DataFrame:
    """Where each group resumes at ``restart_at``, the size of its backlog, and the offset that it commits behind it."""
    common.open_tables(spark)
    resume = reliable_checkpoint(progress.resume_points(tables.read_table(spark, base, "offset_commits"), restart_at), "resume-points")
    recs = tables.read_table(spark, base, "sensor_records").select("topic", "partition", "offset", "timestamp")
    return progress.restarted(progress.backlog(recs, resume, restart_at), resume)


def run_restart_and_commit(spark: SparkSession, base: str, commits_path: str, readings_path: str,
                           restart_at: dt.datetime = RESTART_AT, member: str = "restart") -> None:
    """Append every group's backlog to a table of readings, with a status each, and then its new offsets to the table of commits.

    The commits are dated just before ``restart_at``, so another restart at that time finds nothing to read.  A stop in between
    makes the next run append readings again, under the same group, topic, partition and offset; it loses none.
    """
    common.open_tables(spark)
    commits = spark.read.schema(tables.OFFSET_COMMITS).parquet(commits_path)
    resume = reliable_checkpoint(progress.resume_points(commits, restart_at), "resume-points")
    recs = tables.read_table(spark, base, "sensor_records").drop("key")
    waiting = reliable_checkpoint(progress.backlog(recs, resume, restart_at), "backlog")
    rd.parse_wire(waiting).drop("value").write.mode("append").parquet(readings_path)
    done = progress.restarted(waiting, resume).filter("n_records > 0")
    done.select(
        "group_id", F.lit(member).alias("member_id"), "topic", "partition", "committed_offset",
        F.lit(restart_at - dt.timedelta(microseconds=1)).alias("committed_at"),
    ).write.mode("append").parquet(commits_path)


def realtime_poll_average(spark: SparkSession, base: str, group: str = REALTIME_GROUP) -> DataFrame:
    """Per poll and sensor, the mean raw m/s speed of the poll's records.

    No validation and no unit change: negatives, zeros and NaN count.  Only a
    record that cannot be split into id and numeric speeds is left out.
    """
    common.open_tables(spark)
    samples = _deliveries(spark, base, group).select("poll_id", "polled_at", *raw_speeds(F.col("value")))
    return samples.groupBy("poll_id", "sensor_id").agg(
        F.min("polled_at").alias("polled_at"), F.avg("speed").alias("avg_speed"), F.count("*").alias("n_speeds")
    ).select("poll_id", "polled_at", "sensor_id", "avg_speed", "n_speeds")


def raw_speeds(value):
    """(sensor_id, speed) per speed of a line, unvalidated beyond the split: a
    record with a null value, fewer than two fields or a non-numeric speed field
    gives no rows; negatives, zeros and NaN are kept."""
    fields = wire.split_fields(value)
    part = wire.speed_part(value)
    usable = value.isNotNull() & (F.size(fields) >= 2) & wire.speed_list_ok(part)
    speeds = F.when(usable, wire.speed_texts(part).cast("array<double>"))
    return [F.get(fields, 1).alias("sensor_id"), F.explode(speeds).alias("speed")]


def _buffered(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings as the event-time consumer buffers them."""
    parsed = rd.parse_wire(_deliveries(spark, base, EVENT_GROUP))
    valid = rd.keep_where(parsed, F.col("status") == wire.STATUS_OK,
                          ["member_id", "poll_id", "partition", "offset", "ts", "sensor_id", "speeds"])
    # A mean needs no more of a reading than the sum and number of its speeds, which take less room than the list.
    valid = valid.withColumns({"total": F.aggregate("speeds", F.lit(0.0), lambda total, v: total + rd.to_kmh(v)), "n": F.size("speeds")}).drop("speeds")
    # Used twice, to find the flushes and to average: materialise once in the checkpoint folder.
    return reliable_checkpoint(valid, "buffered-deliveries")


def _flush_averages(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    keys = ["member_id", "flush_no"]
    valid = _buffered(spark, base)
    polls = pl.flushed_polls(valid)
    bounds = reliable_checkpoint(win.time_bounds(polls, by=keys, ts="t0", latest="t1"), "flush-bounds")
    flushed = pl.flushed_readings(valid.select("member_id", "poll_id", "ts", "sensor_id", "total", "n"), polls, bounds)
    averages = win.anchored_samples(flushed, None, by=keys).groupBy(*keys, "k", "window_start", "sensor_id").agg(
        (F.sum("total") / F.sum("n")).alias("avg_speed"))
    return averages, bounds


def buffered_average(spark: SparkSession, base: str) -> DataFrame:
    """Per-sensor anchored open-window averages of each flush of the event-time consumer."""
    common.open_tables(spark)
    sensors, _ = _flush_averages(spark, base)
    return sensors.select("member_id", "flush_no", "window_start", "sensor_id", "avg_speed")


def replay_route_report(spark: SparkSession, base: str) -> DataFrame:
    """Dense route averages per flush of the replayed event-time consumer."""
    common.open_tables(spark)
    sensors, bounds = _flush_averages(spark, base)
    keys = ["member_id", "flush_no"]
    return win.dense_route_average(sensors, bounds, by=keys).select(
        "member_id", "flush_no", "window_start", "route_avg"
    )



def run_replay_route_report(spark: SparkSession, base: str, out: str) -> None:
    """Write the per-sensor anchored averages of every flush and the dense route report."""
    common.open_tables(spark)
    sensors, bounds = _flush_averages(spark, base)
    sensors_path = f"{out}/sensor_averages"
    sensors.write.mode("overwrite").parquet(sensors_path)
    written = spark.read.parquet(sensors_path)
    win.dense_route_average(written, bounds, by=["member_id", "flush_no"]).select(
        "member_id", "flush_no", "window_start", "route_avg").write.mode("overwrite").parquet(f"{out}/route_averages")


def kafka_starting_offsets(spark: SparkSession, base: str, topic: str, group: str = EVENT_GROUP) -> str:
    """``startingOffsets`` JSON for the Kafka source that resumes ``group`` at its
    last committed offsets.

    The source wants every partition named, so one that the group never committed is
    given -2, its earliest offset.  There is one row per partition of one topic, so they
    are brought to the driver to build the option string.
    """
    seen = tables.read_table(spark, base, "sensor_records").filter(F.col("topic") == topic).select("partition").distinct()
    commits = tables.read_table(spark, base, "offset_commits").filter(F.col("topic") == topic)
    resume = seen.join(pl.resume_offsets(commits, group), "partition", "full").select("partition", F.coalesce("resume_offset", F.lit(-2)).alias("start"))
    return json.dumps({topic: {str(r["partition"]): r["start"] for r in resume.sort("partition").collect()}})


# ----------------------------------------------------------------- the same results in DuckDB SQL (for tests)

_DELIVERED = """dp AS (SELECT DISTINCT * FROM consumer_polls),
dlv AS (SELECT poll_id, group_id, member_id, polled_at, topic, "partition",
               unnest(range(first_offset, last_offset + 1)) AS "offset" FROM dp)"""

REPOLLED_OFFSETS_SQL = f"""WITH {_DELIVERED}
SELECT group_id, topic, "partition", "offset", count(DISTINCT poll_id) AS times,
       min(polled_at) AS first_poll_at, max(polled_at) AS last_poll_at
FROM dlv GROUP BY ALL HAVING count(DISTINCT poll_id) >= 2"""

RESUME_AFTER_STOP_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS},
c AS (SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS resume
      FROM offset_commits WHERE group_id = 'jam-monitor' GROUP BY ALL)
SELECT r.topic, r."partition", r."offset", r."timestamp", r.value
FROM dr r JOIN c USING (topic, "partition") WHERE r."offset" >= c.resume"""

REALTIME_POLL_AVERAGE_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {_DELIVERED},
d AS (SELECT l.poll_id, l.polled_at, r.value FROM dlv l JOIN dr r USING (topic, "partition", "offset")
      WHERE l.group_id = 'realtime-avg'),
f AS (SELECT *, string_split(value, ';') AS fs FROM d WHERE value IS NOT NULL),
g AS (SELECT *, CASE WHEN len(fs) > 2 THEN fs[3:] ELSE []::VARCHAR[] END AS rest0 FROM f WHERE len(fs) >= 2),
h AS (SELECT *, CASE WHEN rest0 = [''] THEN []::VARCHAR[] ELSE rest0 END AS rest FROM g),
ok AS (SELECT * FROM h WHERE len(list_filter(rest, lambda x: NOT regexp_full_match(x, '{sql_parts.NUMBER_SQL}'))) = 0),
s AS (SELECT poll_id, polled_at, fs[2] AS sensor_id, CAST(unnest(rest) AS DOUBLE) AS speed FROM ok)
SELECT poll_id, min(polled_at) AS polled_at, sensor_id, avg(speed) AS avg_speed, count(*) AS n_speeds
FROM s GROUP BY poll_id, sensor_id"""

# One lookup in the past for each minute of the grid.
CONSUMER_LAG_SQL = """WITH r AS (SELECT topic, "partition", date_trunc('minute', "timestamp") AS m, max("offset") AS o FROM sensor_records GROUP BY ALL),
c AS (SELECT DISTINCT group_id, topic, "partition", committed_offset, committed_at FROM offset_commits),
e AS (SELECT group_id, topic, "partition", date_trunc('minute', committed_at) AS m FROM c
      UNION SELECT DISTINCT c.group_id, topic, "partition", r.m FROM c JOIN r USING (topic, "partition")),
g AS (SELECT group_id, topic, "partition", unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS minute FROM e GROUP BY group_id, topic, "partition"),
l AS (SELECT g.*, (SELECT max(o) FROM r WHERE r.topic = g.topic AND r."partition" = g."partition" AND r.m <= g.minute) AS latest_offset,
        (SELECT arg_max(committed_offset, (committed_at, committed_offset)) FROM c WHERE c.group_id = g.group_id AND c.topic = g.topic
           AND c."partition" = g."partition" AND committed_at < g.minute + INTERVAL 1 MINUTE) AS committed_offset FROM g)
SELECT *, latest_offset + 1 - committed_offset AS lag FROM l WHERE latest_offset IS NOT NULL AND committed_offset IS NOT NULL"""

RESTART_AND_COMMIT_SQL = """WITH c AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS resume_offset
  FROM offset_commits WHERE committed_at < TIMESTAMP '2026-05-04 10:17:00' GROUP BY ALL)
SELECT group_id, c.topic, c."partition", resume_offset, count(DISTINCT r."offset") AS n_records, coalesce(max(r."offset") + 1, resume_offset) AS committed_offset
FROM c LEFT JOIN sensor_records r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= resume_offset
  AND r."timestamp" < TIMESTAMP '2026-05-04 10:17:00' GROUP BY group_id, c.topic, c."partition", resume_offset"""

DELIVERY_DELAY_SQL = f"""WITH {sql_parts.DISTINCT_RECORDS}, {_DELIVERED},
r AS (SELECT topic, "partition", "offset", "timestamp" AS appended, {sql_parts.instant_expr("string_split(value, ';')[1]")} AS ts FROM dr),
g AS (SELECT DISTINCT group_id, topic, "partition" FROM consumer_polls),
f AS (SELECT group_id, topic, "partition", "offset", min(polled_at) AS got FROM dlv GROUP BY ALL),
e AS (SELECT g.group_id, r.*, f.got, epoch_us(appended) - epoch_us(ts) AS send, epoch_us(got) - epoch_us(appended) AS wait, epoch_us(got) - epoch_us(ts) AS total
      FROM r JOIN g USING (topic, "partition") LEFT JOIN f USING (group_id, topic, "partition", "offset") WHERE ts IS NOT NULL),
p AS (SELECT group_id, topic, "partition", date_trunc('minute', appended) AS minute, count(*) AS n_readings, count(*) - count(got) AS n_undelivered,
        list_sort(list(send) FILTER (got IS NOT NULL)) AS s, list_sort(list(wait) FILTER (got IS NOT NULL)) AS w, list_sort(list(total) FILTER (got IS NOT NULL)) AS t
      FROM e GROUP BY ALL)
SELECT group_id, topic, "partition", minute, n_readings, n_undelivered, s[(len(s) * 95 + 99) // 100] / 1e6 AS send_p95, w[(len(w) * 95 + 99) // 100] / 1e6 AS wait_p95,
       t[(len(t) * 50 + 99) // 100] / 1e6 AS total_p50, t[(len(t) * 95 + 99) // 100] / 1e6 AS total_p95 FROM p"""
