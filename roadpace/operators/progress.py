"""How far consumer groups have come: their lag over time, and restarts from their last commits.

A commit says which offset of a partition a group reads next.  Tables with a row per group and partition are written to
the checkpoint folder first, so that Spark knows their size and broadcasts them only where they are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

PARTITION = ["topic", "partition"]
GROUP_PARTITION = ["group_id", *PARTITION]
MINUTES_PER_DAY = 1440


def _minute(time: str):
    return F.floor(F.unix_micros(F.col(time)) / 60_000_000)


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group, partition and minute, the last offset appended, the offset committed, and how many records lie between.

    Values are carried over minutes without records or commits.  Rows begin where both are known, and end with the last record or commit.

    A partition's minutes are worked on by days: what earlier days leave is carried in from one row for each of them.
    """
    appended = records.groupBy(*PARTITION, _minute("timestamp").alias("_minute")).agg(F.max("offset").alias("latest"))
    committed = commits.groupBy(*GROUP_PARTITION, _minute("committed_at").alias("_minute")).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("commit"))
    committed = reliable_checkpoint(committed, "commits-by-minute")
    groups = committed.select(*GROUP_PARTITION).distinct()
    known = appended.join(groups, PARTITION).select(*GROUP_PARTITION, "_minute", "latest").unionByName(committed, allowMissingColumns=True)
    known = known.groupBy(*GROUP_PARTITION, "_minute").agg(F.max("latest").alias("latest"), F.max("commit").alias("commit"))
    known = reliable_checkpoint(known.withColumn("_day", F.floor(F.col("_minute") / MINUTES_PER_DAY)), "progress-by-minute")

    days = Window.partitionBy(*GROUP_PARTITION).orderBy("_day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    per_day = known.groupBy(*GROUP_PARTITION, "_day").agg(F.max("latest").alias("latest"), F.max("commit").alias("commit"), F.min("_minute").alias("first"))
    per_day = per_day.select(*GROUP_PARTITION, "_day", F.max("latest").over(earlier).alias("_latest"), F.max("commit").over(earlier).alias("_commit"), F.lead("first").over(days).alias("_next_day"))

    minutes = Window.partitionBy(*GROUP_PARTITION, "_day").orderBy("_minute")
    so_far = minutes.rowsBetween(Window.unboundedPreceding, 0)
    carried = known.withColumns({
        "latest": F.max("latest").over(so_far), "commit": F.max("commit").over(so_far), "_next": F.lead("_minute").over(minutes),
    }).join(per_day, [*GROUP_PARTITION, "_day"]).select(
        *GROUP_PARTITION, "_minute", F.greatest("latest", "_latest").alias("latest_offset"),
        F.coalesce("commit", "_commit")["committed_offset"].alias("committed_offset"),
        F.coalesce("_next", "_next_day", F.col("_minute") + 1).alias("_until"),
    ).filter("latest_offset is not null and committed_offset is not null")
    # In two steps, so that a long silence makes many rows rather than one huge array.
    last = F.col("_until") - 1
    stretches = carried.withColumn("_minute", F.explode(F.sequence("_minute", last, F.lit(MINUTES_PER_DAY).cast("long"))))
    filled = stretches.withColumn("_minute", F.explode(F.sequence("_minute", F.least(last, F.col("_minute") + MINUTES_PER_DAY - 1))))
    return filled.select(
        *GROUP_PARTITION, F.timestamp_micros(F.col("_minute") * 60_000_000).alias("minute"), "latest_offset", "committed_offset",
        (F.col("latest_offset") + 1 - F.col("committed_offset")).alias("lag"))


def resume_points(commits: DataFrame, restart_at: dt.datetime) -> DataFrame:
    """``resume_offset`` of every group and partition with a commit before ``restart_at``: that of the latest one, the larger of two at the same time."""
    before = commits.filter(F.col("committed_at") < F.lit(restart_at))
    return before.groupBy(*GROUP_PARTITION).agg(F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias("resume_offset"))


def backlog(records: DataFrame, resume: DataFrame, restart_at: dt.datetime) -> DataFrame:
    """The distinct records that each group has still to read at ``restart_at``, whatever their value."""
    waiting = records.filter(F.col("timestamp") < F.lit(restart_at)).join(resume, PARTITION).filter("offset >= resume_offset")
    return waiting.drop("resume_offset").distinct()


def restarted(waiting: DataFrame, resume: DataFrame) -> DataFrame:
    """Per group and partition, where it resumes, how many records its backlog has, and the offset to commit behind them."""
    read = waiting.groupBy(*GROUP_PARTITION).agg(F.count("*").alias("n_records"), (F.max("offset") + 1).alias("next"))
    return resume.join(read, GROUP_PARTITION, "left").select(
        *GROUP_PARTITION, "resume_offset", F.coalesce("n_records", F.lit(0)).alias("n_records"), F.coalesce("next", "resume_offset").alias("committed_offset"))
