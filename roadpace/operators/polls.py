"""Consumer-side operators: deliveries, re-polled offsets, resume points, and the
event-time consumer's buffered flushes.

A poll log row says "poll P of member M returned offsets first..last of one
partition".  Deliveries are the records in those ranges: ranges are cut at every
``OFFSET_BLOCK`` offsets, and each block of records is joined to the few ranges in it.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timecols
from ..session import reliable_checkpoint
from ..functions.timecols import WINDOW

POLL_COLUMNS = ["poll_id", "group_id", "member_id", "polled_at", "topic", "partition", "first_offset", "last_offset"]
#: Offsets whose records are each compared with all polls that reach into them.
OFFSET_BLOCK = 64
#: Offsets whose polls are compared in one task.
OFFSET_SPAN = 100_000
#: Poll ids whose readings are each compared with all flushes that reach into them.
POLL_BLOCK = 1_000
#: Poll ids that are worked through in one task.
POLL_SPAN = 20_000


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per (poll, partition); rows sharing these are copies, so a hash
    distinct is exact."""
    return polls.select(*POLL_COLUMNS).distinct()


def delivered_offsets(polls: DataFrame) -> DataFrame:
    """One row per (poll, offset) a poll returned; an offset returned by two polls
    appears twice."""
    return polls.select(
        "poll_id", "group_id", "member_id", "polled_at", "topic", "partition",
        F.explode(F.sequence("first_offset", "last_offset")).alias("offset"),
    )


def by_offset_block(records: DataFrame) -> DataFrame:
    """``records`` with their ``offset_block``, and the records of a block in one partition.

    Removing copies and joining the polls then need no further shuffle.
    """
    return records.withColumn("offset_block", F.floor(F.col("offset") / OFFSET_BLOCK)).repartition("topic", "partition", "offset_block")


def deliveries(polls: DataFrame, records: DataFrame, record_cols: Sequence[str] = ("value",)) -> DataFrame:
    """One row per (poll, offset) with the (distinct) record that the poll returned.

    ``records`` come from :func:`by_offset_block`.  Copies among ``polls`` are removed where their ranges meet the records, without a shuffle of their own.
    """
    recs = records.select("topic", "partition", "offset_block", "offset", *record_cols)
    blocks = F.sequence(F.floor(F.col("first_offset") / OFFSET_BLOCK), F.floor(F.col("last_offset") / OFFSET_BLOCK))
    cut = polls.select(*POLL_COLUMNS).filter("first_offset <= last_offset").withColumn("offset_block", F.explode(blocks))
    cut = cut.repartition("topic", "partition", "offset_block").distinct()
    # Spark takes the ranges for as small as the table of polls; they are never gathered for a broadcast.
    met = recs.join(cut.hint("merge"), ["topic", "partition", "offset_block"])
    return met.filter(F.col("offset").between(F.col("first_offset"), F.col("last_offset"))).drop("offset_block", "first_offset", "last_offset")


def overlapping_ranges(polls: DataFrame, span: int = OFFSET_SPAN) -> DataFrame:
    """The polls' offset ranges cut down to where another poll of the group may have returned the same offsets.

    Ranges are cut at every ``span`` offsets, so a partition's polls spread over many
    tasks.  In order of its first offset, a range meets earlier ones up to the
    highest offset these reach, and later ones from where the next one begins.
    """
    number = F.explode(F.sequence(F.floor(F.col("first_offset") / span), F.floor(F.col("last_offset") / span)))
    cut = polls.filter("first_offset <= last_offset").withColumn("_span", number).withColumns({
        "first_offset": F.greatest("first_offset", F.col("_span") * span),
        "last_offset": F.least("last_offset", (F.col("_span") + 1) * span - 1),
    })
    order = Window.partitionBy("group_id", "topic", "partition", "_span").orderBy("first_offset", "last_offset", "poll_id")
    met = cut.withColumns({
        "_reached": F.max("last_offset").over(order.rowsBetween(Window.unboundedPreceding, -1)),
        "_next": F.lead("first_offset").over(order),
    })
    earlier = F.coalesce(F.col("_reached") >= F.col("first_offset"), F.lit(False))
    later = F.coalesce(F.col("_next") <= F.col("last_offset"), F.lit(False))
    return met.filter(earlier | later).withColumns({
        "first_offset": F.when(earlier, F.col("first_offset")).otherwise(F.col("_next")),
        "last_offset": F.when(later, F.col("last_offset")).otherwise(F.least("last_offset", "_reached")),
    }).drop("_span", "_reached", "_next")


def repolled_offsets(polls: DataFrame) -> DataFrame:
    """Offsets a group received in two or more distinct polls."""
    return (
        delivered_offsets(overlapping_ranges(distinct_polls(polls)))
        .groupBy("group_id", "topic", "partition", "offset")
        .agg(
            # One row per (poll, partition) and each offset once in its range,
            # so the row count is the number of distinct polls.
            F.count("*").alias("times"),
            F.min("polled_at").alias("first_poll_at"),
            F.max("polled_at").alias("last_poll_at"),
        )
        .filter(F.col("times") >= 2)
    )


def resume_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Per (topic, partition) the offset of the group's latest commit by time
    (ties: the larger offset)."""
    return (
        commits.filter(F.col("group_id") == group)
        .groupBy("topic", "partition")
        .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("resume_offset"))
    )


def progress(records: DataFrame, group: str, member: str) -> DataFrame:
    """The commits that say a group has processed ``records``: per topic and partition, the offset behind the last one."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group).alias("group_id"), F.lit(member).alias("member_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"))


def records_to_resume(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Records a group must read on restart: at or after its resume offset."""
    resume = resume_offsets(commits, group)
    return (
        records.join(resume, ["topic", "partition"])
        .filter(F.col("offset") >= F.col("resume_offset"))
        .drop("resume_offset")
    )


# ---------------------------------------------------------------- buffered flushes

def _buffer_ends(size_us: int):
    """What a stretch of polls leaves open, for any buffer that may be open when it begins.

    A buffer is known by ``until``, the event time at which it is flushed.  The first row (``reached`` null) holds for no open
    buffer, the others for one whose time is up to ``reached``; one with a later time stays open.
    """
    def summarise(key: tuple, polls: pd.DataFrame) -> pd.DataFrame:
        polls = polls.sort_values("poll_id", kind="stable")
        until, latest = (polls["first_us"] + size_us).tolist(), polls["max_us"].tolist()
        # From the last poll back: polls behind which none as late is nearer, so the one that flushes a buffer is found by bisection.
        later, places, left = [], [], [None] * (len(polls) + 1)
        for i in range(len(polls) - 1, -1, -1):
            while later and -later[-1] <= latest[i]:
                later.pop(), places.pop()
            later.append(-latest[i]), places.append(i)
            found = bisect.bisect_right(later, -until[i])
            left[i] = left[places[found - 1] + 1] if found else until[i]
        rows = [(None, left[0])]
        # What remains are the polls with a later event time than all before them.
        for i in reversed(places):
            if len(rows) > 1 and rows[-1][1] == left[i + 1]:
                rows.pop()
            rows.append((latest[i], left[i + 1]))
        return pd.DataFrame({"member_id": key[0], "stretch": key[1], "step": range(len(rows)),
                             "reached": pd.array([r[0] for r in rows], "Int64"), "until": pd.array([r[1] for r in rows], "Int64")})
    return summarise


def _open_buffers(key: tuple, ends: pd.DataFrame) -> pd.DataFrame:
    """The buffer that is open when each stretch of a member's polls begins."""
    out, stretch, now, new, settled = [], None, None, None, True
    for row in ends.sort_values(["stretch", "step"]).astype({"reached": "Int64", "until": "Int64"}).itertuples(index=False):
        until = None if pd.isna(row.until) else row.until
        if row.stretch != stretch:
            stretch, now, settled = row.stretch, new, new is None
            out.append((stretch, now))
            new = until if settled else now
        elif not settled and now <= row.reached:
            new, settled = until, True
    return pd.DataFrame({"member_id": key[0], "stretch": [o[0] for o in out], "until": pd.array([o[1] for o in out], "Int64")})


def _count_flushes(size_us: int, kept: Sequence[str]):
    """How many flushes of its stretch came before each poll, and whether it causes one; the columns ``kept`` stay."""
    def scan(key: tuple, polls: pd.DataFrame) -> pd.DataFrame:
        polls = polls.sort_values("poll_id", kind="stable")
        until, flushes, before, causes = polls["until"].astype("Int64").iloc[0], 0, [], []
        until = None if pd.isna(until) else until
        for first, latest in zip(polls["first_us"].tolist(), polls["max_us"].tolist()):
            until = first + size_us if until is None else until
            before.append(flushes)
            causes.append(int(latest >= until))
            if latest >= until:
                until, flushes = None, flushes + 1
        return pd.DataFrame({"member_id": key[0], "stretch": key[1], "poll_id": polls["poll_id"].array, "before": before, "causes": causes,
                             **{c: polls[c].array for c in kept}})
    return scan


def poll_flushes(summary: DataFrame, size_us: int, span: int = POLL_SPAN, kept: Sequence[str] = ()) -> DataFrame:
    """``member_id``, ``poll_id`` and ``flush_no`` (from 1 on) of every poll whose readings are flushed, and its columns ``kept`` (long).

    ``summary`` has the event times of the first-arrived and the latest reading of each poll, as ``first_us`` and ``max_us``.  A consumer works through its polls one by one,
    but which buffer it has open matters little a few flushes later.  So stretches of ``span`` poll ids are worked out side by side for any open buffer, which leaves a few rows each;
    going through these in order tells what was open at the start of each stretch, and all stretches are then scanned at once.
    """
    keys = ["member_id", "stretch"]
    polls = summary.withColumn("stretch", F.floor(F.col("poll_id") / span))
    ends = polls.groupBy(*keys).applyInPandas(_buffer_ends(size_us), "member_id string, stretch long, step int, reached long, until long")
    opened = ends.groupBy("member_id").applyInPandas(_open_buffers, "member_id string, stretch long, until long")
    counted = reliable_checkpoint(polls.join(opened, keys).groupBy(*keys).applyInPandas(
        _count_flushes(size_us, kept), "member_id string, stretch long, poll_id long, before long, causes long" + "".join(f", {c} long" for c in kept)), "poll-flushes")
    so_far = Window.partitionBy("member_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counted.groupBy(*keys).agg(F.sum("causes").alias("n")).select(
        *keys, F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("earlier"), F.sum("n").over(Window.partitionBy("member_id")).alias("flushes"))
    # Polls behind the last flush would belong to one that never came.
    return counted.join(earlier, keys).withColumn("flush_no", F.col("earlier") + F.col("before") + 1).filter("flush_no <= flushes").select("member_id", "poll_id", "flush_no", *kept)


def flushed_polls(valid: DataFrame, size: str | int = WINDOW, span: int = POLL_SPAN) -> DataFrame:
    """The flush that emitted each poll's readings, with their earliest and latest event time as ``t0`` and ``t1``.

    ``valid`` holds one row per delivered valid reading with ``member_id``,
    ``poll_id``, ``partition``, ``offset`` and ``ts``.  A poll's valid readings
    join the buffer; after the poll, once the buffer's latest event time is at
    least ``size`` past the event time of its first-arrived reading, the buffer
    is flushed and cleared.  Polls of a buffer never flushed are left out.
    """
    summary = reliable_checkpoint(valid.groupBy("member_id", "poll_id").agg(
        F.unix_micros(F.min_by("ts", F.struct("partition", "offset"))).alias("first_us"),
        F.unix_micros(F.min("ts")).alias("min_us"),
        F.unix_micros(F.max("ts")).alias("max_us"),
    ), "polls-with-readings")
    flushed = poll_flushes(summary, timecols.duration_micros(size), span, ["min_us", "max_us"])
    return flushed.select("member_id", "poll_id", "flush_no", F.timestamp_micros("min_us").alias("t0"), F.timestamp_micros("max_us").alias("t1"))


def flushed_readings(valid: DataFrame, polls: DataFrame, bounds: DataFrame) -> DataFrame:
    """``valid`` readings with the flush that emitted them and its ``bounds``; those never flushed are dropped.

    A flush empties the buffer of consecutive polls, so its first and last one in each
    block of poll ids stand for all of ``polls``, and a reading meets only the few flushes of its block.
    """
    block = F.floor(F.col("poll_id") / POLL_BLOCK).alias("poll_block")
    runs = polls.groupBy("member_id", "flush_no", block).agg(F.min("poll_id").alias("first_poll"), F.max("poll_id").alias("last_poll"))
    runs = reliable_checkpoint(runs.join(bounds, ["member_id", "flush_no"]), "flushed-polls")
    met = valid.withColumn("poll_block", block).join(runs, ["member_id", "poll_block"])
    return met.filter(F.col("poll_id").between(F.col("first_poll"), F.col("last_poll"))).drop("poll_block", "first_poll", "last_poll")
