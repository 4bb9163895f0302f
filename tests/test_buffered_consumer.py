"""The buffered event-time consumer jobs against a poll-by-poll Python model."""

import datetime as dt
import math
import os
import random
import re
from collections import defaultdict

import duckdb
import pytest

from roadpace import plans
from roadpace.functions.wire import DECIMAL_NUMBER, ISO_INSTANT
from roadpace.operators import polls as pl
from roadpace.plans import consumer

WINDOW_US = 30_000_000


def _full(pattern, text):
    """Full match of a JVM pattern written as ``^...\\z`` with Python's ``re``."""
    return re.fullmatch(pattern[1:-2], text) is not None


def _instant_us(text):
    if not _full(ISO_INSTANT, text):
        return None
    try:
        base = dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    frac = text[20:-1] if len(text) > 20 else ""
    micros = int((frac[:6]).ljust(6, "0")) if frac else 0
    return int(base.timestamp()) * 1_000_000 + micros


def _valid(value):
    if value is None:
        return None
    fields = value.split(";")
    if len(fields) < 2:
        return None
    ts = _instant_us(fields[0])
    rest = fields[2:]
    if rest == [""]:
        rest = []
    if ts is None or any(not _full(DECIMAL_NUMBER, x) for x in rest) or not rest:
        return None
    speeds = [float(x) for x in rest]
    if any(math.isnan(v) or v <= 0 for v in speeds):
        return None
    return ts, fields[1], speeds


def model(base):
    con = duckdb.connect()
    recs = dict(
        ((t, p, o), v)
        for t, p, o, v in con.execute(
            f"SELECT DISTINCT topic, \"partition\", \"offset\", value FROM read_parquet('{base}/sensor_records.parquet')"
        ).fetchall()
    )
    polls = con.execute(
        f"SELECT DISTINCT member_id, poll_id, topic, \"partition\", first_offset, last_offset "
        f"FROM read_parquet('{base}/consumer_polls.parquet') WHERE group_id = 'jam-monitor' "
        f"ORDER BY member_id, poll_id, \"partition\""
    ).fetchall()
    by_member = defaultdict(lambda: defaultdict(list))
    for member, poll, topic, part, first, last in polls:
        by_member[member][poll].append((topic, part, first, last))
    sensors, routes = {}, {}
    for member, member_polls in by_member.items():
        buffer, anchor, flush_no = [], None, 1
        for poll in sorted(member_polls):
            for topic, part, first, last in sorted(member_polls[poll], key=lambda r: r[1]):
                for off in range(first, last + 1):
                    if (topic, part, off) not in recs:
                        continue
                    reading = _valid(recs[(topic, part, off)])
                    if reading is None:
                        continue
                    if not buffer:
                        anchor = reading[0]
                    buffer.append(reading)
            if buffer and max(r[0] for r in buffer) >= anchor + WINDOW_US:
                t0, t1 = min(r[0] for r in buffer), max(r[0] for r in buffer)
                n = max(1, math.ceil((t1 - t0) / WINDOW_US))
                for k in range(n):
                    lo, hi = t0 + k * WINDOW_US, t0 + (k + 1) * WINDOW_US
                    per_sensor = defaultdict(list)
                    for ts, sid, speeds in buffer:
                        if lo < ts < hi:
                            per_sensor[sid].extend(v * 3.6 for v in speeds)
                    means = {sid: sum(v) / len(v) for sid, v in per_sensor.items()}
                    for sid, m in means.items():
                        sensors[(member, flush_no, lo, sid)] = m
                    routes[(member, flush_no, lo)] = sum(means.values()) / len(means) if means else 0.0
                buffer, flush_no = [], flush_no + 1
    return sensors, routes


def _us(ts):
    return int(ts.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + ts.microsecond


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_buffered_jobs_match_serial_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want_sensors, want_routes = model(base)
    got_sensors = {
        (r.member_id, r.flush_no, _us(r.window_start), r.sensor_id): r.avg_speed
        for r in plans.buffered_average(spark, base).collect()
    }
    got_routes = {
        (r.member_id, r.flush_no, _us(r.window_start)): r.route_avg
        for r in plans.replay_route_report(spark, base).collect()
    }
    assert want_sensors and want_routes
    assert got_sensors.keys() == want_sensors.keys()
    assert got_routes.keys() == want_routes.keys()
    for key, value in want_sensors.items():
        assert math.isclose(got_sensors[key], value, rel_tol=1e-9)
    for key, value in want_routes.items():
        assert math.isclose(got_routes[key], value, rel_tol=1e-9, abs_tol=1e-12)


def serial_flushes(polls, size):
    out, no, until, pending = [], 1, None, []
    for poll, first, latest in polls:
        until = first + size if until is None else until
        pending.append(poll)
        if latest >= until:
            out += [(p, no) for p in pending]
            no, until, pending = no + 1, None, []
    return out


@pytest.mark.parametrize("span", [1, 7, 50, 10_000])
def test_flushes_do_not_depend_on_how_polls_are_dealt_out(spark, span):
    draw = random.Random(span)
    members = {}
    for member, late in (("steady", 5), ("late", 400), ("stuck", 0)):
        polls, now = [], 0
        for poll in sorted(draw.sample(range(1000), 300)):
            # "stuck" sends old event times for a long while, so its buffer stays open over many stretches.
            now += draw.randrange(10) if late or poll > 700 else 0
            first = now - draw.randrange(late + 1)
            polls.append((poll, first, first + draw.randrange(20)))
        members[member] = polls
    members["never"] = [(5, 0, 10), (900, 0, 29)]
    summary = spark.createDataFrame([(m, *p) for m, polls in members.items() for p in polls], "member_id string, poll_id long, first_us long, max_us long")
    found = sorted(map(tuple, pl.poll_flushes(summary, 30, span).collect()))
    assert found == sorted((m, *f) for m, polls in members.items() for f in serial_flushes(polls, 30))


def _made_feed(spark, path):
    """A made-up feed of one reading a second, polled three at a time under ids that are far apart."""
    records = spark.range(600).selectExpr(
        "'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp", "'k' AS key",
        "date_format(timestamp_seconds(id), \"yyyy-MM-dd'T'HH:mm:ss'Z'\") || ';s' || (id % 2) || ';' || (1 + id % 7) AS value")
    records.write.parquet(f"{path}/sensor_records.parquet")
    spark.range(200).selectExpr(
        "id * 701 AS poll_id", "'jam-monitor' AS group_id", "'m' AS member_id", "timestamp_seconds(3 * id) AS polled_at", "'t' AS topic", "0 AS partition",
        "3 * id AS first_offset", "3 * id + 2 AS last_offset").write.parquet(f"{path}/consumer_polls.parquet")
    return str(path)


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_readings_are_shuffled_once_to_find_their_flush(spark, tmp_path, no_broadcasts):
    base = _made_feed(spark, tmp_path)
    found = plans.buffered_average(spark, base)
    # The readings, the flushes, and the sums of each task.
    assert _shuffles(found) == 3
    want, _ = model(base)
    assert {(r.member_id, r.flush_no, _us(r.window_start), r.sensor_id): round(r.avg_speed, 9) for r in found.collect()} == {k: round(v, 9) for k, v in want.items()}


def test_route_report_shuffles_no_more_than_one_row_a_window_on_top(spark, tmp_path, no_broadcasts):
    base = _made_feed(spark, tmp_path)
    found = plans.replay_route_report(spark, base)
    assert _shuffles(found) <= _shuffles(plans.buffered_average(spark, base)) + 2
    _, want = model(base)
    assert {(r.member_id, r.flush_no, _us(r.window_start)): round(r.route_avg, 9) for r in found.collect()} == {k: round(v, 9) for k, v in want.items()}


def test_polls_and_lists_of_speeds_are_not_shuffled_on_their_own(spark, tmp_path, no_broadcasts):
    base = _made_feed(spark, tmp_path)
    # The records and the polls' ranges that meet them.
    assert _shuffles(consumer._deliveries(spark, base, consumer.EVENT_GROUP)) == 2
    assert "speeds" not in plans.replay_route_report(spark, base)._jdf.queryExecution().executedPlan().toString()
