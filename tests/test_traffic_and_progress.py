"""Jams, travel times, consumer lag, restarts, corrections and the register check on small made-up feeds."""

import datetime as dt
import math
import random

import pytest

from roadpace.operators import jams, progress, quality, travel
from roadpace.plans import consumer
from roadpace.sources import kafka, tables

START = dt.datetime(2026, 5, 4, 6)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def window_averages(spark, rows):
    """Rows of (sensor, number of the window, average)."""
    return spark.createDataFrame([(s, at(30 * n), at(30 * n + 30), float(a)) for s, n, a in rows], "sensor_id int, window_start timestamp, window_end timestamp, avg_speed double")


def jam_model(rows, ratio):
    found = []
    for sensor in {r[0] for r in rows}:
        mine = sorted((n, a) for s, n, a in rows if s == sensor)
        values = sorted(a for _, a in mine)
        free = next(v for v in values if sum(x <= v for x in values) * 100 >= 85 * len(values))
        run = []
        for n, a in [*mine, (None, math.inf)]:
            if a < ratio * free:
                run.append((n, a))
            elif run:
                speeds = [x for _, x in run]
                found.append((sensor, at(30 * run[0][0]), at(30 * run[-1][0] + 30), len(run), pytest.approx(sum(speeds) / len(run)), min(speeds), free))
                run = []
    return sorted(found, key=lambda r: r[:2])


def test_jams_equal_a_serial_model(spark):
    draw = random.Random(1)
    rows = [(s, n, draw.choice([10, 20, 45, 50, 90, 100])) for s in range(4) for n in range(-40, 60) if draw.random() < 0.7]
    rows += [(9, n, 50) for n in range(20)] + [(10, 0, 5), (11, 0, math.inf), (11, 1, 7), (11, 9, 8)]
    for ratio in (0.5, 1.0):
        found = jams.jam_periods(window_averages(spark, rows), ratio).select("sensor_id", "jam_start", "jam_end", "n_windows", "avg_speed", "min_speed", "free_flow")
        assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == jam_model(rows, ratio)


def test_windows_without_samples_do_not_end_a_jam(spark):
    rows = [(1, n, 100) for n in range(20)] + [(1, 20, 30), (1, 25, 40), (1, 500, 20), (1, 501, 100), (1, 502, 10)]
    found = jams.jam_periods(window_averages(spark, rows)).orderBy("jam_start").collect()
    assert [(r.jam_start, r.jam_end, r.n_windows) for r in found] == [(at(600), at(501 * 30), 3), (at(502 * 30), at(503 * 30), 1)]


def test_travel_time_equals_driving_point_by_point(spark):
    draw = random.Random(2)
    places = {1: 0.0, 2: 4.0, 3: 4.0, 4: 10.0, 5: 2.5, 6: 7.0}
    sites = [(str(s), "A", km) for s, km in places.items()] + [("7", "B", 3.0), ("8", "C", math.nan), ("9", "C", 1.0), ("07", "A", 12.0)]
    rows = [(s, n, draw.randrange(20, 120)) for n in range(12) for s in range(1, 12) if draw.random() < 0.5] + [(3, 50, math.inf)]
    sites = spark.createDataFrame(sites, "sensor_id string, route_code string, km_marker double")
    found = {(r.route_code, r.window_start): r for r in travel.route_travel_time(window_averages(spark, rows), sites).collect()}
    expected = {("A", at(30 * n)) for s, n, _ in rows if s in places}
    assert set(found) == expected
    steps = 24_000
    for (_, start), row in found.items():
        speeds = {s: a for s, n, a in rows if at(30 * n) == start and s in places}
        at_place = {}
        for s, a in speeds.items():
            at_place.setdefault(places[s], []).append(a)
        nearest = lambda km: min(at_place, key=lambda p: abs(p - km))
        driven = sum(12 / steps / (sum(v := at_place[nearest((i + 0.5) * 12 / steps)]) / len(v)) for i in range(steps)) * 3600
        assert row.length_km == 12 and row.n_sensors == len(speeds)
        assert row.travel_time_s == pytest.approx(driven, rel=1e-3)
        assert row.route_speed == (math.inf if driven == 0 else pytest.approx(12 * 3600 / driven, rel=1e-3))


def lag_model(records, commits):
    rows, minute = {}, dt.timedelta(minutes=1)
    for group, part in {(c[0], c[3]) for c in commits}:
        mine = [c for c in commits if (c[0], c[3]) == (group, part)]
        there = [r for r in records if r[1] == part]
        times = [r[3] for r in there] + [c[5] for c in mine]
        now = min(times).replace(second=0, microsecond=0)
        while now <= max(times):
            latest = max((r[2] for r in there if r[3] < now + minute), default=None)
            done = max(((c[5], c[4]) for c in mine if c[5] < now + minute), default=None)
            if latest is not None and done is not None:
                rows[group, "t", part, now] = (latest, done[1], latest + 1 - done[1])
            now += minute
    return rows


def test_lag_is_carried_over_silent_minutes_and_days(spark):
    draw = random.Random(4)
    days = [draw.choice([0, 1, 4]) * 86_400 + draw.randrange(7200) for _ in range(60)]
    records = [("t", p, i, at(t), None, None) for p in (0, 1) for i, t in enumerate(sorted(days))]
    records += records[:5] + [("t", 2, 0, at(0), None, None)]
    commits = [(g, "m", "t", p, draw.randrange(60), at(draw.choice([0, 1, 4]) * 86_400 + draw.randrange(9000))) for g in "ab" for p in (0, 1) for _ in range(8)]
    commits += [("a", "n", "t", 0, 99, commits[0][5]), ("a", "m", "t", 7, 5, at(0))]
    found = progress.consumer_lag(spark.createDataFrame(records, tables.SENSOR_RECORDS), spark.createDataFrame(commits, tables.OFFSET_COMMITS)).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == lag_model(records, commits)
    assert len({tuple(r[:4]) for r in found}) == len(found)


def feed(spark, folder, records, commits=()):
    spark.createDataFrame(records, tables.SENSOR_RECORDS).write.parquet(f"{folder}/sensor_records.parquet")
    spark.createDataFrame(list(commits), tables.OFFSET_COMMITS).write.parquet(f"{folder}/offset_commits.parquet")
    return str(folder)


def test_second_restart_finds_nothing_to_read(spark, tmp_path):
    records = [("t", p, i, at(i), None, v) for p in (0, 1) for i, v in enumerate(["2026-05-04T06:00:00Z;1;9.5", None, "junk", "2026-05-04T06:00:01Z;2;"] * 3)]
    commits = [("a", "m", "t", 0, 4, at(3)), ("a", "m", "t", 0, 6, at(3)), ("a", "m", "t", 0, 2, at(1)), ("a", "m", "t", 0, 11, at(30)), ("b", "m", "t", 1, 12, at(2)), ("b", "m", "t", 5, 3, at(2))]
    base = feed(spark, tmp_path, records + records[:7], commits)
    commits_path, readings = f"{base}/offset_commits.parquet", f"{base}/readings"
    restart = at(10).replace(tzinfo=dt.timezone.utc)
    first = {tuple(r[:3]): tuple(r[3:]) for r in consumer.restart_and_commit(spark, base, restart).collect()}
    assert first == {("a", "t", 0): (6, 4, 10), ("b", "t", 1): (12, 0, 12), ("b", "t", 5): (3, 0, 3)}
    for _ in range(2):
        consumer.run_restart_and_commit(spark, base, commits_path, readings, restart)
        assert [tuple(r) for r in spark.read.parquet(readings).groupBy("group_id", "status").count().orderBy("status").collect()] == [("a", "empty", 1), ("a", "malformed", 2), ("a", "ok", 1)]
        assert {r.n_records for r in consumer.restart_and_commit(spark, base, restart).collect()} == {0}


def test_register_check_matches_ids_by_value(spark):
    ids = ["17", "017", "+17", " 17", "-0", "S17", "99", "0" * 50 + "17", "17", "17", "-5", ""]
    values = [f"{at(i).isoformat()}Z;{s};x" for i, s in enumerate(ids)] + [None, "junk", "2026-05-04;17", f"{at(0).isoformat()}Z"]
    records = spark.createDataFrame([("t", 0, i, at(0), None, v) for i, v in enumerate(values)], tables.SENSOR_RECORDS)
    sites = spark.createDataFrame([(s, r, None, 0.0, 1, "", at(a), b and at(b)) for s, r, a, b in
                                   [("17", "A", 1, 9), ("0", "A", 0, None), ("-5", "B", 0, 10), ("silent", "B", 0, None), ("099", "C", 0, None)]], tables.SENSOR_SITES)
    found = {r.sensor_id: tuple(r[1:]) for r in quality.register_check(records, sites).collect()}
    unregistered = lambda same, i: (None, same, 1, 0, at(i), at(i))
    assert found == {
        "17": ("A", None, 3, 2, at(0), at(9)), "-5": ("B", None, 1, 1, at(10), at(10)), "0": ("A", None, 0, 0, None, None),
        "silent": ("B", None, 0, 0, None, None), "099": ("C", None, 0, 0, None, None), "017": unregistered("17", 1), "+17": unregistered("17", 2), " 17": unregistered(None, 3),
        "-0": unregistered("0", 4), "S17": unregistered(None, 5), "99": unregistered(None, 6), "0" * 50 + "17": unregistered("17", 7), "": unregistered(None, 11),
    }


def test_failed_sends_are_kept_and_the_rest_goes_out(spark, tmp_path):
    records = spark.createDataFrame([(i, "SpeedSensor", f"line {i}", i % 2) for i in range(10)], "reading_id long, key string, value string, partition int")

    def send(part):
        if part.first().partition == 1:
            part.selectExpr("raise_error('no leader')").collect()
        part.write.parquet(f"{tmp_path}/sent")

    assert kafka.send_or_keep(records, send, f"{tmp_path}/unsent") == 1
    assert {r.reading_id for r in spark.read.parquet(f"{tmp_path}/sent").collect()} == {0, 2, 4, 6, 8}
    assert {r.reading_id for r in spark.read.parquet(f"{tmp_path}/unsent").collect()} == {1, 3, 5, 7, 9}
