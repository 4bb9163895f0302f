"""Jams joined along a route, and speed forecasts, on small made-up feeds."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from roadpace.operators import forecast, jams
from roadpace.operators.linked import linked_groups

START = dt.datetime(2026, 5, 4, 6)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def averages_of(spark, rows, size=30):
    return spark.createDataFrame([(s, at(size * n), at(size * n + size), float(a)) for s, n, a in rows], "sensor_id int, window_start timestamp, window_end timestamp, avg_speed double")


def test_long_chains_and_repeated_links_form_groups(spark):
    links = [(i, i + 1) for i in range(100)] + [(300, 200), (300, 250), (200, 300), (400, 400), (None, 5)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(101), 0), 200: 200, 250: 200, 300: 200, 400: 400}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def joined_by_hand(periods, places, reporting):
    """Every pair of jams compared, and groups merged until nothing changes."""
    def near(a, b):
        (route, x), (other, y) = places[a[0]], places[b[0]]
        between = any(places[s][0] == route and min(x, y) < places[s][1] < max(x, y) for s in reporting)
        return route == other and not between and a[1] < b[2] and b[1] < a[2]

    groups = [{p} for p in periods]
    merged = True
    while merged:
        merged = False
        for g in groups:
            for h in groups:
                if g is not h and any(near(a, b) for a in g for b in h):
                    g |= h
                    groups.remove(h)
                    merged = True
                    break
            if merged:
                break
    out = []
    for g in groups:
        first = min(g, key=lambda p: (p[1], places[p[0]][1], p[0]))
        km = [places[p[0]][1] for p in g]
        out.append((places[first[0]][0], first[0], first[1], max(p[2] for p in g), min(km), max(km), len({p[0] for p in g})))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_route_jams_equal_a_comparison_of_all_pairs(spark, seed):
    draw = random.Random(seed)
    places = {1: ("A", 0.0), 2: ("A", 3.0), 3: ("A", 3.0), 4: ("A", 5.0), 5: ("A", 9.0), 6: ("B", 1.0), 7: ("B", 2.0), 8: ("A", 4.0), 9: ("A", math.nan)}
    rows = [(s, n, draw.choice([10, 20, 90, 95, 100])) for s in places if s != 8 for n in range(60) if draw.random() < 0.7]
    averages = averages_of(spark, rows)
    sites = spark.createDataFrame([(str(s), r, km) for s, (r, km) in places.items()], "sensor_id string, route_code string, km_marker double")
    periods = [(r.sensor_id, r.jam_start, r.jam_end) for r in jams.jam_periods(averages).collect() if r.sensor_id != 9]
    found = jams.route_jams(averages, sites)
    assert sorted(map(tuple, found.collect())) == joined_by_hand(periods, places, {r[0] for r in rows} - {9})
    assert max(r.n_sensors for r in found.collect()) > 2


def test_jams_that_only_touch_stay_apart(spark):
    rows = [(s, n, 100) for s in (1, 2) for n in range(20)] + [(1, 30, 10), (1, 31, 100), (2, 31, 10), (2, 32, 100)]
    sites = spark.createDataFrame([("1", "A", 1.0), ("2", "A", 2.0)], "sensor_id string, route_code string, km_marker double")
    assert jams.route_jams(averages_of(spark, rows), sites).count() == 2


def rms(rows, column):
    return math.sqrt(sum((r.actual_speed - r[column]) ** 2 for r in rows) / len(rows))


def test_forecasts_ignore_what_comes_later(spark):
    draw = random.Random(3)
    rows = [(s, n, draw.uniform(5, 120)) for s in range(5) for n in range(40)]
    changed = [(s, n, 1.0 if n >= 30 else a) for s, n, a in rows]
    split = at(300 * 20)
    before, after = ({(r.sensor_id, r.window_start): r.predicted_speed for r in forecast.speed_forecast(averages_of(spark, x, 300), split).collect()} for x in (rows, changed))
    known = [k for k in before if k[1] <= at(300 * 30)]
    assert len(known) == 55 and all(before[k] == pytest.approx(after[k]) for k in known)


def test_forecasts_without_anything_to_learn_from(spark):
    rows = forecast.speed_forecast(averages_of(spark, [(1, 0, 50), (1, 3, 70), (1, 4, 10), (2, 1, 5)], 300), START).orderBy("window_start").collect()
    assert [(r.previous_speed, r.predicted_speed) for r in rows] == [(50, 50), (70, 60)]
    assert forecast.speed_forecast(averages_of(spark, []), F.lit(START)).count() == 0
