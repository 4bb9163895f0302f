"""Small hand-built scenarios: single operators on a few readings each."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from roadpace.operators import readings as rd
from roadpace.operators import windows as win

UTC = dt.timezone.utc
T0 = dt.datetime(2031, 6, 9, tzinfo=UTC)


def readings_df(spark, rows):
    """rows: (seconds after T0, sensor id, speeds in m/s); seq is the arrival order."""
    data = [(i, T0 + dt.timedelta(seconds=t), sensor, [float(v) for v in speeds]) for i, (t, sensor, speeds) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, ts timestamp, sensor_id int, speeds array<double>")


def samples_of(df):
    valid = rd.keep_all_positive(df)
    return rd.explode_speeds(valid, ["seq", "ts", "sensor_id"]).withColumn("speed", rd.to_kmh(F.col("speed")))


# Made-up broker values: sensor 41 reports twice in one window and once in the next,
# sensor 52 once with a speed that isn't positive and once without speeds.
ROAD_FEED = [
    "2031-06-09T08:00:05.250Z;41;25.5",
    "2031-06-09T08:00:11Z;52;14.0;0",
    "2031-06-09T08:00:29.999Z;41;18.5;22",
    "2031-06-09T08:00:30Z;52;",
    "2031-06-09T08:00:41Z;41;9.25;10.75",
]


def road_feed(spark):
    return spark.createDataFrame(list(enumerate(ROAD_FEED)), "seq long, value string")


def test_each_record_gets_its_status(spark):
    parsed = rd.parse_wire(road_feed(spark)).orderBy("seq").collect()
    assert [r.status for r in parsed] == ["ok", "non_positive", "ok", "empty", "ok"]
    assert parsed[0].ts == dt.datetime(2031, 6, 9, 8, 0, 5, 250_000)


def test_explode_validates_nothing(spark):
    samples = rd.explode_speeds(rd.parse_wire(road_feed(spark)).select("sensor_id", "speeds"), ["sensor_id"])
    assert sorted((r.sensor_id, r.speed) for r in samples.collect()) == [
        ("41", 9.25), ("41", 10.75), ("41", 18.5), ("41", 22.0), ("41", 25.5), ("52", 0.0), ("52", 14.0)]


def test_windows_of_the_road_feed(spark):
    samples = win.reading_samples(rd.parse_wire(road_feed(spark), trim_trailing=True), ["ts", "sensor_id"])
    got = {r.window_start: r.avg_speed for r in win.tumbling_average(samples).collect()}
    start = dt.datetime(2031, 6, 9, 8)
    expected = {start: 3.6 * (25.5 + 18.5 + 22) / 3, start + dt.timedelta(seconds=30): 3.6 * (9.25 + 10.75) / 2}
    assert got.keys() == expected.keys() and all(math.isclose(got[k], v) for k, v in expected.items())
    assert {r.window_start: r.n_sensors for r in win.route_average(win.tumbling_average(samples)).collect()} == dict.fromkeys(expected, 1)


def test_a_very_long_list_of_speeds(spark):
    stamp = "2031-06-09T08:00:00Z;41;"
    lines = [(0, stamp + ";".join(["12.5"] * 50_000)), (1, stamp + ";".join(["12.5"] * 50_000) + ";x")]
    parsed = rd.parse_wire(spark.createDataFrame(lines, "seq long, value string")).orderBy("seq")
    assert [r.status for r in parsed.select("status").collect()] == ["ok", "malformed"]


def test_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("a;b\r",), ("a;b\r\r",)], "line string")
    assert sorted(r.line for r in rd.clean_file_lines(lines).collect()) == ["a;b", "a;b\r"]


# Made-up wire lines covering each way a line can be odd; "T" stands for a valid instant.
@pytest.mark.parametrize("line,status,int_status", [
    ("T;1;1.0;2.0", "ok", "ok"),
    ("T;1;", "empty", "empty"),
    ("T;1", "empty", "empty"),
    ("T;1;-1;2", "non_positive", "non_positive"),
    ("T;1;0.00", "non_positive", "non_positive"),
    ("T;1;NaN", "non_positive", "non_positive"),
    ("T;1;1.0;", "malformed", "malformed"),
    ("T;1;;1.0", "malformed", "malformed"),
    ("T;1;abc", "malformed", "malformed"),
    ("T;1;-1;abc", "malformed", "malformed"),
    ("T;x;1.0", "ok", "malformed"),
    ("bad;1;1.0", "malformed", "malformed"),
    ("bad;1;-1", "malformed", "malformed"),
    ("T;017;Infinity", "ok", "ok"),
    ("T; 17;1", "ok", "malformed"),
    ("T;2147483648;1", "ok", "malformed"),
    ("2031-06-09T00:00:00Z;1;12,5", "malformed", "malformed"),
    ("2031-02-30T00:00:00Z;1;1", "malformed", "malformed"),
    ("2031-06-09 00:00:00;1;1", "malformed", "malformed"),
    ("2031-06-09;1;1", "malformed", "malformed"),
    ("2031-06-09T00:00;1;1", "malformed", "malformed"),
])
def test_odd_lines(spark, line, status, int_status):
    value = line.replace("T;", "2031-06-09T00:00:00.123456789Z;", 1) if line.startswith("T;") else line
    df = spark.createDataFrame([(value,)], "value string")
    assert rd.parse_wire(df).first().status == status
    assert rd.parse_wire(df, id_type="int").first().status == int_status


def test_trim_trailing_accepts_a_trailing_separator(spark):
    df = spark.createDataFrame([("2031-06-09T00:00:00.5Z;1;1.0;",)], "value string")
    row = rd.parse_wire(df, trim_trailing=True).first()
    assert row.status == "ok" and row.speeds == [1.0]
    assert row.ts == dt.datetime(2031, 6, 9, 0, 0, 0, 500000)


def test_nanosecond_instants_truncate_to_microseconds(spark):
    df = spark.createDataFrame([("2031-06-09T00:00:00.123456789Z;1;1",)], "value string")
    assert rd.parse_wire(df).first().ts == dt.datetime(2031, 6, 9, 0, 0, 0, 123456)


def expected_rolling(rows):
    """Sample by sample: the mean of a sensor's speeds in km/h over the last 30 s, and the range of these means."""
    means, out = [], []
    seen = [(t, sensor, 3.6 * v) for t, sensor, speeds in rows if speeds and min(speeds) > 0 for v in speeds]
    for i, (t, sensor, _) in enumerate(seen):
        recent = [v for u, s, v in seen[: i + 1] if s == sensor and t - u < 30]
        means.append((t, sensor, sum(recent) / len(recent)))
        near = [m for u, s, m in means if s == sensor and t - u < 30]
        out.append((sensor, means[-1][2], max(near) - min(near)))
    return out


# Made-up traffic: what each sensor sees, as (second, sensor, speeds in m/s).
TRAFFIC = {
    "a queue builds up and dissolves": [(4 * i, 41, [24 - abs(12 - i) % 13 * 1.5, 23]) for i in range(25)],
    "one slow lorry leaves the window": [(0, 41, [7.5]), (12.5, 41, [26, 27]), (29.999, 41, [25]), (30, 41, [25]), (42.5, 41, [24])],
    "two sensors, one of them jammed": [(3 * i, 41 + 11 * (i % 2), [21.5 if i % 2 else 30 - 2 * i]) for i in range(14)],
    "readings without use in between": [(5 * i, 41, [[16.5, 17], [], [-3, 18], [0]][i % 4]) for i in range(16)],
}


BOUNDARY = [(0, 1, [10]), (10, 1, [20]), (20, 2, [5]), (30, 1, [30]), (95, 1, [10])]


def w(seconds):
    return dt.datetime(2031, 6, 9) + dt.timedelta(seconds=seconds)


def test_tumbling_and_route_boundaries(spark):
    s = samples_of(readings_df(spark, BOUNDARY))
    sensors = {(r.window_start, r.sensor_id): round(r.avg_speed, 6) for r in win.tumbling_average(s).collect()}
    assert sensors == {(w(0), 1): 54.0, (w(0), 2): 18.0, (w(30), 1): 108.0, (w(90), 1): 36.0}
    route = {r.window_start: round(r.route_avg, 6) for r in win.route_average(win.tumbling_average(s)).collect()}
    assert route == {w(0): 36.0, w(30): 108.0, w(90): 36.0}


def test_anchored_open_windows_and_dense_route(spark):
    s = samples_of(readings_df(spark, BOUNDARY))
    bounds = win.time_bounds(s)
    anchored = win.anchored_average(s, bounds)
    got = {(r.window_start, r.sensor_id): round(r.avg_speed, 6) for r in anchored.collect()}
    assert got == {(w(0), 1): 72.0, (w(0), 2): 18.0, (w(90), 1): 36.0}
    dense = {r.window_start: (round(r.route_avg, 6), r.n_sensors) for r in win.dense_route_average(anchored, bounds).collect()}
    assert dense == {w(0): (45.0, 2), w(30): (0.0, 0), w(60): (0.0, 0), w(90): (36.0, 1)}
    left = {(r.window_start, r.sensor_id) for r in win.anchored_average(s, bounds, closed="left").collect()}
    assert (w(0), 1) in left and (w(30), 1) in left


def test_as_readings_adapts_typed_tables(spark):
    df = spark.createDataFrame([(5, T0, "17", [1, 2])], "n long, at timestamp, sid string, v array<int>")
    row = rd.as_readings(df, ts="at", sensor_id="sid", speeds="v", seq="n").first()
    assert (row.seq, row.sensor_id, row.speeds) == (5, 17, [1.0, 2.0])
