"""Streams give the same final rows whatever the batch split, and resume after a
stop without losing or repeating rows."""

import os

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
import pytest

import compare
from roadpace.streaming import jobs

ARRIVAL = {"typed_readings": ["arrived_at", "reading_id"], "sensor_records": ["timestamp", "partition", "offset"],
           "line_files": ["file_path", "line_no"]}


def split_table(base, name, folder, pieces):
    """Write the table as ``pieces`` files in arrival order; each file's first row
    is repeated at the end of the previous file to cross a batch boundary."""
    table = pq.read_table(os.path.join(base, f"{name}.parquet"))
    order = [(c, "ascending") for c in ARRIVAL[name]]
    table = table.sort_by(order)
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    paths = []
    for i in range(pieces):
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i + 1 < pieces and bounds[i + 1] < n:
            nxt = table.slice(bounds[i + 1], 1)
            part = pa.concat_tables([part, nxt])
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        paths.append((path, part))
    return paths


def stage(paths, upto):
    """Write the first ``upto`` files; the file source picks files up in order
    of modification time, so each file gets a distinct, increasing one."""
    import time

    start = int(time.time()) - 3600
    for i, (path, part) in enumerate(paths[:upto]):
        if not os.path.exists(path):
            pq.write_table(part, path)
            os.utime(path, (start + i, start + i))


CASES = [
    ("stream_tumbling_average", "typed_readings", True),
    ("stream_route_average", "typed_readings", True),
    ("stream_rolling_average", "typed_readings", True),
    ("stream_speed_change_alerts", "typed_readings", True),
    ("route_speed_report_stream", "sensor_records", True),
    ("windowed_speed_lists_stream", "sensor_records", True),
    ("traffic_jam_monitor_stream", "sensor_records", True),
    ("ingest_sensor_records_stream", "sensor_records", False),
    ("ingest_line_files_stream", "line_files", False),
]


@pytest.mark.parametrize("name,table,finishes", CASES, ids=[c[0] for c in CASES])
def test_split_and_restart_match_duckdb_sql(spark, data_dir, tmp_path, name, table, finishes):
    base = os.path.join(data_dir, "sf0.001")
    src = tmp_path / "in"
    src.mkdir()
    paths = split_table(base, table, str(src), 4)
    folder = str(tmp_path / "job")
    job = getattr(jobs, name)
    stage(paths, 2)
    if finishes:
        job(spark, str(src), folder=folder, max_files=1, finish=False)
    else:
        job(spark, str(src), folder=folder, max_files=1)
    stage(paths, 4)
    result = job(spark, str(src), folder=folder, max_files=1)
    sql = getattr(jobs, name.upper() + "_SQL")
    con = compare.duck(base)
    problems = compare.compare(compare.spark_rows(result), compare.duck_rows(con, sql, result.columns), result.columns)
    assert not problems, problems


def test_buffered_stream_flushes_each_route_poll_by_poll(spark, tmp_path):
    """Each file is one poll.  A route's readings form one buffer, which is flushed after the poll with which it
    spans 30 s, into anchored open windows; those of unregistered sensors are buffered too, and a restart loses none."""
    import datetime as dt
    import random
    from collections import defaultdict

    import pytest

    from roadpace.sources import tables
    from roadpace.streaming.buffered import stream_buffered_average

    start, draw = dt.datetime(2026, 5, 4, 6), random.Random(8)
    routes = {"1": "A", "2": "A", "3": "B"}
    spark.createDataFrame([(s, r, "N", 0.0, 1, "", start, None) for s, r in routes.items()], tables.SENSOR_SITES).write.parquet(f"{tmp_path}/in/sensor_sites.parquet")
    polls = [[(n * 100 + i, n * 20_000 + draw.randrange(20_000), draw.choice("1234"), [draw.randrange(1, 40) for _ in range(draw.randrange(1, 4))]) for i in range(12)] for n in range(8)]
    buffers, flushes, want = defaultdict(list), defaultdict(int), {}
    for n, poll in enumerate(polls):
        for _, ms, sensor, speeds in poll:
            buffers[routes.get(sensor, "")].append((ms, sensor, speeds))
        for route, buffer in buffers.items():
            if buffer and max(r[0] for r in buffer) >= buffer[0][0] + 30_000:
                flushes[route] += 1
                first, last = min(r[0] for r in buffer), max(r[0] for r in buffer)
                sums = defaultdict(list)
                for ms, sensor, speeds in buffer:
                    k, rest = divmod(ms - first, 30_000)
                    if rest and k * 30_000 < last - first:
                        sums[k, sensor].extend(3.6 * v for v in speeds)
                want.update({(route, flushes[route], start + dt.timedelta(milliseconds=first + 30_000 * k), sensor): (pytest.approx(sum(v) / len(v)), len(v)) for (k, sensor), v in sums.items()})
                buffer.clear()
    assert len(flushes) == 3 and min(flushes.values()) > 1

    for part in (polls[:5], polls[5:]):
        for poll in part:
            n = polls.index(poll)
            rows = [("speed-readings", 0, at, start + dt.timedelta(seconds=at), None, f"{(start + dt.timedelta(milliseconds=ms)).isoformat()}Z;{sensor};{';'.join(map(str, speeds))}") for at, ms, sensor, speeds in poll]
            spark.createDataFrame(rows + rows[:2], tables.SENSOR_RECORDS).coalesce(1).write.parquet(f"{tmp_path}/new{n}")
            written = next((tmp_path / f"new{n}").glob("part-*"))
            os.utime(written, (1_700_000_000 + n * 10,) * 2)
            written.rename(tmp_path / "in" / f"sensor_records{n}.parquet")
        got = stream_buffered_average(spark, f"{tmp_path}/in", folder=f"{tmp_path}/job", max_files=1).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == want and len(got) == len(want)


def test_start_resumes_without_repeating_rows(spark, data_dir, tmp_path):
    """A parsed record stream written with ``start`` twice over growing input
    holds each record exactly once."""
    from roadpace.operators import readings as rd
    from roadpace.streaming.runner import start, stream_table

    base = os.path.join(data_dir, "sf0.001")
    src = tmp_path / "in"
    src.mkdir()
    paths = split_table(base, "sensor_records", str(src), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stage(paths, 1)
    start(rd.parse_wire(stream_table(spark, str(src), "sensor_records")), out, ck, wait=True)
    stage(paths, 3)
    start(rd.parse_wire(stream_table(spark, str(src), "sensor_records")), out, ck, wait=True)
    written = spark.read.parquet(out)
    expected = sum(part.num_rows for _, part in paths)
    assert written.count() == expected


def test_rows_behind_the_newest_ones_are_kept(spark, data_dir, tmp_path):
    """Each broker partition in two files, the newer half first: nothing is lost or repeated across a restart."""
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "sensor_records.parquet")).sort_by([("timestamp", "descending")])
    src = tmp_path / "in"
    src.mkdir()
    half = table.num_rows // 2
    parts = [t.filter(pa.compute.equal(t["partition"], p)) for t in (table.slice(0, half), table.slice(half)) for p in pa.compute.unique(table["partition"]).to_pylist()]
    paths = [(str(src / f"sensor_records-{i}.parquet"), part) for i, part in enumerate(parts)]
    folder = str(tmp_path / "job")
    for upto in (len(paths) // 2, len(paths)):
        stage(paths, upto)
        got = jobs.ingest_sensor_records_stream(spark, str(src), folder=folder, max_files=1)
    keys = [(r.topic, r.partition, r.offset) for r in got.select("topic", "partition", "offset").collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(zip(*(table[c].to_pylist() for c in ("topic", "partition", "offset"))))


def test_resuming_a_finished_stream_repeats_no_window(spark, data_dir, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    paths = split_table(os.path.join(data_dir, "sf0.001"), "typed_readings", str(src), 3)
    for upto, finish in ((1, True), (2, False), (3, True)):
        stage(paths, upto)
        rows = jobs.stream_tumbling_average(spark, str(src), folder=str(tmp_path / "job"), max_files=1, finish=finish).collect()
        keys = [(r.window_start, r.sensor_id) for r in rows]
        assert keys and len(keys) == len(set(keys))
