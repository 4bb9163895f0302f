"""Jobs that write their tables agree with the query results."""

import json
import os

import pytest
from pyspark.sql import functions as F

import compare
from roadpace import plans
from roadpace.operators import polls
from roadpace.plans import consumer, ingest, reports
from roadpace.sources import tables
from roadpace.sources.files import read_line_files


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same(a, b):
    cols = a.columns
    problems = compare.compare(compare.spark_rows(a), compare.spark_rows(b.select(*cols)), cols)
    assert not problems, problems


def test_route_report_job_writes_its_three_tables(spark, base, tmp_path):
    out = str(tmp_path / "report")
    reports.run_route_speed_report(spark, base, out)
    same(spark.read.parquet(f"{out}/route_averages"), plans.route_speed_report(spark, base))
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in rejects.select("reason").distinct().collect()} >= {"bad_instant", "skew"}
    assert spark.read.parquet(f"{out}/sensor_averages").count() > 0


@pytest.mark.parametrize("name", ["typed_route_speed_report", "route_speed_report_by_route"])
def test_reports_write_sensor_averages_beside_the_route(spark, base, tmp_path, name):
    getattr(reports, f"run_{name}")(spark, base, str(tmp_path))
    same(spark.read.parquet(str(tmp_path / "route_averages")), getattr(plans, name)(spark, base))
    assert {"window_start", "sensor_id", "avg_speed"} <= set(spark.read.parquet(str(tmp_path / "sensor_averages")).columns)


def test_landing_splits_readings_and_rejects(spark, base, tmp_path):
    out = str(tmp_path / "landed")
    ingest.land_sensor_records(spark, base, out)
    good = spark.read.parquet(f"{out}/readings")
    bad = spark.read.parquet(f"{out}/rejects")
    total = plans.ingest_sensor_records(spark, base)
    assert good.count() + bad.count() == total.count()
    assert good.filter(F.col("status") == "malformed").count() == 0
    assert bad.filter(F.col("value").isNull()).count() == total.filter(F.col("status") == "malformed").filter(
        F.col("ts").isNull()).join(bad, ["topic", "partition", "offset"]).filter(F.col("value").isNull()).count()


def test_quarantine_and_skew_can_fail_the_job(spark, base, tmp_path):
    ingest.run_quarantine(spark, base, str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "q")).count() == plans.quarantine_malformed(spark, base).count()
    with pytest.raises(Exception, match="malformed record"):
        ingest.run_quarantine(spark, base, str(tmp_path / "q2"), on_error="fail")
    with pytest.raises(Exception, match="too far behind"):
        ingest.run_skew_check(spark, base, str(tmp_path / "s"), on_error="fail")


def test_text_files_read_back_with_paths_and_line_numbers(spark, base, tmp_path):
    """The line_files table written out as real files, then read and reported."""
    rows = tables.distinct_lines(tables.read_table(spark, base, "line_files")).collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_path, {})[r.line_no] = r.line
    root = tmp_path / "landing"
    for path, lines in files.items():
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        numbers = sorted(lines)
        assert numbers == list(range(1, len(numbers) + 1))
        target.write_text("\n".join(lines[n] for n in numbers) + "\n", encoding="utf-8", newline="")
    back = read_line_files(spark, str(root)).collect()
    got = {(r.file_path.split(str(root) + "/", 1)[1], r.line_no, r.line.lstrip("\ufeff")) for r in back}
    # The text reader drops a leading byte-order mark, which landing removes anyway.
    assert got == {(p, n, line.lstrip("\ufeff")) for p, ls in files.items() for n, line in ls.items()}
    out = str(tmp_path / "file_report")
    reports.run_file_route_speed_report(spark, str(root), out)
    same(spark.read.parquet(f"{out}/route_averages"), plans.file_route_speed_report(spark, base))


def test_replay_job_and_resume_offsets(spark, base, tmp_path):
    out = str(tmp_path / "replay")
    consumer.run_replay_route_report(spark, base, out)
    same(spark.read.parquet(f"{out}/route_averages"), plans.replay_route_report(spark, base))
    offsets = json.loads(consumer.kafka_starting_offsets(spark, base, "speed-readings"))
    resumed = plans.resume_after_stop(spark, base)
    firsts = {r.partition: r.first for r in resumed.groupBy("partition").agg(F.min("offset").alias("first")).collect()}
    for partition, first in firsts.items():
        assert offsets["speed-readings"][str(partition)] <= first
    partitions = tables.read_table(spark, base, "sensor_records").filter("topic = 'speed-readings'").select("partition").distinct()
    assert set(offsets["speed-readings"]) == {str(r.partition) for r in partitions.collect()}


def test_a_restarted_group_commits_what_it_has_read(spark, base, tmp_path):
    # As if the group had stopped half-way.
    feed = str(tmp_path / "feed")
    tables.read_table(spark, base, "sensor_records").write.parquet(f"{feed}/sensor_records.parquet")
    half = F.floor(F.col("committed_offset") / 2)
    tables.read_table(spark, base, "offset_commits").withColumn("committed_offset", half).write.parquet(f"{feed}/offset_commits.parquet")
    consumer.run_resume_after_stop(spark, feed, str(tmp_path))
    commits = spark.read.parquet(str(tmp_path / "commits"))
    assert commits.columns == tables.OFFSET_COMMITS.fieldNames() and commits.count() > 0
    given = tables.read_table(spark, feed, "offset_commits").union(commits)
    assert polls.records_to_resume(spark.read.parquet(str(tmp_path / "records")), given, consumer.EVENT_GROUP).count() == 0
