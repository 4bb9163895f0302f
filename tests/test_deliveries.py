"""Records that polls return, and what reaches the driver on the way."""

from roadpace.operators import delays
from roadpace.operators import polls as pl


def _polls(spark, ranges):
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(ranges)], "poll_id long, first_offset long, last_offset long")
    return rows.selectExpr("poll_id", "'g' AS group_id", "'m' AS member_id", "timestamp_seconds(poll_id) AS polled_at", "'t' AS topic", "0 AS partition",
                           "first_offset", "last_offset")


def _records(spark, n):
    return spark.range(n).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp", "'2026-05-04T10:00:00Z;' || id AS value")


def _broadcasts(df):
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def test_each_poll_gets_the_records_in_its_range(spark):
    ranges = [(0, 0), (1, 200), (63, 64), (64, 127), (150, 149), (192, 191), (290, 310)]
    records = _records(spark, 300)
    found = pl.deliveries(_polls(spark, ranges), pl.by_offset_block(records.union(records)).distinct())
    assert _broadcasts(found) == 0
    want = [(i, o, f"2026-05-04T10:00:00Z;{o}") for i, (first, last) in enumerate(ranges) for o in range(first, min(last, 299) + 1)]
    assert sorted(map(tuple, found.select("poll_id", "offset", "value").collect())) == want


def test_delays_broadcast_partitions_but_not_offsets(spark):
    found = delays.delivery_delay(_records(spark, 100), _polls(spark, [(0, 9), (5, 49)]))
    assert _broadcasts(found) == 1
    assert sum(r.n_undelivered for r in found.collect()) == 50
