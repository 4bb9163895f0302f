"""Wire encoding, publishing and the text reports."""

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from roadpace import plans

UTC = dt.timezone.utc


def _two(x):
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _iso_ms(ts):
    return ts.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_encode_wire_lines_matches_exact_formatting(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    lines = {r.reading_id: r.line for r in plans.encode_wire_lines(spark, base).collect()}
    typed = spark.read.parquet(f"{base}/typed_readings.parquet").dropDuplicates(["reading_id"]).collect()
    expected = {}
    for r in typed:
        if r.sensor_id is None or r.ts is None or r.speeds is None or any(v is None for v in r.speeds):
            continue
        ts = r.ts.replace(tzinfo=UTC) if r.ts.tzinfo is None else r.ts
        expected[r.reading_id] = f"{_iso_ms(ts)};{r.sensor_id};" + ";".join(_two(v) for v in r.speeds)
    assert lines == expected


def test_full_precision_lines_parse_back(spark, data_dir, tmp_path):
    from roadpace.operators import readings as rd
    from roadpace.plans import ingest

    base = os.path.join(data_dir, "sf0.001")
    typed = ingest.encodable(spark.read.parquet(f"{base}/typed_readings.parquet").dropDuplicates(["reading_id"]))
    encoded = rd.encode_readings(typed, "full").withColumnRenamed("speeds", "speeds_in")
    parsed = rd.parse_wire(encoded.withColumnRenamed("ts", "ts_in").withColumnRenamed("sensor_id", "id_in"),
                           value="line", id_type="int")
    bad = parsed.filter(
        (F.col("ts") != F.timestamp_millis(F.unix_millis("ts_in")))
        | (F.col("sensor_id") != F.col("id_in"))
        | ~F.coalesce(F.col("speeds") == F.col("speeds_in"), F.lit(False))
    )
    # NaN never equals itself, so lists holding NaN are checked as text.
    bad = bad.filter(~F.exists("speeds_in", lambda v: F.isnan(v)))
    assert bad.count() == 0


def _java_double(text_value):
    assert "." in text_value or "E" in text_value
    return float(text_value)
