"""Reading-level operators: parse, stamp, validate, explode, convert, encode.

All are stateless narrow transformations, so each works unchanged on a batch
DataFrame or a streaming one and fuses into the surrounding stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text, timecols, wire

KMH_PER_MS = 3.6

# Reject reasons, in the order they are tested.
REASON_NULL_VALUE = "null_value"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_INSTANT = "bad_instant"
REASON_BAD_ID = "bad_id"
REASON_BAD_SPEED = "bad_speed"


def parse_wire(df: DataFrame, value: str = "value", id_type: str = "string",
               trim_trailing: bool = False) -> DataFrame:
    """Add ``ts``, ``sensor_id``, ``speeds`` (m/s), ``status`` and ``reason``.

    ``status`` is the first of ``malformed``, ``empty``, ``non_positive``,
    ``ok`` that applies; ``reason`` says why a line is malformed.  With
    ``id_type="int"`` the id must be a sign and ASCII digits within 32 bits,
    so ``017`` and ``17`` merge.  ``trim_trailing`` drops trailing ';' first,
    as a splitter that discards trailing empty fields would.
    """
    line = F.col(value)
    if trim_trailing:
        line = wire.trim_trailing_separators(line)
    parsed = df.withColumns({"_fields": wire.split_fields(line), "_part": wire.speed_part(line)})
    f = F.col("_fields")
    id_text = F.get(f, 1)
    sensor = wire.int_id(id_text) if id_type == "int" else id_text
    parsed = parsed.withColumns({
        "_ts": wire.parse_instant(F.get(f, 0)),
        "_id": sensor,
        "_speeds_ok": wire.speed_list_ok(F.col("_part")),
    })
    reason = (
        F.when(F.col(value).isNull(), F.lit(REASON_NULL_VALUE))
        .when(F.size(f) < 2, F.lit(REASON_TOO_FEW_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(REASON_BAD_INSTANT))
    )
    if id_type == "int":
        reason = reason.when(F.col("_id").isNull(), F.lit(REASON_BAD_ID))
    reason = reason.when(~F.col("_speeds_ok"), F.lit(REASON_BAD_SPEED))
    parsed = parsed.withColumn("reason", reason)
    malformed = F.col("reason").isNotNull()
    # Validated text only: one array cast, no per-element expression.
    parsed = parsed.withColumn("_speeds", F.when(~malformed, wire.speed_texts(F.col("_part")).cast("array<double>")))
    status = (
        F.when(malformed, F.lit(wire.STATUS_MALFORMED))
        .when(F.size("_speeds") == 0, F.lit(wire.STATUS_EMPTY))
        .when(wire.any_non_positive_dense(F.col("_speeds")), F.lit(wire.STATUS_NON_POSITIVE))
        .otherwise(F.lit(wire.STATUS_OK))
    )
    parsed = parsed.withColumns({
        "_out_ts": F.when(~malformed, F.col("_ts")),
        "_out_id": F.when(~malformed, F.col("_id")),
        "_out_speeds": F.col("_speeds"),
        "_out_status": status,
    })
    # The parsed columns leave through a one-row generator.  Filters on them
    # (including the not-null filters Catalyst infers from join keys) then
    # stay above it instead of being pushed below the parse, where they would
    # inline the whole parse expression and evaluate it again per row.
    packed = F.array(F.struct(
        F.col("_out_ts").alias("ts"), F.col("_out_id").alias("sensor_id"), F.col("_out_speeds").alias("speeds"),
        F.col("_out_status").alias("status"), F.col("reason").alias("reason"),
    ))
    return parsed.select(*[c for c in df.columns if c not in ("ts", "sensor_id", "speeds", "status", "reason")],
                         F.inline(packed))


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, as a generator rather than a Filter.

    A Filter over parsed columns is pushed below the parse and inlines the
    whole parse expression into its condition; a generator keeps the parse
    computed once per row.
    """
    rows = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(rows))


def as_readings(df: DataFrame, ts: str = "ts", sensor_id: str = "sensor_id", speeds: str = "speeds",
                seq: str | None = None, id_type: str = "int") -> DataFrame:
    """Adapt any batch or streaming table of already typed readings to the
    reading layout ``(seq, ts, sensor_id, speeds)`` without parsing text."""
    cols = [
        F.col(ts).cast("timestamp").alias("ts"),
        F.col(sensor_id).cast("int" if id_type == "int" else "string").alias("sensor_id"),
        F.col(speeds).cast("array<double>").alias("speeds"),
    ]
    if seq is not None:
        cols.insert(0, F.col(seq).cast("long").alias("seq"))
    return df.select(*cols)


def clean_file_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Strip a leading byte-order mark and a trailing carriage return, then drop
    blank lines and ``#`` comments."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col(line), "^\uFEFF", ""), r"\r\z", "")
    return (
        lines.withColumn(line, cleaned)
        .filter(~F.col(line).rlike(r"^\s*$") & ~F.col(line).startswith("#"))
    )


def event_time(value: Column) -> Column:
    """Event time carried in the first field of a wire line (the whole value if
    it has no ';'); null when that text is not an ISO-8601 UTC instant."""
    return wire.parse_instant(F.substring_index(value, ";", 1))


def assign_event_time(records: DataFrame) -> DataFrame:
    """Stamp records with their own event time, not the broker's, and the lag."""
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("record_ts"),
        event_time(F.col("value")).alias("event_ts"),
    ).withColumn("lag_ms", timecols.lag_ms(F.col("record_ts"), F.col("event_ts")))


def typed_status(readings: DataFrame) -> DataFrame:
    """Status of already typed readings, first match: ``malformed`` (null id, time
    or list, or a null speed), ``empty``, ``non_positive``, ``ok``."""
    speeds = F.col("speeds")
    status = (
        F.when(
            F.col("sensor_id").isNull() | F.col("ts").isNull() | speeds.isNull()
            | F.exists(speeds, lambda v: v.isNull()),
            F.lit(wire.STATUS_MALFORMED),
        )
        .when(F.size(speeds) == 0, F.lit(wire.STATUS_EMPTY))
        .when(wire.any_non_positive(speeds), F.lit(wire.STATUS_NON_POSITIVE))
        .otherwise(F.lit(wire.STATUS_OK))
    )
    return readings.withColumn("status", status)


def is_valid_typed(readings_id: str = "sensor_id", ts: str = "ts", speeds: str = "speeds") -> Column:
    """Typed reading usable for averages: id and time present, every speed > 0."""
    return F.col(readings_id).isNotNull() & F.col(ts).isNotNull() & wire.all_positive(F.col(speeds))


def valid_typed(readings: DataFrame) -> DataFrame:
    """Typed readings usable for averages (see :func:`is_valid_typed`)."""
    return readings.filter(is_valid_typed())


def drop_empty(readings: DataFrame) -> DataFrame:
    """Keep readings whose speed list is non-null with at least one element."""
    return readings.filter(F.col("speeds").isNotNull() & (F.size("speeds") > 0))


def keep_all_positive(readings: DataFrame) -> DataFrame:
    """Keep a reading only if it has speeds and every one is above zero.

    One bad speed drops the whole reading and zero counts as bad, so a standing
    vehicle is never seen.  NaN is bad; +Infinity is kept.
    """
    return readings.filter(wire.all_positive(F.col("speeds")))


def explode_speeds(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per speed with its 0-based ``pos``; duplicates and odd values kept,
    null or empty lists give no rows."""
    keep = keep if keep is not None else [c for c in readings.columns if c != "speeds"]
    return readings.select(*keep, F.posexplode("speeds").alias("pos", "speed"))


def to_kmh(speed: Column) -> Column:
    """A speed in m/s as km/h."""
    return speed * F.lit(KMH_PER_MS)


def speeds_to_kmh(speeds: Column) -> Column:
    """Each speed of a list times 3.6; null stays null, order and length kept."""
    return F.transform(speeds, lambda v: v * F.lit(KMH_PER_MS))


def encode_readings(readings: DataFrame, decimals: int | str = 2, id_col: str = "sensor_id") -> DataFrame:
    """Add ``line`` in the wire format: millisecond instant, id, speeds.

    ``decimals=2`` writes each speed with two decimals, rounded half-up from the
    double's exact value; ``"full"`` writes the JVM's round-tripping text.  An
    empty list leaves the line ending in ';'.
    """
    if decimals == 2:
        render = text.two_decimals
    elif decimals == "full":
        render = text.double_text
    else:
        raise ValueError("decimals must be 2 or 'full'")
    speeds = F.array_join(F.transform("speeds", render), ";")
    line = F.concat(text.iso_millis(F.col("ts")), F.lit(";"), F.col(id_col).cast("string"), F.lit(";"), speeds)
    return readings.withColumn("line", line)


def merged_feeds(**feeds: DataFrame) -> DataFrame:
    """One row for each different reading in ``feeds`` (``sensor_id``, ``ts``, ``speeds``), with how many rows of each it stands for, as ``n_`` and the feed's name.

    Readings are the same if their sensor, their time to the millisecond and their speeds in order are equal.
    """
    key = ["sensor_id", timecols.truncate_ms(F.col("ts")).alias("ts"), "speeds"]
    each = None
    for name, feed in feeds.items():
        rows = feed.select(*key, F.lit(name).alias("_feed"))
        each = rows if each is None else each.unionByName(rows)
    return each.groupBy("sensor_id", "ts", "speeds").agg(*[F.count(F.when(F.col("_feed") == name, 1)).alias(f"n_{name}") for name in feeds])
