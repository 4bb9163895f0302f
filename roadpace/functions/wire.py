"""Column expressions for the sensor wire format.

A wire line is ``<ISO instant>;<sensor id>;<speed>;<speed>;...`` with speeds in
m/s.  Everything here is a plain Catalyst expression (``split``, ``rlike``,
``try_cast`` and higher-order array functions), so parsing runs inside the
JVM, batch or streaming, with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 UTC instant: date, 'T', time with seconds, optional 1-9 digit
# fraction, 'Z'.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

# A decimal number as the JVM's double parser reads it: optional sign, digits
# with an optional point (or a point and digits), optional exponent; NaN and
# Infinity are numbers too.
NUMBER = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
DECIMAL_NUMBER = rf"^{NUMBER}\z"

# The speed part of a line (everything after the second ';'): empty, or
# numbers separated by ';'.  ``\z`` is the very end: ``$`` would also accept
# a trailing line terminator.
# The repeated group is possessive: it never goes back, so a long list needs no deep stack.
SPEED_LIST = rf"^(?:{NUMBER}(?:;{NUMBER})*+)?\z"

# An integer sensor id: optional sign and ASCII digits (range is checked apart).
INT_ID = r"^[+-]?[0-9]+\z"

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_NON_POSITIVE = "non_positive"
STATUS_MALFORMED = "malformed"


def parse_instant(text: Column) -> Column:
    """ISO-8601 UTC instant text -> timestamp, finer than microseconds truncated.

    Null when the text is not such an instant, including impossible dates and
    times.  The pattern check fixes the layout, so the seconds part is a
    19-character prefix, read by a cast with an explicit ``Z`` (independent of
    the session time zone), and the fraction digits sit between position 21
    and the final ``Z``.
    """
    seconds = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    digits = F.substring(text, 21, F.length(text) - 21)
    micros = F.when(F.length(text) > 20, F.rpad(F.substring(digits, 1, 6), 6, "0").try_cast("long")).otherwise(F.lit(0))
    return F.when(text.rlike(ISO_INSTANT), F.timestamp_micros(F.unix_micros(seconds) + micros))


def trim_trailing_separators(line: Column) -> Column:
    """Drop trailing ';' as a splitter that discards trailing empty fields does."""
    return F.regexp_replace(line, ";+$", "")


def split_fields(line: Column) -> Column:
    """All ';'-separated fields, trailing empty ones kept."""
    return F.split(line, ";", -1)


def speed_part(line: Column) -> Column:
    """Text after the second ';' ("" when there is none, or only an empty field)."""
    return F.regexp_extract(line, r"(?s)^[^;]*;[^;]*;(.*)\z", 1)


def speed_list_ok(part: Column) -> Column:
    """Every speed field of the speed part is a number (one regex per line)."""
    return part.rlike(SPEED_LIST)


def speed_texts(part: Column) -> Column:
    """The speed part split into its fields; an empty part has none."""
    return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ";", -1))


def int_id(text: Column) -> Column:
    """Integer id text -> int; null unless sign and digits within 32 bits."""
    as_long = F.when(
        text.rlike(INT_ID) & (F.length(F.regexp_replace(text, "^[+-]?0*", "")) <= 10),
        text.try_cast("long"),
    )
    return F.when(as_long.between(-(2**31), 2**31 - 1), as_long.cast("int"))


def any_non_positive(speeds: Column) -> Column:
    """True when a speed is <= 0 or NaN (NaN compares greater than 0 in Spark)."""
    return F.exists(speeds, lambda v: (v <= 0) | F.isnan(v))


def any_non_positive_dense(speeds: Column) -> Column:
    """:func:`any_non_positive` for lists without nulls, with array functions that
    compile to JVM code (NaN sorts above every number and equals itself)."""
    return (F.array_min(speeds) <= 0) | F.array_contains(speeds, F.lit(float("nan")))


def all_positive(speeds: Column) -> Column:
    """Non-null, non-empty list whose elements are all non-null, not NaN and > 0."""
    return (
        speeds.isNotNull()
        & (F.size(speeds) > 0)
        & F.forall(speeds, lambda v: v.isNotNull() & ~F.isnan(v) & (v > 0))
    )
