"""Sources and sinks: table readers, text files, broker envelopes."""

from .tables import (
    LINE_KEY,
    READING_KEY,
    RECORD_KEY,
    SCHEMAS,
    distinct_lines,
    distinct_readings,
    distinct_records,
    read_table,
    table_path,
)

__all__ = [
    "LINE_KEY",
    "READING_KEY",
    "RECORD_KEY",
    "SCHEMAS",
    "distinct_lines",
    "distinct_readings",
    "distinct_records",
    "read_table",
    "table_path",
]
