"""DataFrame -> DataFrame operators: readings, windows, rolling statistics,
watermarks, consumer polls, the average store, quality checks and reports."""
