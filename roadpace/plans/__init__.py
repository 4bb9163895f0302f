"""End-to-end jobs.  Each public function takes ``(spark, base)``, ``base`` being
the folder that holds the feed's Parquet tables, and returns its result."""

from .consumer import (
    buffered_average,
    consumer_lag,
    delivery_delay,
    realtime_poll_average,
    replay_route_report,
    repolled_offsets,
    restart_and_commit,
    resume_after_stop,
)
from .ingest import (
    assign_event_time,
    dedupe_redelivered_records,
    drop_empty_readings,
    encode_wire_lines,
    explode_speeds,
    ingest_line_files,
    ingest_sensor_records,
    ingest_typed_readings,
    keep_all_positive_readings,
    merge_reading_feeds,
    parse_readings,
    parse_readings_int_ids,
    quarantine_malformed,
    record_audit,
    sensor_register_check,
    skew_check,
    speeds_to_kmh,
    status_counts_by_sensor,
)
from .reports import (
    anchored_sensor_average,
    averages_by_window,
    collect_window_speeds,
    dense_route_average,
    dense_route_average_by_route,
    file_route_speed_report,
    route_average_by_route,
    route_report_lines,
    route_speed_report,
    route_speed_report_by_route,
    route_travel_time,
    sensor_average,
    sensor_average_report_lines,
    time_bounds,
    tumbling_sensor_average,
    typed_route_speed_report,
    windowed_speed_lists,
)

__all__ = [
    "anchored_sensor_average",
    "assign_event_time",
    "averages_by_window",
    "buffered_average",
    "collect_window_speeds",
    "consumer_lag",
    "dedupe_redelivered_records",
    "delivery_delay",
    "dense_route_average",
    "dense_route_average_by_route",
    "drop_empty_readings",
    "encode_wire_lines",
    "explode_speeds",
    "file_route_speed_report",
    "ingest_line_files",
    "ingest_sensor_records",
    "ingest_typed_readings",
    "keep_all_positive_readings",
    "merge_reading_feeds",
    "parse_readings",
    "parse_readings_int_ids",
    "quarantine_malformed",
    "realtime_poll_average",
    "record_audit",
    "replay_route_report",
    "repolled_offsets",
    "restart_and_commit",
    "resume_after_stop",
    "route_average_by_route",
    "route_report_lines",
    "route_speed_report",
    "route_speed_report_by_route",
    "route_travel_time",
    "sensor_average",
    "sensor_average_report_lines",
    "sensor_register_check",
    "skew_check",
    "speeds_to_kmh",
    "status_counts_by_sensor",
    "time_bounds",
    "tumbling_sensor_average",
    "typed_route_speed_report",
    "windowed_speed_lists",
]
