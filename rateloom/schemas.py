"""Schemas for the input tables and the tick table."""

TICKS_SCHEMA = "series string, ts timestamp, rate double"
TICK_TABLE_SCHEMA = "series string, ts timestamp, date date, month bigint, day bigint, hour bigint, rate double"
LIVE_TICKS_SCHEMA = "series string, ts timestamp, rate double, arrived_at timestamp"
RESPONSES_SCHEMA = "response_id bigint, feed string, poller string, fetched_at timestamp, status int, body string"
LAKE_LINES_SCHEMA = "line_id bigint, landed_at timestamp, line_text string"
STREAM_RECORDS_SCHEMA = (
    "sequence_no bigint, feed string, arrived_at timestamp, payload binary"
)
TICK_LOG_SCHEMA = "series string, line_text string"
KERNEL_CANDIDATES_SCHEMA = (
    "model_id bigint, length_scale double, alpha double, noise double"
)

INPUT_TABLES = {
    "ticks": TICKS_SCHEMA,
    "live_ticks": LIVE_TICKS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "lake_lines": LAKE_LINES_SCHEMA,
    "stream_records": STREAM_RECORDS_SCHEMA,
    "tick_log": TICK_LOG_SCHEMA,
    "kernel_candidates": KERNEL_CANDIDATES_SCHEMA,
}

# The key columns that identify a tick, and the sort order of ticks within a series.
TICK_KEY = ("series", "ts", "rate")
TICK_ORDER = ("ts", "rate")
