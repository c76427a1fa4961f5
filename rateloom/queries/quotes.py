"""Queries that parse and serialize the feed's formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.log_lines import format_log_line
from rateloom.operators import normalize
from rateloom.plans.normalize import export_quotes
from rateloom.queries.common import (
    CALENDAR_COLUMNS_SQL,
    LAKE_QUOTES_SQL,
    LAKE_TICKS,
    RECORD_QUOTES_SQL,
    STORED_TICKS_SQL,
    read_stored_ticks,
)
from rateloom.session import create_scratch_dir
from rateloom.sources.inputs import read_table

FILTER_OK_RESPONSES_SQL = """
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM responses WHERE status = 200"""


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with HTTP status 200."""
    return normalize.filter_successful_responses(
        read_table(spark, data_dir, "responses")
    )


EXTRACT_RATE_SQL = f"SELECT line_id, updated, unnest(entries, recursive := true) FROM {LAKE_QUOTES_SQL}"


def extract_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ``updated`` string and each currency's rate from well-formed lake lines, without validation."""
    return normalize.extract_rates(_read_lake_quotes(spark, data_dir)).select(
        "line_id", "updated", "series", "rate"
    )


PARSE_FEED_TIMESTAMP_SQL = (
    f"SELECT line_id, updated, ts FROM {LAKE_QUOTES_SQL} WHERE well_formed"
)


def parse_feed_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed lake line's ``updated`` string and its parsed timestamp, which is null if invalid."""
    return (
        _read_lake_quotes(spark, data_dir)
        .filter("well_formed")
        .select("line_id", "updated", "ts")
    )


NORMALIZE_TICKS_SQL = (
    f"SELECT series, ts, {CALENDAR_COLUMNS_SQL}, rate FROM {LAKE_TICKS}"
)


def normalize_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the lake's quotes into typed ticks with calendar columns."""
    return normalize.with_calendar_columns(
        normalize.extract_ticks(_read_lake_quotes(spark, data_dir))
    )


CALENDAR_PARTS_SQL = (
    f"SELECT series, ts, {CALENDAR_COLUMNS_SQL}, rate FROM {STORED_TICKS_SQL}"
)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC date, month, day of month and hour columns to the stored ticks."""
    return normalize.with_calendar_columns(read_stored_ticks(spark, data_dir))


DECODE_QUOTES_SQL = f"""
SELECT DISTINCT sequence_no, feed, well_formed, ts, list_sort(entries) AS rates FROM {RECORD_QUOTES_SQL}"""


def decode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stream's binary payloads into typed, nested quotes."""
    return normalize.decode_quotes(read_table(spark, data_dir, "stream_records"))


def encode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ticks as single-line quotes so that history can be replayed through the lake or the stream."""
    return export_quotes(
        read_stored_ticks(spark, data_dir),
        f"{create_scratch_dir(spark, 'export')}/quotes",
    )


def format_tick_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored tick as a log line for its series."""
    line = format_log_line(F.col("ts"), F.col("rate"))
    return read_stored_ticks(spark, data_dir).select("series", line.alias("line_text"))


def _read_lake_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.parse_quotes(
        read_table(spark, data_dir, "lake_lines"), "line_text"
    )
