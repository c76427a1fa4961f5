"""Format and parse tick log lines: a UTC timestamp as ``yyyy-MM-dd HH:mm:ss``, a tab and the rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateloom.functions.clock import format_utc

_LOG_LINE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\t[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def format_log_line(ts: Column, rate: Column) -> Column:
    """Format a tick as a log line. The rate has enough precision to round-trip as the same double."""
    return F.concat(format_utc(ts, "yyyy-MM-dd"), F.lit("\t"), rate.cast("string"))


def parse_log_line(line: Column) -> Column:
    """Parse ``line`` into ``struct<well_formed, time_text, ts, rate>``. ``ts`` is null for an invalid date or time."""
    time_text = F.substring_index(line, "\t", 1)
    return F.struct(
        line.rlike(_LOG_LINE_PATTERN).alias("well_formed"),
        time_text.alias("time_text"),
        F.try_to_timestamp(
            F.concat(time_text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")
        ).alias("ts"),
        F.substring_index(line, "\t", -1).try_cast("double").alias("rate"),
    )
