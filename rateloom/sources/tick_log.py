"""Headerless tab-separated tick logs, partitioned by series.

Partition directories use the hex-encoded UTF-8 series name. This prevents collisions on any file system for names
that differ only by case or a trailing space, or that contain non-ASCII characters.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.log_lines import format_log_line
from rateloom.sources.inputs import read_text


def append_ticks(ticks: DataFrame, path: str) -> None:
    append_lines(
        ticks.select(
            "series", format_log_line(F.col("ts"), F.col("rate")).alias("line_text")
        ),
        path,
    )


def append_lines(lines: DataFrame, path: str) -> None:
    """Append each ``line_text`` to the log of its ``series``, escaping embedded newlines to keep one line per row."""
    escaped_text = F.replace("line_text", F.lit("\n"), F.lit("\\n"))
    output_df = lines.select(
        escaped_text.alias("line_text"),
        F.concat(F.lit("x"), F.hex("series")).alias("log"),
    )
    output_df.hint("rebalance", "log").write.mode("append").partitionBy("log").text(
        path
    )


def read_lines(spark: SparkSession, path: str, series: str | None = None) -> DataFrame:
    """Read ``series`` and ``line_text`` per line. If ``series`` is given, ``path`` is that series' file or directory."""
    if series is not None:
        lines = spark.read.schema("line_text string").text(path, lineSep="\n")
        return lines.select(F.lit(series).alias("series"), "line_text")
    series_name = F.unhex(F.substr("log", F.lit(2))).cast("string")
    return read_text(spark, path, ["log"]).select(
        series_name.alias("series"), "line_text"
    )
