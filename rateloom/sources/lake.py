"""Raw data lake: append-only text files with one quote per line, partitioned by UTC landing year/month/day/hour.

Batch jobs, the ingest stream and external delivery services may all append to the same lake.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom import files
from rateloom.functions.clock import calendar_parts, timestamp_from_date_hour
from rateloom.sources.folders import read_recursive

PARTITION_COLUMNS = ("year", "month", "day", "hour")

_HOUR_PARTITION_PATTERN = (
    "".join(rf"/(?:{name}=)?(\d+)" for name in PARTITION_COLUMNS) + "/[^/]+$"
)


def append_to_lake(lines: DataFrame, lake: str) -> None:
    """Append each ``line_text`` to its ``landed_at`` partition, using as few files as the data size allows."""
    _with_partition_columns(lines).drop("landed_at").write.mode("append").partitionBy(
        *PARTITION_COLUMNS
    ).text(lake)


def append_deliveries(lines: DataFrame, lake: str) -> None:
    """Append like ``append_to_lake``, but write separate files per ``landed_at``, as a delivery service does."""

    def build_target_path(relative_path: str) -> str:
        *partition_dirs, delivery_dir, file_name = relative_path.split("/")
        return "/".join(
            [lake, *partition_dirs, f"{delivery_dir.partition('=')[2]}-{file_name}"]
        )

    deliveries = _with_partition_columns(lines).withColumn(
        "landed_at", F.unix_micros("landed_at")
    )
    with files.staging_folder(lines.sparkSession, lake) as staging_dir:
        deliveries.write.partitionBy(*PARTITION_COLUMNS, "landed_at").text(staging_dir)
        files.move_data_files(lines.sparkSession, staging_dir, build_target_path)


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Read each line as ``line_text`` with its partition hour as ``landed_hour`` (null outside hourly partitions)."""
    path = F.col("_metadata.file_path")
    year, month, day, hour = (
        F.regexp_extract(path, _HOUR_PARTITION_PATTERN, group).try_cast("int")
        for group in (1, 2, 3, 4)
    )
    landed_hour = timestamp_from_date_hour(F.make_date(year, month, day), hour)
    return read_recursive(spark, lake, "text").select(
        landed_hour.alias("landed_hour"), "line_text"
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line under a folder tree of any layout, such as the bare ``2024/03/01/00`` that delivery services write."""
    return read_recursive(spark, root, "text")


def _with_partition_columns(lines: DataFrame) -> DataFrame:
    date_parts = calendar_parts("landed_at")
    padded_columns = (
        F.lpad(date_parts[name].cast("string"), 2, "0").alias(name)
        for name in PARTITION_COLUMNS[1:]
    )
    df = lines.select(
        "line_text",
        "landed_at",
        F.year(date_parts["date"]).cast("string").alias("year"),
        *padded_columns,
    )
    return df.hint("rebalance", *PARTITION_COLUMNS)
