"""Readers for the input tables: Parquet files or directories named ``<table>.parquet`` in one data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rateloom import files
from rateloom.schemas import INPUT_TABLES

_QUOTE_TABLES = ("responses", "lake_lines", "stream_records")
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_QUOTE_TASK_BYTES = 128 * 1024


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _repartition_small_quote_table(
        read_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name]),
        data_dir,
        name,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _repartition_small_quote_table(
        stream_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name]),
        data_dir,
        name,
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with ``schema``, dropping any partition columns that are not in the schema."""
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def read_text(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read the lines under ``path`` as ``line_text``, with a string column for each Hive-style partition level."""
    schema = ", ".join(f"{name} string" for name in ("line_text", *partition_cols))
    if files.exists(spark, path) and not files.list_names(
        spark, path, f"{partition_cols[0]}="
    ):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).text(path, lineSep="\n")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_cycle: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory. Each micro-batch reads all new files, or the oldest ``files_per_cycle``."""
    reader = spark.readStream.schema(schema)
    if files_per_cycle is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_cycle)
    if files.is_file(spark, path):
        # The streaming file source accepts a single file only if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _repartition_small_quote_table(
    df: DataFrame, data_dir: str, name: str
) -> DataFrame:
    """Repartition quote tables with too few splits to use every core. Quotes compress well but are slow to parse."""
    if name not in _QUOTE_TABLES:
        return df
    size_bytes = files.size_in_bytes(df.sparkSession, table_path(data_dir, name))
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _QUOTE_TASK_BYTES
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        else df
    )
