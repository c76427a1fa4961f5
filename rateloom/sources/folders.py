"""Crash-safe appends and small-file compaction for a directory tree, with no data loss or duplicates.

Spark's streaming file sink keeps a metadata log next to its output, and readers see only the files in that log. That
hides files written by other jobs or delivery services. This module instead writes new files to a hidden staging
directory, records them in a marker file, and then moves them into place, so any reader can simply list the tree.
Renames should be atomic, as on HDFS, GCS and ADLS.
"""

import uuid
from collections.abc import Callable
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom import files
from rateloom.session import PARQUET_SETTINGS, default_settings, materialize

SMALL_FILE_BYTES = 32 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when the row count of the compacted files does not match that of the source files."""


class StreamingSinkDirectoryError(ValueError):
    """Raised when a directory belongs to Spark's streaming file sink, whose metadata log would hide other files."""


def append_idempotent(
    df: DataFrame, root: str, batch_id: int, write_fn: Callable[[DataFrame, str], None]
) -> None:
    """Append the output of ``write_fn(df, path)`` to ``root`` exactly once. Must be called inside ``foreachBatch``."""
    spark = df.sparkSession
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query_id is None:
        raise RuntimeError(
            "append_once can only tell batches apart inside a streaming query."
        )
    _require_no_sink_log(spark, root)
    progress_path = f"{root}/_streams/{query_id}/progress"
    last_batch_id, staging_dir = (
        files.read_marker(spark, progress_path) or "-1 none"
    ).split(" ", 1)
    if int(last_batch_id) == batch_id:
        # A retried batch must still be evaluated, or the streaming state does not advance.
        df.write.format("noop").mode("overwrite").save()
        files.move_data_files(spark, staging_dir, lambda name: f"{root}/{name}")
        return
    with files.staging_folder(spark, f"{root}/_streams/{query_id}") as staging_dir:
        write_fn(df, staging_dir)
        files.write_marker(spark, progress_path, f"{batch_id} {staging_dir}")
        files.move_data_files(spark, staging_dir, lambda name: f"{root}/{name}")


def read_recursive(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    """Recursively read all ``text`` or ``parquet`` files under ``root``, without partition discovery."""
    _require_no_sink_log(spark, root)
    finish_compaction(spark, root)
    reader = spark.read.format(file_format).option("recursiveFileLookup", True)
    if file_format == "text":
        return reader.schema("line_text string").load(root, lineSep="\n")
    return reader.load(root, mergeSchema=True)


def compact_small_files(
    spark: SparkSession,
    root: str,
    file_format: str = "text",
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Compact each directory's small files. Rows stay in their directory, and concurrently added files are untouched.

    Returns ``(folder, files_before, rows_before, files_after, rows_after)`` for directories with small files. Nothing
    is deleted: source files move to ``_merges/<id>/replaced``, which readers ignore and the owner can expire later.
    """
    small_files_df = _read_with_file_metadata(spark, root, file_format).filter(
        F.col("_size") < small_file_bytes
    )
    source_files_df = materialize(small_files_df.groupBy("_folder", "_file").count())
    # One directory per hour or day is few enough to collect. Filtering on the names as literals enables file pruning.
    file_counts = dict(source_files_df.groupBy("_folder").count().collect())

    def count_files_and_rows(suffix: str) -> DataFrame:
        df = _read_with_file_metadata(spark, root, file_format).filter(
            F.col("_folder").isin(list(file_counts))
        )
        count_cols = F.count_distinct("_file").alias(f"files_{suffix}"), F.count(
            "*"
        ).alias(f"rows_{suffix}")
        return materialize(
            df.groupBy(F.col("_folder").alias("folder")).agg(*count_cols)
        )

    before_df = count_files_and_rows("before")
    if dirs_to_compact := [
        directory for directory, count in file_counts.items() if count > 1
    ]:
        dir_filter = F.col("_folder").isin(dirs_to_compact)
        _stage_compaction(
            small_files_df.filter(dir_filter),
            source_files_df.filter(dir_filter),
            root,
            file_format,
        )
    return before_df.join(count_files_and_rows("after"), "folder")


def finish_compaction(spark: SparkSession, root: str) -> None:
    """Commit any pending compaction by swapping in its staged files. Readers call this before listing the tree."""
    marker_path = f"{root}/_merges/due"
    if not (compaction_id := files.read_marker(spark, marker_path)):
        return
    work_dir = f"{root}/_merges/{compaction_id}"
    for (encoded_path,) in spark.read.parquet(
        f"{work_dir}/originals"
    ).toLocalIterator():
        files.move(
            spark,
            f"{root}{unquote(encoded_path)}",
            f"{work_dir}/replaced{unquote(encoded_path)}",
        )

    def get_target_path(name: str) -> str:
        staged_path = PurePosixPath(name)
        # Decode twice: the directory was escaped once as part of a URI and again as a partition value.
        return f"{root}{unquote(unquote(staged_path.parent.name.partition('=')[2]))}{staged_path.name}"

    files.move_data_files(spark, f"{work_dir}/merged", get_target_path)
    files.write_marker(spark, marker_path)


def _require_no_sink_log(spark: SparkSession, root: str) -> None:
    if files.exists(spark, f"{root}/_spark_metadata"):
        raise StreamingSinkDirectoryError(
            f"{root} has a streaming sink's log. Copy its rows to a new folder with Spark."
        )


def _stage_compaction(
    df: DataFrame, source_files_df: DataFrame, root: str, file_format: str
) -> None:
    spark = df.sparkSession
    compaction_id = uuid.uuid4().hex
    work_dir = f"{root}/_merges/{compaction_id}"
    df = df.drop("_file", "_size")
    with default_settings(spark, PARQUET_SETTINGS):
        df.hint("rebalance", "_folder").write.format(file_format).partitionBy(
            "_folder"
        ).save(f"{work_dir}/merged")
    expected = source_files_df.agg(F.sum("count")).first()[0]
    actual = read_recursive(spark, f"{work_dir}/merged", file_format).count()
    if actual != expected:
        raise CompactionError(
            f"Merging {expected} rows under {root} gave {actual}. The files were left as they are."
        )
    source_files_df.select("_file").hint("rebalance").write.parquet(
        f"{work_dir}/originals"
    )
    files.write_marker(spark, f"{root}/_merges/due", compaction_id)


def _read_with_file_metadata(
    spark: SparkSession, root: str, file_format: str
) -> DataFrame:
    """Read rows with their source file's ``_size``, and ``_file`` and ``_folder`` as URI paths relative to ``root``."""
    df = read_recursive(spark, root, file_format)
    file_path = _relative_file_path(files.uri_path(spark, root))
    metadata_cols = {
        "_file": file_path,
        "_folder": F.regexp_replace(file_path, "[^/]+$", ""),
        "_size": F.col("_metadata.file_size"),
    }
    return df.select(
        "*", *(column.alias(name) for name, column in metadata_cols.items())
    )


def _relative_file_path(root_path: str) -> Column:
    path_without_host = F.regexp_replace(
        "_metadata.file_path", "^[^:/]+:(//[^/]*)?", ""
    )
    return F.substr(path_without_host, F.lit(len(root_path.rstrip("/")) + 1))
