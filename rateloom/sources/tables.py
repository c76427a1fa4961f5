"""Plain Parquet tables with restart-safe writes: rerunning an interrupted job produces the same rows."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rateloom import files
from rateloom.schemas import TICK_TABLE_SCHEMA, TICKS_SCHEMA
from rateloom.session import PARQUET_SETTINGS, default_settings
from rateloom.sources.folders import (
    SMALL_FILE_BYTES,
    append_idempotent,
    finish_compaction,
)
from rateloom.sources.inputs import create_empty_df, read_parquet

# Ticks compress so well that a default-size row group would hold tens of millions of rows, all read by a single task.
_ROW_GROUPS = {"parquet.block.row.count.limit": "1000000"}

# Minimum file count for compacting a date partition. The threshold grows with the partition's size.
_MANY_FILES = 16


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    with default_settings(rows.sparkSession, PARQUET_SETTINGS):
        rows.write.mode(mode).partitionBy(*partition_by).options(
            **_ROW_GROUPS, **options
        ).parquet(path)


def collect_distinct_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct ``date`` values. Cardinality is low, and as literals they enable partition pruning."""
    return [row.date for row in rows.select("date").distinct().collect()]


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by ``date``, so that reads and updates touch only the relevant partitions."""

    spark: SparkSession
    path: str
    schema: str

    def is_empty(self) -> bool:
        self.recover()
        return not files.list_names(self.spark, self.path, "date=")

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates``. Return an empty DataFrame if it does not exist."""
        df = _read_or_empty(self.spark, self.path, self.schema)
        return df if dates is None else df.filter(F.col("date").isin(list(dates)))

    def replace(self, rows: DataFrame, gathered: bool = False) -> None:
        """Overwrite the whole table. Existing files are untouched until all new files are written.

        Set ``gathered`` if the rows are already partitioned by date, to skip the rebalance shuffle.
        """
        self.recover()
        old_files = self._files()
        self._write(
            rows, self.path, "overwrite", gathered, partitionOverwriteMode="dynamic"
        )
        for partition in {
            partition for partition, _ in old_files and old_files & self._files()
        }:
            write_parquet(
                create_empty_df(self.spark, self.schema).drop("date"),
                f"{self.path}/{partition}",
            )

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._write(rows, self.path, "append")

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch idempotently."""
        self.recover()
        append_idempotent(
            rows,
            self.path,
            batch_id,
            lambda batch, path: self._write(batch, path, "append"),
        )

    def compact(
        self, condense: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact date partitions that have many small files, applying ``condense`` to their rows."""
        self.recover()
        file_counts = Counter(partition for partition, _ in self._files())
        fragmented_dates = [
            date.fromisoformat(partition.removeprefix("date="))
            for partition, count in file_counts.items()
            if count
            >= _MANY_FILES
            + files.size_in_bytes(self.spark, f"{self.path}/{partition}")
            // SMALL_FILE_BYTES
        ]
        if fragmented_dates:
            self.replace_dates(condense(self.read(fragmented_dates)))

    def replace_dates(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``, which may be derived from this table.

        The new partitions are fully staged before any existing one is modified, so ``recover`` can complete the swap
        after an interruption at any point.
        """
        if self.is_empty():
            self.replace(rows)
            return
        self._write(rows, self._pending, "overwrite", partitionOverwriteMode="static")
        files.write_marker(self.spark, self._swap_marker, "due")
        self.recover()

    def upsert(self, updates: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``updates`` by ``key`` within the date partitions they cover. The caller should cache ``updates``."""
        if self.is_empty():
            self.replace(updates)
        elif dates := collect_distinct_dates(updates):
            self.replace_dates(
                self.read(dates)
                .join(updates, list(key), "left_anti")
                .unionByName(updates)
            )

    def recover(self) -> None:
        """Complete an interrupted ``replace_dates``. Call this before reading data that the job will rewrite."""
        finish_compaction(self.spark, self.path)
        if files.read_marker(self.spark, self._swap_marker):
            staged_df = read_parquet(self.spark, self._pending, self.schema)
            write_parquet(
                staged_df,
                self.path,
                partition_by=["date"],
                partitionOverwriteMode="dynamic",
            )
            files.write_marker(self.spark, self._swap_marker, "")

    def _files(self) -> set[tuple[str, str]]:
        """Return the partition directory and file name of each data file."""
        return {
            tuple(path.split("/")[-2:])
            for path in files.glob_paths(self.spark, f"{self.path}/date=*/[!_.]*")
        }

    @property
    def _pending(self) -> str:
        return f"{self.path}/_pending/dates"

    @property
    def _swap_marker(self) -> str:
        """Path of the marker file that is non-empty only while fully staged partitions are waiting to be swapped in."""
        return f"{self._pending}/_SWAP"

    def _write(
        self,
        rows: DataFrame,
        path: str,
        mode: str,
        gathered: bool = False,
        **options: str,
    ) -> None:
        output_df = rows.select(*StructType.fromDDL(self.schema).names)
        # Rebalancing writes a small partition as one file and splits a large one across tasks according to its size.
        write_parquet(
            output_df if gathered else output_df.hint("rebalance", "date"),
            path,
            mode,
            ["date"],
            **options,
        )


def tick_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, path, TICK_TABLE_SCHEMA)


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Read ticks from a date-partitioned or unpartitioned Parquet table. Raise an error if it does not exist."""
    finish_compaction(spark, path)
    return read_parquet(spark, path, TICKS_SCHEMA)


@dataclass(frozen=True)
class BatchLog:
    """An append-only log that stores each micro-batch exactly once. Compact it with ``folders.compact_small_files``.

    Batch IDs come from the checkpoint, so a stream with a new checkpoint needs a new log.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        append_idempotent(
            rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            self.path,
            batch_id,
            write_parquet,
        )

    def read(self) -> DataFrame:
        """Read all rows written so far, each with its ``batch_id``."""
        return _read_or_empty(self.spark, self.path, f"{self.schema}, batch_id bigint")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    finish_compaction(spark, path)
    return (
        read_parquet(spark, path, schema)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )
