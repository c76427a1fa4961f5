"""Start a streaming job's queries, await their termination, and report progress metrics."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rateloom import files
from rateloom.session import (
    cached,
    default_settings,
    forced_settings,
    scratch_scope,
    task_count,
)

logger = logging.getLogger(__name__)

# RocksDB stores state on disk, so deduplication state can grow beyond executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1

# Number of micro-batches between compactions, for jobs that append to a table they own.
COMPACT_EVERY = 60


@dataclass
class QueryReport:
    """Metrics for one run of a query. ``cycles`` counts the committed micro-batches that had input."""

    cycles: int = 0
    rows_dropped_as_late: int = 0
    last_batch_id: int = -1

    def catch_up(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            if (
                progress.batchId > self.last_batch_id
                and "addBatch" in progress.durationMs
            ):
                self.cycles += any(
                    source.startOffset != source.endOffset
                    for source in progress.sources
                )
                self.rows_dropped_as_late += sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                self.last_batch_id = progress.batchId


@dataclass(frozen=True)
class Run:
    """Run streaming queries with a given trigger and checkpoint location.

    By default, queries process all available data and stop. ``every`` sets a processing-time trigger, such as
    ``"60 seconds"``, which runs indefinitely or for ``seconds``. ``state_partitions`` sets the number of state store
    partitions, overriding the session's shuffle partitions. An existing checkpoint keeps its original partition count.
    """

    checkpoints: str
    every: str | None = None
    seconds: float | None = None
    state_partitions: int | None = None

    def first_value(self, spark: SparkSession, name: str, value: str) -> str:
        """Persist a setting with the checkpoints on the first run, and return that same value on every restart."""
        path = f"{self.checkpoints}/{name}"
        if not (stored_value := files.read_marker(spark, path)):
            files.write_marker(spark, path, value)
        return stored_value or value

    def execute(
        self, spark: SparkSession, **writers: DataStreamWriter
    ) -> dict[str, QueryReport]:
        """Run the writers concurrently, each with its own checkpoint. If one fails, stop the others and raise."""
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        queries = {}
        reports = {name: QueryReport() for name in writers}
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or task_count(spark)
            )
        }
        apply_settings = forced_settings if self.state_partitions else default_settings
        try:
            with default_settings(spark, _STATE_SETTINGS), apply_settings(
                spark, shuffle_settings
            ):
                for name, writer in writers.items():
                    queries[name] = writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.checkpoints}/{name}"
                    )
            deadline = time.monotonic() + (
                float("inf") if self.seconds is None else self.seconds
            )
            active_queries = dict(queries)
            while active_queries and time.monotonic() < deadline:
                for name, query in list(active_queries.items()):
                    if query.awaitTermination(_POLL_SECONDS):
                        del active_queries[name]
                    reports[name].catch_up(query)
        finally:
            for name, query in queries.items():
                query.stop()
                logger.info("%s: %s", name, reports[name])
        return reports


def update_sink(
    updates: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build an update-mode writer that calls ``write_batch``, caching each micro-batch so state is updated only once."""

    def write_cached(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession), cached(batch):
            write_batch(batch, batch_id)

    return updates.writeStream.outputMode("update").foreachBatch(write_cached)
