"""Streaming jobs on decoded ticks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.clock import utc_date
from rateloom.operators.arrivals import ROLLING_STATS_SCHEMA, rolling_stats_on_arrival
from rateloom.operators.normalize import filter_finite_ticks
from rateloom.operators.quality import arrival_delays
from rateloom.operators.rolling import PRECEDING_TICKS
from rateloom.operators.summaries import rate_aggregates
from rateloom.schemas import TICK_KEY
from rateloom.session import default_settings
from rateloom.sources.folders import append_idempotent
from rateloom.sources.tables import BatchLog, DatePartitionedTable, write_parquet
from rateloom.streaming.combine import deduplicate_per_arrow_batch
from rateloom.streaming.runner import COMPACT_EVERY, QueryReport, Run, update_sink
from rateloom.streaming.windows import is_from_prior_window, with_prior_windows

_LANES = 64

# A short run stops before Spark compacts its changelogs into a snapshot, so each restart would replay every tick ever
# seen, including evicted ones. Bounded state is small enough to snapshot on every commit.
_SNAPSHOTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}


def deduplicate_tick_stream(ticks: DataFrame, lateness: str | None = None) -> DataFrame:
    """Filter a stream to ticks with finite rates and deduplicate it.

    By default, late ticks are always accepted and state is kept indefinitely. A ``lateness`` such as ``"1 hour"`` sets
    a watermark that bounds the state: ticks older than the watermark are evicted, and dropped if they arrive later.
    """
    valid_ticks = filter_finite_ticks(ticks).select(*TICK_KEY)
    if lateness is None:
        return deduplicate_per_arrow_batch(valid_ticks, TICK_KEY).dropDuplicates(
            list(TICK_KEY)
        )
    # Late rows must reach the watermark to be counted, so deduplicate on a salted key instead of before the shuffle.
    salted = valid_ticks.withWatermark("ts", lateness).withColumn(
        "lane", F.spark_partition_id() % _LANES
    )
    return (
        salted.dropDuplicates([*TICK_KEY, "lane"])
        .drop("lane")
        .dropDuplicates(list(TICK_KEY))
    )


def deduplicate(
    ticks: DataFrame, table_path: str, run: Run, lateness: str | None = None
) -> QueryReport:
    """Append the output of ``deduplicate_tick_stream`` to a table. The report counts the rows dropped as late.

    With ``lateness`` set, every state store is opened and committed twice per cycle regardless of its size: once to add
    ticks and once to evict old ones. State is therefore capped at one partition per core, unless ``run`` overrides it.
    """
    spark = ticks.sparkSession
    if lateness is not None and run.state_partitions is None:
        num_partitions = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        run = replace(run, state_partitions=num_partitions)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        append_idempotent(batch, table_path, batch_id, write_parquet)

    writer = deduplicate_tick_stream(ticks, lateness).writeStream.foreachBatch(
        append_batch
    )
    with default_settings(spark, {} if lateness is None else _SNAPSHOTS):
        return run.execute(spark, unique=writer)["unique"]


class HourlyView:
    """Hourly mean, max and min rate of the deduplicated live ticks. A late tick updates its hour, however old.

    Each cycle appends only the changed hours. Reads select the version of each hour with the highest tick count, and
    periodic compaction removes the others. ``lateness`` bounds the state as in ``deduplicate_tick_stream``.
    """

    def __init__(self, spark: SparkSession, path: str, lateness: str | None = None):
        columns = "series string, hour_start timestamp, n bigint, mean_rate double, max_rate double, min_rate double"
        self._table = DatePartitionedTable(spark, path, f"{columns}, date date")
        self._lateness = lateness

    def run(self, ticks: DataFrame, run: Run) -> QueryReport:
        hourly = (
            deduplicate_tick_stream(ticks, self._lateness)
            .groupBy("series", F.window("ts", "1 hour"))
            .agg(*rate_aggregates())
        )
        with_date = hourly.withColumns(
            {"hour_start": F.col("window.start"), "date": utc_date("window.start")}
        )
        writer = with_date.writeStream.outputMode("update").foreachBatch(self._write)
        return run.execute(ticks.sparkSession, hourly=writer)["hourly"]

    def read(self) -> DataFrame:
        return self._current(self._table.read()).drop("date")

    def _write(self, changes: DataFrame, batch_id: int) -> None:
        self._table.append_batch(changes, batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self._table.compact(self._current)

    @staticmethod
    def _current(versions: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "n").alias(name)
            for name in ("n", "mean_rate", "max_rate", "min_rate")
        )
        return versions.groupBy("series", "hour_start", "date").agg(*latest_values)


class DelayMonitor:
    """Hourly statistics on tick arrival delay. The state is one quantile sketch per hour, regardless of volume."""

    def __init__(self, spark: SparkSession, path: str):
        metric_columns = ", ".join(
            f"{name} bigint"
            for name in ("n", "n_over_hour", "max_delay", "p50", "p95", "p99")
        )
        self._table = DatePartitionedTable(
            spark, path, f"arrival_hour timestamp, {metric_columns}, date date"
        )

    def run(self, ticks: DataFrame, run: Run) -> QueryReport:
        delays = arrival_delays(ticks).withColumn("date", utc_date("arrival_hour"))
        writer = update_sink(
            delays, lambda changes, _: self._table.upsert(changes, ["arrival_hour"])
        )
        return run.execute(ticks.sparkSession, delays=writer)["delays"]

    def read(self) -> DataFrame:
        return self._table.read().drop("date")


class LiveFeatures:
    """Rolling mean and standard deviation as of each arrival. Micro-batches must be in ``arrived_at`` order."""

    def __init__(self, spark: SparkSession, path: str, n: int = PRECEDING_TICKS + 1):
        self._log = BatchLog(spark, path, f"series string, {ROLLING_STATS_SCHEMA}")
        self._n = n

    def run(self, ticks: DataFrame, run: Run) -> QueryReport:
        writer = update_sink(
            with_prior_windows(filter_finite_ticks(ticks), self._n), self._write
        )
        return run.execute(ticks.sparkSession, features=writer)["features"]

    def read(self) -> DataFrame:
        return self._log.read().drop("batch_id")

    def _write(self, arrivals: DataFrame, batch_id: int) -> None:
        self._log.write(
            rolling_stats_on_arrival(arrivals, self._n).filter(
                ~is_from_prior_window("arrived_at")
            ),
            batch_id,
        )
