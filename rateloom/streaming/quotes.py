"""Streaming jobs that process raw responses and quote records."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom import files
from rateloom.operators import normalize
from rateloom.schemas import (
    STREAM_RECORDS_SCHEMA,
    TICK_KEY,
    TICK_TABLE_SCHEMA,
    TICKS_SCHEMA,
)
from rateloom.session import cached
from rateloom.sources import lake
from rateloom.sources.folders import append_idempotent
from rateloom.sources.tables import BatchLog, DatePartitionedTable, write_parquet
from rateloom.streaming.combine import deduplicate_per_arrow_batch
from rateloom.streaming.runner import QueryReport, Run

REPLAY_LOOKBACK = timedelta(hours=1)
NUMBERED_TICK_TABLE_SCHEMA = f"sequence_no bigint, {TICK_TABLE_SCHEMA}"

_OUTCOME_COUNTS_SCHEMA = "feed string, outcome string, n_records bigint, n_ticks bigint"


def ingest(
    responses: DataFrame, lake_path: str, channel_path: str, rejects_path: str, run: Run
) -> QueryReport:
    """Write each successful JSON response as a single line to both the lake and the live channel.

    Quote fields are not validated, so the lake retains the raw data for later reprocessing. Non-JSON bodies go to
    ``rejects_path`` with a ``reason``. All three sinks are idempotent, so a restart writes only what each is missing.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            normalize.with_json_flag(
                normalize.filter_successful_responses(batch), "body"
            )
        ) as flagged_df:
            lines = normalize.validated_to_lake_lines(flagged_df)
            rejects = (
                flagged_df.filter("not is_json")
                .drop("is_json")
                .withColumn("reason", F.lit(normalize.MALFORMED_JSON))
            )
            append_idempotent(
                lines.select("line_text"),
                channel_path,
                batch_id,
                lambda df, path: df.write.text(path),
            )
            append_idempotent(lines, lake_path, batch_id, lake.append_to_lake)
            append_idempotent(rejects, rejects_path, batch_id, write_parquet)

    for output_dir in (lake_path, channel_path):
        files.make_directory(responses.sparkSession, output_dir)
    return run.execute(
        responses.sparkSession, ingest=responses.writeStream.foreachBatch(write_batch)
    )["ingest"]


def read_channel(spark: SparkSession, channel_path: str) -> DataFrame:
    """Stream records from the live channel written by ``ingest``, using file modification time as ``arrived_at``."""
    lines = spark.readStream.schema("line_text string").text(channel_path, lineSep="\n")
    return lines.select(
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("line_text").cast("binary").alias("payload"),
    )


def normalize_stream(
    records: DataFrame, table_path: str, run: Run, reread_within: str | None = None
) -> QueryReport:
    """Deduplicate records by sequence number and append their ticks to a date-partitioned table.

    Deduplication state is kept indefinitely unless ``reread_within`` sets a watermark delay, which must bound how far
    out of order records can arrive.
    """
    parsed = normalize.parse_records(records).filter(F.col("ts").isNotNull())
    quotes = deduplicate_per_arrow_batch(
        parsed.select("sequence_no", "arrived_at", "ts", "entries"), ["sequence_no"]
    )
    if reread_within is None:
        deduplicated = quotes.dropDuplicates(["sequence_no"])
    else:
        deduplicated = quotes.withWatermark(
            "arrived_at", reread_within
        ).dropDuplicatesWithinWatermark(["sequence_no"])
    ticks = normalize.with_calendar_columns(
        normalize.extract_ticks(deduplicated, keep=["sequence_no"]),
        keep=["sequence_no"],
    )
    table = DatePartitionedTable(
        records.sparkSession, table_path, NUMBERED_TICK_TABLE_SCHEMA
    )
    return run.execute(
        records.sparkSession, ticks=ticks.writeStream.foreachBatch(table.append_batch)
    )["ticks"]


def filter_from_replay_start(records: DataFrame, start: datetime) -> DataFrame:
    """Keep records that arrived no earlier than one hour before the consumer's ``start``."""
    return records.filter(F.col("arrived_at") >= start - REPLAY_LOOKBACK)


class Replay:
    """Warm up a restarted consumer. Replayed and live records go through one query, so there is no gap between them."""

    def __init__(self, spark: SparkSession, path: str, start: datetime):
        self._log = BatchLog(spark, path, f"{TICKS_SCHEMA}, first_arrived_at timestamp")
        self._start = start

    def run(self, records: DataFrame, run: Run) -> QueryReport:
        quotes = normalize.parse_records(filter_from_replay_start(records, self._start))
        ticks = normalize.extract_ticks(quotes, keep=["arrived_at"]).withColumnRenamed(
            "arrived_at", "first_arrived_at"
        )
        return run.execute(
            records.sparkSession, replay=ticks.writeStream.foreachBatch(self._write)
        )["replay"]

    def read(self) -> DataFrame:
        """Return deduplicated ticks with their earliest arrival time and its phase (``replay`` or ``live``)."""
        phase = F.when(F.col("first_arrived_at") < self._start, "replay").otherwise(
            "live"
        )
        return self._earliest(self._log.read()).withColumn("phase", phase)

    def _write(self, ticks: DataFrame, batch_id: int) -> None:
        self._log.write(self._earliest(ticks), batch_id)

    @staticmethod
    def _earliest(ticks: DataFrame) -> DataFrame:
        return ticks.groupBy(*TICK_KEY).agg(
            F.min("first_arrived_at").alias("first_arrived_at")
        )


class Quarantine:
    """Split the quote stream into valid ticks and rejected records, and count the outcomes per feed."""

    def __init__(self, spark: SparkSession, root: str):
        self.ticks = BatchLog(
            spark, f"{root}/ticks", f"sequence_no bigint, feed string, {TICKS_SCHEMA}"
        )
        self.rejects = BatchLog(
            spark, f"{root}/rejects", f"{STREAM_RECORDS_SCHEMA}, reason string"
        )
        self._counts = BatchLog(spark, f"{root}/counts", _OUTCOME_COUNTS_SCHEMA)

    def run(self, records: DataFrame, run: Run) -> QueryReport:
        return run.execute(
            records.sparkSession,
            quarantine=records.writeStream.foreachBatch(self._split),
        )["quarantine"]

    def outcomes(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_records", "n_ticks"))
        return self._counts.read().groupBy("feed", "outcome").agg(*totals)

    def _split(self, records: DataFrame, batch_id: int) -> None:
        with cached(normalize.parse_for_quarantine(records)) as quotes:
            self.ticks.write(
                normalize.extract_ticks(quotes, keep=["sequence_no", "feed"]), batch_id
            )
            self.rejects.write(
                normalize.extract_invalid_quotes(quotes, keep=records.columns), batch_id
            )
            grouped = quotes.groupBy("feed", normalize.quote_outcome().alias("outcome"))
            counts = grouped.agg(
                F.count("*").alias("n_records"),
                F.sum(normalize.tick_count()).alias("n_ticks"),
            )
            self._counts.write(counts, batch_id)
