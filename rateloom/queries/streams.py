"""Streaming queries. Each runs until it has processed all available input."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.quotes import extract_updated_text
from rateloom.operators.forecast import fitted_forecast, forecast, raw_backward_forecast
from rateloom.operators.views import format_projections
from rateloom.plans.normalize import summarize_lake
from rateloom.plans.publish import nightly_refresh, publish_best_models
from rateloom.plans.serve import load_chart_page, projections_page
from rateloom.plans.system import run_pipeline
from rateloom.queries.common import (
    AGE_SQL,
    CALENDAR_COLUMNS_SQL,
    LAKE_TICKS,
    DISTINCT_LIVE_TICKS_SQL,
    RATE_AGGS_SQL,
    RECORD_QUOTES_SQL,
    RECORD_TICKS,
    TICK_COUNT_SQL,
    read_candidate_kernels,
    build_features_sql,
    build_quotes_sql,
    create_scratch_lake,
    create_scratch_view_store,
    read_stored_ticks,
)
from rateloom.schemas import TICKS_SCHEMA
from rateloom.session import create_scratch_dir
from rateloom.sources import lake
from rateloom.sources.folders import compact_small_files
from rateloom.sources.inputs import read_parquet, read_table, stream_table
from rateloom.sources.replay import replay_in_batches
from rateloom.sources.views import ViewStore
from rateloom.streaming import accuracy, forecasts, quotes, ticks
from rateloom.streaming.runner import Run
from rateloom.streaming.sessions import FeedSessions

logger = logging.getLogger(__name__)

CONSUMER_START = datetime(2024, 2, 29, tzinfo=UTC)


def ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each successful JSON response to the lake and the live channel, and return the lines from both sinks."""
    root = create_scratch_dir(spark, "ingest")
    responses = stream_table(spark, data_dir, "responses")
    quotes.ingest(
        responses,
        f"{root}/lake",
        f"{root}/channel",
        f"{root}/not_json",
        _create_run(spark),
    )
    lake_df = lake.read_lake(spark, f"{root}/lake").withColumn("sink", F.lit("lake"))
    live_df = lake.read_lines(spark, f"{root}/channel").withColumn(
        "sink", F.lit("live")
    )
    return lake_df.unionByName(live_df, allowMissingColumns=True).select(
        "sink",
        F.col("landed_hour").alias("arrival_hour"),
        extract_updated_text(F.col("line_text")).alias("updated"),
        F.col("line_text").alias("quote_line"),
    )


STREAM_FAN_OUT_SQL = """
SELECT unnest(['lake', 'live']) AS sink, updated, count(*) AS n_lines
FROM (SELECT try_cast(body AS JSON) AS doc,
             CASE json_type(doc, '$.time.updated') WHEN 'VARCHAR' THEN doc ->> '$.time.updated' END AS updated
      FROM responses WHERE status = 200)
WHERE doc IS NOT NULL GROUP BY updated"""


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines written by the ingest job per sink and update time."""
    return (
        ingest_quotes(spark, data_dir)
        .groupBy("sink", "updated")
        .agg(F.count("*").alias("n_lines"))
    )


_OLD_AND_NEW_LINES = """(
    SELECT landed_at, line_text FROM lake_lines
    UNION ALL SELECT fetched_at, body FROM responses WHERE status = 200 AND json_valid(body))"""

COMPACT_LAKE_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(landed_at))) AS hour_start, count(*) AS n_lines, count(ts) AS n_good,
       sum({TICK_COUNT_SQL})::BIGINT AS n_ticks, min(ts) AS first_ts, max(ts) AS last_ts
FROM {build_quotes_sql(_OLD_AND_NEW_LINES, "line_text")} GROUP BY ALL"""


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses into a pre-populated lake, compact its small files, and return hourly counts."""
    root = create_scratch_dir(spark, "upkeep")
    lake.append_deliveries(read_table(spark, data_dir, "lake_lines"), f"{root}/lake")
    responses = stream_table(spark, data_dir, "responses")
    quotes.ingest(
        responses,
        f"{root}/lake",
        f"{root}/channel",
        f"{root}/not_json",
        _create_run(spark),
    )
    for dir_stats in compact_small_files(spark, f"{root}/lake").toLocalIterator():
        logger.info("Merged %s", dir_stats.asDict())
    return summarize_lake(spark, f"{root}/lake")


STREAM_NORMALIZE_SQL = f"SELECT DISTINCT sequence_no, series, ts, {CALENDAR_COLUMNS_SQL}, rate FROM {RECORD_TICKS}"


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally normalize the quote stream into the tick table."""
    table_dir = create_scratch_dir(spark, "ticks")
    quotes.normalize_stream(
        stream_table(spark, data_dir, "stream_records"), table_dir, _create_run(spark)
    )
    return read_parquet(spark, table_dir, quotes.NUMBERED_TICK_TABLE_SCHEMA)


STREAM_REPLAY_SQL = f"""
SELECT series, ts, rate, min(arrival) AS first_arrived_at,
       CASE WHEN min(arrival) < '2024-03-01' THEN 'replay' ELSE 'live' END AS phase
FROM (SELECT *, make_timestamp(epoch_us(arrived_at)) AS arrival FROM {RECORD_TICKS})
WHERE arrival >= '2024-02-29 23:00:00' GROUP BY ALL"""


def stream_replay(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the ticks a consumer receives by replaying the hour before ``start`` and then reading the live stream."""
    replay = quotes.Replay(spark, create_scratch_dir(spark, "replay"), start)
    replay.run(stream_table(spark, data_dir, "stream_records"), _create_run(spark))
    return replay.read()


STREAM_QUARANTINE_SQL = f"""
SELECT feed,
       CASE WHEN NOT well_formed THEN 'malformed_json' WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN n = 0 OR n < len(entries) THEN 'missing_rate' ELSE 'ok' END AS outcome,
       count(*) AS n_records, sum(n)::BIGINT AS n_ticks
FROM (SELECT *, {TICK_COUNT_SQL} AS n FROM {RECORD_QUOTES_SQL}) GROUP BY ALL"""


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with a reason instead of failing the stream, and count the outcomes per feed."""
    quarantine = quotes.Quarantine(spark, create_scratch_dir(spark, "quarantine"))
    quarantine.run(stream_table(spark, data_dir, "stream_records"), _create_run(spark))
    return quarantine.outcomes()


STREAM_DEDUP_SQL = f"SELECT * FROM {DISTINCT_LIVE_TICKS_SQL}"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live ticks, regardless of how late a tick or its duplicates arrive."""
    table_dir = create_scratch_dir(spark, "unique")
    ticks.deduplicate(
        stream_table(spark, data_dir, "live_ticks"), table_dir, _create_run(spark)
    )
    return read_parquet(spark, table_dir, TICKS_SCHEMA)


def stream_dedup_bounded(
    spark: SparkSession, data_dir: str, parts: int = 12
) -> DataFrame:
    """Deduplicate the live ticks with bounded state, dropping ticks that are more than an hour late.

    State is evicted only as the watermark advances, so the input is replayed in arrival order, restarting per batch.
    """
    root = create_scratch_dir(spark, "bounded")
    runner = _create_run(spark)
    for stream in replay_in_batches(
        read_table(spark, data_dir, "live_ticks"), "arrived_at", f"{root}/inbox", parts
    ):
        ticks.deduplicate(stream, f"{root}/ticks", runner, lateness="1 hour")
    return read_parquet(spark, f"{root}/ticks", TICKS_SCHEMA)


STREAM_HOURLY_STATS_SQL = f"""
SELECT series, date_trunc('hour', ts) AS hour_start, count(*) AS n, {RATE_AGGS_SQL} FROM {DISTINCT_LIVE_TICKS_SQL} GROUP BY ALL"""


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the hourly high/low view, updating past hours when late ticks arrive."""
    return _run_job_and_read(ticks.HourlyView, spark, data_dir)


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival delay of live ticks per hour, for tuning the replay window and lateness threshold."""
    return _run_job_and_read(ticks.DelayMonitor, spark, data_dir)


def stream_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current rolling mean and standard deviation for each incoming tick."""
    return _run_job_and_read(ticks.LiveFeatures, spark, data_dir)


def stream_forecast_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time projections for each minute, based only on the ticks that had arrived by then."""
    return _run_job_and_read(accuracy.ForecastHistory, spark, data_dir)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of live projections against the actual rates, per series and horizon."""
    return _run_job_and_read(accuracy.AccuracyMonitor, spark, data_dir)


STREAM_FEED_SESSIONS_SQL = """
WITH polls AS (
    SELECT feed, epoch_us(fetched_at) AS time,
           coalesce(time - lag(time) OVER (PARTITION BY feed ORDER BY time) > 300000000, true) AS begins
    FROM responses WHERE status = 200)
SELECT feed, make_timestamp(min(time)) AS session_start, make_timestamp(max(time)) AS session_end, count(*) AS n_polls
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY feed ORDER BY time) AS session FROM polls) GROUP BY feed, session"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each feed's successful polls, including the session that is still open."""
    return _run_job_and_read(FeedSessions, spark, data_dir, "responses")


STREAM_LATEST_SQL = f"""
SELECT series, -{AGE_SQL} AS periods_from_now, ts, rate FROM {DISTINCT_LIVE_TICKS_SQL} QUALIFY periods_from_now > -60"""


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and publish the live window: the latest 60 distinct ticks per series."""
    return _publish_live_views(spark, data_dir, model=None).load("window").drop("x")


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each series' kernel to its live window in every micro-batch, and forecast with it."""
    return (
        _publish_live_views(spark, data_dir, fitted_forecast)
        .load("projections")
        .drop("latest_rate")
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the window and the default kernel's projections in every micro-batch, then load the projections page."""
    return projections_page(_publish_live_views(spark, data_dir, forecast)).drop(
        "generated_at", "is_current"
    )


def live_forecast(
    spark: SparkSession, data_dir: str, start: datetime = CONSUMER_START
) -> DataFrame:
    """Run the consumer: replay quotes from an hour before ``start``, maintain the windows, refit and publish."""
    store = create_scratch_view_store(spark)
    records = stream_table(spark, data_dir, "stream_records")
    forecasts.consume(
        records, start, store, create_scratch_dir(spark, "rejects"), _create_run(spark)
    )
    return store.load("projections").drop("latest_rate")


def live_forecast_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled live projections from a kernel refitted to uncentred rates in reverse chronological order."""
    projections = format_projections(
        _publish_live_views(spark, data_dir, raw_backward_forecast).load("projections")
    )
    return projections.select(
        "series", "label", "as_of", "n", "length_scale", "alpha", "prediction"
    )


_USD_TICKS = f"(SELECT series, ts, rate FROM {LAKE_TICKS} WHERE series = 'USD')"

CURRENCY_PAGES_SQL = f"""
SELECT 'daily' AS view_name, series, 1 - row_number() OVER (ORDER BY day DESC) AS periods_from_now, day AS ts,
       NULL AS rate, {RATE_AGGS_SQL}
FROM (SELECT *, date_trunc('day', ts) AS day FROM {_USD_TICKS}) GROUP BY series, day
UNION ALL
SELECT 'last_day', series, place - max(place) OVER () AS back, ts, rate, rolling_mean, NULL, NULL
FROM {build_features_sql(_USD_TICKS)} QUALIFY back > -1440
UNION ALL
SELECT 'window', series, -{AGE_SQL} AS back, ts, rate, NULL, NULL, NULL
FROM (SELECT DISTINCT series, ts, rate FROM {RECORD_TICKS}
      WHERE series = 'USD' AND make_timestamp(epoch_us(arrived_at)) >= '2024-02-28 23:00:00')
QUALIFY back > -60"""


def currency_pages(
    spark: SparkSession, data_dir: str, currency: str = "USD"
) -> DataFrame:
    """Run the nightly job and the consumer for one currency, and load its daily, last-day and live-window pages."""
    root = create_scratch_dir(spark, "currency")
    store = create_scratch_view_store(spark)
    paths = (
        create_scratch_lake(spark, data_dir),
        f"{root}/ticks",
        f"{root}/bad_lines",
        store.root,
    )
    nightly_refresh(spark, *paths, currencies=[currency])
    records = stream_table(spark, data_dir, "stream_records")
    forecasts.consume(
        records,
        CONSUMER_START,
        store,
        f"{root}/bad_records",
        _create_run(spark),
        [currency],
    )
    daily, last_day, window = (
        load_chart_page(store, name, currency)
        for name in ("daily", "last_day", "window")
    )
    return daily.union(last_day).union(window)


def stream_selected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the live windows from stored history, and forecast each series with the kernel selected by its backtest."""
    store = create_scratch_view_store(spark)
    history = read_stored_ticks(spark, data_dir)
    candidates = read_candidate_kernels(spark, data_dir)
    publish_best_models(history, candidates, store)
    stream = stream_table(spark, data_dir, "live_ticks")
    forecasts.publish_with_chosen_models(
        history, stream, candidates, store, _create_run(spark)
    )
    return store.load("projections").select(
        "series", "horizon", "model_id", "as_of", "prediction"
    )


def quotes_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the polled responses and return one row of batch and live results per series."""
    return run_pipeline(
        stream_table(spark, data_dir, "responses"), create_scratch_dir(spark, "system")
    )


def _create_run(spark: SparkSession) -> Run:
    return Run(create_scratch_dir(spark, "checkpoints"))


def _run_job_and_read(
    job_type: type, spark: SparkSession, data_dir: str, table: str = "live_ticks"
) -> DataFrame:
    job = job_type(spark, f"{create_scratch_dir(spark, 'stream')}/output")
    job.run(stream_table(spark, data_dir, table), _create_run(spark))
    return job.read()


def _publish_live_views(
    spark: SparkSession, data_dir: str, model: forecasts.Model | None
) -> ViewStore:
    store = create_scratch_view_store(spark)
    forecasts.publish_live(
        stream_table(spark, data_dir, "live_ticks"), store, _create_run(spark), model
    )
    return store
