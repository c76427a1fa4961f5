"""Data quality checks for the feeds, pollers and lake."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators import quality
from rateloom.queries.common import (
    LAKE_TICKS,
    RECORD_TICKS,
    RESPONSE_QUOTES_SQL,
    RESPONSE_TICKS,
    STORED_TICKS_SQL,
    TICK_COUNT_SQL,
    read_stored_ticks,
)
from rateloom.sources.inputs import read_table

DISTINCT_TICKS_SQL = f"""
SELECT series, ts, rate, count(*) AS copies, count(*) OVER (PARTITION BY series, ts) AS rates_at_ts
FROM {STORED_TICKS_SQL} GROUP BY series, ts, rate"""


def distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored ticks, counting occurrences of each tick and distinct rates per timestamp."""
    return quality.distinct_ticks(read_stored_ticks(spark, data_dir))


MERGE_POLLERS_SQL = f"""
SELECT series, ts, rate, make_timestamp(epoch_us(min(fetched_at))) AS first_fetched_at,
       first(poller ORDER BY fetched_at, response_id) AS first_poller,
       count(*) AS n_responses, count(DISTINCT poller) AS n_pollers
FROM {RESPONSE_TICKS} GROUP BY ALL"""


def merge_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks across redundant pollers, recording which poller fetched each tick first."""
    return quality.merge_poller_ticks(read_table(spark, data_dir, "responses"))


POLL_HEALTH_SQL = f"""
SELECT feed, poller, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS n_polls,
       count(*) FILTER (status IS NULL) AS n_timeouts, count(*) FILTER (status <> 200) AS n_refused,
       count(*) FILTER (status = 200 AND NOT good) AS n_bad_body, count(*) FILTER (good) AS n_good,
       count(DISTINCT ts) FILTER (good) AS n_update_times
FROM (SELECT *, {TICK_COUNT_SQL} > 0 AS good FROM {RESPONSE_QUOTES_SQL}) GROUP BY ALL"""


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timeouts, non-200 responses, invalid bodies and valid quotes per feed, poller and hour."""
    return quality.poll_health(read_table(spark, data_dir, "responses"))


RECONCILE_LAKE_AND_STREAM_SQL = f"""
WITH lake AS (SELECT series, ts, rate, count(DISTINCT line_id) AS n FROM {LAKE_TICKS} GROUP BY ALL),
stream AS (SELECT series, ts, rate, count(DISTINCT sequence_no) AS n FROM {RECORD_TICKS} GROUP BY ALL)
SELECT series, ts, rate, CASE WHEN lake.n IS NULL THEN 'lake' ELSE 'stream' END AS missing_from,
       coalesce(lake.n, stream.n) AS copies
FROM lake FULL JOIN stream USING (series, ts, rate) WHERE lake.n IS NULL OR stream.n IS NULL"""


def reconcile_lake_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks present in only the lake or only the stream, which can occur because the dual write is not atomic."""
    return quality.reconcile(
        read_table(spark, data_dir, "lake_lines"),
        read_table(spark, data_dir, "stream_records"),
    )


def profile_quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the raw lake to detect schema drift in the feed."""
    return quality.profile_fields(read_table(spark, data_dir, "lake_lines"))
