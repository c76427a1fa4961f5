"""Mean, high and low aggregates of the stored ticks by hour, day and longer periods."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators import recent, summaries
from rateloom.queries.common import (
    RATE_AGGS_SQL,
    STORED_TICKS_SQL,
    DISTINCT_TICKS_SQL,
    read_stored_ticks,
)

DAILY_STATS_SQL = f"SELECT series, ts::DATE AS date, count(*) AS n, {RATE_AGGS_SQL} FROM {STORED_TICKS_SQL} GROUP BY ALL"


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and minimum rate per series and day."""
    return summaries.daily_stats(read_stored_ticks(spark, data_dir))


DAILY_MEAN_SQL = f"SELECT series, date, mean_rate FROM ({DAILY_STATS_SQL})"


def daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate per series and day."""
    return daily_stats(spark, data_dir).select("series", "date", "mean_rate")


DAILY_MIN_SQL = f"SELECT series, date, min_rate FROM ({DAILY_STATS_SQL})"


def daily_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum rate per series and day."""
    return daily_stats(spark, data_dir).select("series", "date", "min_rate")


DAILY_MAX_SQL = f"SELECT series, date, max_rate FROM ({DAILY_STATS_SQL})"


def daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum rate per series and day."""
    return daily_stats(spark, data_dir).select("series", "date", "max_rate")


HOURLY_CANDLES_SQL = f"""
SELECT series, ts::DATE AS date, hour(ts) AS hour, count(*) AS n,
       first(rate ORDER BY ts, rate) AS open_rate, last(rate ORDER BY ts, rate) AS close_rate, {RATE_AGGS_SQL}
FROM {STORED_TICKS_SQL} GROUP BY ALL"""


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC (open, high, low, close) candles and the mean rate over each series' full history."""
    return summaries.hourly_candles(read_stored_ticks(spark, data_dir))


HOURLY_MEAN_SQL = f"SELECT series, date, hour, mean_rate FROM ({HOURLY_CANDLES_SQL})"


def hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate per series and hour."""
    return summaries.hourly_stats(read_stored_ticks(spark, data_dir)).select(
        "series", "date", "hour", "mean_rate"
    )


HOURLY_MIN_SQL = f"SELECT series, date, hour, min_rate FROM ({HOURLY_CANDLES_SQL})"


def hourly_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum rate per series and hour."""
    return summaries.hourly_stats(read_stored_ticks(spark, data_dir)).select(
        "series", "date", "hour", "min_rate"
    )


HOURLY_MAX_SQL = f"SELECT series, date, hour, max_rate FROM ({HOURLY_CANDLES_SQL})"


def hourly_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum rate per series and hour."""
    return summaries.hourly_stats(read_stored_ticks(spark, data_dir)).select(
        "series", "date", "hour", "max_rate"
    )


HOURLY_STATS_SQL = f"""
SELECT * EXCLUDE (open_rate, close_rate) FROM ({HOURLY_CANDLES_SQL})
QUALIFY row_number() OVER (PARTITION BY series ORDER BY date DESC, hour DESC) <= 24"""


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly view: mean, high and low for the latest 24 non-empty hours per series."""
    return summaries.hourly_stats(
        read_stored_ticks(spark, data_dir), newest=recent.VIEW_HOURS
    )


LATEST_HOURS_SQL = f"SELECT series, date, hour, n FROM ({HOURLY_STATS_SQL})"


def latest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick counts for the latest 24 non-empty hours per series."""
    return hourly_stats(spark, data_dir).select("series", "date", "hour", "n")


PERIOD_STATS_SQL = f"""
SELECT series, time_frame, date_trunc(time_frame, ts)::DATE AS period_start, count(*) AS n, {RATE_AGGS_SQL}
FROM (SELECT *, unnest(['week', 'month', 'year']) AS time_frame FROM {STORED_TICKS_SQL}) GROUP BY ALL
UNION ALL
SELECT series, 'all', min(ts)::DATE, count(*), {RATE_AGGS_SQL} FROM {STORED_TICKS_SQL} GROUP BY series"""


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, high and low per calendar week, month and year, and over the full history."""
    return summaries.period_stats(read_stored_ticks(spark, data_dir))


TRAILING_PERIOD_STATS_SQL = f"""
SELECT series, time_frame, as_of, count(*) AS n,
       first(rate ORDER BY ts, rate) AS first_rate, last(rate ORDER BY ts, rate) AS last_rate, {RATE_AGGS_SQL}
FROM (SELECT *, max(ts) OVER (PARTITION BY series) AS as_of,
             unnest(['hour', 'day', 'week']) AS time_frame, unnest([3600, 86400, 604800]) AS seconds
      FROM {STORED_TICKS_SQL})
WHERE ts > as_of - to_seconds(seconds) GROUP BY ALL"""


def trailing_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate statistics over the trailing hour, day and week, ending at each series' latest tick."""
    return summaries.trailing_period_stats(read_stored_ticks(spark, data_dir))


TIME_WEIGHTED_DAILY_MEAN_SQL = f"""
SELECT series, ts::DATE AS date, sum(stood)::BIGINT AS covered_seconds, sum(rate * stood) / sum(stood) AS weighted_mean
FROM (SELECT *, date_diff('second', ts, coalesce(lead(ts) OVER same_day, ts::DATE + 1)) AS stood FROM {DISTINCT_TICKS_SQL}
      WINDOW same_day AS (PARTITION BY series, ts::DATE ORDER BY ts, rate))
GROUP BY ALL"""


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean weighted by each rate's duration, so duplicates and bursts do not bias it."""
    return summaries.time_weighted_daily_mean(read_stored_ticks(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and 5th and 95th percentiles per series and day."""
    return summaries.approx_rate_quantiles(read_stored_ticks(spark, data_dir))


def approx_distinct_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct ticks and active series per day and month."""
    return summaries.approx_distinct_ticks(read_stored_ticks(spark, data_dir))
