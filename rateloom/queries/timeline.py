"""Time-series queries on the stored ticks: time-based windows and targets, resampling, gaps and cross rates."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators import timeline
from rateloom.queries.common import (
    ROLLING_STATS_SQL,
    STORED_TICKS_SQL,
    DISTINCT_TICKS_SQL,
    read_stored_ticks,
)

ROLLING_30_MINUTES_SQL = f"""
SELECT DISTINCT ON (series, ts) series, ts, count(*) OVER frame AS n, {ROLLING_STATS_SQL} FROM {DISTINCT_TICKS_SQL}
WINDOW frame AS (PARTITION BY series ORDER BY ts RANGE BETWEEN INTERVAL 1800 SECONDS PRECEDING AND CURRENT ROW)"""


def rolling_30_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation over a 30-minute range window, regardless of tick density."""
    return timeline.rolling_stats_by_time(read_stored_ticks(spark, data_dir))


_TARGET = """(min((ts, rate)) OVER (PARTITION BY series ORDER BY epoch(ts)
    RANGE BETWEEN 60 * {0} FOLLOWING AND 60 * {0} + 59 FOLLOWING))[2] AS target_{0}"""
HORIZON_TARGETS_SQL = (
    f"SELECT *, {', '.join(map(_TARGET.format, (1, 5, 10)))} FROM {DISTINCT_TICKS_SQL}"
)


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tick with the actual rates observed 1, 5 and 10 minutes later."""
    return timeline.add_horizon_targets(read_stored_ticks(spark, data_dir))


MINUTE_GRID_SQL = f"""
WITH closes AS (
    SELECT series, date_trunc('minute', ts) AS minute, last(rate ORDER BY ts, rate) AS rate, max(ts) AS source_ts
    FROM {STORED_TICKS_SQL} GROUP BY ALL),
grid AS (
    SELECT series, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute_start
    FROM closes GROUP BY series)
SELECT grid.series, minute_start, rate, source_ts, minute < minute_start AS is_filled
FROM grid ASOF JOIN closes ON grid.series = closes.series AND minute_start >= minute
WHERE date_diff('minute', minute, minute_start) <= 60"""


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to one tick per minute, forward-filling for up to an hour."""
    return timeline.minute_grid(read_stored_ticks(spark, data_dir))


TICK_GAPS_SQL = f"""
SELECT series, ts AS gap_start, lead(ts) OVER (PARTITION BY series ORDER BY ts) AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds
FROM {STORED_TICKS_SQL} QUALIFY gap_seconds > 60"""


def tick_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in each series: gaps of more than a minute between valid ticks."""
    return timeline.tick_gaps(read_stored_ticks(spark, data_dir))


FROZEN_RATES_SQL = f"""
SELECT series, min(ts) AS run_start, max(ts) AS run_end, rate, count(*) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY ts, rate)
              - row_number() OVER (PARTITION BY series, rate ORDER BY ts) AS run FROM {DISTINCT_TICKS_SQL})
GROUP BY series, rate, run HAVING n >= 31"""


def frozen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive ticks whose rate is constant for at least a full rolling window."""
    return timeline.find_constant_rate_runs(read_stored_ticks(spark, data_dir))


CROSS_RATES_SQL = f"""
WITH usd AS (SELECT ts AS quoted_at, max(rate) AS quoted FROM {STORED_TICKS_SQL} WHERE series = 'USD' AND rate > 0 GROUP BY ts)
SELECT series, ts, rate, CASE WHEN date_diff('second', quoted_at, ts) <= 60 THEN quoted_at END AS usd_ts,
       CASE WHEN usd_ts IS NOT NULL THEN quoted END AS usd_rate, rate / usd_rate AS per_usd
FROM {DISTINCT_TICKS_SQL} ASOF LEFT JOIN usd ON ts >= quoted_at WHERE series <> 'USD'"""


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rate per USD using an as-of join to the USD ticks."""
    rates = timeline.compute_cross_rates(read_stored_ticks(spark, data_dir), base="USD")
    return rates.withColumnsRenamed(
        {"base_ts": "usd_ts", "base_rate": "usd_rate", "per_base": "per_usd"}
    )
