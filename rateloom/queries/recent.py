"""Queries for the latest ticks and downsampled history of each series."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators import recent
from rateloom.queries.common import (
    AGE_SQL,
    DISTINCT_LIVE_TICKS_SQL,
    STORED_TICKS_SQL,
    DISTINCT_TICKS_SQL,
    live_ticks,
    read_stored_ticks,
)
from rateloom.schemas import TICK_KEY

LATEST_TICKS_SQL = f"""
SELECT series, max(age) OVER (PARTITION BY series) - age AS x, -age AS periods_from_now, ts, rate
FROM (SELECT *, {AGE_SQL} AS age FROM {DISTINCT_TICKS_SQL}) WHERE age < 60"""


def latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the live window from history: the latest 60 distinct ticks per series, indexed from both ends."""
    return recent.window_rows(recent.latest_windows(read_stored_ticks(spark, data_dir)))


POSITION_INDEX_SQL = f"""
SELECT series, max(age) OVER (PARTITION BY series) - age AS x, ts, rate
FROM (SELECT *, {AGE_SQL} AS age FROM {DISTINCT_LIVE_TICKS_SQL}) WHERE age < 60"""


def position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data: the latest 60 distinct live ticks per series, indexed from 0 ignoring time gaps."""
    return recent.window_rows(recent.latest_windows(live_ticks(spark, data_dir))).drop(
        "periods_from_now"
    )


LATEST_SUMMARY_SQL = f"""
SELECT series, count(*) AS n, min(ts) AS window_start, max(ts) AS as_of,
       date_diff('second', max(ts), max(max(ts)) OVER ()) AS seconds_behind
FROM (FROM (FROM {STORED_TICKS_SQL} UNION FROM {DISTINCT_LIVE_TICKS_SQL}) QUALIFY {AGE_SQL} < 60) GROUP BY series"""


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tick count, time range and lag of each series' window over stored and live ticks combined."""
    ticks = read_stored_ticks(spark, data_dir).unionByName(
        live_ticks(spark, data_dir).select(*TICK_KEY)
    )
    return recent.window_summary(recent.latest_windows(ticks))


LATEST_WEEK_ROWS_SQL = f"SELECT * FROM {STORED_TICKS_SQL} QUALIFY {AGE_SQL} < 10080"


def latest_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10,080 ticks per series (one week at one tick per minute)."""
    return recent.latest_rows(read_stored_ticks(spark, data_dir), recent.WEEK_TICKS)


LATEST_DAY_ROWS_SQL = f"SELECT * FROM {STORED_TICKS_SQL} QUALIFY {AGE_SQL} < 1440"


def latest_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,440 ticks per series (one day at one tick per minute)."""
    return recent.latest_rows(read_stored_ticks(spark, data_dir), recent.DAY_TICKS)


THIN_HISTORY_SQL = f"SELECT series, {AGE_SQL} AS age, ts, rate FROM {STORED_TICKS_SQL} QUALIFY bit_count(age) <= 1"


def thin_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series at exponentially increasing intervals back from its latest tick."""
    return recent.downsample_history(read_stored_ticks(spark, data_dir))
