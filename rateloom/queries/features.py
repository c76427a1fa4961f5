"""Queries for rolling statistics and labels over the stored ticks."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators import rolling
from rateloom.queries.common import (
    ROLLING_STATS_SQL,
    STORED_TICKS_SQL,
    DISTINCT_TICKS_SQL,
    build_features_sql,
    read_stored_ticks,
)

_COLUMNS = "series, ts, day(ts) AS day, hour(ts) AS hour, rate, rolling_mean, rolling_std, target"

FEATURE_TABLE_SQL = f"SELECT {_COLUMNS} FROM {build_features_sql(STORED_TICKS_SQL)}"


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's 31-tick rolling mean, standard deviation and next rate over the whole series."""
    return rolling.build_feature_table(read_stored_ticks(spark, data_dir))


FEATURE_TABLE_DAY_HOUR_SQL = f"SELECT {_COLUMNS} FROM {build_features_sql(STORED_TICKS_SQL, 'series, day(ts), hour(ts)')}"


def feature_table_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with windows and labels partitioned by series, day of month and hour."""
    return rolling.build_feature_table(
        read_stored_ticks(spark, data_dir), scope="day_hour"
    )


ROLLING_MEAN_SQL = f"SELECT series, ts, rate, rolling_mean FROM ({FEATURE_TABLE_SQL})"


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean over each tick and up to 30 preceding ticks."""
    return rolling.rolling_mean(read_stored_ticks(spark, data_dir))


ROLLING_MEAN_DAY_HOUR_SQL = (
    f"SELECT series, ts, rate, rolling_mean FROM ({FEATURE_TABLE_DAY_HOUR_SQL})"
)


def rolling_mean_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, partitioned by series, day of month and hour."""
    return rolling.rolling_mean(read_stored_ticks(spark, data_dir), scope="day_hour")


ROLLING_STD_SQL = f"SELECT series, ts, rate, rolling_std FROM ({FEATURE_TABLE_SQL})"


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation over each tick and up to 30 preceding ticks."""
    return rolling.rolling_std(read_stored_ticks(spark, data_dir))


ROLLING_STD_DAY_HOUR_SQL = (
    f"SELECT series, ts, rate, rolling_std FROM ({FEATURE_TABLE_DAY_HOUR_SQL})"
)


def rolling_std_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling standard deviation, partitioned by series, day of month and hour."""
    return rolling.rolling_std(read_stored_ticks(spark, data_dir), scope="day_hour")


NEXT_TARGET_SQL = f"SELECT series, ts, rate, target FROM ({FEATURE_TABLE_SQL})"


def next_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tick with the next rate in its series."""
    return rolling.next_target(read_stored_ticks(spark, data_dir))


NEXT_TARGET_DAY_HOUR_SQL = (
    f"SELECT series, ts, rate, target FROM ({FEATURE_TABLE_DAY_HOUR_SQL})"
)


def next_target_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each tick with the next rate for the same series, day of month and hour."""
    return rolling.next_target(read_stored_ticks(spark, data_dir), scope="day_hour")


def rolling_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a custom aggregate to each trailing window, in this case the largest rate drop within 60 ticks."""
    return rolling.rolling_apply(
        read_stored_ticks(spark, data_dir),
        rolling.largest_fall,
        length=60,
        name="largest_fall",
    )


BAND_BREAKS_SQL = f"""
SELECT series, ts, rate, rolling_mean AS prior_mean, rolling_std AS prior_std,
       CASE WHEN rate > rolling_mean THEN 'up' ELSE 'down' END AS direction
FROM (SELECT *, {ROLLING_STATS_SQL}, count(*) OVER frame AS n, max(rate) OVER frame AS highest FROM {DISTINCT_TICKS_SQL}
      WINDOW frame AS (PARTITION BY series ORDER BY ts, rate ROWS BETWEEN 31 PRECEDING AND 1 PRECEDING))
WHERE n = 31 AND CASE WHEN rolling_std = 0 THEN rate <> highest ELSE abs(rate - rolling_mean) > 3 * rolling_std END"""


def band_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers: ticks more than three standard deviations from the mean of the preceding 31 ticks."""
    return rolling.find_band_outliers(read_stored_ticks(spark, data_dir))
