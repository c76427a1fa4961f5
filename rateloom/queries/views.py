"""Queries that publish the batch views and serve page data from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions import clock
from rateloom.operators import recent, summaries, views
from rateloom.operators.forecast import forecast
from rateloom.plans import publish, serve
from rateloom.queries.common import (
    LAKE_TICKS,
    RATE_AGGS_SQL,
    STORED_TICKS_SQL,
    build_features_sql,
    live_ticks,
    create_scratch_lake,
    create_scratch_view_store,
    read_stored_ticks,
)
from rateloom.queries.summaries import DAILY_STATS_SQL, HOURLY_STATS_SQL
from rateloom.session import materialize, create_scratch_dir
from rateloom.sources.inputs import table_path

# Reset rolling means each hour and join them to the rates on timestamp, for dashboards that depend on that layout.
_HOURLY_JOINED = {"scope": "day_hour", "fan_out": True}


def _build_period_views_sql(ticks: str) -> str:
    return f"""
    SELECT view_name, series, 1 - row_number() OVER newest_first AS periods_from_now, period_start, {RATE_AGGS_SQL}
    FROM (SELECT *, unnest(['daily', 'hourly']) AS view_name,
                 unnest([date_trunc('day', ts), date_trunc('hour', ts)]) AS period_start FROM {ticks})
    GROUP BY view_name, series, period_start
    WINDOW newest_first AS (PARTITION BY view_name, series ORDER BY period_start DESC)
    QUALIFY view_name = 'daily' OR periods_from_now > -24"""


def _build_rolling_views_sql(features: str) -> str:
    return f"""
    SELECT view_name, series, ts, rate, rolling_mean
    FROM (SELECT *, max(place) OVER (PARTITION BY series) - place AS age,
                 unnest(['last_week', 'last_day']) AS view_name, unnest([10080, 1440]) AS kept FROM {features})
    WHERE age < kept"""


def _build_batch_views_sql(ticks: str) -> str:
    return f"""
    WITH recent AS ({_build_rolling_views_sql(build_features_sql(ticks, "series, day(ts), hour(ts)"))})
    SELECT view_name, series, period_start AS ts, NULL AS rate, mean_rate, max_rate, min_rate
    FROM ({_build_period_views_sql(ticks)})
    UNION ALL
    SELECT rates.view_name, series, ts, rates.rate, means.rolling_mean, NULL, NULL
    FROM recent AS rates JOIN recent AS means USING (series, ts) WHERE means.view_name = 'last_week'"""


PUBLISH_BATCH_VIEWS_SQL = _build_batch_views_sql(STORED_TICKS_SQL)


def publish_batch_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four batch views, with rolling means per day of month and hour joined to the rates on timestamp."""
    store = create_scratch_view_store(spark)
    publish.publish_batch_views(
        spark, table_path(data_dir, "ticks"), store.root, **_HOURLY_JOINED
    )
    return serve.load_batch_views(store)


NIGHTLY_REFRESH_SQL = _build_batch_views_sql(
    f"(SELECT series, ts, rate FROM {LAKE_TICKS})"
)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job: load the lake files into the tick table, then publish the four batch views from it."""
    root = create_scratch_dir(spark, "nightly")
    store = create_scratch_view_store(spark)
    lake_dir = create_scratch_lake(spark, data_dir)
    publish.nightly_refresh(
        spark,
        lake_dir,
        f"{root}/ticks",
        f"{root}/quarantine",
        store.root,
        **_HOURLY_JOINED,
    )
    return serve.load_batch_views(store)


SERVE_HIGH_LOW_SQL = _build_period_views_sql(STORED_TICKS_SQL)


def serve_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the high/low page: the published daily and hourly views, with offsets from the latest period."""
    store = create_scratch_view_store(spark)
    publish.publish_high_low(
        materialize(summaries.hourly_stats(read_stored_ticks(spark, data_dir))), store
    )
    return serve.high_low_page(store)


SERVE_ROLLING_SQL = _build_rolling_views_sql(build_features_sql(STORED_TICKS_SQL))


def serve_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the rolling-mean page: the published last-day and last-week views, with a continuous rolling mean."""
    store = create_scratch_view_store(spark)
    publish.publish_rolling(read_stored_ticks(spark, data_dir), store)
    return serve.rolling_page(store)


def serve_projections(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Serve the projections page: the published projections and window, with horizon labels and the current time."""
    store = create_scratch_view_store(spark)
    publish.publish_projections(live_ticks(spark, data_dir), store)
    return serve.projections_page(store, now).drop("is_current")


PUBLISH_VIEWS_SQL = f"""
SELECT view_name, series, period_start AS ts, NULL AS rate, mean_rate, max_rate, min_rate FROM ({SERVE_HIGH_LOW_SQL})
UNION ALL SELECT *, NULL, NULL FROM ({SERVE_ROLLING_SQL})"""


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four batch views with the defaults: a continuous rolling mean and one row per tick."""
    store = create_scratch_view_store(spark)
    publish.publish_batch_views(spark, table_path(data_dir, "ticks"), store.root)
    return serve.load_batch_views(store)


READ_VIEW_SQL = DAILY_STATS_SQL


def read_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily view, register it with Spark SQL, and read it by name."""
    store = create_scratch_view_store(spark)
    publish.publish_daily(read_stored_ticks(spark, data_dir), store)
    store.register("daily")
    return spark.table("daily")


LAST_WEEK_VIEW_SQL = f"SELECT * EXCLUDE (view_name) FROM ({SERVE_ROLLING_SQL}) WHERE view_name = 'last_week'"


def last_week_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 10,080 ticks per series with their rolling mean."""
    return views.recent_rolling_means(
        read_stored_ticks(spark, data_dir), recent.WEEK_TICKS
    ).drop("age")


LAST_DAY_VIEW_SQL = f"SELECT * EXCLUDE (view_name) FROM ({SERVE_ROLLING_SQL}) WHERE view_name = 'last_day'"


def last_day_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,440 ticks per series with their rolling mean."""
    return views.recent_rolling_means(
        read_stored_ticks(spark, data_dir), recent.DAY_TICKS
    ).drop("age")


PERIODS_FROM_NOW_SQL = f"""
SELECT *, 1 - row_number() OVER (PARTITION BY series ORDER BY date DESC) AS periods_from_now FROM ({DAILY_STATS_SQL})"""


def periods_from_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily view with a period offset (0, -1, -2, ...) counted back from each series' latest day."""
    return recent.periods_from_now(
        summaries.daily_stats(read_stored_ticks(spark, data_dir)), ["date"]
    )


CHRONOLOGICAL_VIEW_SQL = f"{PERIODS_FROM_NOW_SQL} ORDER BY series, periods_from_now"


def chronological_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily view with period offsets, sorted chronologically for plotting."""
    return views.sort_chronologically(periods_from_now(spark, data_dir))


PROJECT_RENAME_SQL = f"""
SELECT series, date, hour AS timestamp, mean_rate AS mean, max_rate AS max, min_rate AS min FROM ({HOURLY_STATS_SQL})"""


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly view with its columns renamed to the short names used in chart legends."""
    hourly_df = summaries.hourly_stats(
        read_stored_ticks(spark, data_dir), newest=recent.VIEW_HOURS
    )
    column_aliases = {
        "hour": "timestamp",
        "mean_rate": "mean",
        "max_rate": "max",
        "min_rate": "min",
    }
    return views.select_and_rename(
        hourly_df, {"series": "series", "date": "date", **column_aliases}
    )


COERCE_TIMESTAMP_SQL = f"SELECT *, date::TIMESTAMP AS ts FROM ({DAILY_STATS_SQL})"


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily view with its date cast to a timestamp column, for use as a time axis."""
    return summaries.daily_stats(read_stored_ticks(spark, data_dir)).withColumn(
        "ts", clock.coerce_timestamp(F.col("date"))
    )


def projection_table(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Format the live tick forecasts for display, with horizon labels and the current time."""
    projections = views.format_projections(
        forecast(recent.latest_windows(live_ticks(spark, data_dir))), now
    )
    return projections.select("series", "generated_at", "as_of", "label", "prediction")
