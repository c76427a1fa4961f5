"""Queries that incrementally update stored tables from live ticks and lake lines."""

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators.normalize import with_calendar_columns
from rateloom.plans import refresh
from rateloom.queries.common import (
    LAKE_TICKS,
    LIVE_TICKS_SQL,
    DISTINCT_LIVE_TICKS_SQL,
    RATE_AGGS_SQL,
    STORED_TICKS_SQL,
    DISTINCT_TICKS_SQL,
    build_features_sql,
    live_ticks,
    read_stored_ticks,
)
from rateloom.session import create_scratch_dir
from rateloom.sources.inputs import read_table
from rateloom.sources.tables import tick_table

MERGE_TICKS_SQL = f"""
SELECT series, ts, rate,
       CASE WHEN first_arrived_at IS NULL THEN 'history' WHEN in_history THEN 'both' ELSE 'live' END AS origin,
       first_arrived_at
FROM (SELECT *, true AS in_history FROM {DISTINCT_TICKS_SQL})
FULL JOIN (SELECT series, ts, rate, min(arrived_at) AS first_arrived_at FROM {LIVE_TICKS_SQL} GROUP BY ALL)
USING (series, ts, rate)"""


def merge_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct historical ticks and merge in the live ticks, deduplicating any overlap."""
    merged = refresh.MergedTicks(spark, f"{create_scratch_dir(spark, 'merge')}/ticks")
    merged.store_history(read_stored_ticks(spark, data_dir))
    merged.merge(live_ticks(spark, data_dir))
    return merged.table.read().drop("date")


BACKFILL_TICKS_FROM_LAKE_SQL = f"""
SELECT series, ts::DATE AS date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       {RATE_AGGS_SQL}
FROM (SELECT *, false AS added FROM {STORED_TICKS_SQL}
      UNION ALL SELECT *, true FROM (SELECT series, ts, rate FROM {LAKE_TICKS} EXCEPT FROM {STORED_TICKS_SQL}))
GROUP BY ALL"""


def backfill_ticks_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the tick table from the lake and report existing and added row counts per series and date."""
    root = create_scratch_dir(spark, "backfill")
    tick_table(spark, f"{root}/ticks").replace(
        with_calendar_columns(read_stored_ticks(spark, data_dir))
    )
    refresh.backfill(
        read_table(spark, data_dir, "lake_lines"), f"{root}/ticks", f"{root}/quarantine"
    )
    return refresh.backfill_report(spark, f"{root}/ticks")


_NEW_TICKS = f"SELECT *, true FROM (FROM {DISTINCT_LIVE_TICKS_SQL} EXCEPT FROM {STORED_TICKS_SQL})"

REFRESH_DAILY_VIEW_SQL = f"""
SELECT series, ts::DATE AS date, count(*) AS n, {RATE_AGGS_SQL},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged'
       END AS change_kind
FROM (SELECT *, false AS is_new FROM {STORED_TICKS_SQL} UNION ALL {_NEW_TICKS}) GROUP BY ALL"""


def refresh_daily_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily view from the history, then upsert the days affected by new and late live ticks."""
    view = refresh.DailyView(
        read_stored_ticks(spark, data_dir), create_scratch_dir(spark, "daily")
    )
    view.publish()
    view.apply(live_ticks(spark, data_dir))
    return view.table.read()


REFRESH_FEATURES_SQL = f"""
SELECT series, ts, rate, rolling_mean, rolling_std, target, is_new
FROM {build_features_sql(f"(SELECT *, false AS is_new FROM {DISTINCT_TICKS_SQL} UNION ALL {_NEW_TICKS})")}
QUALIFY bool_or(is_new) OVER (PARTITION BY series ORDER BY place ROWS BETWEEN 30 PRECEDING AND 1 FOLLOWING)"""


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the history, then upsert and return the rows affected by the live ticks."""
    store = refresh.FeatureStore(
        spark, f"{create_scratch_dir(spark, 'features')}/features"
    )
    store.rebuild(read_stored_ticks(spark, data_dir))
    return store.apply(live_ticks(spark, data_dir))
