"""Jobs that build and publish views from the tick table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rateloom.operators import backtest, summaries
from rateloom.operators.candidates import Candidates, load_candidates
from rateloom.operators.forecast import forecast
from rateloom.operators.normalize import filter_finite_ticks
from rateloom.operators.recent import (
    DAY_TICKS,
    WEEK_TICKS,
    latest_hours,
    latest_windows,
    window_rows,
)
from rateloom.operators.rolling import Scope
from rateloom.operators.views import filter_latest_ticks, recent_rolling_means
from rateloom.plans.normalize import normalize_lake
from rateloom.schemas import KERNEL_CANDIDATES_SCHEMA
from rateloom.session import cached, run_concurrently
from rateloom.sources.inputs import read_parquet
from rateloom.sources.tables import read_ticks
from rateloom.sources.views import ViewStore


def publish_daily(ticks: DataFrame, views: ViewStore) -> None:
    views.publish("daily", summaries.daily_stats(ticks))


def publish_high_low(hourly: DataFrame, views: ViewStore) -> None:
    """From ``hourly_stats``, publish ``daily`` for the full history and ``hourly`` for each series' latest 24 hours."""
    views.publish("daily", summaries.rollup_hourly_to_daily(hourly))
    views.publish("hourly", latest_hours(hourly))


def publish_rolling(
    ticks: DataFrame,
    views: ViewStore,
    scope: Scope = "series",
    fan_out: bool = False,
    hours: DataFrame | None = None,
) -> None:
    """Publish ``last_week`` and ``last_day``: the latest 10,080 and 1,440 ticks with their rolling means."""
    views.publish(
        "last_week",
        recent_rolling_means(ticks, WEEK_TICKS, scope, fan_out, hours=hours),
    )
    views.publish("last_day", filter_latest_ticks(views.load("last_week"), DAY_TICKS))


def publish_batch_views(
    spark: SparkSession,
    table_path: str,
    views_path: str,
    scope: Scope = "series",
    fan_out: bool = False,
) -> None:
    """Rebuild the four batch views from the tick table. See ``recent_rolling_means`` for ``scope`` and ``fan_out``.

    The table is scanned twice: once for the hourly statistics, which also determine where each series' last week
    starts, and once for that week's ticks.
    """
    ticks = filter_finite_ticks(read_ticks(spark, table_path))
    views = ViewStore(spark, views_path)
    with cached(summaries.hourly_stats(ticks)) as hourly:
        run_concurrently(
            spark,
            lambda: publish_high_low(hourly, views),
            lambda: publish_rolling(ticks, views, scope, fan_out, hourly),
        )


def nightly_refresh(
    spark: SparkSession,
    lake_path: str,
    table_path: str,
    quarantine_path: str,
    views_path: str,
    scope: Scope = "series",
    fan_out: bool = False,
    currencies: Sequence[str] | None = None,
) -> None:
    """Run the nightly full refresh: rebuild the tick table from the lake, then the batch views from the table."""
    normalize_lake(spark, lake_path, table_path, quarantine_path, currencies)
    publish_batch_views(spark, table_path, views_path, scope, fan_out)


def publish_projections(ticks: DataFrame, views: ViewStore) -> None:
    """Publish ``window`` and ``projections`` from stored ticks. This is the batch equivalent of the streaming job."""
    with cached(latest_windows(ticks)) as windows:
        views.publish("window", window_rows(windows))
        views.publish("projections", forecast(windows))


def publish_best_models(
    ticks: DataFrame, candidates: Candidates, views: ViewStore
) -> None:
    """Publish every candidate's one-step backtest as ``model_scores`` and each series' best model as ``models``."""
    views.publish("model_scores", backtest.rmse_scores(ticks, candidates, horizons=[1]))
    views.publish("models", backtest.best_models(views.load("model_scores")))


def select_models(
    spark: SparkSession, table_path: str, candidates_path: str, views_path: str
) -> None:
    """Run ``publish_best_models`` on a stored tick table and a stored candidates table."""
    candidates = load_candidates(
        read_parquet(spark, candidates_path, KERNEL_CANDIDATES_SCHEMA)
    )
    publish_best_models(
        read_ticks(spark, table_path), candidates, ViewStore(spark, views_path)
    )
