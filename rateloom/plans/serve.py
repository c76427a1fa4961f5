"""Build the data for each dashboard page using only published views."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.functions.clock import timestamp_from_date_hour
from rateloom.operators.recent import periods_from_now
from rateloom.operators.views import (
    sort_chronologically,
    format_projections,
    union_views,
)
from rateloom.sources.tables import DatePartitionedTable
from rateloom.sources.views import UnknownViewError, ViewStore

HIGH_LOW_VIEWS = ("daily", "hourly")
ROLLING_VIEWS = ("last_week", "last_day")
CHART_VIEWS = (*HIGH_LOW_VIEWS, *ROLLING_VIEWS, "window")

_RATE_COLUMNS = ("mean_rate", "max_rate", "min_rate")

# Including the rate in the join key reduces skew by spreading a high-volume day's ticks across many tasks.
_EXTREME_TIMES_SQL = """
SELECT series, date,
       max_rate, min(ts) FILTER (WHERE rate = max_rate) AS high_at,
       min_rate, min(ts) FILTER (WHERE rate = min_rate) AS low_at
FROM tick_table
JOIN (SELECT series, date, max_rate, min_rate, explode(array(max_rate, min_rate)) AS rate FROM daily)
USING (series, date, rate)
WHERE date BETWEEN :first AND :last
GROUP BY series, date, max_rate, min_rate
"""


def high_low_page(views: ViewStore, names: Sequence[str] = HIGH_LOW_VIEWS) -> DataFrame:
    """Return the selected high/low views in chronological order, with each period's offset from the latest."""
    views_with_offsets = {
        name: periods_from_now(
            _select_with_period_start(view, "period_start"), ["period_start"]
        )
        for name, view in _load_views(views, names, HIGH_LOW_VIEWS).items()
    }
    page = union_views(views_with_offsets).select(
        "view_name", "series", "periods_from_now", "period_start", *_RATE_COLUMNS
    )
    return sort_chronologically(page)


def rolling_page(views: ViewStore, names: Sequence[str] = ROLLING_VIEWS) -> DataFrame:
    """Return the selected views of recent ticks with their rolling mean."""
    return union_views(_load_views(views, names, ROLLING_VIEWS)).select(
        "view_name", "series", "ts", "rate", "rolling_mean"
    )


def load_chart_page(
    views: ViewStore, name: str, series: str | None = None
) -> DataFrame:
    """Load only the named view in the common chart schema, sorted chronologically and optionally filtered by series.

    ``ts`` is the tick timestamp or period start, and ``mean_rate`` is the rolling or period mean. Columns missing from
    the view are null.
    """
    view = filter_by_series(_load_views(views, [name], CHART_VIEWS)[name], series)
    if name in HIGH_LOW_VIEWS:
        view = periods_from_now(_select_with_period_start(view, "ts"), ["ts"])
    elif name in ROLLING_VIEWS:
        view = view.withColumns(
            {"periods_from_now": -F.col("age"), "mean_rate": F.col("rolling_mean")}
        )
    missing_columns = {
        column: F.lit(None).cast("double")
        for column in ("rate", *_RATE_COLUMNS)
        if column not in view.columns
    }
    page = view.withColumns({"view_name": F.lit(name), **missing_columns})
    return sort_chronologically(
        page.select(
            "view_name", "series", "periods_from_now", "ts", "rate", *_RATE_COLUMNS
        )
    )


def filter_by_series(page: DataFrame, series: str | None) -> DataFrame:
    return page if series is None else page.filter(F.col("series") == series)


def projections_page(views: ViewStore, now: datetime | None = None) -> DataFrame:
    """Return the current projections with horizon labels and the tick that each is based on.

    Each cycle publishes the window before running the model, so ``is_current`` is false until the forecast catches up.
    """
    labelled = format_projections(views.load("projections"), now)
    latest_ticks = (
        views.load("window")
        .filter(F.col("periods_from_now") == 0)
        .select("series", "ts", "rate")
    )
    is_current = (F.col("as_of") == F.col("ts")) & (
        F.col("latest_rate") == F.col("rate")
    )
    page = labelled.join(latest_ticks, "series").withColumn("is_current", is_current)
    return page.select(
        "series",
        "label",
        "generated_at",
        "as_of",
        "latest_rate",
        "prediction",
        "is_current",
    )


def window_page(views: ViewStore) -> DataFrame:
    """Return the ticks in the current live window in chronological order."""
    return sort_chronologically(
        views.load("window").select("series", "periods_from_now", "ts", "rate")
    )


def load_batch_views(views: ViewStore) -> DataFrame:
    """Union the four batch views. ``ts`` is the tick time or period start; ``mean_rate`` the rolling or period mean."""
    period_views = {
        name: _select_with_period_start(views.load(name), "ts")
        for name in HIGH_LOW_VIEWS
    }
    rolling_views = {
        name: views.load(name).withColumnRenamed("rolling_mean", "mean_rate")
        for name in ROLLING_VIEWS
    }
    return union_views(period_views | rolling_views).select(
        "view_name", "series", "ts", "rate", *_RATE_COLUMNS
    )


def overview(views: ViewStore) -> DataFrame:
    """Return one row per series with its latest daily statistics (batch) and next predicted rate (streaming)."""
    daily_by_series = views.load("daily").groupBy("series")
    batch = daily_by_series.agg(
        F.sum("n").alias("n_ticks"),
        F.max("date").alias("last_date"),
        *(F.max_by(name, "date").alias(name) for name in _RATE_COLUMNS),
    )
    live = views.load("projections").filter(F.col("horizon") == 1)
    return batch.join(
        live.select("series", "as_of", "latest_rate", "prediction"), "series", "full"
    )


def find_high_low_times(
    ticks: DatePartitionedTable, views: ViewStore, start_date: date, end_date: date
) -> DataFrame:
    """Return the time of each daily high and low in an inclusive date range, scanning only those tick partitions.

    The ``tick_table`` and ``daily`` temp views stay registered for further SQL queries.
    """
    ticks.read().createOrReplaceTempView("tick_table")
    views.register("daily")
    return ticks.spark.sql(
        _EXTREME_TIMES_SQL, args={"first": start_date, "last": end_date}
    )


def _load_views(
    views: ViewStore, names: Sequence[str], allowed_names: Sequence[str]
) -> dict[str, DataFrame]:
    if unknown := [name for name in names if name not in allowed_names]:
        raise UnknownViewError(
            f"This page shows {' and '.join(allowed_names)}, not {', '.join(unknown)}."
        )
    return {name: views.load(name) for name in names}


def _select_with_period_start(periods: DataFrame, output_col: str) -> DataFrame:
    start = timestamp_from_date_hour(
        "date", F.col("hour") if "hour" in periods.columns else 0
    )
    return periods.select("series", start.alias(output_col), *_RATE_COLUMNS)
