"""Mean, high and low by calendar period. With map-side aggregation, even a hot series shuffles one row per period."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    period_number,
    seconds_between,
    utc_date,
    utc_hour,
)
from rateloom.operators.blocks import is_core_row, split_series
from rateloom.operators.recent import latest_hours
from rateloom.schemas import TICK_KEY, TICK_ORDER
from rateloom.session import materialize_lookup_table

TRAILING_FRAMES = {"hour": HOUR, "day": DAY, "week": WEEK}

# Sketches retain 2**14 hashes: counts are exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14


def rate_aggregates() -> list[Column]:
    """Return the aggregate expressions ``n``, ``mean_rate``, ``max_rate`` and ``min_rate``."""
    return [
        F.count("*").alias("n"),
        F.avg("rate").alias("mean_rate"),
        F.max("rate").alias("max_rate"),
        F.min("rate").alias("min_rate"),
    ]


def quantile_columns(
    column: Column | str, levels: Mapping[str, float], accuracy: int
) -> list[Column]:
    """Return named quantile aggregates that share one sketch, each with a rank error of at most ``n / accuracy``."""
    estimates = F.percentile_approx(column, list(levels.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(levels)]


def daily_stats(ticks: DataFrame) -> DataFrame:
    """Compute count, mean, high and low per series and UTC date. The mean is weighted by row, not by time."""
    return ticks.groupBy("series", utc_date("ts").alias("date")).agg(*rate_aggregates())


def hourly_stats(ticks: DataFrame, newest: int | None = None) -> DataFrame:
    """Like ``daily_stats``, but per UTC date and hour. Optionally keep only each series' ``newest`` non-empty hours."""
    hourly = ticks.groupBy(*_hourly_group_keys()).agg(*rate_aggregates())
    return hourly if newest is None else latest_hours(hourly, newest)


def rollup_hourly_to_daily(hourly: DataFrame) -> DataFrame:
    """Roll ``hourly_stats`` up to ``daily_stats`` without rescanning the ticks."""
    return hourly.groupBy("series", "date").agg(*_merged_summary_aggs())


def hourly_candles(ticks: DataFrame) -> DataFrame:
    """Compute hourly statistics with the opening and closing rates (OHLC)."""
    count_agg, *rate_aggs = rate_aggregates()
    return ticks.groupBy(*_hourly_group_keys()).agg(
        count_agg, *_first_last_rate_aggs("open_rate", "close_rate"), *rate_aggs
    )


def period_stats(ticks: DataFrame) -> DataFrame:
    """Roll daily statistics up to calendar weeks, months, years and the full history."""
    periods = [
        F.struct(F.lit(unit).alias("time_frame"), F.trunc("date", unit).alias("start"))
        for unit in ("week", "month", "year")
    ]
    periods.append(
        F.struct(
            F.lit("all").alias("time_frame"), F.lit(None).cast("date").alias("start")
        )
    )
    daily = daily_stats(ticks).select("*", F.inline(F.array(*periods)))
    period_start = F.coalesce("start", F.min("date")).alias("period_start")
    return (
        daily.groupBy("series", "time_frame", "start")
        .agg(period_start, *_merged_summary_aggs())
        .drop("start")
    )


def trailing_period_stats(
    ticks: DataFrame, frames: Mapping[str, int] = TRAILING_FRAMES
) -> DataFrame:
    """Compute statistics over named trailing windows, given in seconds, that end at each series' latest tick."""
    latest_times = materialize_lookup_table(
        ticks.groupBy("series").agg(F.max("ts").alias("as_of"))
    )
    frame_lengths = F.map_from_arrays(F.lit(list(frames)), F.lit(list(frames.values())))
    age = seconds_between("ts", "as_of")
    recent = ticks.join(latest_times, "series").filter(age < max(frames.values()))
    exploded = recent.select(
        "*", F.explode(frame_lengths).alias("time_frame", "length")
    ).filter(age < F.col("length"))
    count_agg, *rate_aggs = rate_aggregates()
    return exploded.groupBy("series", "time_frame", "as_of").agg(
        count_agg, *_first_last_rate_aggs("first_rate", "last_rate"), *rate_aggs
    )


def time_weighted_daily_mean(ticks: DataFrame) -> DataFrame:
    """Compute a daily mean that weights each rate by its duration, up to the next tick or midnight."""
    blocks = split_series(ticks, after=1, distinct=True)
    next_midnight = (period_number("ts", DAY) + 1) * DAY
    duration = F.least(
        F.unix_seconds(F.lead("ts").over(blocks.window)), next_midnight
    ) - F.unix_seconds("ts")
    with_duration = blocks.window_rows.withColumn("seconds", duration).filter(
        is_core_row()
    )
    return with_duration.groupBy("series", utc_date("ts").alias("date")).agg(
        F.sum("seconds").alias("covered_seconds"),
        (F.sum(F.col("rate") * F.col("seconds")) / F.sum("seconds")).alias(
            "weighted_mean"
        ),
    )


def approx_rate_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the daily median and the 5th and 95th percentiles, giving a high/low band that is robust to outliers."""
    quantiles = quantile_columns(
        "rate", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy
    )
    return ticks.groupBy("series", utc_date("ts").alias("date")).agg(
        F.count("*").alias("n"), *quantiles
    )


def approx_distinct_ticks(ticks: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ticks and series per day and month. Monthly estimates merge the daily sketches.

    A theta sketch retains the smallest hashes, so its estimate is unaffected by row order or duplicates.
    """
    daily_sketches = ticks.groupBy(utc_date("ts").alias("date")).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg(F.xxhash64(*TICK_KEY), _SKETCH_BITS).alias("distinct_ticks"),
        F.theta_sketch_agg(F.xxhash64("series"), _SKETCH_BITS).alias("distinct_series"),
    )
    period_starts = F.create_map(
        F.lit("day"), "date", F.lit("month"), F.trunc("date", "month")
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
        for name in ("distinct_ticks", "distinct_series")
    ]
    periods = daily_sketches.select(
        "*", F.explode(period_starts).alias("time_frame", "period_start")
    )
    return periods.groupBy("time_frame", "period_start").agg(
        F.sum("n_rows").alias("n_rows"), *estimates
    )


def _merged_summary_aggs() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        (F.sum(F.col("mean_rate") * F.col("n")) / F.sum("n")).alias("mean_rate"),
        F.max("max_rate").alias("max_rate"),
        F.min("min_rate").alias("min_rate"),
    ]


def _hourly_group_keys() -> list[Column]:
    return [F.col("series"), utc_date("ts").alias("date"), utc_hour("ts").alias("hour")]


def _first_last_rate_aggs(first_alias: str, last_alias: str) -> list[Column]:
    tick = F.struct(*TICK_ORDER)
    return [F.min(tick).rate.alias(first_alias), F.max(tick).rate.alias(last_alias)]
