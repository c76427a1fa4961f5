"""Select the latest ticks and periods of each series."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rateloom.functions.clock import (
    HOUR,
    calendar_parts,
    period_number,
    seconds_between,
)
from rateloom.functions.quotes import is_finite
from rateloom.operators.blocks import Block, get_block_size, split_series
from rateloom.operators.packed import Columns
from rateloom.schemas import TICK_KEY, TICK_ORDER
from rateloom.session import materialize_lookup_table, materialize

# At one tick per minute, these row counts cover an hour (the live window), a day and a week.
WINDOW_TICKS = 60
DAY_TICKS = 1_440
WEEK_TICKS = 10_080
VIEW_HOURS = 24

# The first stage of a top-n salts each series into this many buckets.
_SALT_BUCKETS = 256


def latest_first_window(
    *keys: Column | str, order: Sequence[str] = TICK_ORDER
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*(F.desc(name) for name in order))


def periods_from_now(df: DataFrame, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Add ``periods_from_now``, the row's offset within its series: 0 for the latest, then -1, -2 and so on."""
    row_number = F.row_number().over(latest_first_window("series", order=order))
    return df.withColumn("periods_from_now", (1 - row_number).cast("bigint"))


def latest_hours(hourly: DataFrame, n: int = VIEW_HOURS) -> DataFrame:
    """Return the latest ``n`` rows of each series from a table with one row per series, date and hour."""
    return _top_n_per_group(
        hourly, latest_first_window("series", order=("date", "hour")), n
    )


def latest_windows(ticks: DataFrame, n: int = WINDOW_TICKS) -> DataFrame:
    """Return one row per series with a ``ticks`` array of its latest ``n`` distinct ticks, oldest first.

    Each map task shuffles only its own latest ticks. Salting spreads a skewed series over many buckets first, so the
    final aggregation sees at most ``n`` distinct ticks per bucket, regardless of the number of tasks and duplicates.
    """
    salted = ticks.select(
        *TICK_KEY, (F.spark_partition_id() % _SALT_BUCKETS).alias("lane")
    )
    latest = salted.withColumn(
        "place", F.dense_rank().over(latest_first_window("series", "lane"))
    ).filter(F.col("place") <= n)
    ticks_desc = F.sort_array(
        F.collect_set(F.struct("ts", (F.col("rate") + 0.0).alias("rate"))), asc=False
    )
    return latest.groupBy("series").agg(
        F.reverse(F.slice(ticks_desc, 1, n)).alias("ticks")
    )


def window_rows(windows: DataFrame, newest_first_positions: bool = False) -> DataFrame:
    """Explode windows into one row per tick, with the model's position ``x`` and the chart's ``periods_from_now``."""
    exploded = windows.select(
        "series",
        F.size("ticks").alias("n"),
        F.posexplode("ticks").alias("position", "tick"),
    )
    offset = (F.col("position") - F.col("n") + 1).cast("bigint")
    x = -offset if newest_first_positions else F.col("position").cast("bigint")
    return exploded.select(
        "series", x.alias("x"), offset.alias("periods_from_now"), "tick.ts", "tick.rate"
    )


def window_summary(windows: DataFrame) -> DataFrame:
    """Return each window's tick count, time range, and lag in seconds behind the most recently updated series."""
    spans = materialize(
        windows.select(
            "series",
            F.size("ticks").cast("bigint").alias("n"),
            F.element_at("ticks", 1).ts.alias("window_start"),
            F.element_at("ticks", -1).ts.alias("as_of"),
        )
    )
    return spans.withColumn(
        "seconds_behind",
        seconds_between("as_of", spans.select(F.max("as_of")).scalar()),
    )


def filter_recent_history(
    ticks: DataFrame, n: int, n_same_hour: int = 0, hourly: DataFrame | None = None
) -> DataFrame:
    """Prune each series, map-side, to the clock hours that contain its latest ``n`` rows.

    For each of those hours, also keep ``n_same_hour`` earlier rows with the same day of month and hour. Pass ``hourly``
    with ``(series, date, hour, n)`` counts for all ticks to skip the scan that computes them.
    """
    ticks = ticks.filter(is_finite(F.col("rate"))).select(
        *TICK_KEY, period_number("ts", HOUR).alias("hour")
    )
    if hourly is None:
        counts = ticks.groupBy("series", "hour").agg(F.count("*").alias("n"))
    else:
        counts = hourly.select(
            "series", (F.unix_date("date") * 24 + F.col("hour")).alias("hour"), "n"
        )
    required_hours = materialize_lookup_table(
        _find_required_hours(counts, n, n_same_hour)
    )
    is_recent = F.col("hour") >= F.col("since")
    filtered = ticks.join(required_hours, "series").filter(
        is_recent | F.array_contains("earlier", F.col("hour"))
    )
    if not required_hours.filter(
        F.col("rows") > max(get_block_size(ticks.sparkSession), 2 * n)
    ).isEmpty():
        filtered = _latest_rows_per_hour(
            filtered.withColumn("limit", F.when(is_recent, n).otherwise(n_same_hour))
        )
    return filtered.select(*TICK_KEY)


def latest_rows(ticks: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` rows of each series, including duplicates."""
    return _top_n_per_group(
        filter_recent_history(ticks, n), latest_first_window("series"), n
    )


def downsample_history(ticks: DataFrame, base: int = 2) -> DataFrame:
    """Keep the ticks whose ``age``, the number of ticks after them, is 0 or a power of ``base``."""
    if base < 2:
        raise ValueError("The base must be at least 2.")
    ages = np.array([0, *(base**power for power in range(63) if base**power < 2**62)])

    def downsample_block(block: Block) -> Columns:
        indices = block.series_length - 1 - ages - block.tick_no[0]
        in_block = (indices >= block.start) & (indices < block.stop)
        return {
            "age": ages[in_block],
            "ts": block["ts"][indices[in_block]],
            "rate": block["rate"][indices[in_block]],
        }

    return (
        split_series(ticks)
        .numbered()
        .map(downsample_block, "age bigint, ts timestamp, rate double")
    )


def _find_required_hours(counts: DataFrame, n: int, n_same_hour: int) -> DataFrame:
    """Return each series' cutoff hour (``since``), required ``earlier`` hours, and total row count (``rows``)."""
    newer_count = F.sum("n").over(
        latest_first_window("series", order=["hour"])
    ) - F.col("n")
    hours = counts.withColumn("is_recent", newer_count < n).withColumn(
        "is_context", F.lit(False)
    )
    if n_same_hour:
        parts = calendar_parts(F.timestamp_seconds(F.col("hour") * HOUR))
        day_hour_window = latest_first_window(
            "series", parts["day"], parts["hour"], order=["hour"]
        )
        context_count = F.sum(F.when(~F.col("is_recent"), F.col("n"))).over(
            day_hour_window
        ) - F.col("n")
        hours = hours.withColumn(
            "is_context",
            F.bool_or("is_recent").over(day_hour_window)
            & (context_count < n_same_hour),
        )
    return (
        hours.filter("is_recent or is_context")
        .groupBy("series")
        .agg(
            F.min(F.when(F.col("is_recent"), F.col("hour"))).alias("since"),
            F.collect_list(
                F.when(~F.col("is_recent"), F.col("hour").cast("int"))
            ).alias("earlier"),
            F.sum("n").alias("rows"),
        )
    )


def _latest_rows_per_hour(ticks: DataFrame) -> DataFrame:
    """Return the latest ``limit`` rows of each hour, pre-aggregating duplicates and salting to handle skewed hours."""
    counts = ticks.groupBy(*TICK_KEY, "hour", "limit").count()
    for n_buckets in (_SALT_BUCKETS, 1):
        salted = counts.withColumn(
            "lane", F.pmod(F.xxhash64(*TICK_ORDER), F.lit(n_buckets))
        )
        newer_count = F.sum("count").over(
            latest_first_window("series", "hour", "lane")
        ) - F.col("count")
        counts = salted.withColumn(
            "count", F.least("count", F.col("limit") - newer_count)
        ).filter("count > 0")
    return counts.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))


def _top_n_per_group(df: DataFrame, window: WindowSpec, n: Column | int) -> DataFrame:
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= n)
        .drop("place")
    )
