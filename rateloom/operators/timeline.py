"""Operators based on event time rather than row counts. Tick timestamps are whole seconds."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rateloom.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    WEEK,
    period_number,
    seconds_between,
)
from rateloom.models.arrays import merge_moments, range_moments, run_start_mask
from rateloom.operators.blocks import Block, Blocks, is_core_row, split_series
from rateloom.operators.packed import Columns, flat_map_rows, nan_to_null
from rateloom.operators.rolling import PRECEDING_TICKS
from rateloom.schemas import TICK_KEY
from rateloom.session import materialize_lookup_table

HORIZON_MINUTES = (1, 5, 10)


def rolling_stats_by_time(ticks: DataFrame, seconds: int = 30 * MINUTE) -> DataFrame:
    """Compute the count, mean and sample standard deviation of distinct ticks over a trailing window of ``seconds``.

    Returns one row per series and timestamp. Ticks are first pre-aggregated to per-second moments. If any series was
    split into multiple blocks, the moments are then regrouped into weekly buckets, so the work per task is bounded by
    the time range however many ticks a window contains.
    """
    bucket_micros = max(WEEK, seconds) * MICROS_PER_SECOND
    window_micros = seconds * MICROS_PER_SECOND
    array_columns = ("ts", "n", "mean", "squares")

    def aggregate_per_second(block: Block) -> tuple[np.ndarray, ...]:
        return merge_moments(
            block["ts"], np.ones(block.stop), block["rate"], np.zeros(block.stop)
        )

    def compute_window_stats(
        ts: np.ndarray, *moments: np.ndarray, start: int = 0
    ) -> Columns:
        n, mean, sum_squares = range_moments(
            *moments,
            np.searchsorted(ts, ts[start:] - window_micros),
            np.arange(start, len(ts)),
        )
        std = np.sqrt(sum_squares / np.where(n > 1, n - 1, np.nan))
        return {
            "ts": ts[start:],
            "n": n.astype(np.int64),
            "rolling_mean": mean,
            "rolling_std": nan_to_null(std),
        }

    def split_into_buckets(block: Block) -> Columns:
        ts, *_ = columns = aggregate_per_second(block)
        bucket_ids = np.unique(
            np.concatenate([ts, ts + window_micros]) // bucket_micros
        )
        spans = list(
            map(
                slice,
                *np.searchsorted(
                    ts,
                    [
                        bucket_ids * bucket_micros - window_micros,
                        (bucket_ids + 1) * bucket_micros,
                    ],
                ),
            )
        )
        return {
            "tile": bucket_ids,
            **{
                name: [values[span] for span in spans]
                for name, values in zip(array_columns, columns)
            },
        }

    def compute_bucket_stats(row: dict) -> Columns:
        sort_indices = np.argsort(row["ts"], kind="stable")
        ts, *moments = merge_moments(
            *(row[name][sort_indices] for name in array_columns)
        )
        return compute_window_stats(
            ts, *moments, start=np.searchsorted(ts, row["tile"] * bucket_micros)
        )

    schema = "ts timestamp, n bigint, rolling_mean double, rolling_std double"
    blocks = split_series(ticks, distinct=True)
    if not blocks.any_cut:
        return blocks.map(
            lambda block: compute_window_stats(*aggregate_per_second(block)), schema
        )
    partial_buckets = blocks.map(
        split_into_buckets,
        "tile bigint, ts array<bigint>, n array<double>, mean array<double>, squares array<double>",
    )
    buckets = partial_buckets.groupBy("series", "tile").agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in array_columns)
    )
    return flat_map_rows(buckets, compute_bucket_stats, schema)


def add_horizon_targets(
    ticks: DataFrame, minutes: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Label each distinct tick with ``target_<h>``: the first rate in the minute that starts ``h`` minutes later."""

    def compute(block: Block) -> Columns:
        ts, rates = block["ts"], block["rate"]
        columns = {"ts": ts, "rate": rates}
        if block.extras["block"]:
            is_after_block = block.extras["later_ts"] > ts[-1]
            ts = np.append(ts, block.extras["later_ts"][is_after_block])
            rates = np.append(rates, block.extras["later_rate"][is_after_block])
        for horizon in minutes:
            target_ts = block["ts"] + horizon * MINUTE * MICROS_PER_SECOND
            indices = np.minimum(np.searchsorted(ts, target_ts), len(ts) - 1)
            has_match = (ts[indices] >= target_ts) & (
                ts[indices] < target_ts + MINUTE * MICROS_PER_SECOND
            )
            columns[f"target_{horizon}"] = nan_to_null(
                np.where(has_match, rates[indices], np.nan)
            )
        return columns

    blocks = _add_lookahead_rows(
        split_series(ticks, distinct=True), (max(minutes) + 1) * MINUTE
    )
    return blocks.map(
        compute,
        "ts timestamp, rate double, "
        + ", ".join(f"target_{h} double" for h in minutes),
    )


def _add_lookahead_rows(blocks: Blocks, seconds: int) -> Blocks:
    """Attach to each block of a split series the per-second minimum rates covering the ``seconds`` after its end."""
    if not blocks.any_cut:
        return blocks
    min_rates = (
        blocks.of_cut_series()
        .rows.groupBy("series", "ts")
        .agg(F.min("rate").alias("rate"))
    )
    bucket = period_number("ts", seconds)
    last_bucket = period_number(F.array_max("ts"), seconds)
    grouped = min_rates.withColumn(
        "tile", F.explode(F.array(bucket - 1, bucket))
    ).groupBy("series", "tile")
    sorted_ticks = F.sort_array(F.collect_list(F.struct("ts", "rate")))
    lookahead = grouped.agg(
        sorted_ticks.ts.alias("later_ts"), sorted_ticks.rate.alias("later_rate")
    )
    return blocks.attach(
        lambda packed: packed.withColumn("tile", last_bucket).join(
            lookahead, ["series", "tile"], "left"
        )
    )


def minute_grid(ticks: DataFrame, fill_minutes: int = 60) -> DataFrame:
    """Resample to one row per minute, forward-filling the last rate for at most ``fill_minutes``."""
    blocks = split_series(ticks, after=1, distinct=True)
    minute = period_number("ts", MINUTE)
    next_minute = F.coalesce(
        period_number(F.lead("ts").over(blocks.window), MINUTE), minute + 1
    )
    duration_minutes = F.least(next_minute - minute, F.lit(fill_minutes + 1)).cast(
        "int"
    )
    with_duration = blocks.window_rows.withColumn("minutes", duration_minutes).filter(
        is_core_row()
    )
    grid = with_duration.select(
        *TICK_KEY, F.posexplode(F.array_repeat(F.lit(True), "minutes"))
    )
    return grid.select(
        "series",
        F.timestamp_seconds((minute + F.col("pos")) * MINUTE).alias("minute_start"),
        "rate",
        F.col("ts").alias("source_ts"),
        (F.col("pos") > 0).alias("is_filled"),
    )


def tick_gaps(ticks: DataFrame, longer_than: int = MINUTE) -> DataFrame:
    """Find the gaps in each series where consecutive timestamps are more than ``longer_than`` seconds apart."""
    blocks = split_series(ticks, after=1, order=("ts",), distinct=True)
    intervals = blocks.window_rows.withColumn(
        "gap_end", F.lead("ts").over(blocks.window)
    )
    gaps = intervals.withColumnRenamed("ts", "gap_start").withColumn(
        "gap_seconds", seconds_between("gap_start", "gap_end")
    )
    return gaps.filter(is_core_row() & (F.col("gap_seconds") > longer_than)).drop(
        "block", "side"
    )


def find_constant_rate_runs(
    ticks: DataFrame, min_ticks: int = PRECEDING_TICKS + 1
) -> DataFrame:
    """Find runs of at least ``min_ticks`` consecutive distinct ticks with exactly the same rate.

    Each block emits its complete runs that are long enough, plus any partial runs that cross a block boundary. Only
    the partial runs are merged per series.
    """

    def compute(block: Block) -> Columns:
        starts = np.flatnonzero(run_start_mask(block["rate"]))
        stops = np.append(starts[1:], len(block["rate"]))
        core_starts = np.maximum(starts, block.start)
        core_stops = np.minimum(stops, block.stop)
        is_partial = (starts < core_starts) | (stops > core_stops)
        keep_mask = (core_stops > core_starts) & (
            is_partial | (core_stops - core_starts >= min_ticks)
        )
        return {
            "block": np.full(np.count_nonzero(keep_mask), block.extras["block"]),
            "row": core_starts[keep_mask],
            "is_piece": is_partial[keep_mask],
            "begins": (starts == core_starts)[keep_mask],
            "run_start": block["ts"][core_starts[keep_mask]],
            "run_end": block["ts"][core_stops[keep_mask] - 1],
            "rate": block["rate"][core_starts[keep_mask]],
            "n": (core_stops - core_starts)[keep_mask],
        }

    segments = split_series(ticks, before=1, after=1, distinct=True).map(
        compute,
        "block bigint, row bigint, is_piece boolean, begins boolean, "
        "run_start timestamp, run_end timestamp, rate double, n bigint",
    )
    keyed_segments = segments.withColumn(
        "lane", F.when(F.col("is_piece"), -1).otherwise(F.col("block"))
    )
    run_id = F.count_if("begins").over(
        Window.partitionBy("series", "lane").orderBy("block", "row")
    )
    grouped = keyed_segments.withColumn("run", run_id).groupBy("series", "lane", "run")
    merged_runs = grouped.agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.min("rate").alias("rate"),
        F.sum("n").alias("n"),
    )
    return merged_runs.filter(F.col("n") >= min_ticks).drop("lane", "run")


def compute_cross_rates(ticks: DataFrame, base: str = "USD") -> DataFrame:
    """As-of join each distinct tick of the other series to the latest positive ``base`` tick, at most a minute old.

    This is implemented as an equi-join on the minute. The base series is aggregated to one row per minute: a bitmask of
    the seconds that have a tick, the rates at those seconds, and the last tick of the previous minute. A bit count then
    gives the index of the matching rate.
    """
    minute = period_number("ts", MINUTE)
    second = F.pmod(F.unix_seconds("ts"), F.lit(MINUTE)).cast("int")
    second_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), second)
    base_ticks = (
        ticks.filter((F.col("series") == base) & (F.col("rate") > 0))
        .groupBy("ts")
        .agg(F.max("rate").alias("rate"))
    )
    base_by_minute = base_ticks.groupBy(minute.alias("minute")).agg(
        F.bit_or(second_bit).alias("seconds"),
        F.sort_array(F.collect_list(F.struct("ts", "rate"))).alias("quotes"),
    )
    prev_close = base_by_minute.select(
        (F.col("minute") + 1).alias("minute"),
        F.element_at("quotes", -1).alias("carried"),
    )
    lookup = base_by_minute.select(
        "minute", "seconds", F.col("quotes.rate").alias("rates")
    ).join(prev_close, "minute", "full")

    elapsed_bits = F.col("seconds").bitwiseAND(2 * second_bit - 1)
    same_minute_match = F.struct(
        F.timestamp_seconds(
            F.col("minute") * MINUTE + F.length(F.bin(elapsed_bits)) - 1
        ).alias("ts"),
        F.get("rates", F.bit_count(elapsed_bits) - 1).alias("rate"),
    )
    asof_match = F.when(elapsed_bits > 0, same_minute_match).when(
        seconds_between("carried.ts", "ts") <= MINUTE, F.col("carried")
    )
    other_ticks = (
        ticks.filter(F.col("series") != base)
        .select(*TICK_KEY)
        .distinct()
        .withColumn("minute", minute)
    )
    joined = other_ticks.join(
        materialize_lookup_table(lookup), "minute", "left"
    ).withColumn("partner", asof_match)
    return joined.select(
        *TICK_KEY,
        F.col("partner.ts").alias("base_ts"),
        F.col("partner.rate").alias("base_rate"),
        (F.col("rate") / F.col("partner.rate")).alias("per_base"),
    )
