"""Rolling statistics and target labels over row-based window frames.

A standalone mean or label uses a Spark window over each block. Anything involving a standard deviation runs per block
in NumPy, because Spark recomputes each sliding frame row by row, which is about three times slower in that case.
"""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rateloom.functions.clock import DAY, MICROS_PER_SECOND, calendar_parts
from rateloom.models.arrays import (
    apply_in_chunks,
    run_start_mask,
    trailing_moments,
    trailing_windows,
)
from rateloom.operators.blocks import Block, Blocks, is_core_row, split_series
from rateloom.operators.packed import Columns, flat_map_rows, nan_to_null
from rateloom.schemas import TICK_KEY, TICK_ORDER
from rateloom.session import materialize

PRECEDING_TICKS = 30

# Window partitioning for frames and labels: by series alone, or by series, day of month and hour.
Scope = Literal["series", "day_hour"]

FEATURE_COLUMNS = (
    "series",
    "ts",
    "day",
    "hour",
    "rate",
    "rolling_mean",
    "rolling_std",
    "target",
)

_FEATURE_SCHEMA = (
    "ts timestamp, rate double, rolling_mean double, rolling_std double, target double"
)


def build_feature_table(
    ticks: DataFrame,
    scope: Scope = "series",
    preceding: int = PRECEDING_TICKS,
    steps: int = 1,
    distinct: bool = False,
    by_date: bool = False,
) -> DataFrame:
    """Build the training table: each tick's rolling mean and standard deviation, and the rate ``steps`` ticks later.

    The window frame is the current tick and up to ``preceding`` earlier ticks. ``rolling_std`` is the sample standard
    deviation, null for a single tick. Duplicates count as consecutive rows unless ``distinct`` is set. With
    ``by_date``, the output is partitioned by UTC date, so a date-partitioned write needs no further shuffle.
    """
    sort_columns = scope_sort_columns(scope)

    def compute(block: Block) -> Columns:
        return compute_block_features(block, preceding, steps)

    blocks = split_series(
        ticks.withColumn("slot", scope_group_key(scope)),
        preceding,
        steps,
        order=sort_columns,
        distinct=distinct,
    )
    features = (
        _map_by_date(blocks, compute, preceding, steps)
        if by_date
        else blocks.map(compute, _FEATURE_SCHEMA)
    )
    return features.withColumns(calendar_parts("ts")).select(*FEATURE_COLUMNS)


def changed_features(
    existing: DataFrame, incoming: DataFrame, preceding: int = PRECEDING_TICKS
) -> DataFrame:
    """Return the feature rows that change when ``incoming`` ticks are merged into ``existing`` and deduplicated.

    A row changes if its window frame contains a new tick or its next tick is new. ``existing`` only needs to contain
    the ``preceding + 1`` ticks on either side of each incoming tick.
    """

    def compute(block: Block) -> Columns:
        new_cumsum = np.append(0, np.cumsum(block["is_new"]))
        indices = np.arange(block.start, block.stop)
        is_changed = (
            new_cumsum[np.minimum(indices + 2, len(block["is_new"]))]
            > new_cumsum[np.maximum(indices - preceding, 0)]
        )
        columns = {
            **compute_block_features(block, preceding),
            "is_new": block["is_new"][block.own] > 0,
        }
        return {
            name: values.take(np.flatnonzero(is_changed))
            for name, values in columns.items()
        }

    combined = existing.select(*TICK_KEY, F.lit(0).alias("is_new")).union(
        incoming.select(*TICK_KEY, F.lit(1))
    )
    deduplicated = materialize(
        combined.groupBy(*TICK_KEY).agg(F.min("is_new").alias("is_new"))
    )
    blocks = split_series(deduplicated, preceding, 1, order=(*TICK_ORDER, "is_new"))
    return blocks.map(compute, f"{_FEATURE_SCHEMA}, is_new boolean")


def rolling_mean(
    ticks: DataFrame, scope: Scope = "series", preceding: int = PRECEDING_TICKS
) -> DataFrame:
    """Compute the mean rate over each tick and up to ``preceding`` earlier ticks."""
    rows, window = _scoped_rows_and_window(ticks, scope, before=preceding)
    means = rows.withColumn(
        "rolling_mean", F.avg("rate").over(window.rowsBetween(-preceding, 0))
    )
    return means.filter(is_core_row()).select(*TICK_KEY, "rolling_mean")


def rolling_std(
    ticks: DataFrame, scope: Scope = "series", preceding: int = PRECEDING_TICKS
) -> DataFrame:
    """Compute the sample standard deviation over each tick and up to ``preceding`` earlier ticks."""
    return build_feature_table(ticks, scope, preceding).select(*TICK_KEY, "rolling_std")


def next_target(ticks: DataFrame, scope: Scope = "series", steps: int = 1) -> DataFrame:
    """Label each tick with the rate ``steps`` ticks later as its ``target``."""
    rows, window = _scoped_rows_and_window(ticks, scope, after=steps)
    return (
        rows.withColumn("target", F.lead("rate", steps).over(window))
        .filter(is_core_row())
        .select(*TICK_KEY, "target")
    )


def rolling_apply(
    ticks: DataFrame,
    aggregate: Callable[[np.ndarray], np.ndarray],
    length: int,
    name: str = "value",
) -> DataFrame:
    """Apply a custom ``aggregate`` to each tick's window: its rate and up to ``length - 1`` earlier rates.

    ``aggregate`` receives a matrix with one equally sized window per row, oldest rate first, and returns one value per
    row. The output has the window size in column ``n`` and the aggregated value in column ``name``.
    """

    def compute(block: Block) -> Columns:
        rates = block["rate"]
        first_full = min(max(block.start, length - 1), block.stop)
        values = [
            aggregate(rates[None, : end + 1]) for end in range(block.start, first_full)
        ]
        if first_full < block.stop:
            values.append(
                apply_in_chunks(
                    aggregate, trailing_windows(rates, length)[first_full : block.stop]
                )
            )
        sizes = np.minimum(np.arange(block.start, block.stop) + 1, length)
        return {
            "ts": block["ts"][block.own],
            "rate": rates[block.own],
            "n": sizes,
            "value": np.concatenate(values),
        }

    rows = split_series(ticks, before=length - 1).map(
        compute, "ts timestamp, rate double, n bigint, value double"
    )
    return rows.withColumnRenamed("value", name)


def largest_fall(windows: np.ndarray) -> np.ndarray:
    """Return each window's maximum drawdown, or 0 if the rate never drops. For use with ``rolling_apply``."""
    return (np.maximum.accumulate(windows, axis=1) - windows).max(axis=1)


def find_band_outliers(
    ticks: DataFrame, length: int = PRECEDING_TICKS + 1, num_std: float = 3.0
) -> DataFrame:
    """Find distinct ticks more than ``num_std`` standard deviations from the mean of the previous ``length`` ticks."""

    def compute(block: Block) -> Columns:
        rates = block["rate"]
        mean, std = trailing_moments(rates, length)
        indices = np.arange(max(block.start, length), block.stop)
        outlier_indices = indices[
            np.abs(rates[indices] - mean[indices - 1]) > num_std * std[indices - 1]
        ]
        return {
            "ts": block["ts"][outlier_indices],
            "rate": rates[outlier_indices],
            "prior_mean": mean[outlier_indices - 1],
            "prior_std": std[outlier_indices - 1],
        }

    blocks = split_series(ticks, before=length, distinct=True)
    outliers = blocks.map(
        compute, "ts timestamp, rate double, prior_mean double, prior_std double"
    )
    return outliers.withColumn(
        "direction", F.when(F.col("rate") > F.col("prior_mean"), "up").otherwise("down")
    )


def scope_group_key(scope: Scope) -> Column:
    """Return the integer key that identifies a tick's window partition within its series."""
    if scope == "series":
        return F.lit(0)
    if scope == "day_hour":
        parts = calendar_parts("ts")
        return (parts["day"] * 24 + parts["hour"]).cast("int")
    raise ValueError(f"Unknown scope {scope!r}; use 'series' or 'day_hour'.")


def scope_sort_columns(scope: Scope) -> tuple[str, ...]:
    """Return the sort columns that keep the ticks of each window partition contiguous."""
    return TICK_ORDER if scope == "series" else ("slot", *TICK_ORDER)


def compute_block_features(
    block: Block, preceding: int = PRECEDING_TICKS, steps: int = 1
) -> Columns:
    """Compute features for a block's core rows. If it has a ``slot`` column, frames and labels stay within a slot."""
    rates = block["rate"]
    row_numbers = (
        _row_number_in_group(block["slot"])
        if "slot" in block.columns
        else np.arange(1, len(rates) + 1)
    )
    mean, std = trailing_moments(rates, preceding + 1, row_numbers)
    target = np.full(len(rates), np.nan)
    lead_indices = np.flatnonzero(row_numbers > steps)
    target[lead_indices - steps] = rates[lead_indices]
    return {
        "ts": block["ts"][block.own],
        "rate": rates[block.own],
        "rolling_mean": mean[block.own],
        "rolling_std": nan_to_null(std[block.own]),
        "target": nan_to_null(target[block.own]),
    }


def _map_by_date(
    blocks: Blocks, compute: Callable[[Block], Columns], before: int, after: int
) -> DataFrame:
    """Split blocks into daily blocks with their own overlap rows, repartition by date, then apply ``compute``.

    Shuffling first is cheaper: packed ticks are about a third the size of their feature rows, unless a series has only
    a few ticks per day.
    """
    column_types = {
        name: dtype
        for name, dtype in blocks.rows.dtypes
        if name in ("slot", *TICK_ORDER)
    }

    def split_by_date(block: Block) -> Columns:
        dates = (block["ts"] // (DAY * MICROS_PER_SECOND)).astype(np.int32)
        starts = block.start + np.flatnonzero(run_start_mask(dates[block.own]))
        stops = np.append(starts[1:], block.stop)
        padded_starts = np.maximum(starts - before, 0)
        padded_stops = np.minimum(stops + after, len(dates))
        offsets = np.append(0, np.cumsum(padded_stops - padded_starts)).astype(np.int32)
        indices = np.arange(offsets[-1]) + np.repeat(
            padded_starts - offsets[:-1], padded_stops - padded_starts
        )
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, block[name][indices])
            for name in column_types
        }
        return {
            "date": dates[starts],
            "start": starts - padded_starts,
            "stop": stops - padded_starts,
            **list_arrays,
        }

    def compute_daily_block(row: dict) -> Columns:
        return compute(
            Block(
                {name: row[name] for name in column_types},
                row["start"],
                row["stop"],
                row,
            )
        )

    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in column_types.items()
    )
    daily_blocks = blocks.map(
        split_by_date, f"date date, start bigint, stop bigint, {array_fields}"
    )
    return flat_map_rows(
        daily_blocks.hint("rebalance", "date"), compute_daily_block, _FEATURE_SCHEMA
    )


def _scoped_rows_and_window(
    ticks: DataFrame, scope: Scope, before: int = 0, after: int = 0
) -> tuple[DataFrame, WindowSpec]:
    sort_columns = scope_sort_columns(scope)
    blocks = split_series(
        ticks.withColumn("slot", scope_group_key(scope)),
        before,
        after,
        order=sort_columns,
    )
    return blocks.window_rows, blocks.window.partitionBy(
        "series", "block", *(set(sort_columns) - set(TICK_ORDER))
    )


def _row_number_in_group(group_keys: np.ndarray) -> np.ndarray:
    """Return 1-based row numbers that restart whenever the group key changes."""
    indices = np.arange(len(group_keys))
    return (
        indices
        + 1
        - np.maximum.accumulate(np.where(run_start_mask(group_keys), indices, 0))
    )
