"""Transformations that build the dashboard views."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.models.arrays import run_start_mask, sort_order
from rateloom.operators.blocks import Block, single_block_per_series
from rateloom.operators.packed import Columns
from rateloom.operators.recent import WEEK_TICKS, filter_recent_history
from rateloom.operators.rolling import (
    PRECEDING_TICKS,
    Scope,
    compute_block_features,
    scope_sort_columns,
    scope_group_key,
)
from rateloom.session import task_count

# Maximum number of ticks with the same timestamp that a task pairs with that timestamp's means in one fan-out batch.
_PAIRING_BATCH_SIZE = 64


def recent_rolling_means(
    ticks: DataFrame,
    n: int = WEEK_TICKS,
    scope: Scope = "series",
    fan_out: bool = False,
    preceding: int = PRECEDING_TICKS,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Return each series' latest ``n`` ticks with their ``age`` (0 for the latest) and ``rolling_mean``.

    Means are computed before the limit is applied, so the oldest returned ticks still include their preceding rows.
    With ``fan_out``, each tick gets one row per mean among the returned ticks with its timestamp, as if rates and means
    were joined on ``ts``. Older history is never shuffled; see ``filter_recent_history``, also for ``hours``.
    """

    def compute(block: Block) -> Columns:
        latest_indices = sort_order([block["ts"], block["rate"]])[-n:]
        ts = block["ts"][latest_indices]
        rates = block["rate"][latest_indices]
        ages = np.arange(len(latest_indices))[::-1]
        means = compute_block_features(block, preceding)["rolling_mean"][latest_indices]
        if not fan_out:
            return {"age": ages, "ts": ts, "rate": rates, "rolling_mean": means}
        ts_starts = np.flatnonzero(run_start_mask(ts))
        batch_starts = np.union1d(ts_starts, np.arange(0, len(ts), _PAIRING_BATCH_SIZE))
        batch_means = _to_list_array(ts_starts, means).take(
            np.searchsorted(ts_starts, batch_starts, "right") - 1
        )
        return {
            "ts": ts[batch_starts],
            "age": _to_list_array(batch_starts, ages),
            "rate": _to_list_array(batch_starts, rates),
            "means": batch_means,
        }

    history = filter_recent_history(
        ticks, n + preceding, preceding if scope == "day_hour" else 0, hours
    )
    blocks = single_block_per_series(
        history.withColumn("slot", scope_group_key(scope)), scope_sort_columns(scope)
    )
    if not fan_out:
        return blocks.map(
            compute, "age bigint, ts timestamp, rate double, rolling_mean double"
        )
    batches = blocks.map(
        compute,
        "ts timestamp, age array<bigint>, rate array<double>, means array<double>",
    )
    repartitioned = batches.repartition(
        task_count(ticks.sparkSession), "series", F.col("age")[0]
    )
    rows = repartitioned.select(
        "series", "ts", "means", F.inline(F.arrays_zip("age", "rate"))
    )
    return rows.select(
        "series", "age", "ts", "rate", F.explode("means").alias("rolling_mean")
    )


def filter_latest_ticks(means: DataFrame, n: int) -> DataFrame:
    """Filter the output of ``recent_rolling_means`` to each series' latest ``n`` ticks."""
    return means.filter(F.col("age") < n)


def select_and_rename(view: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and rename the given columns, skipping any that are missing from the view."""
    return view.select(
        *(F.col(old).alias(new) for old, new in columns.items() if old in view.columns)
    )


def sort_chronologically(view: DataFrame) -> DataFrame:
    """Sort a view with a ``periods_from_now`` column for plotting: by series, oldest period first."""
    return view.orderBy(
        *(name for name in ("view_name", "series") if name in view.columns),
        "periods_from_now"
    )


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union views by column name and add a ``view_name`` column. Missing columns are filled with nulls."""
    named_views = (
        view.select(F.lit(name).alias("view_name"), "*") for name, view in views.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        named_views,
    )


def format_projections(
    projections: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Add a ``label`` such as ``5-min`` and the display timestamp, ``generated_at``, to projections."""
    generated_at = F.current_timestamp() if now is None else F.lit(now)
    return projections.withColumns(
        {"label": F.format_string("%d-min", "horizon"), "generated_at": generated_at}
    )


def _to_list_array(starts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )
