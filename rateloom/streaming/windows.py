"""Streaming state for the live window: up to ``n`` latest distinct ticks per series, ordered by (ts, rate).

There is no watermark. A late tick is added if it ranks among the latest ``n``, and an evicted tick can never rank
there again, so only the window itself needs to be stored.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rateloom.models.arrays import latest_distinct_ticks
from rateloom.operators.recent import WINDOW_TICKS
from rateloom.schemas import TICK_KEY
from rateloom.streaming.combine import latest_ticks_per_partition

_STATE_SCHEMA = "ts array<bigint>, rate array<double>"

# The start of year 1 in epoch seconds, used as a sentinel that sorts before any real arrival time.
_MIN_EPOCH_SECONDS = -62_135_596_800


def stream_window_updates(ticks: DataFrame, n: int = WINDOW_TICKS) -> DataFrame:
    """Return an update stream of the window of each series with input, in the schema of ``recent.latest_windows``."""
    return _track_window_state(ticks, n, emit_opening=False)


def with_prior_windows(arrivals: DataFrame, n: int) -> DataFrame:
    """Return an update stream that unions each micro-batch with the prior windows of its series.

    Prior ticks get a sentinel arrival time so they sort first (see ``is_from_prior_window``). A batch operator can then
    replay the micro-batch in parallel and match the full-history result, while the stateful operator processes only a
    few ticks per series.
    """
    prior_ticks = _track_window_state(arrivals, n, emit_opening=True).select(
        "series", F.inline("ticks")
    )
    prior_arrivals = prior_ticks.withColumn(
        "arrived_at", F.timestamp_seconds(F.lit(_MIN_EPOCH_SECONDS))
    )
    return prior_arrivals.unionByName(arrivals.select(*TICK_KEY, "arrived_at"))


def is_from_prior_window(arrival_col: str) -> Column:
    return F.unix_seconds(arrival_col) == _MIN_EPOCH_SECONDS


def _track_window_state(ticks: DataFrame, n: int, emit_opening: bool) -> DataFrame:
    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_ts, state_rates = state.get if state.exists else ((), ())
        ts, rates = prior_window = np.array(state_ts, dtype=np.int64), np.array(
            state_rates, dtype=float
        )
        for pdf in batches:
            ts, rates = latest_distinct_ticks(
                np.append(ts, pdf["ts"]), np.append(rates, pdf["rate"]), n
            )
        state.update((ts.tolist(), rates.tolist()))
        ts, rates = prior_window if emit_opening else (ts, rates)
        if len(ts):
            yield pd.DataFrame({"series": [key[0]], "ts": [ts], "rate": [rates]})

    def to_tick_struct(ts: Column, rate: Column) -> Column:
        return F.struct(F.timestamp_micros(ts).alias("ts"), rate.alias("rate"))

    grouped = latest_ticks_per_partition(ticks, n).groupBy("series")
    schema = f"series string, {_STATE_SCHEMA}"
    windows = grouped.applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return windows.select(
        "series", F.zip_with("ts", "rate", to_tick_struct).alias("ticks")
    )
