"""Point-in-time reconstruction of the live window as each tick arrived.

Rows are processed in ``arrived_at``, ``ts``, ``rate`` order, and the window holds the latest distinct ticks seen so
far. This is sequential, but window states can be merged. A long series is therefore split into blocks by arrival order,
each block is reduced to its own window, and a cumulative merge of those windows gives each block its initial state.
"""

from array import array
from bisect import insort
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from rateloom.functions.clock import MICROS_PER_SECOND, MINUTE
from rateloom.models.arrays import (
    frame_moments,
    apply_in_chunks,
    latest_distinct_ticks,
    run_start_mask,
    sort_order,
)
from rateloom.models.kernel import HORIZONS, Kernel
from rateloom.operators.blocks import DEFAULT_BLOCK_ROWS, Block, Blocks, split_series
from rateloom.operators.forecast import DEFAULT_KERNEL
from rateloom.operators.packed import Columns, flat_map_rows, nan_to_null
from rateloom.operators.recent import WINDOW_TICKS
from rateloom.operators.rolling import PRECEDING_TICKS

ARRIVAL_ORDER = ("arrived_at", "ts", "rate")
ROLLING_STATS_SCHEMA = "arrived_at timestamp, ts timestamp, rate double, n bigint, rolling_mean double, rolling_std double"
CYCLE_FORECASTS_SCHEMA = "cycle_start timestamp, horizon bigint, as_of timestamp, n bigint, prediction double"

_WINDOW_STATE_SCHEMA = "block bigint, held_ts array<bigint>, held_rate array<double>"
_EMPTY_WINDOW = (np.empty(0, dtype=np.int64), np.empty(0))

# A task may hold a full window for every row in its block, so blocks are sized by the total number of window indices.
_WINDOW_INDICES_PER_BLOCK = 2_000_000


def rolling_stats_on_arrival(
    arrivals_df: DataFrame, n: int = PRECEDING_TICKS + 1
) -> DataFrame:
    """Return the window's count, mean and sample standard deviation after each arriving row, including duplicates."""

    def compute_stats(block: Block) -> Columns:
        _, rates, windows = _windows_after_arrivals(
            block, np.ones(block.stop, dtype=bool), n
        )
        sizes = np.count_nonzero(windows >= 0, axis=1)
        mean, std = apply_in_chunks(
            lambda ranks, chunk_sizes: frame_moments(rates[ranks], chunk_sizes),
            windows,
            sizes,
        ).T
        columns = {name: block[name][block.own] for name in ARRIVAL_ORDER}
        return {
            **columns,
            "n": sizes,
            "rolling_mean": mean,
            "rolling_std": nan_to_null(std),
        }

    return _build_arrival_blocks(arrivals_df, n).map(
        compute_stats, ROLLING_STATS_SCHEMA
    )


def cycle_forecasts(
    arrivals_df: DataFrame,
    kernel: Kernel = DEFAULT_KERNEL,
    horizons: Sequence[int] = HORIZONS,
    n: int = WINDOW_TICKS,
) -> DataFrame:
    """Forecast from each series' window as of the end of every minute in which that series received a row."""
    weights_by_size = np.zeros((n + 1, n, len(horizons)))
    for size in range(1, n + 1):
        weights_by_size[size, -size:], _ = kernel.posterior(
            np.arange(size), size - 1 + np.array(horizons)
        )

    def compute_forecasts(block: Block) -> Columns:
        cycle_starts = block["arrived_at"] - block["arrived_at"] % (
            MINUTE * MICROS_PER_SECOND
        )
        is_cycle_end = np.append(cycle_starts[1:] != cycle_starts[:-1], True)[block.own]
        ts, rates, windows = _windows_after_arrivals(block, is_cycle_end, n)
        sizes = np.count_nonzero(windows >= 0, axis=1)

        def predict(ranks: np.ndarray, chunk_sizes: np.ndarray) -> np.ndarray:
            last_rates = rates[ranks[:, -1:]]
            return (
                last_rates
                + ((rates[ranks] - last_rates)[:, None] @ weights_by_size[chunk_sizes])[
                    :, 0
                ]
            )

        cycle_columns = {
            "cycle_start": cycle_starts[block.own][is_cycle_end],
            "as_of": ts[windows[:, -1]],
            "n": sizes,
        }
        return {
            **{
                name: np.repeat(values, len(horizons))
                for name, values in cycle_columns.items()
            },
            "horizon": np.tile(horizons, len(sizes)),
            "prediction": apply_in_chunks(predict, windows, sizes).ravel(),
        }

    return _build_arrival_blocks(arrivals_df, n).map(
        compute_forecasts, CYCLE_FORECASTS_SCHEMA
    )


def _build_arrival_blocks(arrivals_df: DataFrame, n: int) -> Blocks:
    block_rows = min(DEFAULT_BLOCK_ROWS, _WINDOW_INDICES_PER_BLOCK // n)
    blocks = split_series(
        arrivals_df, after=1, order=ARRIVAL_ORDER, block_rows=block_rows
    )
    if not blocks.any_cut:
        return blocks

    def compute_block_window(block: Block) -> Columns:
        ts, rates = latest_distinct_ticks(
            block["ts"][block.own], block["rate"][block.own], n
        )
        return {"block": [block.extras["block"]], "held_ts": [ts], "held_rate": [rates]}

    window_state = {}

    def compute_initial_window(row: dict) -> Columns:
        ts, rates = window_state.get(row["series"], _EMPTY_WINDOW)
        window_state.clear()
        window_state[row["series"]] = latest_distinct_ticks(
            np.append(ts, row["held_ts"]), np.append(rates, row["held_rate"]), n
        )
        return {"block": [row["block"]], "held_ts": [ts], "held_rate": [rates]}

    block_windows_df = blocks.of_cut_series().map(
        compute_block_window, _WINDOW_STATE_SCHEMA
    )
    initial_windows_df = flat_map_rows(
        block_windows_df.repartition("series").sortWithinPartitions("series", "block"),
        compute_initial_window,
        _WINDOW_STATE_SCHEMA,
    )
    return blocks.attach(
        lambda packed_df: packed_df.join(
            initial_windows_df, ["series", "block"], "left"
        )
    )


def _windows_after_arrivals(
    block: Block, row_mask: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated timestamps and rates, and the window after each row selected by ``row_mask``.

    Each window is a row of ``n`` indices into those timestamps and rates, left-padded with -1.
    """
    initial_window = (
        block.extras.get("held_ts", _EMPTY_WINDOW[0]),
        block.extras.get("held_rate", _EMPTY_WINDOW[1]),
    )
    ts = np.append(initial_window[0], block["ts"][block.own])
    rates = np.append(initial_window[1], block["rate"][block.own])
    sort_indices = sort_order([ts, rates])
    is_first = run_start_mask(ts[sort_indices], rates[sort_indices])
    ranks = np.empty(len(ts), dtype=np.intc)
    ranks[sort_indices] = np.cumsum(is_first) - 1
    windows, window_indices = _window_history(ranks, n)
    return (
        ts[sort_indices[is_first]],
        rates[sort_indices[is_first]],
        windows[window_indices[len(initial_window[0]) :][row_mask]],
    )


def _window_history(ranks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of windows and, for each arrival, the index of the row holding the top ``n`` ranks so far.

    The windows are sliding views over one append-only buffer. In-order ranks are appended in bulk and duplicates are
    ignored. Only late arrivals are handled individually: if one enters the window, the whole updated window is appended.
    """
    in_order = ranks > np.append(-1, np.maximum.accumulate(ranks)[:-1])
    late_rows = np.setdiff1d(
        np.unique(ranks, return_index=True)[1], np.flatnonzero(in_order)
    )
    in_order_ranks = ranks[in_order]
    in_order_counts = np.cumsum(in_order)
    shifts = np.zeros(len(ranks), dtype=int)
    buffer, n_copied = array("i", [-1] * n), 0
    for row, rank, count in zip(
        late_rows.tolist(),
        ranks[late_rows].tolist(),
        in_order_counts[late_rows].tolist(),
    ):
        buffer.frombytes(in_order_ranks[n_copied:count].tobytes())
        n_copied = count
        if rank > buffer[-n]:
            window = buffer[len(buffer) - n + 1 :]
            insort(window, rank)
            buffer.extend(window)
            shifts[row] = n
    buffer.frombytes(in_order_ranks[n_copied:].tobytes())
    return sliding_window_view(
        np.frombuffer(buffer, dtype=np.intc), n
    ), in_order_counts + np.cumsum(shifts)
