"""NumPy helpers for processing a single block of ticks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Number of windows processed at a time, chosen so the working set fits in the CPU cache.
CHUNK_ROWS = 1_024


class LazyWindows:
    """Windows of ``length`` values beginning at ``starts``, materialized and passed to ``transform`` only on access."""

    def __init__(
        self,
        values: np.ndarray,
        starts: np.ndarray,
        length: int,
        transform: Callable = np.asarray,
    ):
        self._all = sliding_window_view(values, length)
        self._starts = starts
        self._prepare = transform

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, rows: np.ndarray | int) -> np.ndarray:
        return self._prepare(self._all[self._starts[rows]])


def sort_order(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that sort lexicographically by ``keys``. Keys after the first are compared only for ties."""
    sort_indices = np.argsort(keys[0], kind="stable")
    is_start = run_start_mask(keys[0][sort_indices])
    ties = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
    sort_indices[ties] = sort_indices[ties][
        np.lexsort([key[sort_indices[ties]] for key in reversed(keys)])
    ]
    return sort_indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def chunks(*arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield aligned slices of up to ``CHUNK_ROWS`` rows from each array. Empty arrays yield one empty chunk."""
    for start in range(0, max(len(arrays[0]), 1), CHUNK_ROWS):
        yield tuple(array[start : start + CHUNK_ROWS] for array in arrays)


def apply_in_chunks(func: Callable[..., np.ndarray], *arrays: np.ndarray) -> np.ndarray:
    """Apply the row-wise ``func`` to ``arrays`` one chunk at a time and concatenate the results."""
    return np.concatenate([func(*chunk) for chunk in chunks(*arrays)])


def trailing_windows(values: np.ndarray, length: int) -> np.ndarray:
    """Return a sliding window view whose row ``i`` ends at ``values[i]``, left-padded with the first value."""
    return sliding_window_view(
        np.concatenate([np.full(length - 1, values[0]), values]), length
    )


def frame_moments(frames: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the mean and sample standard deviation, as two columns, of the last ``sizes[i]`` values of each frame.

    Values are shifted by the frame's last value, so a constant frame gives exactly that value and 0, and values
    outside a frame cannot affect its result. The standard deviation of a single value is NaN.
    """
    width = frames.shape[1]
    deltas = frames - frames[:, -1:]
    partial_rows = np.flatnonzero(sizes < width)
    deltas[partial_rows] = np.where(
        np.arange(width) >= width - sizes[partial_rows, None], deltas[partial_rows], 0.0
    )
    mean_delta = deltas @ np.ones(width) / sizes
    m2 = np.maximum(np.einsum("ij,ij->i", deltas, deltas) - sizes * mean_delta**2, 0.0)
    return np.column_stack(
        [
            frames[:, -1] + mean_delta,
            np.sqrt(m2 / np.where(sizes > 1, sizes - 1, np.nan)),
        ]
    )


def trailing_moments(
    rates: np.ndarray, length: int, sizes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling mean and sample standard deviation over trailing frames of up to ``length`` rates.

    ``sizes`` optionally limits the size of each frame.
    """
    sizes = np.minimum(np.arange(1, len(rates) + 1) if sizes is None else sizes, length)
    mean, std = apply_in_chunks(frame_moments, trailing_windows(rates, length), sizes).T
    return mean, std


def merge_moments(
    keys: np.ndarray, n: np.ndarray, mean: np.ndarray, m2: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the count, mean and sum of squared deviations (``m2``) by key. ``keys`` must be sorted."""
    is_start = run_start_mask(keys)
    starts = np.flatnonzero(is_start)
    group_ids = np.cumsum(is_start) - 1
    if len(starts) == len(keys):
        return keys, n, mean, m2
    deltas = mean - mean[starts][group_ids]
    merged_n = np.add.reduceat(n, starts)
    mean_delta = np.add.reduceat(n * deltas, starts) / merged_n
    merged_m2 = np.add.reduceat(m2 + n * (deltas - mean_delta[group_ids]) ** 2, starts)
    return keys[starts], merged_n, mean[starts] + mean_delta, merged_m2


def range_moments(
    n: np.ndarray,
    mean: np.ndarray,
    m2: np.ndarray,
    first_rows: np.ndarray,
    last_rows: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge the moments of rows ``first_rows[i]`` to ``last_rows[i]``, inclusive, using power-of-two segments.

    Subtracting prefix sums would be faster, but a single outlier would then reduce the precision of every later range.
    """
    segments = (n, mean, m2)
    merged = tuple(values[last_rows] for values in segments)
    rows_to_merge, cursor, width = last_rows - first_rows, first_rows, 1
    while width <= rows_to_merge.max(initial=0):
        step = rows_to_merge & width
        segment_n, segment_mean, segment_m2 = (
            values.take(cursor, mode="clip") for values in segments
        )
        merged = _combine_moments(
            merged,
            (np.where(step, segment_n, 0), segment_mean, np.where(step, segment_m2, 0)),
        )
        segments = _combine_moments(
            [values[:-width] for values in segments],
            [values[width:] for values in segments],
        )
        cursor, width = cursor + step, 2 * width
    return merged


def _combine_moments(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, ...]:
    n, delta = left[0] + right[0], right[1] - left[1]
    mean_shift = delta * right[0] / n
    return n, left[1] + mean_shift, left[2] + right[2] + delta * mean_shift * left[0]


def latest_distinct_ticks(
    ts: np.ndarray, rates: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the latest ``n`` distinct (ts, rate) pairs in ascending order."""
    indices = np.lexsort([rates, ts])
    indices = indices[run_start_mask(ts[indices], rates[indices])][-n:]
    return ts[indices], rates[indices]
