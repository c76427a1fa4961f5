"""Brute-force reference implementations of the model calculations. They share no code with the library."""

from decimal import Decimal
from functools import cache

import numpy as np
import pandas as pd

from tests.helpers import read_table_as_pandas

DEFAULT_KERNEL = (1.0, 1.0, 1e-10)
HORIZONS = (1, 5, 10)


def read_valid_ticks(data_dir: str, *tables: str) -> pd.DataFrame:
    df = pd.concat(
        [read_table_as_pandas(data_dir, table) for table in tables], ignore_index=True
    )
    return df[np.isfinite(df.rate)]


def group_by_series(
    df: pd.DataFrame, distinct: bool = False
) -> dict[str, pd.DataFrame]:
    df = df[["series", "ts", "rate"]].sort_values(["ts", "rate"])
    return dict(list((df.drop_duplicates() if distinct else df).groupby("series")))


def read_history(data_dir: str, distinct: bool = False) -> dict[str, pd.DataFrame]:
    return group_by_series(read_valid_ticks(data_dir, "ticks"), distinct)


def get_latest_windows(df: pd.DataFrame) -> dict[str, pd.DataFrame]:
    return {
        name: ticks.tail(60)
        for name, ticks in group_by_series(df, distinct=True).items()
    }


def read_kernels(data_dir: str) -> dict[int, tuple]:
    candidates = read_table_as_pandas(data_dir, "kernel_candidates").sort_values(
        "model_id"
    )
    return {
        row.model_id: (row.length_scale, row.alpha, row.noise)
        for row in candidates.itertuples()
    }


@cache
def kernel_value(distance: int, length_scale: float, alpha: float) -> float:
    """Evaluate the kernel with ``Decimal``, because a large ``alpha`` amplifies rounding error in the base."""
    return float(
        (1 + distance**2 / (2 * Decimal(alpha) * Decimal(length_scale) ** 2))
        ** -Decimal(alpha)
    )


def covariance(left, right, kernel: tuple) -> np.ndarray:
    distances = np.abs(np.subtract.outer(left, right))
    values = np.zeros(distances.max() + 1)
    for distance in np.flatnonzero(np.bincount(distances.ravel())).tolist():
        values[distance] = kernel_value(distance, *kernel[:2])
    return values[distances]


@cache
def training_covariance(positions: tuple, kernel: tuple) -> np.ndarray:
    return covariance(positions, positions, kernel) + kernel[2] * np.eye(len(positions))


def posterior_mean(
    rates, kernel: tuple, target_position: float, positions=None, centred: bool = True
):
    """Return the posterior mean for one window, or for each row of a matrix of windows."""
    rates = np.asarray(rates)
    positions = tuple(range(rates.shape[-1]) if positions is None else positions)
    prior = rates.mean(axis=-1) * centred
    weights = np.linalg.solve(
        training_covariance(positions, kernel),
        covariance(target_position, positions, kernel),
    )
    mean = prior + weights @ (rates.T - prior)
    return np.where(centred & (np.ptp(rates, axis=-1) == 0), rates[..., 0], mean)[()]


def predict(rates, kernel: tuple = DEFAULT_KERNEL, horizon: int = 1):
    return posterior_mean(rates, kernel, np.shape(rates)[-1] - 1 + horizon)


def log_likelihood(rates, kernel: tuple):
    rates = np.asarray(rates)
    z = (rates.T - rates.mean(axis=-1)) / np.where(
        np.ptp(rates, axis=-1) > 0, rates.std(axis=-1), np.inf
    )
    return raw_log_likelihood(z, kernel)


def raw_log_likelihood(z, kernel: tuple):
    n = len(z)
    cov = training_covariance(tuple(range(n)), kernel)
    whitened = np.linalg.inv(np.linalg.cholesky(cov)) @ z
    return (
        -((whitened**2).sum(axis=0) + np.linalg.slogdet(cov)[1] + n * np.log(2 * np.pi))
        / 2
    )


def windows_and_targets(
    rates, length: int = 60, horizon: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    rates = np.asarray(rates)
    starts = range(len(rates) - length - horizon + 1)
    return (
        np.array([rates[i : i + length] for i in starts]),
        rates[length + horizon - 1 :],
    )


def errors(rates, kernel: tuple, length: int = 60, horizon: int = 1) -> np.ndarray:
    windows, targets = windows_and_targets(rates, length, horizon)
    return predict(windows, kernel, horizon) - targets if len(targets) else targets


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def sample_std(rates) -> float:
    return (
        np.nan
        if len(rates) == 1
        else float(np.std(rates, ddof=1) * (np.ptp(rates) > 0))
    )


def select_best_model(scores: dict[int, float]) -> int:
    best_score = min(scores.values())
    return min(
        model_id
        for model_id, score in scores.items()
        if score <= best_score + 1e-9 * max(1, abs(best_score))
    )


def iter_arrivals(data_dir: str, n: int):
    """Yield each valid live tick in arrival order, with its series' window as of that arrival."""
    seen = {}
    for row in (
        read_valid_ticks(data_dir, "live_ticks")
        .sort_values(["arrived_at", "ts", "rate"])
        .itertuples()
    ):
        seen.setdefault(row.series, set()).add((row.ts.to_pydatetime(), row.rate))
        yield row, sorted(seen[row.series])[-n:]


def rolling_on_arrival(data_dir: str) -> pd.DataFrame:
    rows = []
    for row, window in iter_arrivals(data_dir, 31):
        rates = [rate for _, rate in window]
        rows.append(
            (
                row.series,
                row.arrived_at,
                row.ts,
                row.rate,
                len(rates),
                np.mean(rates),
                sample_std(rates),
            )
        )
    return pd.DataFrame(
        rows,
        columns=[
            "series",
            "arrived_at",
            "ts",
            "rate",
            "n",
            "rolling_mean",
            "rolling_std",
        ],
    )


def cycle_forecasts(data_dir: str) -> pd.DataFrame:
    windows = {
        (row.series, row.arrived_at.floor("min")): window
        for row, window in iter_arrivals(data_dir, 60)
    }
    rows = [
        (
            *cycle_key,
            horizon,
            window[-1][0],
            len(window),
            predict([rate for _, rate in window], horizon=horizon),
        )
        for cycle_key, window in windows.items()
        for horizon in HORIZONS
    ]
    return pd.DataFrame(
        rows, columns=["series", "cycle_start", "horizon", "as_of", "n", "prediction"]
    )


def forecast_errors(data_dir: str) -> pd.DataFrame:
    ticks = read_valid_ticks(data_dir, "live_ticks").sort_values(["ts", "rate"])
    actuals = {
        (tick.series, tick.ts.floor("min")): tick.rate for tick in ticks.itertuples()
    }
    residuals = {}
    for row in cycle_forecasts(data_dir).itertuples():
        target_key = (
            row.series,
            (row.as_of + pd.Timedelta(minutes=row.horizon)).floor("min"),
        )
        if target_key in actuals:
            residuals.setdefault((row.series, row.horizon), []).append(
                row.prediction - actuals[target_key]
            )
    rows = [(*key, len(values), rms(values)) for key, values in residuals.items()]
    return pd.DataFrame(rows, columns=["series", "horizon", "n_scored", "rmse"])
