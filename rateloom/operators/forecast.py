"""Gaussian-process forecasts of rate by tick position. Most functions take the output of ``recent.latest_windows``."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateloom.functions.expressions import map_lookup, evaluate_once
from rateloom.models.kernel import (
    HORIZONS,
    Kernel,
    log_marginal_likelihood,
    standardise,
)
from rateloom.models.search import fit_likelihood
from rateloom.operators.blocks import Block, Summary, split_series
from rateloom.operators.candidates import (
    Candidates,
    flag_best_candidate,
    explode_by_model,
)
from rateloom.operators.packed import Columns, flat_map_rows, build_columns
from rateloom.operators.recent import WINDOW_TICKS, downsample_history
from rateloom.session import task_count

DEFAULT_KERNEL = Kernel()

# Maps steps past the last position to the reported horizons (1, 5 and 10) in the newest-first layout.
BACKWARD_HORIZONS = {1: 1, 6: 5, 11: 10}

# The weights table grows quadratically with the window length, so it is only broadcast up to this many weights.
_MAX_BROADCAST_WEIGHTS = 4_000_000
_WINDOWS_PER_FIT = 128


def forecast(
    windows: DataFrame,
    kernel: Kernel = DEFAULT_KERNEL,
    horizons: Sequence[int] = HORIZONS,
    *,
    centred: bool = True,
    newest_first: bool = False,
    max_ticks: int = WINDOW_TICKS,
) -> DataFrame:
    """Return ``as_of``, ``latest_rate``, ``n``, ``prediction`` and ``prediction_std`` for each window and horizon.

    Rates are placed at positions 0 to n - 1, oldest first unless ``newest_first``. The prediction is the posterior
    mean ``horizon`` positions past the last. The prior mean is the window's mean, or 0 if not ``centred``.
    """
    with_model_id = windows.withColumn("model_id", F.lit(0))
    options = {"centred": centred, "newest_first": newest_first, "max_ticks": max_ticks}
    return forecast_by_model(with_model_id, {0: kernel}, horizons, **options).drop(
        "model_id"
    )


def forecast_by_model(
    windows: DataFrame,
    candidates: Candidates,
    horizons: Sequence[int] = HORIZONS,
    *,
    centred: bool = True,
    newest_first: bool = False,
    max_ticks: int = WINDOW_TICKS,
) -> DataFrame:
    """Like ``forecast``, but select each window's kernel by ``model_id``. Runs as a join and a dot product."""
    weights_table = _build_weights_table(
        windows.sparkSession, candidates, horizons, centred, max_ticks
    )
    lookup_error = F.raise_error(
        f"A window names an unknown model or holds more than max_ticks={max_ticks} ticks."
    )
    prepared = windows.withColumns(
        {
            "n": F.size("ticks").cast("bigint"),
            "as_of": F.element_at("ticks", -1).ts,
            "latest_rate": F.element_at("ticks", -1).rate,
            "rates": F.reverse("ticks.rate") if newest_first else F.col("ticks.rate"),
        }
    )
    baseline = F.col("latest_rate") if centred else F.lit(0.0)
    weights = F.coalesce("weights", lookup_error)
    prediction = baseline + _array_sum(
        F.zip_with("rates", weights, lambda rate, weight: (rate - baseline) * weight)
    )
    joined = prepared.withColumn("spread", _array_stddev_pop(F.col("rates"))).join(
        weights_table, ["model_id", "n"], "left"
    )
    return joined.select(
        *(name for name in windows.columns if name != "ticks"),
        "horizon",
        "as_of",
        "latest_rate",
        "n",
        prediction.alias("prediction"),
        (F.col("spread") * F.col("deviation")).alias("prediction_std"),
    )


def fit_windows(
    windows: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    noise: float = DEFAULT_KERNEL.noise,
    *,
    centred: bool = True,
    newest_first: bool = False,
) -> DataFrame:
    """Fit a kernel to each window by maximum likelihood. ``predictions`` holds its forecast for each horizon.

    Rates are standardised before fitting. If not ``centred``, the raw rates are used with a zero prior mean.
    See ``forecast`` for ``newest_first``.
    """

    @F.pandas_udf(
        "length_scale double, alpha double, log_likelihood double, predictions array<double>"
    )
    def fit(rates: pd.Series) -> pd.DataFrame:
        fits = np.empty((len(rates), 3))
        predictions = np.empty((len(rates), len(horizons)))
        for indices, matrix in _group_by_length(rates):
            fits[indices] = np.column_stack(
                fit_likelihood(standardise(matrix) if centred else matrix, noise)
            )
        for i, window in enumerate(rates):
            positions = np.arange(len(window))
            baseline = window[-1] * centred
            weights, _ = Kernel(*fits[i, :2], noise).posterior(
                positions, positions[-1] + np.array(horizons), centred
            )
            predictions[i] = baseline + (window - baseline) @ weights
        fits_pdf = pd.DataFrame(
            fits, columns=["length_scale", "alpha", "log_likelihood"]
        )
        return fits_pdf.assign(predictions=list(predictions))

    latest_tick = F.element_at("ticks", -1)
    rates = F.reverse("ticks.rate") if newest_first else F.col("ticks.rate")
    return windows.repartition(task_count(windows.sparkSession)).select(
        "series",
        latest_tick.ts.alias("as_of"),
        latest_tick.rate.alias("latest_rate"),
        F.size("ticks").cast("bigint").alias("n"),
        F.inline(F.array(fit(rates))),
    )


def fitted_forecast(
    windows: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    *,
    centred: bool = True,
    newest_first: bool = False,
) -> DataFrame:
    """Return one prediction per window and horizon, using the kernel fitted to that window."""
    per_horizon = F.explode(
        F.map_from_arrays(F.lit(list(horizons)).cast("array<bigint>"), "predictions")
    )
    fits = fit_windows(windows, horizons, centred=centred, newest_first=newest_first)
    exploded = fits.select("*", per_horizon.alias("horizon", "prediction"))
    return exploded.select(
        "series",
        "horizon",
        "as_of",
        "latest_rate",
        "n",
        "length_scale",
        "alpha",
        "prediction",
    )


def raw_backward_forecast(windows: DataFrame) -> DataFrame:
    """Run ``fitted_forecast`` for dashboards built on uncentred rates in newest-first order.

    In that layout, horizons 1, 5 and 10 correspond to positions n, n + 5 and n + 10, which precede the oldest tick.
    """
    forecasts = fitted_forecast(
        windows, list(BACKWARD_HORIZONS), centred=False, newest_first=True
    )
    return forecasts.withColumn(
        "horizon", map_lookup(BACKWARD_HORIZONS, F.col("horizon")).cast("bigint")
    )


def score_candidates(windows: DataFrame, candidates: Candidates) -> DataFrame:
    """Score each candidate by its log marginal likelihood on each standardised window, and flag the best one."""

    @F.pandas_udf("array<double>")
    def log_likelihoods(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        whitenings = {}
        for rates in batches:
            scores = np.empty((len(rates), len(candidates)))
            for indices, matrix in _group_by_length(rates):
                n, z = matrix.shape[1], standardise(matrix)
                if n not in whitenings:
                    whitenings[n] = [
                        kernel.whitening(n) for kernel in candidates.values()
                    ]
                scores[indices] = np.column_stack(
                    [
                        log_marginal_likelihood(z, *whitening)
                        for whitening in whitenings[n]
                    ]
                )
            yield pd.Series(list(scores))

    n = F.size("ticks").cast("bigint").alias("n")
    score_arrays = windows.select(
        "series", n, log_likelihoods("ticks.rate").alias("log_likelihood")
    )
    scores = explode_by_model(score_arrays, candidates, "log_likelihood").select(
        "series", "model_id", "n", "log_likelihood"
    )
    return flag_best_candidate(scores, ["series"], "log_likelihood", highest=True)


def forecast_thinned(
    ticks: DataFrame,
    candidates: Candidates,
    horizons: Sequence[int] = HORIZONS,
    base: int = 2,
) -> DataFrame:
    """Forecast each series with each candidate from its downsampled history, placing each tick at position ``-age``."""
    weights_cache = {}

    def forecast_series(row: dict) -> Columns:
        rates, n = row["rates"], len(row["rates"])
        if n not in weights_cache:
            posteriors = (
                kernel.posterior(-row["ages"], np.array(horizons))
                for kernel in candidates.values()
            )
            weights_cache[n] = np.hstack([weights for weights, _ in posteriors])
        return build_columns(
            model_id=np.repeat(list(candidates), len(horizons)),
            horizon=np.tile(horizons, len(candidates)),
            as_of=row["times"][0],
            n=n,
            prediction=rates[0] + (rates - rates[0]) @ weights_cache[n],
        )

    points = F.sort_array(F.collect_list(F.struct("age", "ts", "rate")))
    downsampled = downsample_history(ticks, base).groupBy("series")
    packed = downsampled.agg(
        points.age.alias("ages"), points.ts.alias("times"), points.rate.alias("rates")
    )
    return flat_map_rows(
        packed,
        forecast_series,
        "model_id bigint, horizon bigint, as_of timestamp, n bigint, prediction double",
    )


def forecast_full_history(
    ticks: DataFrame, horizons: Sequence[int] = HORIZONS, max_exact_ticks: int = 512
) -> DataFrame:
    """Forecast with the default kernel conditioned on every distinct tick of a series, in time linear in its length.

    Series of up to ``max_exact_ticks`` use exact weights. In longer series, the weights of recent ticks no longer
    depend on the length, and older weights decay with the inverse square of the distance, as the kernel does. Each
    block can therefore weight its own ticks by age, and the forecast is the sum over blocks.
    """
    steps, weights_cache = np.array(horizons), []

    def weights_by_age(ages: np.ndarray, length: int) -> np.ndarray:
        if not weights_cache:
            weights_cache.extend(
                DEFAULT_KERNEL.weights_of_every_length(max_exact_ticks, steps)
            )
        if length <= max_exact_ticks:
            return weights_cache[length - 1][ages]
        capped_ages = np.minimum(ages, max_exact_ticks // 2)
        return (
            weights_cache[-1][capped_ages]
            * ((capped_ages[:, None] + steps) / (ages[:, None] + steps)) ** 2
        )

    def summarise(block: Block) -> Summary:
        rates = block["rate"]
        ages = block.series_length - 1 - block.tick_no
        weights = weights_by_age(ages, block.series_length)
        sums = {
            "n": len(rates),
            "total": rates.sum(),
            "weight": weights.sum(axis=0),
            "weighted": rates @ weights,
        }
        if ages[-1] == 0:
            sums["as_of"] = block["ts"][-1]
        return sums

    def finalize(sums: Summary) -> Columns:
        prediction = sums["weighted"] + (1 - sums["weight"]) * sums["total"] / sums["n"]
        return build_columns(
            horizon=steps, as_of=sums["as_of"], n=sums["n"], prediction=prediction
        )

    blocks = split_series(ticks, distinct=True).numbered()
    return blocks.reduce(
        summarise,
        finalize,
        "horizon bigint, as_of timestamp, n bigint, prediction double",
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _array_stddev_pop(values: Column) -> Column:
    """Return the population standard deviation of an array, which is exactly 0 if all values are equal."""

    def stddev(offsets: Column) -> Column:
        mean_square = _array_sum(
            F.transform(offsets, lambda offset: offset * offset)
        ) / F.size(offsets)
        return F.sqrt(
            F.greatest(
                mean_square - (_array_sum(offsets) / F.size(offsets)) ** 2, F.lit(0.0)
            )
        )

    return evaluate_once(F.transform(values, lambda value: value - values[0]), stddev)


def _group_by_length(rates: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(row indices, matrix)`` for small chunks of equal-length windows in the batch."""
    lengths = rates.map(len).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.split(
            indices, range(_WINDOWS_PER_FIT, len(indices), _WINDOWS_PER_FIT)
        ):
            yield chunk, np.stack(rates.to_numpy()[chunk])


def _build_weights_table(
    spark: SparkSession,
    candidates: Candidates,
    horizons: Sequence[int],
    centred: bool,
    max_ticks: int,
) -> DataFrame:
    """Build a lookup table of weights and posterior standard deviation per model, window length and horizon.

    Its size depends only on the settings, not on the data.
    """
    rows = []
    for model_id, kernel in candidates.items():
        for n in range(1, max_ticks + 1):
            weights, stddevs = kernel.posterior(
                np.arange(n), n - 1 + np.array(horizons), centred
            )
            rows += [
                {
                    "model_id": model_id,
                    "n": n,
                    "horizon": horizon,
                    "weights": horizon_weights,
                    "deviation": stddev,
                }
                for horizon, horizon_weights, stddev in zip(
                    horizons, weights.T, stddevs
                )
            ]
    table = spark.createDataFrame(pa.Table.from_pylist(rows))
    return (
        F.broadcast(table)
        if sum(row["n"] for row in rows) <= _MAX_BROADCAST_WEIGHTS
        else table
    )
