"""A global next-rate model for all series. It is trained on log returns, so it also applies to unseen series."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateloom.models.arrays import trailing_windows
from rateloom.models.regression import triangular_factor
from rateloom.operators.blocks import Block, Blocks, split_series
from rateloom.operators.packed import Columns
from rateloom.operators.rolling import PRECEDING_TICKS
from rateloom.schemas import TICK_KEY
from rateloom.session import materialize

INPUT_COLUMNS = ("jump", "last_move", "gap_to_mean")

# All three are log-rate differences: the distance from the median of the last five ticks beyond which a tick is an
# outlier, the largest log return considered normal, and the volatility floor used to weight training examples.
_OUTLIER_THRESHOLD = 0.5
_MAX_NORMAL_LOG_RETURN = 0.01
_MIN_VOLATILITY = 1e-5


def fit_shared_model(ticks: DataFrame) -> PipelineModel:
    """Fit one linear model of the next log return on the distinct positive ticks of all series.

    Each block is reduced to the four-row triangular factor of its examples, which has the same least-squares solution
    as the examples themselves. Each example is weighted by the inverse of its rolling volatility, which approximates an
    absolute-error loss regardless of how series are split. Light regularization keeps the fit stable when a feature is
    always 0.
    """
    columns = (*INPUT_COLUMNS, "label")

    def compute(block: Block) -> Columns:
        examples = _build_examples(block)
        scale = np.sqrt(np.maximum(examples["volatility"], _MIN_VOLATILITY))
        return dict(
            zip(
                columns,
                triangular_factor(
                    np.column_stack([examples[name] / scale for name in columns])
                ).T,
            )
        )

    factors = materialize(
        _split_positive_ticks(ticks).map(
            compute, ", ".join(f"{name} double" for name in columns)
        )
    )
    if factors.isEmpty():
        raise ValueError("There are no ticks with a positive rate to train on.")
    assembler = VectorAssembler(inputCols=list(INPUT_COLUMNS), outputCol="features")
    regression = LinearRegression(
        predictionCol="log_move", fitIntercept=False, solver="normal", regParam=1e-12
    )
    return Pipeline(stages=[assembler, regression]).fit(factors)


def score_shared_model(model: PipelineModel, ticks: DataFrame) -> DataFrame:
    """Return the next rate as ``target`` and its ``prediction`` for each distinct positive tick with a next tick."""
    numeric_fields = ", ".join(
        f"{name} double" for name in ("rate", "target", *INPUT_COLUMNS)
    )
    examples = _split_positive_ticks(ticks).map(
        _build_examples, f"ts timestamp, {numeric_fields}"
    )
    # Round the log return so that reruns are deterministic, whatever order training summed its partitions in.
    prediction = F.col("rate") * F.exp(F.rint(F.col("log_move") * 1e8) / 1e8)
    return model.transform(examples).select(
        *TICK_KEY, "target", prediction.alias("prediction")
    )


def _split_positive_ticks(ticks: DataFrame) -> Blocks:
    return split_series(
        ticks.filter(F.col("rate") > 0), PRECEDING_TICKS, 1, distinct=True
    )


def _build_examples(block: Block) -> Columns:
    """Build a block's examples, with features and a ``label`` that are independent of the price level.

    The label is the next log return. It may include the reversion from an outlier in the current tick, but an outlier
    in the next tick is unpredictable, so the label is clipped in that case to avoid skewing the fit.
    """
    log_rates = np.log(block["rate"])
    indices = np.arange(block.start, min(block.stop, len(log_rates) - 1))
    median_diff = (log_rates - np.sort(trailing_windows(log_rates, 5))[:, 2])[indices]
    mean_diff = (
        log_rates - trailing_windows(log_rates, PRECEDING_TICKS + 1).mean(axis=1)
    )[indices]
    jump = np.where(
        (np.abs(median_diff) > _OUTLIER_THRESHOLD) & (indices >= 4), median_diff, 0.0
    )
    log_returns = _zero_outlier_returns(np.diff(log_rates, prepend=log_rates[0]))
    sum_squares = trailing_windows(log_returns**2, PRECEDING_TICKS).sum(axis=1)[indices]
    label_bounds = (
        np.minimum(-jump, 0) - _MAX_NORMAL_LOG_RETURN,
        np.maximum(-jump, 0) + _MAX_NORMAL_LOG_RETURN,
    )
    return {
        "ts": block["ts"][indices],
        "rate": block["rate"][indices],
        "target": block["rate"][indices + 1],
        "jump": jump,
        "last_move": log_returns[indices],
        "volatility": np.sqrt(sum_squares / np.clip(indices, 1, PRECEDING_TICKS)),
        "gap_to_mean": _zero_outlier_returns(mean_diff),
        "label": np.clip(log_rates[indices + 1] - log_rates[indices], *label_bounds),
    }


def _zero_outlier_returns(log_returns: np.ndarray) -> np.ndarray:
    return np.where(np.abs(log_returns) <= _MAX_NORMAL_LOG_RETURN, log_returns, 0.0)
