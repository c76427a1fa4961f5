import numpy as np
import pytest
from rateloom.operators.blocks import BLOCK_ROWS_SETTING
from rateloom.operators.shared_model import fit_shared_model, score_shared_model
from tests.helpers import assert_same_rows, to_pandas, make_ticks, settings


def relative_error(scored, column):
    return ((scored[column] - scored.target).abs() / scored.target).mean()


def make_noisy_ticks(spark, series_name, base_rate, seed):
    """Return ticks with Gaussian noise around ``base_rate`` and a 10x outlier every 100 ticks."""
    rates = base_rate * (1 + np.random.default_rng(seed).normal(0, 0.001, 600))
    rates[50::100] *= 10
    return make_ticks(spark, [(series_name, *tick) for tick in enumerate(rates)])


def test_shared_model_generalizes_to_unseen_series(spark):
    train_df = make_noisy_ticks(spark, "A", 3, seed=1)
    test_df = make_noisy_ticks(spark, "B", 5e6, seed=2)
    scored, rescored = (
        to_pandas(score_shared_model(fit_shared_model(train_df), test_df))
        for _ in range(2)
    )
    assert_same_rows(scored, rescored, rtol=0)
    assert relative_error(scored, "prediction") < 0.2 * relative_error(scored, "rate")
    inliers = scored[(scored.rate < 6e6) & (scored.target < 6e6)]
    assert relative_error(inliers, "prediction") < 0.9 * relative_error(inliers, "rate")


def test_shared_model_is_independent_of_block_size(spark):
    log_returns = np.random.default_rng(6).normal(size=3_000) * np.repeat(
        [0.0002, 0.003, 0.001], 1_000
    )
    train_df = make_ticks(
        spark,
        [
            ("A", *tick)
            for tick in enumerate(np.exp(log_returns.cumsum() + log_returns))
        ],
    )
    test_df = make_noisy_ticks(spark, "B", 5, seed=2)
    expected = to_pandas(score_shared_model(fit_shared_model(train_df), test_df))
    with settings(spark, {BLOCK_ROWS_SETTING: "100"}):
        assert_same_rows(
            score_shared_model(fit_shared_model(train_df), test_df), expected, rtol=0
        )
