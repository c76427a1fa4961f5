"""Gaussian process regression with a rational quadratic kernel (Rasmussen and Williams, 2006, sections 2.2 and 4.2).

Training positions do not depend on the data, so for a given kernel the forecast is a fixed linear filter and the
likelihood is a fixed quadratic form. Both are precomputed once and then applied to any number of windows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

HORIZONS = (1, 5, 10)

# Scores within this relative or absolute tolerance of the best score are treated as ties.
TIE_TOLERANCE = 1e-9


def rational_quadratic(
    distance: np.ndarray, length_scale: np.ndarray | float, alpha: np.ndarray | float
) -> np.ndarray:
    """Compute ``(1 + d^2 / (2 * alpha * length_scale^2))^-alpha`` in a form that stays accurate for large ``alpha``."""
    return np.exp(
        -alpha
        * np.log1p(np.square(distance, dtype=float) / (2 * alpha * length_scale**2))
    )


class Kernel(NamedTuple):
    """Kernel hyperparameters, including the ``noise`` added to the diagonal of the training covariance."""

    length_scale: float = 1.0
    alpha: float = 1.0
    noise: float = 1e-10

    def between(
        self, row_positions: np.ndarray, column_positions: np.ndarray
    ) -> np.ndarray:
        return rational_quadratic(
            np.subtract.outer(row_positions, column_positions),
            self.length_scale,
            self.alpha,
        )

    def covariance(self, positions: np.ndarray) -> np.ndarray:
        return self.between(positions, positions) + self.noise * np.eye(len(positions))

    def posterior(
        self, positions: np.ndarray, targets: np.ndarray, centred: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior mean weights (one column per target) and each target's posterior standard deviation.

        The weights apply to the training rates. If ``centred`` is true, the prior mean is the mean of those rates and
        each column sums to 1; otherwise the prior mean is 0.
        """
        cross_cov = self.between(positions, targets)
        weights = np.linalg.solve(self.covariance(positions), cross_cov)
        std = np.sqrt(np.maximum(1 - (weights * cross_cov).sum(axis=0), 0))
        return weights + centred * (1 - weights.sum(axis=0)) / len(positions), std

    def move_weights(self, n: int, horizons: Sequence[int] = (1,)) -> np.ndarray:
        """Return weights mapping a window's ``n - 1`` first differences to its predicted change, one column per horizon.

        Differencing removes the price level from the computation, so a constant window predicts exactly its own rate.
        """
        weights, _ = self.posterior(np.arange(n), n - 1 + np.asarray(horizons))
        return -np.cumsum(weights, axis=0)[:-1]

    def weights_of_every_length(
        self, max_length: int, horizons: np.ndarray
    ) -> np.ndarray:
        """Return zero-mean-prior weights for every history length, indexed by ``[length - 1, lag, horizon]``.

        One factorisation is enough: with ticks ordered newest first, the Cholesky factor of a shorter history is a
        leading principal submatrix of the factor of a longer one.
        """
        whitening_matrix, _ = self.whitening(max_length)
        whitened_cross_cov = whitening_matrix.T @ self.between(
            np.arange(max_length), -horizons
        )
        return np.cumsum(
            whitening_matrix.T[:, :, None] * whitened_cross_cov[:, None, :], axis=0
        )

    def whitening(self, n: int) -> tuple[np.ndarray, float]:
        return whitening(self.covariance(np.arange(n)))


def whitening(covariance: np.ndarray) -> tuple[np.ndarray, float]:
    """Return ``(W, c)`` such that the Gaussian log density of a row ``z`` is ``c - |z @ W|^2 / 2``.

    Also accepts a batch of covariance matrices.
    """
    n = covariance.shape[-1]
    cholesky_factor = np.linalg.cholesky(covariance)
    # Use forward substitution: np.linalg.inv's threaded LU can hang in forked processes such as PySpark workers.
    inverse = np.zeros_like(cholesky_factor) + np.eye(n)
    for row in range(n):
        partial_sum = (cholesky_factor[..., row, None, :row] @ inverse[..., :row, :])[
            ..., 0, :
        ]
        inverse[..., row, :] = (inverse[..., row, :] - partial_sum) / cholesky_factor[
            ..., row, row, None
        ]
    return inverse.mT, -np.log(np.linalg.diagonal(cholesky_factor)).sum(
        axis=-1
    ) - n / 2 * np.log(2 * np.pi)


def standardise(windows: np.ndarray) -> np.ndarray:
    """Z-score each row using its population standard deviation. Constant rows become all zeros."""
    centred = windows - windows[:, -1:]
    centred -= centred.mean(axis=1, keepdims=True)
    std = np.sqrt(np.einsum("ij,ij->i", centred, centred) / windows.shape[1])
    centred /= np.where(std > 0, std, 1)[:, None]
    return centred


def log_marginal_likelihood(
    z: np.ndarray, whitening_matrix: np.ndarray, log_norm_constant: float
) -> np.ndarray:
    """Return the log marginal likelihood of each standardised row, given the output of a kernel's ``whitening``."""
    whitened = z @ whitening_matrix
    return log_norm_constant - np.einsum("ij,ij->i", whitened, whitened) / 2


def argmax_with_tolerance(scores: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first score within ``TIE_TOLERANCE`` of the maximum."""
    max_scores = scores.max(axis=1, keepdims=True)
    return (
        scores >= max_scores - TIE_TOLERANCE * np.maximum(np.abs(max_scores), 1)
    ).argmax(axis=1)
