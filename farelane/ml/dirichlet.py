"""Dirichlet distribution utilities. Parameters lie along the first axis of each array."""

from __future__ import annotations

import math

import numpy as np

# For arguments at least this large, the asymptotic series are accurate to about twelve digits.
_SHIFT = 6
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of the log-gamma function."""
    shifted = x + _SHIFT
    inverse_square = 1 / (shifted * shifted)
    series = np.zeros_like(shifted)
    for n in range(len(_BERNOULLI), 0, -1):
        series += _BERNOULLI[n - 1] / (2 * n)
        series *= inverse_square
    for offset in range(_SHIFT):
        series += 1 / (x + offset)
    return np.log(shifted) - 0.5 / shifted - series


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + _SHIFT
    series = np.polyval([*_BERNOULLI[::-1], 1], 1 / (shifted * shifted))
    return (series + 0.5 / shifted) / shifted + sum(
        (x + offset) ** -2 for offset in range(_SHIFT)
    )


def dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``E[log(theta)]`` for ``theta ~ Dirichlet(alpha)``."""
    return digamma(alpha) - digamma(alpha.sum(axis=0))


def kl_divergence(posteriors: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergence of each column of ``posteriors`` from ``prior``."""

    def log_beta(alpha: np.ndarray) -> np.ndarray:
        return _log_gamma(alpha).sum(axis=0) - _log_gamma(alpha.sum(axis=0))

    expectation_terms = (
        (posteriors - prior[:, None]) * dirichlet_expectation(posteriors)
    ).sum(axis=0)
    return float((expectation_terms + log_beta(prior) - log_beta(posteriors)).sum())


def update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take one Newton step to fit the prior to ``mean_log_theta``, if all values stay positive."""
    gradient = mean_log_theta - dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated if (updated > 0).all() else prior
