"""NumPy routines for a two-component gamma mixture prior on a Poisson rate."""

import math
from typing import NamedTuple

import numpy as np

# At or above this shape, the Wilson-Hilferty (cube root) normal approximation to the gamma
# distribution is accurate to about five decimal places.
_NORMAL_APPROX_SHAPE = 500


class Prior(NamedTuple):
    """The mixture ``weight * Gamma(shape1, rate1) + (1 - weight) * Gamma(shape2, rate2)``."""

    weight: float
    shape1: float
    rate1: float
    shape2: float
    rate2: float


DEFAULT_PRIOR = Prior(1 / 3, 0.2, 0.1, 2.0, 4.0)
PRIOR_LOWER_BOUNDS = Prior(0.001, 0.001, 0.001, 0.001, 0.001)
PRIOR_UPPER_BOUNDS = Prior(0.999, 1000.0, 1000.0, 1000.0, 1000.0)


def _mixture_components(prior: Prior) -> np.ndarray:
    """Return weights, shapes and rates as (2, 1) arrays that broadcast against per-pair arrays."""
    weight, shape1, rate1, shape2, rate2 = prior
    return np.array([[weight, 1 - weight], [shape1, shape2], [rate1, rate2]])[
        :, :, None
    ]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma by Stirling's series, shifting ``x`` for about ten decimal places of accuracy."""
    z = x + 8
    series = (
        (z - 0.5) * np.log(z)
        - z
        + (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    )
    return (
        series
        + math.log(2 * math.pi) / 2
        - np.log(math.prod(x + offset for offset in range(8)))
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    z = x + 8
    series = (
        np.log(z)
        - 1 / (2 * z)
        - (1 / 12 - (1 / 120 - 1 / (252 * z * z)) / (z * z)) / (z * z)
    )
    return series - sum(1 / (x + offset) for offset in range(8))


def _log_joint(prior: Prior, observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return log(weight * likelihood of the count) per component, up to an additive constant."""
    weights, shapes, rates = _mixture_components(prior)
    return (
        np.log(weights)
        + _log_gamma(shapes + observed)
        - _log_gamma(shapes)
        - shapes * np.log1p(expected / rates)
        - observed * np.log1p(rates / expected)
    )


def fit_prior(
    observed: np.ndarray, expected: np.ndarray, pair_counts: np.ndarray
) -> Prior:
    """Fit the prior by maximizing the zero-truncated likelihood, weighted by ``pair_counts``.

    Uses a pattern search over the log parameters. The search is derivative-free, respects the
    bounds, and stops only when no single parameter can be improved.
    """

    def log_likelihood(params: np.ndarray) -> float:
        weights, shapes, rates = _mixture_components(params)
        prob_nonzero = -(weights * np.expm1(-shapes * np.log1p(expected / rates))).sum(
            axis=0
        )
        log_marginal = np.logaddexp(*_log_joint(params, observed, expected))
        return np.average(log_marginal - np.log(prob_nonzero), weights=pair_counts)

    def search_coordinates(params: np.ndarray, step: float) -> tuple[float, np.ndarray]:
        params = np.clip(params, PRIOR_LOWER_BOUNDS, PRIOR_UPPER_BOUNDS)
        score = log_likelihood(params)
        for factors in np.exp(
            step * np.concatenate([np.eye(len(params)), -np.eye(len(params))])
        ):
            candidate = np.clip(
                params * factors, PRIOR_LOWER_BOUNDS, PRIOR_UPPER_BOUNDS
            )
            if (candidate_score := log_likelihood(candidate)) > score:
                score, params = candidate_score, candidate
        return score, params

    best_params = start_params = np.array(DEFAULT_PRIOR)
    best_score, step = log_likelihood(best_params), 1.0
    while step > 1e-3:
        score, params = search_coordinates(start_params, step)
        if score > best_score + 1e-7:
            best_score, best_params, start_params = (
                score,
                params,
                params * params / best_params,
            )
        elif start_params is best_params:
            step /= 2
        else:
            start_params = best_params
    return Prior(*best_params.tolist())


def _gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute the Gamma(shape, 1) CDF by power series, or by normal approximation for large shapes."""
    x = np.minimum(x, shape + 8 * np.sqrt(shape) + 25)
    is_large = shape >= _NORMAL_APPROX_SHAPE
    term = np.exp(shape * np.log(x) - x - _log_gamma(shape + 1))
    cdf, iteration = term.copy(), 0
    unconverged = np.flatnonzero(~is_large)
    while unconverged.size:
        iteration += 1
        term[unconverged] *= x[unconverged] / (shape[unconverged] + iteration)
        cdf[unconverged] += term[unconverged]
        unconverged = unconverged[term[unconverged] > 1e-10 * cdf[unconverged]]
    variance = 1 / (9 * shape[is_large])
    deviation = np.cbrt(x[is_large] / shape[is_large]) - 1 + variance
    cdf[is_large] = [math.erfc(z) / 2 for z in -deviation / np.sqrt(2 * variance)]
    return cdf


def summarize_posterior(
    prior: Prior, observed: np.ndarray, expected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior geometric mean and 5th percentile of each pair's rate."""
    _, shapes, rates = _mixture_components(prior)
    log_joint = _log_joint(prior, observed, expected)
    weights = np.exp(log_joint - np.logaddexp(*log_joint))
    shapes = shapes + observed
    rates = rates + expected
    geometric_mean = np.exp((weights * (_digamma(shapes) - np.log(rates))).sum(axis=0))

    # Bisection bounds: for shape >= 1, a component's 5th percentile is between 5% and 100% of its mean.
    low = 0.05 * (shapes / rates).min(axis=0)
    high = (shapes / rates).max(axis=0)
    for _ in range(22):
        midpoint = np.sqrt(low * high)
        component_cdfs = _gamma_cdf(shapes.ravel(), (rates * midpoint).ravel()).reshape(
            shapes.shape
        )
        is_too_low = (weights * component_cdfs).sum(axis=0) < 0.05
        low = np.where(is_too_low, midpoint, low)
        high = np.where(is_too_low, high, midpoint)
    return geometric_mean, np.sqrt(low * high)
