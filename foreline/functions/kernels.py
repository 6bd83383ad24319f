"""NumPy kernels for three iterative per-series algorithms unsuited to column expressions.

Spark groups the series and passes them to each task in Arrow batches. Each kernel call is
vectorized over a bounded number of series of similar length.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle the kernels by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-period variance of the level's drift, as a fraction of the series' noise variance.
_DRIFT = 0.02
# Observations more than this many standard errors from their prediction are downweighted.
_OUTLIER_LIMIT = 2.5
# Cap the input per call, since a kernel's working arrays are many times the size of its input.
_SERIES_PER_CALL = 1 << 10
_POINTS_PER_CALL = 1 << 18

Kernel = Callable[..., np.ndarray]


def apply_series_kernel(kernel: Kernel, points_col: str, *extra_cols: Column) -> Column:
    """Apply ``kernel`` to a column of points, returning an array of doubles per row.

    The kernel receives matrices ``t``, ``y`` and ``mask`` with a row per series, then one vector
    for each of ``extra_cols``, and returns one result row per series. Series are padded by
    repeating their last point, to at most twice their length; ``mask`` is false for the padding.
    """

    def run(*columns: pa.Array) -> pa.Array:
        t, y = (column.flatten().to_numpy() for column in columns[:2])
        extras = [column.to_numpy() for column in columns[2:]]
        lengths = columns[0].value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        length_buckets = np.log2(lengths).astype(int)
        results = [None] * len(lengths)
        for bucket in np.unique(length_buckets):
            bucket_rows = np.flatnonzero(length_buckets == bucket)
            width = lengths[bucket_rows].max()
            batch_size = np.clip(_POINTS_PER_CALL // width, 1, _SERIES_PER_CALL)
            for rows in np.split(
                bucket_rows, range(batch_size, len(bucket_rows), batch_size)
            ):
                raw_idx = (ends - lengths)[rows, None] + np.arange(width)
                idx = np.minimum(raw_idx, ends[rows, None] - 1)
                batch_extras = (extra[rows] for extra in extras)
                for row, result in zip(
                    rows, kernel(t[idx], y[idx], idx == raw_idx, *batch_extras)
                ):
                    results[row] = result
        return pa.array(results, pa.list_(pa.float64()))

    return F.arrow_udf(run, "array<double>")(
        f"{points_col}.t", f"{points_col}.value", *extra_cols
    )


def best_smoothing_weight(t: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Grid-search smoothing weights 0.01 to 0.99; return the best, its SSE and its final level."""
    weights = np.arange(1, 100) / 100
    level = np.repeat(y[:, :1], len(weights), axis=1)
    sse = np.zeros_like(level)
    for value, is_observed in zip(y.T, mask.T):
        error = (value[:, None] - level) * is_observed[:, None]
        sse += error * error
        level += weights * error
    rows, best = np.arange(len(y)), sse.argmin(axis=1)
    return np.column_stack([weights[best], sse[rows, best], level[rows, best]])


def least_absolute_line(t: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Fit a least absolute deviations line; return its last-period value, slope and total error.

    For a given slope the optimal intercept is the median residual, and the remaining error is
    convex in the slope. It decreases while the points above the line are later than those below
    it, so the slope is found by bisection between the minimum and maximum slope of adjacent points.
    """
    t, adjacent_slopes = t - t[:, -1:], np.diff(y) / np.maximum(np.diff(t), 1)
    low = adjacent_slopes.min(axis=1)
    high = adjacent_slopes.max(axis=1)
    median_rank = (mask.sum(axis=1, keepdims=True) - 1) / 2
    # Sign by residual rank: -1 below the median, 1 above it, 0 for the padding, which sorts last.
    sign = np.sign(np.arange(t.shape[1]) - median_rank) * mask
    while True:
        slope = (low + high) / 2
        residuals = np.where(mask, y - slope[:, None] * t, np.nan)
        unconverged = high - low > 1e-10 + 1e-15 * np.abs(slope)
        if not unconverged.any():
            break
        too_low = (np.take_along_axis(t, residuals.argsort(axis=1), axis=1) * sign).sum(
            axis=1
        ) > 0
        low = np.where(unconverged & too_low, slope, low)
        high = np.where(unconverged & ~too_low, slope, high)
    intercept = np.nanmedian(residuals, axis=1)
    total_abs_error = np.nansum(np.abs(residuals - intercept[:, None]), axis=1)
    return np.column_stack([intercept, slope, total_abs_error])


def _run_kalman_filter(
    t: np.ndarray,
    y: np.ndarray,
    mask: np.ndarray,
    noise: np.ndarray,
    prior_mean: np.ndarray,
    prior_covariance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a Kalman filter with a drifting level, a fixed slope and fixed seasonal effects.

    The prior covers slope and seasonality; the level has a near-diffuse initialization. Returns
    each series' state (level, slope, effects) at its last period, and the state covariance.
    """
    num_series = len(y)
    state_dim = 1 + prior_mean.shape[-1]
    rows = np.arange(num_series)
    init_level = np.nanmedian(np.where(mask, y, np.nan), axis=1)
    state = np.column_stack(
        [init_level, np.broadcast_to(prior_mean, (num_series, state_dim - 1))]
    )
    covariance = np.zeros((num_series, state_dim, state_dim))
    covariance[:, 0, 0], covariance[:, 1:, 1:] = 1.0, prior_covariance
    for period, gap, value, is_observed in zip(
        t.T, np.diff(t, prepend=t[:, :1]).T, y.T, mask.T
    ):
        state[:, 0] += gap * state[:, 1]
        covariance[:, 0, :] += gap[:, None] * covariance[:, 1, :]
        covariance[:, :, 0] += gap[:, None] * covariance[:, :, 1]
        covariance[:, 0, 0] += gap * _DRIFT * noise

        effect_idx = 2 + period % (state_dim - 2)
        error = value - state[:, 0] - state[rows, effect_idx]
        cross_cov = covariance[:, 0] + covariance[rows, effect_idx]
        variance = cross_cov[:, 0] + cross_cov[rows, effect_idx] + noise
        gain = (
            cross_cov
            * (is_observed / np.maximum(variance, (error / _OUTLIER_LIMIT) ** 2))[
                :, None
            ]
        )
        state += gain * error[:, None]
        covariance -= gain[:, :, None] * cross_cov[:, None, :]
    return state, covariance


def effect_moments(
    t: np.ndarray, y: np.ndarray, mask: np.ndarray, noise: np.ndarray, *, season: int
) -> np.ndarray:
    """Return each series' slope and seasonal effects under a weak prior, then their outer product.

    The estimation covariance is subtracted from the products, so averaging them over many series
    gives the second moments of the true effects.
    """
    prior_cov = np.zeros((season + 1, season + 1))
    prior_cov[0, 0], prior_cov[1:, 1:] = season**-2.0, np.eye(season) - 1 / season
    state, covariance = _run_kalman_filter(
        t, y, mask, noise, np.zeros(season + 1), prior_cov
    )
    effects = state[:, 1:]
    products = effects[:, :, None] * effects[:, None, :] - covariance[:, 1:, 1:]
    return np.hstack([effects, products.reshape(len(y), -1)])


def final_states(
    t: np.ndarray,
    y: np.ndarray,
    mask: np.ndarray,
    noise: np.ndarray,
    population: np.ndarray,
    *,
    prior_means: np.ndarray,
    prior_covariances: np.ndarray,
) -> np.ndarray:
    """Filter each series from its population prior; see ``pooled.estimate_state`` for outputs."""
    prior = prior_means[population], prior_covariances[population]
    state, covariance = _run_kalman_filter(t, y, mask, noise, *prior)
    variances = covariance.diagonal(axis1=1, axis2=2)
    return np.column_stack(
        [
            state[:, 1],
            variances[:, 1],
            _DRIFT * noise,
            state[:, :1] + state[:, 2:],
            variances[:, :1]
            + variances[:, 2:]
            + 2 * covariance[:, 0, 2:]
            + noise[:, None],
            covariance[:, 1, :1] + covariance[:, 1, 2:],
        ]
    )
