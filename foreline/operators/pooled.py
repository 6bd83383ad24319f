"""A forecaster that pools information across series to improve estimates for short or noisy ones.

On a transformed scale, each series is a slowly drifting level plus a slope, seasonal effects and
noise (Harvey, *Forecasting, Structural Time Series Models and the Kalman Filter*). The shared model
is the population mean and covariance of slope and seasonality, estimated by empirical Bayes. It is
the prior for every series: the data dominates for a long, clean series, a noisy one shrinks toward
the prior, and a new one is informed by established series with a similar pattern in those months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreline.errors import ConfigurationError
from foreline.functions import kernels
from foreline.functions.numeric import normal_quantile
from foreline.functions.periods import GRAINS, Grain
from foreline.operators.series import last_point, collect_sorted_points
from foreline.session import SMALL_ARROW_BATCH_SETTINGS, set_if_unset
from foreline.sources import schemas
from foreline.sources.literals import create_local_dataframe
from foreline.sources.scratch import materialize
from foreline.sources.stored_table import StoredTable

# Weight of the population noise prior, as an equivalent number of seasonal differences.
_NOISE_PRIOR_WEIGHT = 4
# Fallback noise variance when no series is long enough to estimate it, and the variance floor.
_DEFAULT_NOISE, _LEAST_NOISE = 0.05, 1e-8
# Keep rates of exactly 0 or 1 finite on the logit scale, and exponentials small enough to store.
_RATE_MARGIN, _GREATEST_EXPONENT = 1e-3, 66.0


@dataclass(frozen=True)
class Scale:
    """A transformation that makes effects additive and whose inverse keeps predictions in range."""

    apply: Callable[[Column], Column]
    invert: Callable[[Column], Column]


def _logit(rate: Column) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(_RATE_MARGIN)), F.lit(1 - _RATE_MARGIN))
    return F.log(clipped / (1 - clipped))


SCALES = {
    "count": Scale(
        lambda count: F.log1p(F.greatest(count, F.lit(0.0))),
        lambda z: F.greatest(
            F.expm1(F.least(z, F.lit(_GREATEST_EXPONENT))), F.lit(0.0)
        ),
    ),
    "rate": Scale(_logit, lambda z: 1 / (1 + F.exp(-z))),
    "total": Scale(lambda total: total, lambda z: F.greatest(z, F.lit(0.0))),
}


@dataclass(frozen=True)
class SharedModel:
    """The prior shared by a population of series. Its size depends only on the season length."""

    time_grain: str
    scale: str
    noise: float
    mean: list[float]
    covariance: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        model_df = create_local_dataframe(spark, [asdict(self)], schemas.SHARED_MODEL)
        StoredTable(spark, path, schemas.SHARED_MODEL).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedModel:
        """Load the model most recently saved to ``path``."""
        row = StoredTable(spark, path, schemas.SHARED_MODEL).read().first()
        if row is None:
            raise ConfigurationError(f"No shared model is stored at {path}")
        return cls(**row.asDict())


def prepare(values_df: DataFrame, grain: Grain, scale: str) -> DataFrame:
    """Build one row per series for fitting and prediction: points, scaled points and noise.

    Noise is estimated from seasonal differences, which remove level and seasonality. The estimate
    uses the 80th percentile of their absolute deviations, so it tolerates up to 20% outliers.
    """
    set_if_unset(values_df.sparkSession, SMALL_ARROW_BATCH_SETTINGS)
    season_length = grain.season_length
    seasonal_diff = F.col("change")
    series_window = Window.partitionBy("series").orderBy("t")
    seasonal_lag = F.max("z").over(
        series_window.rangeBetween(-season_length, -season_length)
    )
    median_diff = F.median(seasonal_diff).over(Window.partitionBy("series"))
    diff_stddev = F.percentile("deviation", 0.8) / normal_quantile(0.8)
    apply_scale = SCALES[scale].apply
    scaled_points = F.transform(
        "points", lambda point: point.withField("value", apply_scale(point["value"]))
    )
    return materialize(
        values_df.withColumn("z", apply_scale(F.col("value")))
        .withColumn("change", F.col("z") - seasonal_lag)
        .withColumn("deviation", F.abs(seasonal_diff - median_diff))
        .groupBy("series")
        .agg(
            collect_sorted_points(),
            F.greatest(F.count(seasonal_diff) - 1, F.lit(0)).alias("noise_evidence"),
            F.zeroifnull(diff_stddev**2 / 2).alias("own_noise"),
        )
        .withColumn("scaled", scaled_points)
    )


def _estimate_noise(prior_noise: Column) -> Column:
    degrees_of_freedom = F.col("noise_evidence")
    weighted_sum = (
        degrees_of_freedom * F.col("own_noise") + _NOISE_PRIOR_WEIGHT * prior_noise
    )
    return weighted_sum / (degrees_of_freedom + _NOISE_PRIOR_WEIGHT)


def fit_shared_model(prepared_df: DataFrame, grain: Grain, scale: str) -> SharedModel:
    """Fit one shared model to all series in ``prepared_df``. See ``fit_shared_models``."""
    return fit_shared_models(prepared_df, grain, scale, F.lit(0), 1)[0]


def fit_shared_models(
    prepared_df: DataFrame,
    grain: Grain,
    scale: str,
    population: Column,
    num_populations: int,
) -> list[SharedModel]:
    """Fit a shared model per zero-based ``population``, using series with at least two seasons.

    Each series is first filtered with a diffuse prior. The covariance of these estimates, minus
    their own uncertainty, is the between-series covariance. Only aggregates reach the driver.
    """
    season_length = grain.season_length
    num_effects = grain.season_length + 1
    is_established = (F.size("points") >= 2 * season_length) & (
        F.col("noise_evidence") > 0
    )
    established_df = prepared_df.filter(is_established).withColumn(
        "population", population
    )
    # Rounding to 1% steps leaves few distinct values, so the exact median needs little memory.
    log_noise = F.round(F.log(F.col("own_noise") + _LEAST_NOISE), 2)
    noise_medians = dict(
        established_df.groupBy("population").agg(F.exp(F.median(log_noise))).collect()
    )
    noise_priors = [
        noise_medians.get(population_id, _DEFAULT_NOISE)
        for population_id in range(num_populations)
    ]

    kernel = partial(kernels.effect_moments, season=season_length)
    prior_noise = F.lit(noise_priors)[F.col("population")]
    weight = F.col("weight")
    mean_moments_df = (
        established_df.withColumn(
            "moments",
            kernels.apply_series_kernel(kernel, "scaled", _estimate_noise(prior_noise)),
        )
        .withColumn("weight", 1 / (_estimate_noise(prior_noise) + prior_noise))
        # A non-outer explode first checks for empty arrays, which runs the kernel in a second worker.
        .select("population", weight, F.posexplode_outer("moments"))
        .groupBy("population", "pos")
        .agg(F.sum(weight * F.col("col")) / F.sum(weight))
    )
    moments = np.zeros((num_populations, num_effects + num_effects * num_effects))
    for population_id, index, value in mean_moments_df.collect():
        moments[population_id, index] = value

    def build_model(noise: float, population_moments: np.ndarray) -> SharedModel:
        mean = population_moments[:num_effects]
        second_moments = population_moments[num_effects:].reshape(
            num_effects, num_effects
        )
        eigenvalues, eigenvectors = np.linalg.eigh(
            second_moments - np.outer(mean, mean)
        )
        covariance = eigenvectors * np.maximum(eigenvalues, 0) @ eigenvectors.T
        return SharedModel(grain.name, scale, noise, mean.tolist(), covariance.tolist())

    return list(map(build_model, noise_priors, moments))


def estimate_state(models: Sequence[SharedModel], population: Column) -> Column:
    """Estimate the state needed to forecast a prepared series, using its ``population``'s model.

    The state array starts with the slope, its variance and the level drift variance per period.
    Three blocks follow, each with one entry per seasonal position: the values at the last period,
    the observation variances, and the covariances with the slope.
    """
    kernel = partial(
        kernels.final_states,
        prior_means=np.array([model.mean for model in models]),
        prior_covariances=np.array([model.covariance for model in models]),
    )
    noise = _estimate_noise(F.lit([model.noise for model in models])[population])
    return kernels.apply_series_kernel(kernel, "scaled", noise, population)


def evaluate(rows: DataFrame, level: float) -> DataFrame:
    """Extrapolate each row's ``state`` from period ``last_t`` to ``t`` and invert its ``scale``.

    Adds ``yhat`` (the median forecast) and prediction interval bounds with coverage ``level``.
    """
    state = F.col("state")
    horizon = F.col("t") - F.col("last_t")
    season_length = (F.size(state) / 3 - 1).cast("int")
    slope, slope_variance, drift_variance = (state[i] for i in range(3))
    value, variance, covariance = (
        state[3 + i * season_length + F.pmod("t", season_length)] for i in range(3)
    )
    center = value + horizon * slope
    variance = variance + horizon * (
        drift_variance + 2 * covariance + horizon * slope_variance
    )
    margin = F.sqrt(F.greatest(variance, F.lit(0.0))) * normal_quantile(level)

    def invert_scale(z: Column) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("scale") == name, scale.invert(z))
                for name, scale in SCALES.items()
            )
        )

    margin_signs = {"yhat": 0, "yhat_lower": -1, "yhat_upper": 1}
    return rows.withColumns({"center": center, "margin": margin}).withColumns(
        {
            name: invert_scale(F.col("center") + sign * F.col("margin"))
            for name, sign in margin_signs.items()
        }
    )


def predict(
    prepared_df: DataFrame,
    model: SharedModel,
    start: date,
    periods: int,
    level: float = 0.95,
) -> DataFrame:
    """Forecast each series for ``periods`` periods from ``start``, which must follow its history."""
    first_t = GRAINS[model.time_grain].index(F.lit(start))
    return (
        prepared_df.withColumn("state", estimate_state([model], F.lit(0)))
        .withColumns({"last_t": last_point()["t"], "scale": F.lit(model.scale)})
        .withColumn(
            "t", F.explode(F.sequence(first_t, first_t + (periods - 1), F.lit(1)))
        )
        .transform(evaluate, level)
        .select("series", "points", "t", "yhat", "yhat_lower", "yhat_upper")
    )
