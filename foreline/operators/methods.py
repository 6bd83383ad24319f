"""Forecasting methods available for training registered models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from foreline.errors import ConfigurationError
from foreline.functions.numeric import normal_quantile
from foreline.operators import pooled_models, trend_season
from foreline.operators.panel import SERIES_KEYS
from foreline.sources.registry import Model


@dataclass(frozen=True)
class ForecastMethod:
    """The fit and predict functions of a forecasting method.

    ``fit`` converts panel rows into the fitted series to persist. ``predict`` needs only those
    series, the number of periods and the prediction interval level. ``model_type`` identifies the
    method in the training log.
    """

    model_type: str
    fit: Callable[[DataFrame, Sequence[Model]], DataFrame]
    predict: Callable[[DataFrame, Column, float], DataFrame]


def _fit_least_squares(rows: DataFrame, _: Sequence[Model]) -> DataFrame:
    return trend_season.fit_with_input_stats(rows, SERIES_KEYS)


def _predict_least_squares(
    fitted_df: DataFrame, periods: Column, level: float
) -> DataFrame:
    return trend_season.with_bounds(
        trend_season.predict(fitted_df, periods), normal_quantile(level)
    )


LEAST_SQUARES = ForecastMethod(
    trend_season.METHOD, _fit_least_squares, _predict_least_squares
)
POOLED = ForecastMethod("POOLED_STATE_SPACE", pooled_models.fit, pooled_models.predict)

DEFAULT_METHOD = "least_squares"
METHODS = {DEFAULT_METHOD: LEAST_SQUARES, "pooled": POOLED}


def get_method(name: str) -> ForecastMethod:
    """Look up a forecasting method by name, raising ``ConfigurationError`` if it is unknown."""
    if name not in METHODS:
        raise ConfigurationError(
            f"There is no method {name!r}; choose from {', '.join(METHODS)}"
        )
    return METHODS[name]
