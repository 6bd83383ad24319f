"""Tests for the standard forecaster against hand-computed cases and a full OLS regression."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from foreline.functions.numeric import normal_quantile
from foreline.functions.periods import GRAINS, MONTHLY
from foreline.operators import trend_season
from tests.support import month, make_series_df


def predictions(spark, series, periods, grain=MONTHLY):
    series_df = make_series_df(spark, series).withColumns(
        {"time_grain": F.lit(grain.name), "period": grain.start(F.col("t"))}
    )
    forecast_df = trend_season.predict(trend_season.fit(series_df, ["series"]), periods)
    forecast_rows = trend_season.with_bounds(
        forecast_df, normal_quantile(0.95)
    ).collect()
    return {(row.series, row.horizon_periods): row for row in forecast_rows}


def test_noiseless_series_are_extrapolated_exactly(spark):
    series = {
        "line": {36 + i: 10 + 2 * i for i in range(12)},
        "decembers": {24 + i: 100 + i + 20 * (i % 12 == 11) for i in range(24)},
        "huge": {t: 10**12 + t for t in range(13)},
        "too short": dict.fromkeys(range(11), 1),
    }
    forecasts = predictions(spark, series, 12)

    assert {name for name, _ in forecasts} == {"line", "decembers", "huge"}
    first_step = forecasts["line", 1]
    assert first_step.forecast_date == month(48)
    assert (
        first_step.yhat_lower,
        first_step.yhat,
        first_step.yhat_upper,
    ) == pytest.approx((34, 34, 34))
    assert (
        forecasts["decembers", 1].yhat,
        forecasts["decembers", 12].yhat,
    ) == pytest.approx((124, 155))
    assert forecasts["huge", 1].yhat_upper - 10**12 == pytest.approx(13, abs=0.01)


def test_perfect_fit_has_zero_standard_error_despite_rounding(spark):
    linear_series = {
        str(n): {t: 1000 + n * t for t in range(-30, 40 + n, 3)} for n in range(1, 30)
    }
    assert {
        row.standard_error for row in predictions(spark, linear_series, 1).values()
    } == {0.0}


def test_zero_horizon_returns_no_predictions(spark):
    assert not predictions(spark, {"flat": dict.fromkeys(range(12), 1)}, 0)


@pytest.mark.parametrize("grain", GRAINS.values(), ids=GRAINS)
def test_forecasts_and_standard_errors_match_ols_with_seasonal_dummies(spark, grain):
    rng = np.random.default_rng(5)
    season_length = grain.season_length
    periods = {
        "seasonal": np.delete(np.arange(-20, 3 * season_length), [1, 4, 7]),
        "sparse": np.arange(-3, 11) * season_length,
    }
    series = {
        name: dict(
            zip(t.tolist(), rng.normal(50 + 0.3 * t + 5 * np.sin(t % season_length)))
        )
        for name, t in periods.items()
    }
    forecasts = predictions(spark, series, 5, grain)

    for name, num_dummies in (("seasonal", season_length), ("sparse", 1)):
        t, y = periods[name], np.array(list(series[name].values()))
        t_future = t[-1] + np.arange(1, 6)
        x_train, x_future = (
            np.column_stack([x, np.eye(num_dummies)[x % num_dummies]])
            for x in (t, t_future)
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(x_train, y)
        leverage = np.diag(x_future @ np.linalg.inv(x_train.T @ x_train) @ x_future.T)
        standard_errors = np.sqrt(rss / (len(t) - num_dummies - 1) * (1 + leverage))
        rows = [forecasts[name, horizon] for horizon in range(1, 6)]
        assert [row.yhat for row in rows] == pytest.approx(x_future @ coefficients)
        assert [row.standard_error for row in rows] == pytest.approx(standard_errors)


def test_prediction_interval_coverage_is_near_nominal_level(spark):
    t = np.arange(72)
    noise = np.random.default_rng(9).normal(size=(200, 72))
    actuals = 20 + 0.5 * t + 4 * np.cos(t * np.pi / 6) + noise
    forecasts = predictions(
        spark, {str(i): dict(enumerate(y[:60])) for i, y in enumerate(actuals)}, 12
    )
    within_interval = [
        r.yhat_lower <= actuals[int(r.series), r.t] <= r.yhat_upper
        for r in forecasts.values()
    ]
    assert len(within_interval) == 200 * 12
    assert 0.92 < np.mean(within_interval) < 0.97
