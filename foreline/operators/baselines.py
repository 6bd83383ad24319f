"""Baseline forecasts and per-series baseline selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.functions.numeric import TIE_TOLERANCE, array_sum
from foreline.functions.periods import Grain
from foreline.operators.series import histories, last_point, mean_value, with_horizons


def _seasonal_point(points: Column, t: Column, grain: Grain) -> Column:
    """Return the latest point in the seasonal slot of ``t``, falling back to the latest overall."""
    slot_points = F.filter(points, lambda point: grain.slot(point["t"] - t) == 0)
    return F.coalesce(F.try_element_at(slot_points, F.lit(-1)), last_point(points))


def seasonal_naive(values: DataFrame, grain: Grain, periods: int) -> DataFrame:
    """Forecast each period with the latest value from the same seasonal slot.

    Series with less than one season's worth of values are excluded.
    """
    source_point = _seasonal_point(F.col("points"), F.col("t"), grain)
    return (
        with_horizons(histories(values, grain.season_length), grain, periods)
        .withColumn("source", source_point)
        .select(
            "series",
            "horizon_periods",
            "forecast_date",
            F.col("source.value").alias("yhat"),
            grain.start(F.col("source.t")).alias("source_period"),
        )
    )


def forecast_with_best_baseline(values: DataFrame, grain: Grain) -> DataFrame:
    """Forecast each series' next period using the baseline with the lowest MAE in its last season.

    The candidates are the ``last`` value, the ``mean`` of a season and the ``seasonal`` value. Ties
    go to the simpler method. Each series requires at least two seasons' worth of values.
    """
    season_length = grain.season_length
    methods = {
        "last": lambda history, t: last_point(history)["value"],
        "mean": lambda history, t: mean_value(
            F.slice(history, -season_length, season_length)
        ),
        "seasonal": lambda history, t: _seasonal_point(history, t, grain)["value"],
    }
    points = F.col("points")

    def compute_mae(method: str) -> Column:
        def compute_abs_error(index: Column) -> Column:
            target = F.get(points, index)
            return F.abs(
                methods[method](F.slice(points, 1, index), target["t"])
                - target["value"]
            )

        return (
            array_sum(
                F.sequence(F.size(points) - season_length, F.size(points) - 1),
                compute_abs_error,
            )
            / season_length
        )

    mae_cols = {f"{method}_mae": compute_mae(method) for method in methods}
    next_t = last_point()["t"] + 1
    candidates = (
        F.when(
            F.col(f"{method}_mae") <= F.least(*mae_cols) + TIE_TOLERANCE,
            F.struct(
                F.lit(method).alias("best_method"),
                predict(points, next_t).alias("yhat"),
            ),
        )
        for method, predict in methods.items()
    )
    return (
        histories(values, 2 * season_length)
        .withColumns(mae_cols)
        .withColumns(
            {"choice": F.coalesce(*candidates), "forecast_date": grain.start(next_t)}
        )
        .select(
            "series", *mae_cols, "choice.best_method", "forecast_date", "choice.yhat"
        )
    )
