"""Exponential smoothing forecasts, which adapt to recent changes faster than a linear trend fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.functions import kernels
from foreline.functions.periods import Grain
from foreline.operators.panel import MIN_HISTORY
from foreline.operators.series import histories, mean_value, with_horizons


def forecast_holt_winters(
    values: DataFrame,
    grain: Grain,
    periods: int,
    level_weight: float = 0.3,
    trend_weight: float = 0.02,
    season_weight: float = 0.2,
) -> DataFrame:
    """Forecast with additive Holt-Winters in error-correction form.

    The level and seasonal effects are initialized from the first season. Across missing periods,
    the level is extrapolated along the trend.
    """
    points = F.col("points")
    season_length = grain.season_length
    warm_up_end = F.get(points, 0)["t"] + season_length - 1
    warm_up = F.col("warm_up")
    initial_level = F.col("start_level")

    def get_initial_effect(season_index: Column) -> Column:
        observation = F.get(
            F.filter(warm_up, lambda point: grain.slot(point["t"]) == season_index), 0
        )
        return F.coalesce(observation["value"] - initial_level, F.lit(0.0))

    def build_state(t: Column, level: Column, trend: Column, effects: Column) -> Column:
        return F.struct(
            t.alias("t"),
            level.alias("level"),
            trend.alias("trend"),
            effects.alias("effects"),
        )

    def update_state(state: Column, point: Column) -> Column:
        effects = state["effects"]
        season_index = grain.slot(point["t"])
        level = state["level"] + (point["t"] - state["t"]) * state["trend"]
        error = point["value"] - level - F.get(effects, season_index)
        updated_effect = F.array(F.get(effects, season_index) + season_weight * error)
        return build_state(
            point["t"],
            level + level_weight * error,
            state["trend"] + trend_weight * error,
            F.concat(
                F.slice(effects, 1, season_index),
                updated_effect,
                F.slice(effects, season_index + 2, season_length),
            ),
        )

    initial_effects = F.transform(
        F.sequence(F.lit(0), F.lit(season_length - 1)), get_initial_effect
    )
    initial_state = build_state(warm_up_end, initial_level, F.lit(0.0), initial_effects)
    remaining_points = F.slice(points, F.size(warm_up) + 1, F.size(points))
    final_state = F.col("end")
    horizon = F.col("horizon_periods")
    yhat = (
        final_state["level"]
        + horizon * final_state["trend"]
        + F.get(final_state["effects"], grain.slot(F.col("t")))
    )
    return (
        histories(values, season_length)
        .withColumn(
            "warm_up", F.filter(points, lambda point: point["t"] <= warm_up_end)
        )
        .withColumn("start_level", mean_value(warm_up))
        .withColumn("end", F.aggregate(remaining_points, initial_state, update_state))
        .transform(with_horizons, grain, periods)
        .select("series", horizon, "forecast_date", yhat.alias("yhat"))
    )


def tune_alpha(values: DataFrame, min_observations: int = MIN_HISTORY) -> DataFrame:
    """Find the ``alpha`` per series that minimizes the sum of squared one-step errors, ``sse``.

    ``yhat`` is the final smoothed level, which is the forecast for the next period.
    """
    best_fit = kernels.apply_series_kernel(kernels.best_smoothing_weight, "points")
    return histories(values, min_observations).select(
        "series",
        F.size("points").cast("bigint").alias("observations"),
        *(best_fit[i].alias(name) for i, name in enumerate(("alpha", "sse", "yhat"))),
    )


def forecast_croston(
    values: DataFrame, alpha: float = 0.1, min_observations: int = MIN_HISTORY
) -> DataFrame:
    """Forecast intermittent demand (mostly zero series) with Croston's method.

    Demand sizes and inter-demand intervals are smoothed separately. Their ratio is ``yhat``, the
    expected demand per period. Missing periods do not count as zeros.
    """
    indexed_values = F.transform(
        "points.value",
        lambda value, i: F.struct(value.alias("size"), (i + 1).alias("number")),
    )

    def update_state(state: Column, demand: Column) -> Column:
        def smooth_field(name: str, observed: Column) -> Column:
            return F.coalesce(
                (1 - alpha) * state[name] + alpha * observed, observed
            ).alias(name)

        return F.struct(
            smooth_field("size", demand["size"]),
            smooth_field("interval", demand["number"] - state["number"]),
            demand["number"].alias("number"),
        )

    null_double = F.lit(None).cast("double")
    initial_state = F.struct(
        null_double.alias("size"),
        null_double.alias("interval"),
        F.lit(0).alias("number"),
    )
    size = F.col("end.size")
    interval = F.col("end.interval")
    return (
        histories(values, min_observations)
        .withColumn(
            "demands", F.filter(indexed_values, lambda demand: demand["size"] > 0)
        )
        .withColumn("end", F.aggregate("demands", initial_state, update_state))
        .select(
            "series",
            F.size("demands").cast("bigint").alias("demands"),
            size.alias("smoothed_size"),
            interval.alias("smoothed_interval"),
            F.coalesce(size / interval, F.lit(0.0)).alias("yhat"),
        )
    )
