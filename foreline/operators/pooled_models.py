"""The pooled forecaster for registered models, whose targets must not be negative.

Each model is a population of its own, on a scale that suits its target. A stored series has that
``scale`` and the ``state`` that ``pooled.evaluate`` continues, so predicting needs no Python and no
shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.functions.numeric import array_sum
from foreline.functions.periods import GRAINS, Grain, period_index
from foreline.operators import pooled, trend_season
from foreline.operators.panel import MIN_HISTORY, SERIES_KEYS, is_usable
from foreline.operators.series import last_point
from foreline.session import run_in_parallel
from foreline.sources.registry import Model
from foreline.sources.scratch import materialize

# A target is a running total if it rises this many times as often as it falls.
_MIN_INCREASES_PER_DECREASE = 20
# A running total grows as it did in this many recent periods, rounded up to whole seasons.
_RECENT_PERIODS = 12

_INVENTORY_COLUMNS = (
    *SERIES_KEYS,
    "time_grain",
    "input_rows",
    "input_start",
    "input_end",
    "is_fitted",
)


def fit(rows: DataFrame, models: Sequence[Model]) -> DataFrame:
    """One row per series of the panel ``rows``, fitted if it has enough history.

    Models of the same grain and scale are learned in the same jobs.
    """
    series = materialize(_collect_series(rows))
    fitted = series.filter("is_fitted")
    kinds = defaultdict(list)
    for model, scale in _infer_scales(fitted, models).items():
        kinds[GRAINS[model.time_grain], scale].append(model.model_name)

    def fit_kind(kind: tuple[Grain, str]) -> DataFrame:
        (grain, scale), own = kind, fitted.filter(F.col("model_name").isin(kinds[kind]))
        states = (
            _fit_random_walk(own, grain)
            if scale == "total"
            else _fit_pooled(own, grain, scale, kinds[kind])
        )
        described = F.lit(scale).alias("scale"), last_point()["t"].alias("last_t")
        return states.select(*_INVENTORY_COLUMNS, *described, "state")

    return reduce(
        lambda stored, more: stored.unionByName(more, allowMissingColumns=True),
        run_in_parallel(rows.sparkSession, fit_kind, kinds).values(),
        series.filter("not is_fitted").select(*_INVENTORY_COLUMNS),
    )


def predict(fitted: DataFrame, periods: Column, level: float) -> DataFrame:
    """Predict the ``periods`` periods after each stored series' last value, with bounds."""
    return pooled.evaluate(trend_season.generate_future_periods(fitted, periods), level)


def _collect_series(rows: DataFrame) -> DataFrame:
    t = F.when(is_usable(), period_index("period"))
    per_period = rows.groupBy(*SERIES_KEYS, "time_grain", t.alias("t")).agg(
        F.count("*").alias("input_rows"),
        F.min("period").alias("input_start"),
        F.max("period").alias("input_end"),
        F.avg("value").alias("value"),
    )
    point = F.when(F.isnotnull("t"), F.struct("t", "value"))
    series = per_period.groupBy(*SERIES_KEYS, "time_grain").agg(
        F.sum("input_rows").alias("input_rows"),
        F.min("input_start").alias("input_start"),
        F.max("input_end").alias("input_end"),
        F.count("t").alias("observations"),
        F.sort_array(F.collect_list(point)).alias("points"),
    )
    return series.withColumn("is_fitted", trend_season.is_trainable(MIN_HISTORY))


def _point_differences(points: Column) -> Column:
    """The ``rise`` and the ``gap`` in periods from each point to the next."""

    def step(old: Column, new: Column) -> Column:
        return F.struct(
            (new.value - old.value).alias("rise"), (new.t - old.t).alias("gap")
        )

    count = F.size(points) - 1
    return F.zip_with(F.slice(points, 1, count), F.slice(points, 2, count), step)


def _infer_scales(series: DataFrame, models: Sequence[Model]) -> dict[Model, str]:
    """A target is a rate by its name or range, a running total by its steps, or else a count."""
    rises = _point_differences(F.col("points"))["rise"]
    up = F.size(F.filter(rises, lambda rise: rise > 0))
    down = F.size(F.filter(rises, lambda rise: rise < 0))
    by_values = (
        F.when(
            F.every(F.forall("points.value", lambda value: value.between(0, 1))), "rate"
        )
        .when(F.sum(up) > _MIN_INCREASES_PER_DECREASE * F.sum(down), "total")
        .otherwise("count")
    )
    found = dict(series.groupBy("model_name").agg(by_values).collect())
    return {
        model: (
            "rate"
            if model.target_colname.lower().endswith("_rate")
            else found[model.model_name]
        )
        for model in models
        if model.model_name in found
    }


def _fit_pooled(
    series: DataFrame, grain: Grain, scale: str, names: list[str]
) -> DataFrame:
    values = series.select(
        F.struct(*_INVENTORY_COLUMNS).alias("series"), F.inline("points")
    )
    prepared = pooled.prepare(values, grain, scale)
    population = F.array_position(F.lit(names), F.col("series.model_name")) - 1
    shared = pooled.fit_shared_models(prepared, grain, scale, population, len(names))
    return prepared.select(
        "series.*", "points", pooled.estimate_state(shared, population).alias("state")
    )


def _fit_random_walk(series: DataFrame, grain: Grain) -> DataFrame:
    """A random walk with drift: a running total never returns to a level, it only adds to it."""
    periods = -(-_RECENT_PERIODS // grain.season_length) * grain.season_length
    span = F.greatest(array_sum("recent", lambda step: step.gap), F.lit(1.0))
    slope = F.col("slope")
    variance = F.col("variance")
    squares = array_sum(
        "recent", lambda step: (step.rise - slope * step.gap) ** 2 / step.gap
    )
    certain = F.lit(0.0)
    return (
        series.withColumn(
            "recent",
            F.slice(F.reverse(_point_differences(F.col("points"))), 1, periods),
        )
        .withColumn("slope", array_sum("recent", lambda step: step.rise) / span)
        # Dividing by three less than the steps gives the variance of Student's t distribution.
        .withColumn("variance", squares / F.greatest(F.size("recent") - 3, F.lit(1)))
        .withColumn(
            "state",
            F.array(
                slope,
                variance / span,
                variance,
                last_point()["value"],
                certain,
                certain,
            ),
        )
    )
