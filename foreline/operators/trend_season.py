"""Default forecaster: ordinary least squares with a linear trend and an intercept per seasonal slot.

With one intercept per slot, the common slope depends only on centered sums within the slots (the
Frisch-Waugh-Lovell theorem). Fitting is therefore a grouped aggregation with a map-side combine,
which reduces a series of any length to one row per slot before the shuffle.
Prediction intervals are those of ordinary regression (Hyndman and Athanasopoulos, *Forecasting:
Principles and Practice*, chapter 7) with normal quantiles.

Each fitted series is one row containing its keys, ``time_grain`` and:

* ``observations`` and ``last_t``, the index of the last observed period;
* ``slope`` per period, and ``t_spread``, the within-slot sum of squares of the period index;
* ``residual_variance``, null if there are no residual degrees of freedom;
* ``slots``, the count, mean period index and mean value of each slot. A series with fewer than two
  observations in any slot falls back to a single slot, that is, a trend without seasonality.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.functions.numeric import array_sum
from foreline.functions.periods import period_index, period_start, season_length
from foreline.operators.panel import MIN_HISTORY, is_usable

METHOD = "SEASONAL_TREND_OLS"

# Period indexes are integers, so a nonzero sum of squares is at least 0.5; less is rounding error.
_MIN_SUM_OF_SQUARES = 0.25

# Residuals below this fraction of a series' variation are cancellation error from a perfect fit.
_MIN_UNEXPLAINED_VARIANCE = 1e-14


def _summarize(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each series into per-slot statistics and within-slot centered sums."""
    t, y, n = F.col("t"), F.col("y"), F.col("n")
    usable = is_usable()
    points = df.withColumns(
        {
            "t": F.when(usable, period_index("period")),
            "y": F.when(usable, F.col("value")),
        }
    )
    slot = F.pmod(t, season_length())
    slot_stats = points.groupBy(*keys, "time_grain", slot.alias("slot")).agg(
        F.count("*").alias("input_rows"),
        F.min("period").alias("input_start"),
        F.max("period").alias("input_end"),
        F.count(y).alias("n"),
        F.max(t).alias("last_t"),
        F.avg(t).alias("t_mean"),
        F.avg(y).alias("y_mean"),
        F.regr_sxx(y, t).alias("tt"),
        F.regr_sxy(y, t).alias("ty"),
        F.regr_syy(y, t).alias("yy"),
    )
    observed_slot = F.when(n > 0, F.struct("slot", "n", "t_mean", "y_mean"))
    # Repartition first: a map-side collect_list would add cost without reducing the shuffle size.
    per_series = slot_stats.repartition(*keys).groupBy(*keys, "time_grain")
    return per_series.agg(
        F.sum("input_rows").alias("input_rows"),
        F.min("input_start").alias("input_start"),
        F.max("input_end").alias("input_end"),
        F.sum(n).alias("observations"),
        F.max("last_t").alias("last_t"),
        F.try_divide(F.sum(n * F.col("t_mean")), F.sum(n)).alias("t_mean"),
        F.try_divide(F.sum(n * F.col("y_mean")), F.sum(n)).alias("y_mean"),
        *(F.sum(moment).alias(moment) for moment in ("tt", "ty", "yy")),
        F.count_if(n >= 2).alias("slots_seen_twice"),
        F.sort_array(F.collect_list(observed_slot)).alias("slots"),
    )


def _pool_sparse_slots(summaries: DataFrame) -> DataFrame:
    """Pool the slots of series that have too little history to estimate seasonality."""
    is_seasonal = F.col("slots_seen_twice") == season_length()

    def centered_sum(a: str, b: str) -> Column:
        def deviation(slot: Column, axis: str) -> Column:
            return slot[f"{axis}_mean"] - F.col(f"{axis}_mean")

        between_slots = array_sum(
            "slots", lambda s: s["n"] * deviation(s, a) * deviation(s, b)
        )
        return F.col(a + b) + F.when(is_seasonal, 0.0).otherwise(between_slots)

    pooled_slot = F.struct(
        F.lit(0).alias("slot"), F.col("observations").alias("n"), "t_mean", "y_mean"
    )
    return summaries.withColumns(
        {
            "tt": centered_sum("t", "t"),
            "ty": centered_sum("t", "y"),
            "yy": centered_sum("y", "y"),
            "slots": F.when(is_seasonal, F.col("slots")).otherwise(
                F.array(pooled_slot)
            ),
        }
    )


def _parameters() -> dict[str, Column]:
    """Return the expressions that derive a series' fitted parameters from its centered sums."""
    t_spread = F.when(F.col("tt") > _MIN_SUM_OF_SQUARES, F.col("tt")).otherwise(0.0)
    slope = F.zeroifnull(F.try_divide("ty", t_spread))
    raw_rss = F.col("yy") - slope * F.col("ty")
    rss = F.when(raw_rss > F.col("yy") * _MIN_UNEXPLAINED_VARIANCE, raw_rss).otherwise(
        0.0
    )
    degrees_of_freedom = F.col("observations") - F.size("slots") - 1
    return {
        "observations": F.col("observations"),
        "last_t": F.col("last_t"),
        "slope": slope,
        "t_spread": t_spread,
        "residual_variance": F.when(degrees_of_freedom > 0, rss / degrees_of_freedom),
        "slots": F.col("slots"),
    }


def is_trainable(min_rows: Column | int) -> Column:
    """Check that a series has a non-null name, at least ``min_rows`` rows and an observation."""
    return (
        F.isnotnull("series")
        & (F.col("input_rows") >= min_rows)
        & (F.col("observations") > 0)
    )


def fit(
    df: DataFrame, keys: Sequence[str], min_rows: Column | int = MIN_HISTORY
) -> DataFrame:
    """Fit each named series in a panel that has at least ``min_rows`` rows and one observation.

    ``keys`` identify a series and must include ``series``.
    """
    trainable = _summarize(df, keys).filter(is_trainable(min_rows))
    parameters = (column.alias(name) for name, column in _parameters().items())
    return _pool_sparse_slots(trainable).select(*keys, "time_grain", *parameters)


def fit_with_input_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``fit``, but keep untrainable series as rows with null parameters.

    ``input_rows``, ``input_start`` and ``input_end`` cover all rows of a series, so one scan
    produces both the model and its input statistics.
    """
    is_fitted = F.col("is_fitted")
    parameters = (
        F.when(is_fitted, column).alias(name) for name, column in _parameters().items()
    )
    stats_columns = ("input_rows", "input_start", "input_end", "is_fitted")
    return (
        _pool_sparse_slots(_summarize(df, keys))
        .withColumn("is_fitted", is_trainable(MIN_HISTORY))
        .select(*keys, "time_grain", *stats_columns, *parameters)
    )


def coefficients(fitted: DataFrame) -> DataFrame:
    """Return one row per series and ``slot``, with its ``intercept`` at period 0."""
    return (
        fitted.select("*", F.inline("slots"))
        .withColumn("intercept", F.col("y_mean") - F.col("slope") * F.col("t_mean"))
        .withColumn("slots", F.size("slots"))
    )


def evaluate(fitted: DataFrame) -> DataFrame:
    """Add ``yhat`` and its ``standard_error`` for the period index in column ``t``."""
    slot = F.get("slots", F.pmod(F.col("t"), F.size("slots")))
    t_centered = F.col("t") - slot["t_mean"]
    leverage = 1 / slot["n"] + F.try_divide(t_centered * t_centered, "t_spread")
    return fitted.withColumns(
        {
            "yhat": slot["y_mean"] + F.col("slope") * t_centered,
            "standard_error": F.sqrt(F.col("residual_variance") * (1 + leverage)),
        }
    )


def predict(fitted: DataFrame, periods: Column | int) -> DataFrame:
    """Forecast ``periods`` steps ahead of each series' last observation, without a shuffle."""
    return evaluate(generate_future_periods(fitted, periods))


def generate_future_periods(fitted: DataFrame, periods: Column | int) -> DataFrame:
    """Generate one row per forecast period after ``last_t``, with its horizon, ``t`` and date."""
    max_horizon = F.lit(periods)
    horizons = F.when(max_horizon >= 1, F.sequence(F.lit(1), max_horizon))
    return (
        fitted.withColumn("horizon_periods", F.explode(horizons))
        .withColumn("t", F.col("last_t") + F.col("horizon_periods"))
        .withColumn("forecast_date", period_start(F.col("t")))
    )


def with_bounds(predictions: DataFrame, quantile: Column | float) -> DataFrame:
    """Add interval bounds at ``yhat`` +/- ``quantile`` standard errors; null if the error is null."""
    margin = F.col("standard_error") * quantile
    return predictions.withColumns(
        {"yhat_lower": F.col("yhat") - margin, "yhat_upper": F.col("yhat") + margin}
    )
