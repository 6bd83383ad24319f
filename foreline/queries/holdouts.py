"""Holdout evaluation of the pooled forecaster against actuals and a baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.functions.periods import DAILY, MONTHLY
from foreline.operators import pooled, series
from foreline.operators.backtests import Holdout
from foreline.operators.panel import MIN_HISTORY
from foreline.plans.views import read_tables
from foreline.queries.clinics import CLINIC, clinic_panel, clinic_values
from foreline.sources.scratch import new_scratch_path

_CLINIC_HOLDOUT = Holdout(MONTHLY, date(2024, 7, 1), periods=12)
_CENTER_HOLDOUT = Holdout(MONTHLY, date(2024, 6, 1), periods=12, seasonal_baseline=True)
_CALL_HOLDOUT = Holdout(DAILY, date(2025, 6, 5), periods=14, seasonal_baseline=True)

_POINT_COLUMNS = ("actual", "baseline", "yhat")
_INTERVAL_COLUMNS = (*_POINT_COLUMNS, "yhat_lower", "yhat_upper")


def _has_min_history() -> Column:
    return F.size("points") >= MIN_HISTORY


def _evaluate_holdout(
    values: DataFrame,
    holdout: Holdout,
    scale: str,
    series_filter: Column,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit on the training split of all series, then evaluate those matching ``series_filter``."""
    prepared = pooled.prepare(holdout.training(values), holdout.grain, scale)
    model = pooled.fit_shared_model(prepared, holdout.grain, scale)
    if model_dir:
        model.save(values.sparkSession, model_dir)
    forecast = pooled.predict(
        prepared.filter(series_filter), model, holdout.start, holdout.periods
    )
    return holdout.compare(forecast, values)


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast visits from July 2024 with 95% intervals for clinics with sufficient history."""
    results = _evaluate_holdout(
        clinic_values(spark, data_dir), _CLINIC_HOLDOUT, "count", _has_min_history()
    )
    return results.select("series", "period", *_INTERVAL_COLUMNS).withColumnsRenamed(
        CLINIC
    )


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast visits from July 2024 for clinics with too little history for a per-series model."""
    results = _evaluate_holdout(
        clinic_values(spark, data_dir), _CLINIC_HOLDOUT, "count", ~_has_min_history()
    )
    return results.select(
        "series", "period", "history", *_POINT_COLUMNS
    ).withColumnsRenamed(CLINIC)


def rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast clinic no-show rates from July 2024, keeping predictions and bounds in [0, 1]."""
    rates = clinic_panel(spark, data_dir, "no_show_rate").filter(
        F.col("value").between(0, 1)
    )
    results = _evaluate_holdout(
        series.period_means(rates, MONTHLY), _CLINIC_HOLDOUT, "rate", _has_min_history()
    )
    return results.select("series", "period", *_INTERVAL_COLUMNS).withColumnsRenamed(
        CLINIC
    )


def pooled_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast each center's emergency visits from June 2024 using a single pooled model.

    The model is saved to ``model_dir`` so later runs can load it with ``SharedModel.load``.
    """
    (utilization,) = read_tables(spark, data_dir, "utilization_by_center")
    rows = series.to_panel(
        utilization, "fqhc", "visit_month", "total_ed_visits", MONTHLY
    )
    model_dir = model_dir or new_scratch_path(spark, "model")
    return (
        _evaluate_holdout(
            series.period_means(rows, MONTHLY),
            _CENTER_HOLDOUT,
            "count",
            _has_min_history(),
            model_dir,
        )
        .select("series", "period", *_POINT_COLUMNS)
        .withColumnsRenamed({"series": "fqhc", "period": "visit_month"})
    )


def daily_forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each nurse line's daily calls for the two weeks starting 5 June 2025."""
    (calls,) = read_tables(spark, data_dir, "nurse_line_daily")
    rows = series.to_panel(calls, "line_id", "call_date", "call_count", DAILY)
    return (
        _evaluate_holdout(
            series.period_means(rows, DAILY), _CALL_HOLDOUT, "count", _has_min_history()
        )
        .select("series", "period", *_POINT_COLUMNS)
        .withColumnsRenamed({"series": "line_id", "period": "call_date"})
    )
