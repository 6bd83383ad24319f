"""Report queries for stored forecasts and their comparison with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreline.operators import accuracy, outlooks, reports, sketches
from foreline.operators.panel import Panel
from foreline.plans.views import (
    current_forecast,
    enabled_panel,
    model_forecast,
    open_catalog,
    read_tables,
    trend_line,
)
from foreline.sources.store import PREDICTIONS, RUNS


def _panel_and_forecast(
    spark: SparkSession, data_dir: str, dates_only: bool = False
) -> tuple[Panel, DataFrame]:
    catalog = open_catalog(spark, data_dir)
    panel = enabled_panel(catalog, dates_only)
    return panel, current_forecast(catalog, panel)


def _past_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = enabled_panel(open_catalog(spark, data_dir))
    return accuracy.past_errors(panel, *read_tables(spark, data_dir, PREDICTIONS, RUNS))


def actual_plus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: each enabled model's actuals followed by its current forecast."""
    return trend_line(open_catalog(spark, data_dir))


def forecast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged predictions with their run's timestamp, cutoff, horizon and grain."""
    return reports.logged_predictions(*read_tables(spark, data_dir, PREDICTIONS, RUNS))


def forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current forecast: the latest run on its most recent data."""
    return reports.latest_forecast(*read_tables(spark, data_dir, PREDICTIONS, RUNS))


def current_run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range during which each run was its model's current forecast."""
    return reports.current_run_timeline(
        *read_tables(spark, data_dir, PREDICTIONS, RUNS)
    )


def forecast_after_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current predictions dated after their model's last actual."""
    return reports.forecast_after_actuals(
        *_panel_and_forecast(spark, data_dir, dates_only=True)
    )


def forecast_after_series_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current predictions dated after the last actual of their own series."""
    return reports.forecast_after_series_actuals(*_panel_and_forecast(spark, data_dir))


def series_without_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active series with no forecast after their actuals, along with the reason."""
    return reports.series_without_forecast(*_panel_and_forecast(spark, data_dir))


def annual_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actuals and forecasts by series and calendar year, and compare year over year."""
    return outlooks.annual_outlook(actual_plus_forecast(spark, data_dir))


def center_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot actuals and forecasts of the five mart metrics into columns per center and month."""
    catalog = open_catalog(spark, data_dir)
    return outlooks.center_dashboard(
        trend_line(catalog, only=outlooks.DASHBOARD_COLUMNS)
    )


def forecast_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current emergency-visit forecast by service area and for the whole network."""
    catalog = open_catalog(spark, data_dir)
    forecast = model_forecast(catalog, "center_ed_visits")
    return outlooks.area_rollup(forecast, catalog.table("dim_fqhc"))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each prediction between consecutive runs."""
    return accuracy.revisions(*read_tables(spark, data_dir, PREDICTIONS, RUNS))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics and interval coverage of all past predictions by model and horizon."""
    return accuracy.accuracy_by_horizon(_past_errors(spark, data_dir))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each model's historical forecast errors."""
    return sketches.error_percentiles(_past_errors(spark, data_dir))


def actuals_outside_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new actuals that fall outside the current forecast's prediction interval."""
    return accuracy.outside_interval(*_panel_and_forecast(spark, data_dir))


def calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current forecasts with 95% intervals calibrated on each model's historical errors."""
    panel, forecast = _panel_and_forecast(spark, data_dir)
    errors = accuracy.past_errors(
        panel, *read_tables(spark, data_dir, PREDICTIONS, RUNS)
    )
    return accuracy.calibrated_intervals(
        reports.forecast_after_actuals(panel, forecast), errors
    )


def forecast_migration_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each published forecast would change if migrated to the standard forecaster."""
    return accuracy.migration_gap(*_panel_and_forecast(spark, data_dir))
