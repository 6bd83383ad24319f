"""Alternative forecasting methods and diagnostics for the monthly clinic series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreline.functions.periods import MONTHLY
from foreline.operators import baselines, diagnostics, series, smoothing
from foreline.plans.views import read_tables

HORIZON = 12

# Maps the operators' generic column names to clinic-specific output names.
CLINIC = {
    "series": "clinic",
    "period": "report_month",
    "age": "months_since_observed",
    "history": "history_months",
    "last_period": "last_month",
    "shift_period": "shift_month",
    "source_period": "source_month",
}


def clinic_panel(
    spark: SparkSession, data_dir: str, target: str = "visit_count"
) -> DataFrame:
    """Read the ``target`` column of the clinic table in panel format."""
    (clinics,) = read_tables(spark, data_dir, "clinic_monthly")
    return series.to_panel(clinics, "clinic", "report_month", target, MONTHLY)


def clinic_values(
    spark: SparkSession, data_dir: str, target: str = "visit_count"
) -> DataFrame:
    """Return the mean of ``target`` per clinic and month."""
    return series.period_means(clinic_panel(spark, data_dir, target), MONTHLY)


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in each clinic's visits by forward fill and by interpolation."""
    return series.fill_gaps(clinic_values(spark, data_dir), MONTHLY).withColumnsRenamed(
        CLINIC
    )


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of visits per clinic from the latest value for each calendar month."""
    visits = clinic_values(spark, data_dir)
    return baselines.seasonal_naive(visits, MONTHLY, HORIZON).withColumnsRenamed(CLINIC)


def best_method_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's visits using the baseline with the lowest recent error per clinic."""
    visits = clinic_values(spark, data_dir)
    return baselines.forecast_with_best_baseline(visits, MONTHLY).withColumnsRenamed(
        CLINIC
    )


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of visits per clinic using Holt-Winters exponential smoothing."""
    visits = clinic_values(spark, data_dir)
    return smoothing.forecast_holt_winters(visits, MONTHLY, HORIZON).withColumnsRenamed(
        CLINIC
    )


def smoothing_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smoothing factor (alpha) that best predicts each clinic's visits one month ahead."""
    return smoothing.tune_alpha(clinic_values(spark, data_dir)).withColumnsRenamed(
        CLINIC
    )


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly referrals per clinic using Croston's method for intermittent demand."""
    referrals = clinic_values(spark, data_dir, "referral_count")
    return smoothing.forecast_croston(referrals).withColumnsRenamed(CLINIC)


def robust_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each clinic's visits that is robust to outliers and spurious zeros."""
    visits = clinic_values(spark, data_dir)
    return diagnostics.robust_trend(visits, MONTHLY).withColumnsRenamed(CLINIC)


def level_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest level shift in each clinic's visits, as a signal to retrain."""
    visits = clinic_values(spark, data_dir)
    return diagnostics.detect_level_shifts(visits, MONTHLY).withColumnsRenamed(CLINIC)


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clinics by yearly seasonality into four groups that could each share a model."""
    visits = clinic_values(spark, data_dir)
    return diagnostics.seasonal_clusters(
        visits, MONTHLY, clusters=4
    ).withColumnsRenamed(CLINIC)
