"""Standard forecaster queries: coefficients, point forecasts, intervals, grains and a backtest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.functions.numeric import normal_quantile
from foreline.functions.periods import DAILY, MONTHLY, YEARLY
from foreline.operators import backtests, reconciliation, series, trend_season
from foreline.operators.panel import MIN_HISTORY, SERIES_KEYS
from foreline.plans.views import enabled_panel, open_catalog, read_tables
from foreline.queries.clinics import CLINIC, HORIZON, clinic_panel
from foreline.sources.registry import models_to_dataframe
from foreline.sources.scratch import new_scratch_path
from foreline.sources.stored_table import StoredTable

_INTERVAL_PERCENTS = [80, 95]
_MIN_YEARS = 3
_BACKTEST_ORIGINS = (
    date(2023, 1, 1),
    date(2023, 7, 1),
    date(2024, 1, 1),
    date(2024, 7, 1),
)


def forecast_fit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of each clinic's visits; return its trend and seasonal coefficients.

    The table saved in ``model_dir`` is all that ``trend_season.predict`` needs.
    """
    fitted = trend_season.fit(clinic_panel(spark, data_dir), ["series"])
    model_table = StoredTable(
        spark, model_dir or new_scratch_path(spark, "model"), fitted.schema
    )
    model_table.replace(fitted)
    return trend_season.coefficients(model_table.read()).select(
        F.col("series").alias("clinic"),
        "slot",
        "slots",
        "intercept",
        "slope",
        "observations",
        MONTHLY.start(F.col("last_t")).alias("last_month"),
        "residual_variance",
    )


def forecast_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series of each enabled model at the model's grain and horizon."""
    panel = enabled_panel(open_catalog(spark, data_dir))
    horizons = models_to_dataframe(spark, panel.models).select(
        "model_name", "forecast_periods"
    )
    return (
        trend_season.fit(panel.rows_to_fit(), SERIES_KEYS)
        .join(F.broadcast(horizons), "model_name")
        .transform(trend_season.predict, F.col("forecast_periods"))
        .select(*SERIES_KEYS, "horizon_periods", "forecast_date", "yhat")
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of visits per clinic, with 80% and 95% prediction intervals."""
    quantiles = [normal_quantile(percent / 100) for percent in _INTERVAL_PERCENTS]
    levels = F.arrays_zip(F.lit(_INTERVAL_PERCENTS), F.lit(quantiles))
    value_columns = ("yhat", "yhat_lower", "yhat_upper")
    return (
        trend_season.fit(clinic_panel(spark, data_dir), ["series"])
        .transform(trend_season.predict, HORIZON)
        .select("*", F.inline(levels).alias("level_percent", "quantile"))
        .transform(trend_season.with_bounds, F.col("quantile"))
        .select(
            "series",
            "horizon_periods",
            "level_percent",
            "forecast_date",
            *value_columns,
        )
        .withColumnsRenamed(CLINIC)
    )


def forecast_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast emergency visits per center for twelve days, weeks, months, quarters and years."""
    (visits,) = read_tables(spark, data_dir, "fact_high_utilizer")
    daily_visits = series.to_panel(
        visits, "dim_fqhc_key", "visit_date", "total_ed_visits", DAILY
    )
    min_history = F.when(F.col("time_grain") == YEARLY.name, _MIN_YEARS).otherwise(
        MIN_HISTORY
    )
    return (
        trend_season.fit(
            series.totals_at_every_grain(daily_visits), ["series"], min_history
        )
        .transform(trend_season.predict, HORIZON)
        .select("time_grain", "series", "horizon_periods", "forecast_date", "yhat")
        .withColumnRenamed("series", "dim_fqhc_key")
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest clinic visit forecasts from four origins and compare errors with a baseline."""
    rows = clinic_panel(spark, data_dir)
    return backtests.rolling_backtest(rows, MONTHLY, _BACKTEST_ORIGINS, HORIZON)


def reconciled_area_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 6, 1)
) -> DataFrame:
    """Forecast a year of emergency visits, reconciled across center, service area and network."""
    utilization, centers = read_tables(
        spark, data_dir, "utilization_by_center", "dim_fqhc"
    )
    rows = series.to_panel(
        utilization, "fqhc", "visit_month", "total_ed_visits", MONTHLY
    )
    base_forecasts = reconciliation.forecasts_at_every_level(
        rows, centers, start, HORIZON
    )
    return reconciliation.reconcile(base_forecasts)
