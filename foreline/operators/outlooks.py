"""Trend line summaries for planners: annual totals, model pivots and service area rollups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.numeric import is_finite

# Maps each care-gap mart model to its dashboard column.
DASHBOARD_COLUMNS = {
    "mart_backlog": "backlog",
    "mart_eligible_open": "eligible_open",
    "mart_eligible_closed": "eligible_closed",
    "mart_closure_rate": "closure_rate",
    "mart_er_visits": "er_visits",
}


def annual_outlook(trend_line_df: DataFrame) -> DataFrame:
    """Compute actual and forecast totals per series and year, with a year-over-year ratio.

    Years are compared by their mean, which also works for rates and incomplete years.
    """
    value = F.col("value")
    is_forecast = F.col("is_forecast")
    annual_df = (
        trend_line_df.filter(F.col("series").isNotNull() & F.col("period").isNotNull())
        .filter(is_finite(value))
        .groupBy("model_name", "series", F.year("period").alias("calendar_year"))
        .agg(
            F.count_if(~is_forecast).alias("actual_rows"),
            F.count_if(is_forecast).alias("forecast_rows"),
            F.sum(F.when(is_forecast, 0.0).otherwise(value)).alias("actual_total"),
            F.sum(F.when(is_forecast, value).otherwise(0.0)).alias("forecast_total"),
            F.avg(value).alias("mean_value"),
        )
    )
    year_window = Window.partitionBy("model_name", "series").orderBy("calendar_year")
    previous_mean = F.max("mean_value").over(year_window.rangeBetween(-1, -1))
    return annual_df.withColumn("previous_mean", previous_mean).withColumn(
        "year_ratio", F.try_divide("mean_value", "previous_mean")
    )


def pivot_models(trend_line_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot models into ``columns``, with one row per series, period and ``is_forecast`` flag."""
    model_name = F.col("model_name")
    mean_cols = (
        F.avg(F.when(model_name == name, F.col("value"))).alias(alias)
        for name, alias in columns.items()
    )
    return (
        trend_line_df.filter(model_name.isin(*columns) & F.col("series").isNotNull())
        .groupBy("series", "period", "is_forecast")
        .agg(*mean_cols)
    )


def center_dashboard(trend_line_df: DataFrame) -> DataFrame:
    """Pivot the mart metrics and add the closure rate implied by the open and closed gap counts.

    The rate and the counts are forecast separately, so comparing the rates reveals discrepancies.
    """
    open_count = F.col("eligible_open")
    closed_count = F.col("eligible_closed")
    return pivot_models(trend_line_df, DASHBOARD_COLUMNS).withColumn(
        "implied_closure_rate", F.try_divide(closed_count, open_count + closed_count)
    )


def area_rollup(forecast_df: DataFrame, centers_df: DataFrame) -> DataFrame:
    """Roll up one model's center forecasts to service area and network totals."""
    center_forecast_df = (
        forecast_df.dropna(subset=["series", "forecast_date", "yhat"])
        .groupBy(F.lower("series").alias("center"), "forecast_date")
        .agg(F.avg(F.col("yhat").cast("double")).alias("yhat"))
    )
    area_lookup_df = centers_df.groupBy(F.lower("fqhc").alias("center")).agg(
        F.min_by("service_area", "dim_fqhc_key").alias("service_area")
    )
    keys = ["service_area", "forecast_date"]
    rollup_level = F.when(F.grouping("service_area") == 1, "network").otherwise("area")
    return (
        center_forecast_df.join(area_lookup_df, "center", "left")
        .groupingSets([keys, ["forecast_date"]], *keys)
        .agg(
            rollup_level.alias("rollup_level"),
            F.count("*").alias("centers"),
            F.sum("yhat").alias("yhat"),
        )
        .select("rollup_level", *keys, "centers", "yhat")
    )
