"""Streaming jobs that each process a full source table and return the final sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreline.plans.views import model_forecast, open_catalog, read_tables
from foreline.sources.schemas import SOURCE_TABLES
from foreline.sources.scratch import new_scratch_path
from foreline.sources.store import PREDICTIONS, RUNS
from foreline.streaming.forecasts import live_interval_alerts, live_latest_forecast
from foreline.streaming.live_table import read_parquet_stream
from foreline.streaming.runs import live_run_health, live_run_status
from foreline.streaming.series import live_care_gaps_by_center, live_members_by_plan


def _read_source_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(
        spark, f"{data_dir}/{table}.parquet", SOURCE_TABLES[table]
    )


def stream_members_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update exact member counts per plan and month as care-gap files arrive."""
    plan_gaps = _read_source_stream(spark, data_dir, "fact_care_gap_ff")
    return live_members_by_plan(plan_gaps, new_scratch_path(spark, "stream")).catch_up()


def stream_care_gaps_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each center's care-gap series as fact rows arrive."""
    gaps = _read_source_stream(spark, data_dir, "fact_care_gaps")
    (centers,) = read_tables(spark, data_dir, "dim_fqhc")
    return live_care_gaps_by_center(
        gaps, centers, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily run health metrics as run log rows arrive."""
    runs = _read_source_stream(spark, data_dir, RUNS)
    return live_run_health(runs, new_scratch_path(spark, "stream")).catch_up()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's state from out-of-order status events and flag stalled runs."""
    status_events = _read_source_stream(spark, data_dir, "run_status_feed")
    return live_run_status(status_events, new_scratch_path(spark, "stream")).catch_up()


def stream_forecast_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's current forecast from separate prediction and run log streams."""
    predictions, runs = (
        _read_source_stream(spark, data_dir, table) for table in (PREDICTIONS, RUNS)
    )
    return live_latest_forecast(
        predictions, runs, new_scratch_path(spark, "stream")
    ).catch_up()


def stream_interval_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming clinic count outside the current prediction interval."""
    forecast = model_forecast(open_catalog(spark, data_dir), "clinic_visits")
    reports = _read_source_stream(spark, data_dir, "clinic_monthly")
    return live_interval_alerts(
        reports, forecast, new_scratch_path(spark, "stream")
    ).catch_up()
