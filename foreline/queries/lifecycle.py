"""Queries that run each lifecycle job against a new store and return what it wrote."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.errors import ForecastFailed
from foreline.operators import reports, shaping
from foreline.operators.run_log import run_coverage
from foreline.operators.training_log import build_training_records
from foreline.plans import building, loading
from foreline.plans.backfilling import backfill
from foreline.plans.forecasting import Cutoff, forecast, forecast_all
from foreline.plans.project import Project
from foreline.plans.training import train, train_all
from foreline.plans.trials import try_method
from foreline.plans.views import enabled_panel, read_tables
from foreline.sources import schemas
from foreline.sources.scratch import new_scratch_path
from foreline.sources.store import PREDICTIONS, RUNS, TRAININGS

SERVICE_USER = "svc_forecast"


def create_scratch_project(
    spark: SparkSession, data_dir: str, *history_tables: str
) -> Project:
    """Create a project with a new scratch store, seeded only with ``history_tables``."""
    project = Project.open(
        spark, data_dir, new_scratch_path(spark, "store"), SERVICE_USER
    )
    project.adopt_history(*history_tables)
    return project


def project_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and fully refresh a project with existing history; return row counts per relation."""
    project = create_scratch_project(spark, data_dir, PREDICTIONS, RUNS)
    building.build(project)
    building.build(project, full_refresh=True)
    return building.row_counts(project)


def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training log record for each enabled model as a dry run, without fitting."""
    project = create_scratch_project(spark, data_dir)
    panel = enabled_panel(project.catalog, dates_only=True)
    return build_training_records(
        panel.spans(),
        panel.models,
        trained_at=project.clock(),
        user=project.user,
        database=project.store.database,
        schema=project.store.schema,
    )


def train_model(
    spark: SparkSession, data_dir: str, model_name: str = "CLINIC_VISITS"
) -> DataFrame:
    """Train and store one model; return its new training record."""
    records = train(create_scratch_project(spark, data_dir, TRAININGS), model_name)
    return records.select(*schemas.TRAININGS.names)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store every enabled model; return input statistics and series counts for each."""
    return train_all(create_scratch_project(spark, data_dir, TRAININGS)).select(
        "model_name",
        "input_ref",
        "training_rows",
        "training_start_date",
        "training_end_date",
        "series_total",
        "series_trained",
    )


def forecast_execute(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "clinic_visits",
    run_id: str = "run-0001",
) -> DataFrame:
    """Train one model and run it; return the predictions that the run appended."""
    project = create_scratch_project(spark, data_dir, PREDICTIONS, RUNS)
    train(project, model_name)
    forecast(project, model_name, run_id=run_id)
    return project.store.predictions.read().filter(F.col("forecast_run_id") == run_id)


def forecast_execute_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and run every enabled model; return the new rows of the run log."""
    project = create_scratch_project(spark, data_dir, PREDICTIONS, RUNS)
    train_all(project)
    return forecast_all(project)


def forecast_horizon_override(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "plan_members",
    periods: int = 24,
) -> DataFrame:
    """Run one model with its registry horizon and with an override; return both forecasts."""
    project = create_scratch_project(spark, data_dir)
    train(project, model_name)
    forecast(project, model_name, run_id="run-default")
    forecast(project, model_name, run_id="run-long", periods=periods)
    predictions = reports.cast_predictions_to_double(project.store.predictions.read())
    return predictions.join(project.store.runs.read(), "forecast_run_id").select(
        "forecast_run_id",
        "series",
        "horizon_periods",
        "forecast_date",
        "forecasting_periods",
        "rows_inserted",
        "yhat",
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a model with a custom cutoff and return its run log row.

    The cutoff comes from the latest raw fact date rather than the input's last month.
    """
    project = create_scratch_project(spark, data_dir)
    train(project, "center_ed_visits")
    cutoff = Cutoff(relation="fact_high_utilizer", column="visit_date")
    return forecast(project, "center_ed_visits", run_id="run-1", cutoff=cutoff)


def run_log_failure(
    spark: SparkSession, data_dir: str, model_name: str = "center_members"
) -> DataFrame:
    """Run a model before and after first training it; return the failed and successful log rows."""
    project = create_scratch_project(spark, data_dir)
    with suppress(ForecastFailed):
        forecast(project, model_name, run_id="run-1")
    train(project, model_name)
    forecast(project, model_name, run_id="run-2")
    runs = project.store.runs.read()
    coverage = run_coverage(project.store.predictions.read(), runs)
    return runs.join(
        coverage.select("forecast_run_id", "stored_rows"), "forecast_run_id"
    ).select(
        "forecast_run_id",
        "model_name",
        "status",
        "data_as_of_month",
        "forecasting_periods",
        "time_grain",
        "rows_inserted",
        "stored_rows",
        "error_message",
    )


def forecast_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline; return actuals and new forecasts for every enabled model."""
    trend_line = reports.split_actual_and_forecast(
        building.refresh_forecasts(create_scratch_project(spark, data_dir))
    )
    value_columns = ("actual", "yhat", "yhat_lower", "yhat_upper")
    return trend_line.select(
        "model_name",
        "series",
        "period",
        "is_forecast",
        *value_columns,
        "data_as_of_month",
    )


def learned_forecast_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store all enabled models with the pooled method, then evaluate on a holdout."""
    return try_method(create_scratch_project(spark, data_dir), "pooled")


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "center_ed_visits",
    year: int = 2024,
) -> DataFrame:
    """Backfill a model's monthly runs for a past year; return their predictions."""
    project = create_scratch_project(spark, data_dir, PREDICTIONS, RUNS)
    runs = backfill(project, model_name, date(year, 1, 1), date(year, 12, 1))
    run_metadata = runs.select("forecast_run_id", "data_as_of_month", "rows_inserted")
    predictions = reports.cast_predictions_to_double(project.store.predictions.read())
    return predictions.join(F.broadcast(run_metadata), "forecast_run_id").select(
        "forecast_id",
        "forecast_run_id",
        "model_name",
        "series",
        "horizon_periods",
        "forecast_date",
        "yhat",
        "data_as_of_month",
        "rows_inserted",
    )


def forecast_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map all external forecast rows to the prediction history schema, without cleaning them."""
    return shaping.format_raw_predictions(*read_tables(spark, data_dir, "forecast_raw"))


def raw_forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new external forecast runs into the prediction history; return the appended rows."""
    project = create_scratch_project(spark, data_dir, PREDICTIONS)
    raw_predictions = project.catalog.table("forecast_raw")
    return reports.cast_predictions_to_double(
        loading.load_raw_predictions(project.store, raw_predictions)
    )


def raw_forecast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that a load would reject, for reporting to the external forecaster."""
    raw_predictions, stored_predictions = read_tables(
        spark, data_dir, "forecast_raw", PREDICTIONS
    )
    return shaping.get_rejected_rows(
        shaping.filter_new_runs(raw_predictions, stored_predictions)
    )


def run_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending status reports into the run log; return the full log."""
    project = create_scratch_project(spark, data_dir, RUNS)
    return loading.load_status_reports(
        project.store, project.catalog.table("run_status_feed")
    )
