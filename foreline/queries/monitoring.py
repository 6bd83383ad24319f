"""Monitoring queries for forecast runs, training history and model health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreline.operators import run_alerts, run_log, sketches, training_log
from foreline.plans.views import enabled_panel, open_catalog, read_tables
from foreline.sources.registry import Registry, resolve_names
from foreline.sources.store import PREDICTIONS, REGISTRY, RUNS, TRAININGS


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run with its runtime, newest first."""
    return run_log.run_summary(*read_tables(spark, data_dir, RUNS))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successes, failures and output volume per day and model."""
    return run_log.run_health(*read_tables(spark, data_dir, RUNS))


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's stored prediction count with its expected and logged counts."""
    return run_log.run_coverage(*read_tables(spark, data_dir, PREDICTIONS, RUNS))


def orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions from runs that were never logged or never completed."""
    return run_log.orphan_predictions(*read_tables(spark, data_dir, PREDICTIONS, RUNS))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose output volume halved or doubled relative to the model's recent runs."""
    return run_alerts.volume_anomalies(*read_tables(spark, data_dir, RUNS))


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that took more than three times the model's typical runtime."""
    return run_alerts.slow_runs(*read_tables(spark, data_dir, RUNS))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each model's consecutive failures into incidents, with the last error and recovery."""
    return run_alerts.failure_streaks(*read_tables(spark, data_dir, RUNS))


def silent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each model's last successful run, to detect stale models."""
    return run_alerts.model_freshness(*read_tables(spark, data_dir, RUNS, REGISTRY))


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate runtime percentiles per month and grain."""
    return sketches.runtime_percentiles(*read_tables(spark, data_dir, RUNS))


def training_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in input size between consecutive training runs."""
    return training_log.size_changes(*read_tables(spark, data_dir, TRAININGS))


def run_training_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each run to its training record and flag runs with data newer than the training data."""
    return training_log.run_lineage(*read_tables(spark, data_dir, RUNS, TRAININGS))


def retraining_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which enabled models need retraining, and why."""
    catalog = open_catalog(spark, data_dir)
    panel = enabled_panel(catalog, dates_only=True)
    return training_log.retraining_due(panel, catalog.table(TRAININGS))


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged model name to its registry row, or report why it cannot run."""
    registry, runs, trainings = read_tables(spark, data_dir, REGISTRY, RUNS, TRAININGS)
    return resolve_names(
        runs.select("model_name").union(trainings.select("model_name")), registry
    )


def registry_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enabled models in name order, with their training and run counts."""
    registry, runs, trainings = read_tables(spark, data_dir, REGISTRY, RUNS, TRAININGS)
    return training_log.model_inventory(Registry(registry).enabled(), runs, trainings)
