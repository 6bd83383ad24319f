"""Data quality queries that run the declared checks and report failing rows and values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreline.operators import checks, shaping
from foreline.plans import quality
from foreline.plans.views import INPUT_VIEWS, REPORT_VIEWS, open_catalog, read_tables
from foreline.sources.store import PREDICTIONS, RUNS, TRAININGS


def check_history_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures per check on the prediction, run and training history tables."""
    return quality.run_checks(
        open_catalog(spark, data_dir), [PREDICTIONS, RUNS, TRAININGS]
    )


def check_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures per check on the input views."""
    views_with_checks = [
        name for name in INPUT_VIEWS if name in quality.DECLARED_CHECKS
    ]
    return quality.run_checks(open_catalog(spark, data_dir), views_with_checks)


def check_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures per check on the four report views."""
    return quality.run_checks(open_catalog(spark, data_dir), REPORT_VIEWS)


def check_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared checks and aggregate them into an overall status per table and view."""
    results = quality.run_checks(
        open_catalog(spark, data_dir), list(quality.DECLARED_CHECKS)
    )
    return checks.verdicts(results)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predictions and runs with nulls in required columns."""
    return quality.find_null_violations(open_catalog(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate prediction keys, distinguishing exact duplicates from conflicting rows."""
    (predictions,) = read_tables(spark, data_dir, PREDICTIONS)
    return checks.find_duplicate_keys(
        predictions, "forecast_id", trace="forecast_run_id"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged statuses and model types that are not among the accepted values."""
    return quality.find_unaccepted_values(open_catalog(spark, data_dir))


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs with negative counts, an end before the start, or ``yhat`` outside its bounds."""
    return quality.find_rule_violations(open_catalog(spark, data_dir))


def forecast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the key of every stored prediction and count mismatches per run."""
    return shaping.audit_forecast_ids(*read_tables(spark, data_dir, PREDICTIONS))
