"""Run log alerts for volume anomalies, slow runs, consecutive failures and stale models.

The log can be heavily skewed toward one model, so order-dependent calculations per model use
``operators.ordered`` instead of a plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.functions.numeric import array_median
from foreline.operators.ordered import (
    last_before,
    order_statistics,
    values_before,
    with_running_aggregates,
)
from foreline.operators.run_log import COMPLETED, FAILED, has_status, timed_runs
from foreline.sources.scratch import materialize

_RUN_COLUMNS = ("forecast_run_id", "model_name", "run_timestamp")
_LOG_ORDER = ("run_timestamp", "forecast_run_id")


def volume_anomalies(
    runs: DataFrame, lookback: int = 5, min_prior_runs: int = 3, factor: float = 2.0
) -> DataFrame:
    """Return completed runs whose row count is off the trailing median by more than ``factor``."""
    row_count = F.col("rows_inserted")
    baseline = F.col("baseline_rows")
    recent_counts = F.col("recent")
    completed = runs.filter(has_status(COMPLETED) & row_count.isNotNull()).select(
        *_RUN_COLUMNS, row_count
    )
    anomaly_type = F.when(row_count < baseline / factor, "drop").when(
        row_count > baseline * factor, "jump"
    )
    return (
        with_running_aggregates(
            completed,
            ["model_name"],
            _LOG_ORDER,
            recent=values_before(row_count, lookback),
        )
        .filter(F.size(recent_counts) >= min_prior_runs)
        .select(
            *_RUN_COLUMNS, row_count, array_median(recent_counts).alias("baseline_rows")
        )
        .withColumn("kind", anomaly_type)
        .dropna(subset="kind")
    )


def slow_runs(runs: DataFrame, min_runs: int = 5, factor: float = 3.0) -> DataFrame:
    """Return completed runs that exceeded ``factor`` times their model's exact median runtime."""
    runtimes = timed_runs(runs)
    median_bounds = order_statistics(
        runtimes,
        ["model_name"],
        "runtime_seconds",
        lower=lambda n: F.ceil(n / 2),
        upper=lambda n: F.floor(n / 2) + 1,
    )
    medians = median_bounds.filter(F.col("n") >= min_runs).select(
        "model_name", ((F.col("lower") + F.col("upper")) / 2).alias("median_seconds")
    )
    runtime = F.col("runtime_seconds")
    median = F.col("median_seconds")
    return (
        runtimes.join(materialize(medians), "model_name")
        .filter(runtime > median * factor)
        .select(
            *_RUN_COLUMNS,
            runtime,
            median,
            F.try_divide(runtime, median).alias("slowdown"),
        )
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Group each model's consecutive failed runs into incidents, one row per incident.

    Failures belong to the same incident if and only if they share the same next completed run.
    """
    finished = runs.filter(has_status(COMPLETED, FAILED)).select(
        *_RUN_COLUMNS, "status", "error_message"
    )
    sort_key = F.struct(*_LOG_ORDER)
    newest_first = [F.desc(name) for name in _LOG_ORDER]
    next_success = last_before(F.when(has_status(COMPLETED), sort_key))
    return (
        with_running_aggregates(
            finished, ["model_name"], newest_first, recovery=next_success
        )
        .filter(has_status(FAILED))
        .groupBy("model_name", "recovery")
        .agg(
            F.count("*").alias("failed_runs"),
            F.min(sort_key).alias("first"),
            F.max(F.struct(*_LOG_ORDER, "error_message")).alias("last"),
        )
        .select(
            F.col("first.forecast_run_id").alias("first_run_id"),
            "model_name",
            "failed_runs",
            F.col("first.run_timestamp").alias("first_failed_at"),
            F.col("last.run_timestamp").alias("last_failed_at"),
            F.col("last.error_message").alias("last_error"),
            F.col("recovery.run_timestamp").alias("recovered_at"),
        )
    )


def model_freshness(
    runs: DataFrame, registry: DataFrame, max_days: int = 31
) -> DataFrame:
    """Return the days since the last successful run for every model in the log or registry.

    Days are counted up to the latest log timestamp, so the result is independent of wall-clock time.
    """
    normalized_name = F.lower("model_name").alias("model_name")
    activity = (
        runs.select(normalized_name, "run_timestamp", "status")
        .unionByName(
            registry.select(normalized_name, "enabled"), allowMissingColumns=True
        )
        .groupBy("model_name")
        .agg(
            F.bool_or("enabled").alias("enabled"),
            F.count("run_timestamp").alias("total_runs"),
            F.max("run_timestamp").alias("last_run_at"),
            F.max(F.when(has_status(COMPLETED), F.col("run_timestamp"))).alias(
                "last_success_at"
            ),
        )
    )
    enabled = F.col("enabled")
    registry_state = (
        F.when(enabled, "enabled").when(~enabled, "disabled").otherwise("unlisted")
    )
    max_run_timestamp = runs.agg(F.max("run_timestamp")).scalar()
    return activity.select(
        "model_name",
        registry_state.alias("registry_state"),
        "total_runs",
        "last_run_at",
        "last_success_at",
        F.datediff(max_run_timestamp, "last_success_at").alias("days_silent"),
    ).withColumn("is_silent", F.coalesce(F.col("days_silent") > max_days, F.lit(True)))
