"""Run log summaries, reconciliation against stored predictions, and status upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.functions.periods import seconds_between
from foreline.sources import schemas

PENDING, RUNNING, COMPLETED, FAILED = STATUSES = (
    "pending",
    "running",
    "completed",
    "failed",
)


def has_status(*statuses: str) -> Column:
    """Return whether a run's status exactly matches one of ``statuses``."""
    return F.col("status").isin(*statuses)


def status_rank() -> Column:
    """Rank statuses to break timestamp ties: pending, running, then any other."""
    return F.when(has_status(PENDING), 0).when(has_status(RUNNING), 1).otherwise(2)


def runtime_seconds() -> Column:
    """Return a run's duration in seconds, or null if it has no end timestamp."""
    return seconds_between("start_timestamp", "end_timestamp")


def timed_runs(runs: DataFrame) -> DataFrame:
    """Return completed runs with a non-negative ``runtime_seconds``."""
    completed = runs.filter(has_status(COMPLETED)).withColumn(
        "runtime_seconds", runtime_seconds()
    )
    return completed.filter(F.col("runtime_seconds") >= 0)


def run_summary(runs: DataFrame) -> DataFrame:
    """Return the audit log of all runs with their runtimes, newest first."""
    return runs.select(
        "forecast_run_id",
        "model_name",
        "run_timestamp",
        "data_as_of_month",
        "forecasting_periods",
        "status",
        "rows_inserted",
        runtime_seconds().alias("runtime_seconds"),
        "executed_by",
        "error_message",
    ).orderBy(F.desc("run_timestamp"), "forecast_run_id")


def daily_run_counts(runs: DataFrame) -> DataFrame:
    """Aggregate run outcomes and row counts per day and model, for batch or streaming input."""
    return runs.groupBy(F.to_date("run_timestamp").alias("run_date"), "model_name").agg(
        F.count("*").alias("total_runs"),
        F.count_if(has_status(COMPLETED)).alias("successful_runs"),
        F.count_if(has_status(FAILED)).alias("failed_runs"),
        F.avg("rows_inserted").alias("avg_rows_per_run"),
        F.max("rows_inserted").alias("max_rows"),
        F.min("rows_inserted").alias("min_rows"),
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Return the daily run counts, newest day first."""
    return daily_run_counts(runs).orderBy(F.desc("run_date"), "model_name")


def _stored_counts() -> list[Column]:
    return [
        F.count("*").alias("stored_rows"),
        F.count_distinct("series").alias("series_count"),
    ]


def run_coverage(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Reconcile each run's stored row count with the expected (horizon * series) and logged counts."""
    counts = predictions.groupBy("forecast_run_id").agg(*_stored_counts())
    stored_rows = F.zeroifnull("stored_rows")
    series_count = F.zeroifnull("series_count")
    expected_rows = F.col("forecasting_periods") * series_count
    return runs.join(counts, "forecast_run_id", "left").select(
        "forecast_run_id",
        "model_name",
        "status",
        "forecasting_periods",
        "rows_inserted",
        stored_rows.alias("stored_rows"),
        series_count.alias("series_count"),
        expected_rows.alias("expected_rows"),
        ((stored_rows > 0) & stored_rows.eqNullSafe(expected_rows)).alias(
            "is_complete"
        ),
        stored_rows.eqNullSafe(F.col("rows_inserted")).alias("log_matches"),
    )


def orphan_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize stored predictions from runs that were never logged or never completed."""
    prediction_stats = predictions.groupBy("forecast_run_id", "model_name").agg(
        *_stored_counts(),
        F.min("forecast_date").alias("first_date"),
        F.max("forecast_date").alias("last_date"),
    )
    status = F.col("status")
    reason = F.when(status.isNull(), "no_log").otherwise("not_completed")
    return (
        prediction_stats.join(
            runs.select("forecast_run_id", "status"), "forecast_run_id", "left"
        )
        .filter(~status.eqNullSafe(COMPLETED))
        .select(
            "forecast_run_id",
            "model_name",
            reason.alias("reason"),
            "status",
            "stored_rows",
            "series_count",
            "first_date",
            "last_date",
        )
    )


def merge_status_reports(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert status reports into the run log, returning the latest record for each run.

    Timestamp ties prefer the highest status rank, then the existing log row, then the greatest row
    value, so the merge is idempotent and independent of report order.
    """
    row = F.struct(*schemas.RUNS.names).alias("row")

    def build_candidates(df: DataFrame, is_logged: bool) -> DataFrame:
        sort_keys = (
            "run_timestamp",
            status_rank().alias("progress"),
            F.lit(is_logged).alias("logged"),
        )
        return df.select("forecast_run_id", F.struct(*sort_keys, row).alias("claim"))

    return (
        build_candidates(runs, is_logged=True)
        .unionByName(build_candidates(reports, is_logged=False))
        .groupBy("forecast_run_id")
        .agg(F.max("claim").alias("claim"))
        .select("claim.row.*")
    )
