"""Monitor runs as their log rows and status reports arrive."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.operators.run_log import (
    PENDING,
    RUNNING,
    daily_run_counts,
    has_status,
    status_rank,
)
from foreline.streaming.live_table import (
    LiveTable,
    upsert_aggregate,
    maintain_distinct_count,
)


def live_run_health(runs: DataFrame, path: str) -> LiveTable:
    """Track run outcomes and output volume per day and model. Late rows update their run date."""
    return upsert_aggregate(daily_run_counts(runs), path, ["run_date", "model_name"])


def live_run_status(
    reports: DataFrame, path: str, timeout: timedelta = timedelta(hours=1)
) -> LiveTable:
    """Maintain the latest status of each run, even when reports arrive out of order.

    An unfinished run is flagged ``is_stuck`` when its last report lags the newest report overall by
    more than ``timeout``. This can change without an update to the run, so it is computed on read.
    """
    latest = F.max(
        F.struct(
            "run_timestamp", status_rank().alias("progress"), "status", "model_name"
        )
    )
    agg_exprs = {
        "model_name": latest["model_name"],
        "status": latest["status"],
        "first_report_at": F.min("run_timestamp"),
        "last_report_at": F.max("run_timestamp"),
    }
    status_table = maintain_distinct_count(
        reports,
        path,
        ["forecast_run_id"],
        F.struct("run_timestamp", "status"),
        "reports",
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )

    def read() -> DataFrame:
        runs_df = status_table.read().select("forecast_run_id", *agg_exprs, "reports")
        report_lag = runs_df.agg(F.max("last_report_at")).scalar() - F.col(
            "last_report_at"
        )
        return runs_df.withColumn(
            "is_stuck", has_status(PENDING, RUNNING) & (report_lag > timeout)
        )

    return replace(status_table, read=read)
