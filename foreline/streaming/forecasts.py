"""Maintain the current forecast and check incoming actuals against its prediction intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreline.functions.periods import month_start
from foreline.operators.accuracy import has_interval, side_missed
from foreline.operators.reports import RUN_DETAILS, current_runs
from foreline.sources import files, schemas
from foreline.sources.history import PredictionHistory
from foreline.sources.scratch import materialize, get_shared_dir
from foreline.sources.stored_table import KeyedTable, CommitMetadata, StoredTable
from foreline.streaming.live_table import (
    LiveTable,
    batch_metadata,
    create_checkpointed_writer,
    is_batch_committed,
    join_fixed,
    flag_new_groups,
    write_changes,
)

_RUN_ID_COL = "forecast_run_id"
_CURRENT_FORECAST_SCHEMA = StructType(
    [*schemas.PREDICTIONS, *(schemas.RUNS[name] for name in RUN_DETAILS)]
)
_VISIBLE_COUNTS_SCHEMA = schemas.schema_of(
    forecast_run_id=schemas.TEXT, shown=schemas.BIGINT
)


class _CurrentForecastTables:
    """The backing tables for ``live_latest_forecast``.

    Incoming predictions and run log rows are appended. The current runs are derived from the log
    and the history summary, then compared with a small table of visible row counts per run. Only
    buckets with runs that became current, were superseded or gained rows are read and rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self._spark = spark
        self._runs = StoredTable(spark, f"{path}/runs", schemas.RUNS)
        self._history = PredictionHistory(spark, f"{path}/history")
        self._shown = KeyedTable(
            spark, f"{path}/shown", _VISIBLE_COUNTS_SCHEMA, [_RUN_ID_COL]
        )
        self.current = StoredTable(spark, f"{path}/table", _CURRENT_FORECAST_SCHEMA)
        self._buckets = self.current.manifest().notes.get("buckets", buckets)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. On replay, skip tables that have already committed it."""
        for table, struct_col in ((self._runs, "run"), (self._history, "prediction")):
            if not is_batch_committed(table, batch_id):
                table.append(
                    batch_df.dropna(subset=struct_col).select(f"{struct_col}.*"),
                    batch_metadata(batch_id),
                )
        with files.temporary_folder(
            self._spark, get_shared_dir(self._spark)
        ) as temp_dir:
            self._replace(materialize(self._changed_runs(), temp_dir))

    def _changed_runs(self) -> DataFrame:
        """Return runs whose visible row count (``shown``) differs from the expected one (``due``).

        The expected count is null for runs that are no longer current.
        """
        summary_df = self._history.outline()
        expected_counts_df = summary_df.groupBy(_RUN_ID_COL).agg(
            F.sum("count").alias("due")
        )
        return (
            current_runs(summary_df, self._runs.read())
            .join(expected_counts_df, _RUN_ID_COL)
            .join(self._shown.read(), _RUN_ID_COL, "full")
            .filter(~F.equal_null("due", "shown"))
        )

    def _replace(self, changed_df: DataFrame) -> None:
        """Rewrite the buckets that contain changed runs.

        Counts are committed last, so a retry after a failure simply replaces the same runs again.
        """
        bucket = F.pmod(F.xxhash64(_RUN_ID_COL), F.lit(self._buckets)).cast("string")
        if bucket_names := [
            name for (name,) in changed_df.select(bucket).distinct().collect()
        ]:
            unchanged_df = self.current.read(bucket_names).join(
                changed_df, _RUN_ID_COL, "left_anti"
            )
            current_runs_df = changed_df.dropna(subset="due").select(
                _RUN_ID_COL, *RUN_DETAILS
            )
            updated_df = unchanged_df.unionByName(
                self._history.of_runs(lambda _: current_runs_df)
            )
            self.current.replace_parts(
                updated_df, bucket, bucket_names, {"buckets": self._buckets}
            )
            self._shown.upsert(
                changed_df.select(_RUN_ID_COL, F.col("due").alias("shown"))
            )


def live_latest_forecast(
    predictions: DataFrame, runs: DataFrame, path: str, buckets: int = 16
) -> LiveTable:
    """Maintain each model's current forecast from predictions and log rows arriving in any order.

    The table is hash-partitioned into ``buckets`` parts, and a changed run rewrites one of them, so
    use about one bucket per large model. The bucket count is fixed when the table is first written.
    """
    tables = _CurrentForecastTables(predictions.sparkSession, path, buckets)
    events_df = predictions.select(F.struct("*").alias("prediction")).unionByName(
        runs.select(F.struct("*").alias("run")), allowMissingColumns=True
    )
    writer = create_checkpointed_writer(events_df, path).foreachBatch(tables.apply)
    return LiveTable(predictions.sparkSession, writer, tables.current.read)


def live_interval_alerts(
    clinic_reports: DataFrame, forecast: DataFrame, path: str
) -> LiveTable:
    """Emit one alert per distinct monthly count outside the prediction interval of ``forecast``.

    The bounds are persisted when the job is first defined, so a restart reuses them.
    """
    spark = clinic_reports.sparkSession
    bounds_df = (
        forecast.filter(has_interval())
        .groupBy(
            F.lower("series").alias("series"),
            F.col("forecast_date").alias("report_month"),
        )
        .agg(
            F.min("yhat_lower").cast("double").alias("yhat_lower"),
            F.max("yhat_upper").cast("double").alias("yhat_upper"),
        )
    )
    bounds_table = StoredTable(spark, f"{path}/limits", bounds_df.schema)
    if not bounds_table.exists():
        bounds_table.replace(bounds_df)

    join_keys = {
        "series": F.lower("clinic"),
        "report_month": month_start("report_month"),
    }
    out_of_bounds_df = (
        clinic_reports.withColumns(join_keys)
        .select("clinic", "visit_count", *join_keys)
        .transform(join_fixed, bounds_table.read(), list(join_keys))
        .select("clinic", "report_month", "visit_count", "yhat_lower", "yhat_upper")
        .withColumn("side", side_missed(F.col("visit_count")))
        .dropna(subset="side")
    )
    alerts_table = StoredTable(spark, f"{path}/table", out_of_bounds_df.schema)

    def append_new(changed_df: DataFrame, metadata: CommitMetadata) -> None:
        alerts_table.append(changed_df.filter("is_new"), metadata)

    return write_changes(
        flag_new_groups(out_of_bounds_df, out_of_bounds_df.columns),
        path,
        alerts_table,
        append_new,
    )
