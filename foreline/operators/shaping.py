"""Conform internal and external predictions to the forecast history schema."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.keys import surrogate_key, unquote
from foreline.functions.numeric import null_if_out_of_range
from foreline.operators.ordered import sum_before, with_running_aggregates
from foreline.sources import schemas
from foreline.sources.scratch import materialize

# Maps raw numeric columns to their names in the forecast history.
_AMOUNT_COLUMNS = {
    "forecast": "yhat",
    "lower_bound": "yhat_lower",
    "upper_bound": "yhat_upper",
}

# History decimals have 29 integer digits; a double represents integers exactly up to 15 digits.
_MAX_DECIMAL_MAGNITUDE = 1e29
_MAX_INTEGER_MAGNITUDE = 1e15


def _forecast_id() -> Column:
    return surrogate_key("forecast_run_id", "series", "forecast_date")


def add_forecast_id(
    predictions: DataFrame, decimals: int = schemas.AMOUNT.scale
) -> DataFrame:
    """Add the ``forecast_id`` surrogate key and cast predictions to the history schema."""
    if decimals < schemas.AMOUNT.scale:
        predictions = predictions.withColumns(
            {n: F.round(n, decimals) for n in _AMOUNT_COLUMNS.values()}
        )
    output_cols = (
        F.col(field.name).try_cast(field.dataType) for field in schemas.PREDICTIONS
    )
    return predictions.withColumn("forecast_id", _forecast_id()).select(*output_cols)


def audit_forecast_ids(predictions: DataFrame) -> DataFrame:
    """Count ``wrong_keys`` per run: IDs that do not match the hash of their run, series and date.

    A mismatch means the row was modified after its key was generated, which an append-only history
    must not allow.
    """
    return predictions.groupBy("forecast_run_id", "model_name").agg(
        F.count("*").alias("stored_rows"),
        F.count_if(F.col("forecast_id") != _forecast_id()).alias("wrong_keys"),
    )


def format_raw_predictions(raw: DataFrame) -> DataFrame:
    """Format raw rows with unquoted series, dates, integer amounts and a horizon row number.

    No rows are dropped, so duplicates and null series can make a single group arbitrarily large.
    """
    amount_cols = list(_AMOUNT_COLUMNS.values())
    rounded_amounts = (
        F.round(null_if_out_of_range(F.col(source_col), _MAX_INTEGER_MAGNITUDE))
        .cast("bigint")
        .alias(target_col)
        for source_col, target_col in _AMOUNT_COLUMNS.items()
    )
    numbered = with_running_aggregates(
        raw.select("forecast_run_id", "model_name", "series", "ts", *rounded_amounts),
        ["forecast_run_id", "series"],
        [F.asc_nulls_last(name) for name in ("ts", *amount_cols, "model_name")],
        earlier=sum_before(F.lit(1)),
    )
    return numbered.select(
        "forecast_run_id",
        "model_name",
        unquote("series").alias("series"),
        F.to_date("ts").alias("forecast_date"),
        (F.col("earlier") + 1).cast("int").alias("horizon_periods"),
        *amount_cols,
    )


def filter_new_runs(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the raw rows to load incrementally: those whose run is not in ``existing``."""
    join_key = "forecast_run_id"
    new_runs = (
        raw.select(join_key)
        .distinct()
        .join(existing.select(join_key).distinct(), join_key, "left_anti")
    )
    return raw.join(materialize(new_runs), join_key, "left_semi")


def _fits_decimal(col_name: str) -> Column:
    return null_if_out_of_range(F.col(col_name), _MAX_DECIMAL_MAGNITUDE)


def _reject_reason() -> Column:
    return (
        F.when(F.col("series").isNull(), "no_series")
        .when(F.col("ts").isNull(), "no_time")
        .when(_fits_decimal("forecast").isNull(), "bad_forecast")
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return distinct invalid raw rows with their rejection ``reason`` and count in ``copies``."""
    return (
        raw.withColumn("reason", _reject_reason())
        .dropna(subset="reason")
        .groupBy(*schemas.RAW_PREDICTIONS.names, "reason")
        .agg(F.count("*").alias("copies"))
    )


def clean_raw_predictions(raw: DataFrame) -> DataFrame:
    """Convert valid raw rows to the history schema, deduplicated by run, series and date.

    Keeps the row with the earliest timestamp, breaking ties by the smallest amounts. Invalid bounds
    sort last and become null.
    """
    sortable_amounts = (
        F.coalesce(_fits_decimal(name), F.lit(math.inf)).alias(name)
        for name in _AMOUNT_COLUMNS
    )
    deduplicated = (
        raw.filter(_reject_reason().isNull())
        .groupBy(
            "forecast_run_id",
            unquote("series").alias("series"),
            F.to_date("ts").alias("forecast_date"),
        )
        .agg(F.min(F.struct("ts", *sortable_amounts, "model_name")).alias("first"))
        .select("forecast_run_id", "series", "forecast_date", "first.*")
    )
    horizon_window = Window.partitionBy("forecast_run_id", "series").orderBy(
        "forecast_date"
    )
    return add_forecast_id(
        deduplicated.withColumn(
            "horizon_periods", F.row_number().over(horizon_window)
        ).withColumns(
            {
                target_col: _fits_decimal(source_col)
                for source_col, target_col in _AMOUNT_COLUMNS.items()
            }
        )
    )
