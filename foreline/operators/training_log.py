"""Build training log records and report on model lineage and staleness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.operators.ordered import last_before, with_running_aggregates
from foreline.operators.panel import Panel
from foreline.operators.trend_season import METHOD
from foreline.sources.registry import Model, models_to_dataframe

ACTIVE = "ACTIVE"
CURRENT = "current"

_INPUT_SETTINGS = ("input_ref", "series_colname", "timestamp_colname", "target_colname")


def build_training_records(
    input_spans: DataFrame,
    models: Sequence[Model],
    *,
    trained_at: datetime,
    user: str,
    database: str,
    schema: str,
    model_type: str = METHOD,
) -> DataFrame:
    """Build one log row per model from the row count and date range of its unfiltered input."""
    settings = models_to_dataframe(input_spans.sparkSession, models)
    return input_spans.join(F.broadcast(settings), "model_name").select(
        "model_name",
        F.concat_ws(".", F.lit(database), F.lit(schema), "model_name").alias(
            "forecast_model_fqn"
        ),
        F.lit(trained_at.isoformat()).cast("timestamp_ntz").alias("training_timestamp"),
        F.lit(ACTIVE).alias("model_status"),
        F.lit(model_type).alias("model_type"),
        *_INPUT_SETTINGS,
        F.col("input_rows").alias("training_rows"),
        F.col("input_start").alias("training_start_date"),
        F.col("input_end").alias("training_end_date"),
        F.lit(user).alias("created_by"),
        F.lit(database).alias("model_database"),
        F.lit(schema).alias("model_schema"),
    )


def _deduplicate_trainings(trainings: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate the log to one row per lowercase ``model_key`` and training timestamp."""
    model_key = F.lower("model_name").alias("model_key")
    return trainings.groupBy(model_key, "training_timestamp").agg(*agg_exprs)


def size_changes(trainings: DataFrame) -> DataFrame:
    """Return the change in each model's training row count between consecutive trainings."""
    row_counts = _deduplicate_trainings(
        trainings, F.max("training_rows").alias("training_rows")
    )
    previous = last_before(F.struct("training_timestamp", "training_rows"))
    row_change = F.col("training_rows") - F.col("previous.training_rows")
    return with_running_aggregates(
        row_counts, ["model_key"], ["training_timestamp"], previous=previous
    ).select(
        F.col("model_key").alias("model_name"),
        "training_timestamp",
        "training_rows",
        F.col("previous.training_timestamp").alias("previous_timestamp"),
        F.col("previous.training_rows").alias("previous_rows"),
        row_change.alias("row_change"),
        F.try_divide(row_change, "previous.training_rows").alias("change_ratio"),
        F.coalesce(row_change < 0, F.lit(False)).alias("shrank"),
    )


def run_lineage(runs: DataFrame, trainings: DataFrame) -> DataFrame:
    """Join each run to its model's latest training at or before the run's start.

    This as-of join unions and sorts both logs to avoid pairing each run with every training.
    ``is_stale`` flags runs whose data cutoff is later than the end of the model's training data.
    """
    training_events = _deduplicate_trainings(
        trainings, F.max("training_end_date").alias("through")
    ).select(
        "model_key",
        F.col("training_timestamp").alias("moment"),
        F.struct(F.col("training_timestamp").alias("at"), "through").alias("training"),
    )
    run_events = runs.select(
        F.lower("model_name").alias("model_key"),
        F.col("start_timestamp").alias("moment"),
        "forecast_run_id",
        "model_name",
        "data_as_of_month",
    )
    events = training_events.unionByName(run_events, allowMissingColumns=True)
    # Training events have a null run ID, so they sort before runs with the same timestamp.
    event_order = ["moment", F.asc_nulls_first("forecast_run_id")]
    return (
        with_running_aggregates(
            events, ["model_key"], event_order, used=last_before(F.col("training"))
        )
        .filter(F.col("training").isNull())
        .select(
            "forecast_run_id",
            "model_name",
            "data_as_of_month",
            F.col("used.at").alias("trained_at"),
            F.col("used.through").alias("trained_through"),
            F.datediff("moment", "used.at").alias("model_age_days"),
            (F.col("data_as_of_month") > F.col("used.through")).alias("is_stale"),
        )
    )


def retraining_due(panel: Panel, trainings: DataFrame) -> DataFrame:
    """Report whether each model has new data or configuration changes since its last training."""
    model_key = F.lower("model_name").alias("model_key")
    settings = F.array(*map(F.lower, _INPUT_SETTINGS))
    current_settings = models_to_dataframe(trainings.sparkSession, panel.models).select(
        "model_name", model_key, settings.alias("wanted")
    )
    latest_trainings = (
        trainings.select(
            model_key, settings.alias("used"), "training_timestamp", "training_end_date"
        )
        .join(F.broadcast(current_settings), "model_key")
        .groupBy("model_name", F.col("training_timestamp").alias("trained_at"))
        .agg(
            F.max("training_end_date").alias("trained_through"),
            F.bool_or(F.col("used") == F.col("wanted")).alias("same_settings"),
        )
        .groupBy("model_name")
        .agg(
            F.max(F.struct("trained_at", "trained_through", "same_settings")).alias(
                "last"
            )
        )
        .select("model_name", "last.*")
    )
    input_end = F.col("input_end")
    trained_through = F.col("trained_through")
    reason = (
        F.when(F.col("trained_at").isNull(), "never_trained")
        .when(~F.col("same_settings"), "config_changed")
        .when(
            input_end.isNotNull()
            & (trained_through.isNull() | (trained_through < input_end)),
            "new_data",
        )
        .otherwise(CURRENT)
    )
    return (
        panel.spans()
        .join(F.broadcast(latest_trainings), "model_name", "left")
        .select(
            "model_name",
            input_end,
            "trained_at",
            trained_through,
            reason.alias("reason"),
        )
    )


def model_inventory(
    models: Sequence[Model], runs: DataFrame, trainings: DataFrame
) -> DataFrame:
    """Return each model's settings with its training and run counts, sorted by name."""
    model_key = F.lower("model_name").alias("model_key")
    training_counts = trainings.groupBy(model_key).agg(
        F.count_distinct("training_timestamp").alias("trainings")
    )
    run_counts = runs.groupBy(model_key).agg(F.count("*").alias("runs"))
    return (
        models_to_dataframe(runs.sparkSession, models)
        .select("*", model_key)
        .join(training_counts, "model_key", "left")
        .join(run_counts, "model_key", "left")
        .fillna(0, ["trainings", "runs"])
        .drop("model_key", "enabled")
        .orderBy("model_name")
    )
