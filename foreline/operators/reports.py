"""Reports on each model's current forecast and the combined actual and forecast trend line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.functions.joins import salted_join
from foreline.operators.ordered import last_before, max_before, with_running_aggregates
from foreline.operators.panel import MIN_HISTORY, Panel
from foreline.sources import schemas
from foreline.sources.history import PredictionHistory
from foreline.sources.scratch import materialize

RUN_DETAILS = ("run_timestamp", "data_as_of_month", "forecasting_periods", "time_grain")
LOGGED_PREDICTION_COLUMNS = (*schemas.PREDICTIONS.names, *RUN_DETAILS)
MODEL_RUN = ["model_name", "forecast_run_id"]


def _precedence() -> Column:
    """Return the sort key for a model's runs: data cutoff, run time, then ID as a tiebreaker."""
    return F.struct("data_as_of_month", "run_timestamp", "forecast_run_id")


def _run_details(runs: DataFrame) -> DataFrame:
    return runs.select("forecast_run_id", *RUN_DETAILS)


def logged_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Join predictions to their run details, dropping those without a run log entry.

    The log row is written last, so this join excludes partial output from interrupted runs. Run
    size grows with the model's series count, so large runs are salted to handle skew.
    """
    run_sizes = predictions.groupBy("forecast_run_id").count()
    salt_cols = ["series", "forecast_date"]
    joined = salted_join(
        predictions, _run_details(runs), "forecast_run_id", run_sizes, salt_cols
    )
    return joined.select(*LOGGED_PREDICTION_COLUMNS)


def _model_runs(predictions: DataFrame) -> DataFrame:
    return (
        predictions.filter(F.isnotnull("forecast_run_id")).select(*MODEL_RUN).distinct()
    )


def _candidate_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's eligible runs: those with a data cutoff and predictions for the model."""
    with_cutoff = _run_details(runs.filter(F.isnotnull("data_as_of_month")))
    return _model_runs(predictions).join(with_cutoff, "forecast_run_id")


def current_runs(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's latest run among those with its latest data cutoff.

    Ranking runs rather than predictions reads only two columns of the history or its outline. The
    result is a subset of the run log, so Spark has an upper bound on its size at planning time and
    broadcasts it if it is small enough.
    """
    max_precedence = F.max(_precedence()).alias("best")
    latest_runs = (
        _candidate_runs(predictions, runs)
        .groupBy("model_name")
        .agg(max_precedence)
        .select("best.*")
    )
    # Two join keys force a separate shuffle for a later join on run ID, so Spark can split skewed keys.
    current = runs.join(latest_runs, ["forecast_run_id", "data_as_of_month"], "semi")
    return _run_details(current)


def _null_safe_semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Semi-join on ``key``, treating nulls as equal. A small key set avoids a shuffle."""
    keys = materialize(right.select(F.col(key).alias("_key")).distinct())
    return left.join(keys, F.col(key).eqNullSafe(F.col("_key")), "semi")


def get_runs_for_predictions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the run details for these predictions, materialized to give Spark size statistics."""
    return materialize(
        _null_safe_semi_join(_run_details(runs), predictions, "forecast_run_id")
    )


def latest_forecast(
    predictions: DataFrame, runs: DataFrame, wanted: Column | None = None
) -> DataFrame:
    """Return all predictions from the current runs as a single lazy plan.

    ``wanted`` is an optional predicate on ``model_name``. When given, the matching models' current
    runs are materialized first, so Spark knows their size and can avoid shuffling the history.
    """
    if wanted is None:
        return logged_predictions(predictions, current_runs(predictions, runs))
    model_runs = materialize(_model_runs(predictions))
    # A run shared by several models can also be current because it ranks first for another model.
    related_runs = _null_safe_semi_join(
        model_runs, model_runs.filter(wanted), "forecast_run_id"
    )
    candidates = _null_safe_semi_join(model_runs, related_runs, "model_name")
    current = current_runs(
        candidates, _null_safe_semi_join(runs, candidates, "forecast_run_id")
    )
    return logged_predictions(predictions.filter(wanted), materialize(current))


def latest_stored_forecast(history: PredictionHistory, runs: DataFrame) -> DataFrame:
    """Return ``latest_forecast`` for a stored history, pruning directories with no current run."""
    current = history.of_runs(lambda outline: current_runs(outline, runs))
    return current.select(*LOGGED_PREDICTION_COLUMNS)


def current_run_timeline(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the interval, ``valid_from`` up to ``valid_to``, during which each run was current."""
    # On timestamp ties the highest-precedence run sorts first, so the others are never current.
    run_order = ["run_timestamp", F.desc("data_as_of_month"), F.desc("forecast_run_id")]
    candidates = materialize(_candidate_runs(predictions, runs))
    running_max = max_before(_precedence())
    previous_max = F.col("incumbent")
    valid_from = F.col("valid_from")
    transitions = (
        with_running_aggregates(
            candidates, ["model_name"], run_order, incumbent=running_max
        )
        .filter(previous_max.isNull() | (_precedence() > previous_max))
        .select(
            *MODEL_RUN, "data_as_of_month", F.col("run_timestamp").alias("valid_from")
        )
    )
    return with_running_aggregates(
        transitions,
        ["model_name"],
        [valid_from.desc()],
        candidates,
        valid_to=last_before(valid_from),
    )


def with_reporting_labels(
    predictions: DataFrame, models: DataFrame, exact: bool = False
) -> DataFrame:
    """Normalize prediction labels to match actuals: registry model name and lowercase series.

    ``models`` has one row per registered model. Its other columns are added, and predictions for
    unmatched models are dropped. Name matching is case-insensitive unless ``exact`` is set.
    """
    renamed = predictions.withColumnRenamed("model_name", "stored_name")
    join_key = F.col if exact else F.lower
    return (
        renamed.join(
            F.broadcast(models), join_key("stored_name") == join_key("model_name")
        )
        .withColumn("series", F.lower("series"))
        .drop("stored_name")
    )


def cast_predictions_to_double(predictions: DataFrame) -> DataFrame:
    """Cast point forecasts and bounds to double for arithmetic with actuals."""
    amount_cols = ("yhat", "yhat_lower", "yhat_upper")
    return predictions.withColumns(
        {name: F.col(name).cast("double") for name in amount_cols}
    )


def forecast_after_actuals(panel: Panel, latest_predictions: DataFrame) -> DataFrame:
    """Return the current predictions dated after their model's last actual across all series."""
    return _forecast_after_input_end(
        with_reporting_labels(latest_predictions, panel.spans())
    )


def _forecast_after_input_end(labeled_predictions: DataFrame) -> DataFrame:
    return (
        cast_predictions_to_double(labeled_predictions)
        .filter(F.col("forecast_date") > F.col("input_end"))
        .select(
            "model_name",
            F.col("forecast_date").alias("period"),
            "series",
            F.col("yhat").alias("value"),
            "forecast_run_id",
            F.col("run_timestamp").alias("forecast_created_timestamp"),
            "data_as_of_month",
            "yhat_lower",
            "yhat_upper",
        )
    )


def actual_plus_forecast(panel: Panel, latest_predictions: DataFrame) -> DataFrame:
    """Build a trend line per series: all actuals, then predictions after the model's last actual."""
    return _trend_line(panel, forecast_after_actuals(panel, latest_predictions))


def fresh_trend_line(
    panel: Panel, latest_predictions: DataFrame, input_ends: DataFrame
) -> DataFrame:
    """Return ``actual_plus_forecast`` for models that were just trained on the panel and run.

    ``input_ends`` holds the input end dates computed during training. These runs use exact model
    names, so the join is case-sensitive to avoid mixing models whose names differ only in case.
    """
    return _trend_line(
        panel,
        _forecast_after_input_end(
            with_reporting_labels(latest_predictions, input_ends, exact=True)
        ),
    )


def _trend_line(panel: Panel, forecast: DataFrame) -> DataFrame:
    actuals = panel.actuals().withColumn("is_forecast", F.lit(False))
    predictions = forecast.withColumn("is_forecast", F.lit(True))
    return actuals.unionByName(predictions, allowMissingColumns=True)


def split_actual_and_forecast(trend_line: DataFrame) -> DataFrame:
    """Split ``value`` into ``actual`` and ``yhat`` so charts can style them separately."""
    value = F.col("value")
    is_forecast = F.col("is_forecast")
    split_cols = {
        "actual": F.when(~is_forecast, value),
        "yhat": F.when(is_forecast, value),
    }
    return trend_line.withColumns(split_cols).drop("value")


def _series_ends(panel: Panel) -> DataFrame:
    """Return each non-null series' row count and last period, plus its model's last period."""
    series_stats = materialize(
        panel.aggregate(
            [F.lower("series").alias("series")],
            actual_rows=F.count("*"),
            last_actual_period=F.max("period"),
        )
    )
    input_ends = series_stats.groupBy("model_name").agg(
        F.max("last_actual_period").alias("input_end")
    )
    return series_stats.filter(F.col("series").isNotNull()).join(
        F.broadcast(input_ends), "model_name"
    )


def forecast_after_series_actuals(
    panel: Panel, latest_predictions: DataFrame
) -> DataFrame:
    """Return the current predictions dated after their own series' last actual.

    ``fills_hole`` flags those excluded by the model-level cutoff in ``actual_plus_forecast``.
    """
    forecast_date = F.col("forecast_date")
    return (
        with_reporting_labels(
            cast_predictions_to_double(latest_predictions), panel.names_frame()
        )
        .join(_series_ends(panel), ["model_name", "series"])
        .filter(forecast_date > F.col("last_actual_period"))
        .select(
            "model_name",
            "series",
            forecast_date.alias("period"),
            F.col("yhat").alias("value"),
            "forecast_run_id",
            "last_actual_period",
            (forecast_date <= F.col("input_end")).alias("fills_hole"),
        )
    )


def series_without_forecast(panel: Panel, latest_predictions: DataFrame) -> DataFrame:
    """Return series present in their model's last period with no later prediction, and the reason."""
    predictions = with_reporting_labels(latest_predictions, panel.names_frame())
    models_with_runs = predictions.select(
        "model_name", F.lit(True).alias("has_run")
    ).distinct()
    prediction_stats = predictions.groupBy("model_name", "series").agg(
        F.count("*").alias("predictions"),
        F.max("forecast_date").alias("predicted_through"),
    )
    has_future_forecast = F.coalesce(
        F.col("predicted_through") > F.col("input_end"), F.lit(False)
    )
    reason = (
        F.when(F.col("has_run").isNull(), "no_current_run")
        .when(F.col("predictions") > 0, "expired")
        .when(F.col("actual_rows") < MIN_HISTORY, "short_history")
        .otherwise("not_in_run")
    )
    return (
        _series_ends(panel)
        .filter(F.col("last_actual_period") == F.col("input_end"))
        .join(prediction_stats, ["model_name", "series"], "left")
        .filter(~has_future_forecast)
        .join(F.broadcast(models_with_runs), "model_name", "left")
        .select("model_name", "series", "actual_rows", reason.alias("reason"))
    )
