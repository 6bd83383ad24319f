"""Evaluate a forecasting method on holdout periods before adopting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.functions.periods import period_index, period_start
from foreline.operators import reports, trend_season
from foreline.operators.panel import SERIES_KEYS, Panel, dated_before, is_usable
from foreline.plans.forecasting import Cutoff, forecast_all
from foreline.plans.project import Project
from foreline.plans.training import train_panel
from foreline.sources.registry import models_to_dataframe
from foreline.sources.scratch import materialize


def try_method(project: Project, method: str) -> DataFrame:
    """Train and run every enabled model, holding out its last ``forecast_periods`` of input.

    Use a dedicated store, as this replaces the stored models.

    Returns the stored predictions with the held-out ``actual`` for each period, where available,
    and a least-squares ``baseline`` fitted on the same training rows.
    """
    models = project.registry().enabled()
    project = project.with_fixed_inputs(models)
    panel = Panel(models, project.catalog)
    holdout_start = period_start(
        period_index("input_end") - F.col("forecast_periods") + 1
    )
    cutoffs = materialize(
        panel.spans()
        .join(models_to_dataframe(project.spark, models), "model_name")
        .select("model_name", "forecast_periods", holdout_start.alias("before"))
    )
    train_panel(project, panel, method, before=cutoffs)
    runs = forecast_all(project, Cutoff(of_training=True))

    join_keys = [*SERIES_KEYS, "forecast_date"]
    rows = panel.rows().join(F.broadcast(cutoffs), "model_name")
    is_training = dated_before(F.col("before"))
    actuals = (
        rows.filter(~is_training & is_usable())
        .groupBy(
            *SERIES_KEYS, period_start(period_index("period")).alias("forecast_date")
        )
        .agg(F.avg("value").alias("actual"))
    )
    baseline = (
        trend_season.fit(rows.filter(is_training), [*SERIES_KEYS, "forecast_periods"])
        .transform(trend_season.predict, F.col("forecast_periods"))
        .select(*join_keys, F.col("yhat").alias("baseline"))
    )
    value_columns = ("actual", "baseline", "yhat", "yhat_lower", "yhat_upper")
    return (
        reports.cast_predictions_to_double(project.store.predictions.read())
        .join(runs, "forecast_run_id", "semi")
        .join(baseline, join_keys)
        .join(actuals, join_keys, "left")
        .select(*SERIES_KEYS, "horizon_periods", "forecast_date", *value_columns)
    )
