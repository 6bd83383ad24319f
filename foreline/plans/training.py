"""Train registered models, store them and log the training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.operators.methods import DEFAULT_METHOD, get_method
from foreline.operators.panel import Panel, dated_before
from foreline.operators.training_log import build_training_records
from foreline.plans.project import Project
from foreline.plans.views import shared_panel
from foreline.sources.registry import Model


def train(project: Project, model_name: str, method: str = DEFAULT_METHOD) -> DataFrame:
    """Train one enabled model, looked up by case-insensitive name. See ``train_panel``."""
    return train_models(project, [project.registry().lookup(model_name)], method)


def train_all(project: Project, method: str = DEFAULT_METHOD) -> DataFrame:
    """Train every enabled model. See ``train_panel``."""
    return train_models(project, project.registry().enabled(), method)


def train_models(
    project: Project, models: Sequence[Model], method: str = DEFAULT_METHOD
) -> DataFrame:
    """Train the given models in one batch. See ``train_panel``."""
    return train_panel(project, shared_panel(project.catalog, models), method)


def train_panel(
    project: Project,
    panel: Panel,
    method: str = DEFAULT_METHOD,
    before: DataFrame | None = None,
) -> DataFrame:
    """Fit a panel's models in one pass, replace their stored versions, then log them.

    ``method`` is ``least_squares`` or ``pooled``. The optional ``before`` DataFrame holds an
    exclusive training cutoff date for each ``model_name`` in its ``before`` column.

    The old versions stay in use until the new ones are fully written. Returns the training
    records, each with the number of series in the input (``series_total``) and in the model
    (``series_trained``).
    """
    store = project.store
    models = panel.models
    forecaster = get_method(method)
    rows = panel.rows_to_fit()
    if before is not None:
        rows_with_cutoff = rows.join(F.broadcast(before), "model_name", "left")
        rows = rows_with_cutoff.filter(dated_before(F.col("before"))).select(
            *rows.columns
        )
    store.save_models(models, forecaster.fit(rows, models), method)

    # Union in the model names so a model with empty input (no series) still gets a record.
    stored_models = store.load_models(models).unionByName(
        panel.names_frame(), allowMissingColumns=True
    )
    input_stats = stored_models.groupBy("model_name").agg(
        F.zeroifnull(F.sum("input_rows")).alias("input_rows"),
        F.min("input_start").alias("input_start"),
        F.max("input_end").alias("input_end"),
        F.count("series").alias("series_total"),
        F.count_if("is_fitted").alias("series_trained"),
    )
    records = build_training_records(
        input_stats,
        models,
        trained_at=project.clock(),
        user=project.user,
        database=store.database,
        schema=store.schema,
        model_type=forecaster.model_type,
    )
    series_counts = input_stats.select("model_name", "series_total", "series_trained")
    return store.trainings.append(records).join(series_counts, "model_name", "left")
