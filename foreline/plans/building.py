"""Project-wide jobs: initial setup, and the end-to-end refresh from fact tables to the report."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.operators.methods import DEFAULT_METHOD
from foreline.operators.panel import Panel
from foreline.operators.reports import fresh_trend_line
from foreline.plans.forecasting import Cutoff, Run, execute, forecast
from foreline.plans.project import Project
from foreline.plans.publishing import publish
from foreline.plans.training import train, train_panel
from foreline.plans.views import (
    INPUT_VIEWS,
    LATEST,
    REPORT_VIEWS,
    filter_available_relations,
)
from foreline.session import run_in_parallel
from foreline.sources.registry import Registry, read_registry_csv, validate
from foreline.sources.store import PREDICTIONS, REGISTRY, RUNS, TRAININGS

RELATIONS = (REGISTRY, PREDICTIONS, RUNS, TRAININGS, *INPUT_VIEWS, *REPORT_VIEWS)

_LOG = logging.getLogger(__name__)


def build(
    project: Project,
    *,
    registry_csv: str | None = None,
    model_name: str | None = None,
    full_refresh: bool = False,
) -> None:
    """Load the registry, create missing history tables and publish all relations as SQL views.

    The registry is read from the first available of ``registry_csv``, the project's registry file,
    the source table of that name and the stored copy. It is overwritten if it changed or on a
    ``full_refresh``, in which case a warning is logged for each invalid enabled row. History tables
    are never rebuilt. Training and forecasting run only if ``model_name`` is given.
    """
    _prepare_store(
        project, Registry(_read_registry_rows(project, registry_csv)), full_refresh
    )
    if model_name is not None:
        train(project, model_name)
        forecast(project, model_name)
    publish(
        project,
        [
            *project.store.definitions.views(),
            *filter_available_relations(project.catalog, RELATIONS),
        ],
    )


def refresh_forecasts(
    project: Project, registry_csv: str | None = None, method: str = DEFAULT_METHOD
) -> DataFrame:
    """Train and run every enabled model, and return the trend line from the history tables.

    The prepared inputs are computed once, so training and reporting use the same snapshot. Data
    cutoffs come from the stored models.
    """
    registry = Registry(_read_registry_rows(project, registry_csv))
    models = registry.enabled()
    project = project.with_fixed_inputs(models)
    steps = partial(_prepare_store, project, registry), partial(
        Panel, models, project.catalog
    )
    _, panel = run_in_parallel(project.spark, lambda step: step(), steps).values()
    train_panel(project, panel, method)
    training_cutoff = Cutoff(of_training=True)
    execute(
        project, [Run(m, m.forecast_periods, cutoff=training_cutoff) for m in models]
    ).or_raise()
    return fresh_trend_line(
        panel, project.catalog.table(LATEST), project.store.input_ends(models)
    )


def row_counts(project: Project) -> DataFrame:
    """Return the row count of every relation published by ``build``."""

    def count_rows(name: str) -> DataFrame:
        df = project.spark.table(name)
        return df.agg(F.lit(name).alias("relation"), F.count("*").alias("row_count"))

    return reduce(
        DataFrame.union,
        map(count_rows, filter_available_relations(project.catalog, RELATIONS)),
    )


def _prepare_store(
    project: Project, registry: Registry, full_refresh: bool = False
) -> None:
    target_table = project.store.registry
    source_df = registry.table
    if (
        full_refresh
        or not target_table.exists()
        or _dataframes_differ(source_df, target_table.read())
    ):
        target_table.replace(source_df)
        for row in (
            validate(target_table.read())
            .filter("enabled and problem is not null")
            .collect()
        ):
            _LOG.warning(
                "The registry row of %r has a problem: %s", row.model_name, row.problem
            )
    for history in project.store.histories.values():
        history.create()


def _read_registry_rows(project: Project, registry_csv: str | None) -> DataFrame:
    catalog = project.catalog
    if registry_csv:
        return read_registry_csv(project.spark, registry_csv)
    if (registry_df := project.store.definitions.registry()) is not None:
        return registry_df
    return (
        catalog.source(REGISTRY)
        if catalog.has_source(REGISTRY)
        else catalog.table(REGISTRY)
    )


def _dataframes_differ(left: DataFrame, right: DataFrame) -> bool:
    return not left.exceptAll(right).union(right.exceptAll(left)).isEmpty()
