"""Recurring refresh job: retrain stale models, run all enabled models and isolate failures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from foreline.operators.methods import DEFAULT_METHOD, get_method
from foreline.operators.panel import Panel
from foreline.operators.training_log import CURRENT, retraining_due
from foreline.plans.forecasting import Run, format_error, execute
from foreline.plans.project import Project
from foreline.plans.training import train_models
from foreline.sources.literals import create_local_dataframe
from foreline.sources.registry import Model
from foreline.sources.schemas import BOOLEAN, TEXT, schema_of

INPUT_MISSING = "input_missing"


@dataclass(frozen=True)
class RefreshResult:
    """Each model's new run log row, with ``reason`` and ``trained`` columns, and any errors."""

    outcomes: DataFrame
    failures: dict[str, str]


def refresh_due(project: Project, method: str | None = None) -> RefreshResult:
    """Retrain the enabled models whose data or settings changed, then run all enabled models.

    Retraining decisions are based on the stored registry and training log. Each model reuses its
    previous method unless ``method`` overrides it. A model that cannot be read, trained or run is
    logged as failed and keeps its stored version and current forecast; other models continue.
    """
    get_method(method or DEFAULT_METHOD)
    models = project.registry().enabled()
    project = project.with_fixed_inputs(models)
    reasons, input_ends = {}, {}

    def collect_retraining_status(batch: Sequence[Model]) -> None:
        statuses = retraining_due(
            Panel(batch, project.catalog), project.store.trainings.read()
        )
        for row in statuses.collect():
            reasons[row.model_name], input_ends[row.model_name] = (
                row.reason,
                row.input_end,
            )

    errors = _run_with_failure_isolation(collect_retraining_status, models)
    due_models = [
        model for model in models if reasons.get(model.model_name, CURRENT) != CURRENT
    ]
    last_methods = project.store.trained_methods(due_models)
    methods = {
        model: method or last_method or DEFAULT_METHOD
        for model, last_method in last_methods.items()
    }
    for method_name in sorted(set(methods.values())):
        train = partial(train_models, project, method=method_name)
        errors |= _run_with_failure_isolation(
            train, [model for model in due_models if methods[model] == method_name]
        )

    runs = [
        Run(model, model.forecast_periods, error=errors.get(model)) for model in models
    ]
    cutoffs = {run.run_id: input_ends.get(run.model.model_name) for run in runs}
    result = execute(project, runs, cutoffs=cutoffs)
    decisions = (
        {
            "model_name": model.model_name,
            "reason": reasons.get(model.model_name, INPUT_MISSING),
            "trained": model in methods and model not in errors,
        }
        for model in models
    )
    schema = schema_of(model_name=TEXT, reason=TEXT, trained=BOOLEAN)
    outcomes = result.logged.join(
        create_local_dataframe(project.spark, decisions, schema), "model_name"
    )
    return RefreshResult(outcomes, result.failures)


def _run_with_failure_isolation(
    process_batch: Callable[[Sequence[Model]], object], models: Sequence[Model]
) -> dict[Model, str]:
    """Process the models as one batch, bisecting on failure, and return the errors by model."""
    try:
        if models:
            process_batch(models)
    except Exception as error:
        if len(models) == 1:
            return {models[0]: format_error(error)}
        mid = len(models) // 2
        return _run_with_failure_isolation(
            process_batch, models[:mid]
        ) | _run_with_failure_isolation(process_batch, models[mid:])
    return {}
