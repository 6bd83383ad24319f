"""Run stored models: append their predictions to the forecast history, then log the runs.

The write order matters. Reports show only predictions whose run has a log row, so a job interrupted
between the two writes exposes no partial results and can be retried with a new run id.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.errors import ConfigurationError, ForecastFailed, RunIdInUse
from foreline.operators import shaping
from foreline.operators.methods import DEFAULT_METHOD, get_method
from foreline.operators.panel import resolve_input_column
from foreline.operators.run_log import COMPLETED, FAILED
from foreline.plans.project import Project
from foreline.sources import schemas
from foreline.sources.literals import create_local_dataframe
from foreline.sources.registry import Model
from foreline.sources.store import PREDICTIONS

DEFAULT_LEVEL = 0.95
DEFAULT_DECIMALS = schemas.AMOUNT.scale
MAX_ERROR_LENGTH = 500

_REQUEST_SCHEMA = schemas.schema_of(
    forecast_run_id=schemas.TEXT, model_name=schemas.TEXT, periods=schemas.INT
)


@dataclass(frozen=True)
class Cutoff:
    """Source of the data cutoff recorded in the run log.

    Defaults to the latest date in the model's input when the run starts. Set ``relation`` or
    ``column`` to override the source, or ``of_training`` to use the stored model's training cutoff.
    """

    relation: str | None = None
    column: str | None = None
    of_training: bool = False

    def source(self, model: Model) -> tuple[str, str]:
        """Return the relation and column whose max date is the cutoff when ``of_training`` is off."""
        return (
            self.relation or model.input_ref,
            (self.column or model.timestamp_colname).lower(),
        )


def _new_run_id() -> str:
    return str(uuid4())


@dataclass(frozen=True)
class Run:
    """A single execution of a model. If ``error`` is set, it is skipped and logged as failed."""

    model: Model
    periods: int
    run_id: str = field(default_factory=_new_run_id)
    cutoff: Cutoff = Cutoff()
    error: str | None = None


@dataclass(frozen=True)
class ExecutionResult:
    """Log rows for a batch of runs, and the error message for each model whose run failed."""

    logged: DataFrame
    failures: dict[str, str]
    cause: Exception | None = None

    def or_raise(self) -> DataFrame:
        """Return the log rows, or raise ``ForecastFailed`` if any run failed."""
        if self.failures:
            reasons = (f"{name}: {error}" for name, error in self.failures.items())
            raise ForecastFailed("; ".join(reasons)) from self.cause
        return self.logged


def forecast(
    project: Project,
    model_name: str,
    *,
    run_id: str | None = None,
    periods: int | None = None,
    level: float = DEFAULT_LEVEL,
    decimals: int = DEFAULT_DECIMALS,
    cutoff: Cutoff = Cutoff(),
) -> DataFrame:
    """Run one enabled model and return its log row. ``model_name`` is case-insensitive.

    ``periods`` overrides the registry's horizon for this run. ``level`` is the prediction interval
    coverage, and ``decimals=0`` stores whole numbers. ``run_id`` is generated if omitted; an
    explicit id must not have been used before.
    """
    model = project.registry().lookup(model_name)
    if run_id is not None and _run_id_exists(project, run_id):
        raise RunIdInUse(f"Run id {run_id!r} was used before")
    horizon = model.forecast_periods if periods is None else periods
    run = Run(model, horizon, _new_run_id() if run_id is None else run_id, cutoff)
    return execute(project, [run], level, decimals).or_raise()


def forecast_all(project: Project, cutoff: Cutoff = Cutoff()) -> DataFrame:
    """Run every enabled model with its own horizon and run id, and return the log rows."""
    models = project.registry().enabled()
    return execute(
        project, [Run(m, m.forecast_periods, cutoff=cutoff) for m in models]
    ).or_raise()


def execute(
    project: Project,
    runs: Sequence[Run],
    level: float = DEFAULT_LEVEL,
    decimals: int = DEFAULT_DECIMALS,
    cutoffs: Mapping[str, date | None] | None = None,
) -> ExecutionResult:
    """Execute all ``runs`` in one job, and log each as completed or failed.

    A run that cannot start does not block the others, and a failed run leaves no predictions. Pass
    precomputed ``cutoffs``, keyed by run id, to skip the scan that computes them.
    """
    started_at = project.clock()
    errors, row_counts, cause = {}, {}, None
    try:
        grains = project.store.trained_grains(run.model for run in runs)
        errors = {
            run: reason
            for run in runs
            if (reason := _get_precondition_error(run, grains[run.model]))
        }
        if cutoffs is None:
            cutoffs, cutoff_errors = _get_data_cutoffs(project, runs)
            errors |= cutoff_errors
        if valid_runs := [run for run in runs if run not in errors]:
            row_counts = write_predictions(project, valid_runs, level, decimals)
    except Exception as error:
        cause = error
        errors = dict.fromkeys(runs, format_error(error)) | errors

    log_df = log_runs(project, runs, started_at, cutoffs or {}, row_counts, errors)
    return ExecutionResult(
        log_df, {run.model.model_name: error for run, error in errors.items()}, cause
    )


def format_error(error: Exception) -> str:
    """Format an exception for the run log."""
    return f"{type(error).__name__}: {error}"


def write_predictions(
    project: Project,
    runs: Sequence[Run],
    level: float = DEFAULT_LEVEL,
    decimals: int = DEFAULT_DECIMALS,
) -> dict[str, int]:
    """Append the stored models' predictions (phase one of a run); return row counts by run id."""
    records = (
        {
            "forecast_run_id": run.run_id,
            "model_name": run.model.model_name,
            "periods": run.periods,
        }
        for run in runs
    )
    requests_df = F.broadcast(
        create_local_dataframe(project.spark, records, _REQUEST_SCHEMA)
    )
    models_by_method = defaultdict(list)
    for model, method in project.store.trained_methods(
        run.model for run in runs
    ).items():
        models_by_method[method or DEFAULT_METHOD].append(model)

    def predict(method: str) -> DataFrame:
        fitted = project.store.load_models(models_by_method[method]).filter("is_fitted")
        joined_df = fitted.join(requests_df, "model_name")
        return shaping.add_forecast_id(
            get_method(method).predict(joined_df, F.col("periods"), level), decimals
        )

    project.store.predictions.append(
        reduce(DataFrame.union, map(predict, models_by_method))
    )
    return project.store.predictions.appended_rows([run.run_id for run in runs])


def _get_data_cutoffs(
    project: Project, runs: Sequence[Run]
) -> tuple[dict[str, date | None], dict[Run, str]]:
    """Return the data cutoff for each run id, and an error for each run whose source is missing.

    Each distinct source is scanned only once, as are the stored models.
    """
    runs_by_source = defaultdict(list)
    training_cutoff_runs = [run for run in runs if run.cutoff.of_training]
    for run in runs:
        if not run.cutoff.of_training:
            runs_by_source[run.cutoff.source(run.model)].append(run)

    max_date_dfs, errors = [], {}
    for (relation, column), source_runs in runs_by_source.items():
        try:
            df = project.catalog.table(relation)
            date_col = resolve_input_column(df, column, relation).cast("date")
        except ConfigurationError as error:
            errors |= dict.fromkeys(source_runs, str(error))
        else:
            max_date_dfs.append(
                df.agg(F.lit([run.run_id for run in source_runs]), F.max(date_col))
            )
    rows = reduce(DataFrame.union, max_date_dfs).collect() if max_date_dfs else []
    cutoffs = {run_id: max_date for run_ids, max_date in rows for run_id in run_ids}
    if training_cutoff_runs:
        input_ends = dict(
            project.store.input_ends(
                run.model for run in training_cutoff_runs
            ).collect()
        )
        cutoffs |= {
            run.run_id: input_ends.get(run.model.model_name)
            for run in training_cutoff_runs
        }
    return cutoffs, errors


def _get_precondition_error(run: Run, trained_grain: str | None) -> str | None:
    """Return the reason a run cannot start, or None if it can."""
    if run.error:
        return run.error
    if trained_grain is None:
        return "The model has not been trained"
    if trained_grain != run.model.time_grain:
        return (
            f"The model was trained {trained_grain}; retrain it at the registry's grain"
        )
    if run.periods < 1:
        return f"The horizon must be at least 1, not {run.periods}"
    return None


def _run_id_exists(project: Project, run_id: str) -> bool:
    """Check both the run log and the predictions for ``run_id``.

    Reusing the id of an interrupted run would make its orphaned predictions visible.
    """
    tables = (project.store.runs, project.store.predictions)
    run_ids_df = reduce(
        DataFrame.union, (table.read().select("forecast_run_id") for table in tables)
    )
    return run_ids_df.filter(F.col("forecast_run_id") == run_id).count() > 0


def log_runs(
    project: Project,
    runs: Sequence[Run],
    started_at: datetime,
    cutoffs: Mapping[str, date | None],
    row_counts: Mapping[str, int],
    errors: Mapping[Run, str],
) -> DataFrame:
    """Append a log row for each run (phase two), which makes its predictions visible."""
    ended_at = max(started_at, project.clock())
    records = (
        {
            "forecast_run_id": run.run_id,
            "model_name": run.model.model_name,
            "run_timestamp": ended_at,
            "data_as_of_month": cutoffs.get(run.run_id),
            "forecasting_periods": run.periods,
            "time_grain": run.model.time_grain,
            "forecast_name": PREDICTIONS,
            "status": FAILED if run in errors else COMPLETED,
            "rows_inserted": row_counts.get(run.run_id, 0),
            "start_timestamp": started_at,
            "end_timestamp": ended_at,
            "error_message": errors[run][:MAX_ERROR_LENGTH] if run in errors else None,
            "executed_by": project.user,
        }
        for run in runs
    )
    return project.store.runs.append(
        create_local_dataframe(project.spark, records, schemas.RUNS).coalesce(1)
    )
