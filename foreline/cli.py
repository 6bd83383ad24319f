"""Command-line interface for schedulers and ``spark-submit``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from foreline.errors import ForecastFailed, ForelineError
from foreline.operators.care_series import CARE_GAP_CUTOFF
from foreline.operators.methods import DEFAULT_METHOD, METHODS
from foreline.plans import (
    backfilling,
    building,
    forecasting,
    loading,
    quality,
    refreshing,
    training,
)
from foreline.plans.project import Project
from foreline.session import build_session
from foreline.sources import schemas
from foreline.sources.registry import read_registry_csv
from foreline.sources.store import DEFAULT_DATABASE, DEFAULT_SCHEMA, ForecastStore

Command = Callable[[Project, argparse.Namespace], None]


def _print_summary(summary_df: DataFrame) -> None:
    """Print a result that has at most one row per model or check."""
    summary_df.show(summary_df.count(), truncate=False)


def _build(project: Project, args: argparse.Namespace) -> None:
    """Load the registry and create the missing tables."""
    building.build(
        project,
        registry_csv=args.registry,
        model_name=args.model,
        full_refresh=args.full_refresh,
    )


def _train(project: Project, args: argparse.Namespace) -> None:
    """Train one model, or all enabled ones."""
    registry = project.registry()
    models = [registry.lookup(args.model)] if args.model else registry.enabled()
    _print_summary(training.train_models(project, models, args.method))


def _forecast(project: Project, args: argparse.Namespace) -> None:
    """Run one stored model."""
    cutoff = forecasting.Cutoff(
        args.cutoff_relation, args.cutoff_column, args.training_cutoff
    )
    settings = {
        name: getattr(args, name) for name in ("run_id", "periods", "level", "decimals")
    }
    _print_summary(forecasting.forecast(project, args.model, cutoff=cutoff, **settings))


def _forecast_all(project: Project, _: argparse.Namespace) -> None:
    """Run every enabled model."""
    _print_summary(forecasting.forecast_all(project))


def _refresh(project: Project, args: argparse.Namespace) -> None:
    """Train and run every enabled model, and write the trend line to a new folder."""
    building.refresh_forecasts(project, args.registry, args.method).write.parquet(
        args.output
    )


def _refresh_due(project: Project, args: argparse.Namespace) -> None:
    """Retrain the models that are due and run all; fail at the end if any of them did."""
    refresh = refreshing.refresh_due(project, args.method)
    _print_summary(
        refresh.outcomes.select(
            "model_name", "reason", "trained", "status", "error_message"
        )
    )
    if refresh.failures:
        raise ForecastFailed(f"These models failed: {', '.join(refresh.failures)}")


def _backfill(project: Project, args: argparse.Namespace) -> None:
    """Add the runs that a model would have made in a range of past months."""
    _print_summary(
        backfilling.backfill(project, args.model, args.first, args.last, args.prefix)
    )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _export(project: Project, args: argparse.Namespace) -> None:
    """Write a table or view to a new folder."""
    project.catalog.table(args.relation).write.parquet(args.output)


def _load_registry(project: Project, args: argparse.Namespace) -> None:
    """Replace the registry by a CSV file, and show each row's problem."""
    _print_summary(
        loading.load_registry(
            project.store, read_registry_csv(project.spark, args.path)
        )
    )


def _load_predictions(project: Project, args: argparse.Namespace) -> None:
    """Append an outside forecaster's Parquet delivery to the forecast history."""
    raw_df = schemas.require_columns(
        project.spark.read.parquet(args.path), "forecast_raw"
    )
    loading.load_raw_predictions(project.store, raw_df)


def _load_statuses(project: Project, args: argparse.Namespace) -> None:
    """Merge Parquet status reports into the run log."""
    reports_df = schemas.require_columns(
        project.spark.read.parquet(args.path), "run_status_feed"
    )
    loading.load_status_reports(project.store, reports_df)


def _adopt_histories(project: Project, args: argparse.Namespace) -> None:
    """Continue histories that lie in the data folder."""
    project.adopt_history(*args.histories)


def _compact_histories(project: Project, _: argparse.Namespace) -> None:
    """Compact the histories, and list the folders that the store no longer needs."""
    for folder in project.store.tidy():
        print(folder)


def _run_checks(project: Project, args: argparse.Namespace) -> None:
    """Run all declared checks, and fail if any of them does."""
    report = quality.check_all(project, args.relations)
    _print_summary(report.results.orderBy("relation", "column_name"))
    _print_summary(report.verdicts().orderBy("relation"))
    if not report.passed():
        raise ForelineError("Some checks failed")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="foreline", description="Forecast many series at once."
    )
    parser.add_argument(
        "--store", required=True, help="the folder of models and histories"
    )
    parser.add_argument(
        "--data", help="a folder of <table>.parquet; else Spark's catalog is used"
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="qualifies model names"
    )
    parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="qualifies model names"
    )
    parser.add_argument("--user", help="the name to log; by default Spark's user")
    parser.add_argument(
        "--care-gap-cutoff",
        type=date.fromisoformat,
        default=CARE_GAP_CUTOFF,
        help="the care-gap series end before this day (%(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *positional: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(argument)
        return command

    build = add_command("build", _build)
    build.add_argument("--model", help="also train and run this model")
    build.add_argument(
        "--full-refresh", action="store_true", help="rewrite the registry anyway"
    )
    refresh = add_command("refresh", _refresh, "output")
    train = add_command("train", _train)
    for command in (build, refresh):
        command.add_argument("--registry", help="the registry's CSV file")
    for command in (train, refresh):
        command.add_argument("--method", choices=METHODS, default=DEFAULT_METHOD)
    train.add_argument("model", nargs="?")
    refresh_due = add_command("refresh-due", _refresh_due)
    refresh_due.add_argument(
        "--method", choices=METHODS, help="by default each model's last one"
    )
    backfill = add_command("backfill", _backfill, "model")
    for bound in ("first", "last"):
        backfill.add_argument(
            bound, type=_parse_month, help=f"the {bound} month, as yyyy-mm"
        )
    backfill.add_argument(
        "--prefix", default="backfill-", help="what the run ids start with"
    )
    forecast = add_command("forecast", _forecast, "model")
    forecast.add_argument("--run-id")
    forecast.add_argument(
        "--periods", type=int, help="a horizon other than the registry's"
    )
    forecast.add_argument("--level", type=float, default=forecasting.DEFAULT_LEVEL)
    forecast.add_argument("--decimals", type=int, default=forecasting.DEFAULT_DECIMALS)
    forecast.add_argument(
        "--cutoff-relation", help="log the last date of this relation"
    )
    forecast.add_argument("--cutoff-column", help="log the last date of this column")
    forecast.add_argument(
        "--training-cutoff", action="store_true", help="log the training's end"
    )
    add_command("forecast-all", _forecast_all)
    add_command("check", _run_checks).add_argument(
        "relations", nargs="*", help="by default all"
    )
    add_command("tidy", _compact_histories)
    add_command("export", _export, "relation", "output")
    add_command("adopt", _adopt_histories).add_argument("histories", nargs="+")
    add_command("load-registry", _load_registry, "path")
    add_command("load-predictions", _load_predictions, "path")
    add_command("load-statuses", _load_statuses, "path")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    store = ForecastStore(spark, args.store, args.database, args.schema)
    try:
        args.run(
            Project.open(spark, args.data, store, args.user, args.care_gap_cutoff), args
        )
    except ForelineError as error:
        print(f"foreline: {error}", file=sys.stderr)
        return 1
    return 0
