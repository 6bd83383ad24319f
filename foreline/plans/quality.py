"""Data quality checks for each table and view, and jobs that run them and report violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.errors import ConfigurationError, configured
from foreline.operators import checks
from foreline.operators.care_series import UTILIZATION_MEASURES
from foreline.operators.checks import (
    ColumnCheck,
    accepted_values,
    expression,
    not_null,
    unique,
)
from foreline.operators.methods import METHODS
from foreline.operators.reports import RUN_DETAILS
from foreline.operators.run_log import COMPLETED, FAILED, STATUSES
from foreline.operators.training_log import ACTIVE
from foreline.plans.project import Project
from foreline.plans.views import (
    INPUT_VIEWS,
    LATEST,
    TREND_LINE,
    with_materialized_views,
    filter_available_relations,
)
from foreline.sources import schemas
from foreline.sources.catalog import Catalog
from foreline.sources.scratch import materialize
from foreline.sources.store import PREDICTIONS, RUNS, TRAININGS

_PREDICTION_CHECKS = [
    *not_null("forecast_id", "forecast_run_id", "model_name", "series"),
    *not_null("forecast_date", "horizon_periods", "yhat"),
    unique("forecast_id"),
]

# Built-in data quality checks, keyed by relation.
DECLARED_CHECKS: dict[str, list[ColumnCheck]] = {
    PREDICTIONS: _PREDICTION_CHECKS,
    RUNS: [
        *not_null("forecast_run_id", "run_timestamp", "forecast_name"),
        *not_null("status", "rows_inserted", "start_timestamp"),
        unique("forecast_run_id"),
        accepted_values("status", *STATUSES),
        expression("rows_inserted", lambda row_count: row_count >= 0),
    ],
    TRAININGS: [
        *not_null(*schemas.TRAININGS.names),
        accepted_values("model_status", ACTIVE),
        accepted_values(
            "model_type", *(method.model_type for method in METHODS.values())
        ),
    ],
    "members_by_plan": not_null("vb_report_month", "health_plan", "member_count"),
    "care_gaps_by_center": not_null("fqhc", "gap_month", "member_count"),
    "utilization_by_center": not_null("visit_month", "fqhc", *UTILIZATION_MEASURES),
    "forecast_latest": [*_PREDICTION_CHECKS, *not_null(*RUN_DETAILS)],
    "actual_plus_forecast": [
        *not_null("model_name", "period", "series", "value", "is_forecast"),
        accepted_values("is_forecast", True, False),
    ],
    "run_summary": [
        *not_null("forecast_run_id", "model_name", "run_timestamp"),
        *not_null("data_as_of_month", "forecasting_periods", "status"),
        unique("forecast_run_id"),
        accepted_values("status", COMPLETED, FAILED),
    ],
    "run_health": not_null(
        "run_date", "model_name", "total_runs", "successful_runs", "failed_runs"
    ),
}


def run_checks(
    catalog: Catalog,
    relations: Sequence[str],
    checks_by_relation: Mapping[str, Sequence[ColumnCheck]] = DECLARED_CHECKS,
) -> DataFrame:
    """Run the checks for ``relations`` and return one row per check with its ``failures`` count.

    Failures are returned rather than raised, so one failing check never hides another.
    """
    shared_views = [LATEST, *INPUT_VIEWS] if TREND_LINE in relations else [LATEST]

    def check_relation(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        with configured(f"The checks of {name!r} do not fit it"):
            return name, checks.count_failures(df, checks_by_relation[name])

    tables = with_materialized_views(catalog, shared_views).tables(relations)
    return _union_findings(map(check_relation, tables, tables.values()))


@dataclass(frozen=True)
class CheckReport:
    """Per-check ``results``, with pass/fail summaries."""

    results: DataFrame

    def verdicts(self) -> DataFrame:
        """Return the pass/fail status of each table or view."""
        return checks.verdicts(self.results)

    def passed(self) -> bool:
        """Return True if every check passed."""
        return self.results.filter(F.col("failures") > 0).isEmpty()


def check_all(project: Project, only: Sequence[str] = ()) -> CheckReport:
    """Run the built-in and project-defined checks on all relations, or those listed in ``only``.

    A check with an unknown relation, column or type raises an error. No checked table is modified.
    """
    checks_by_relation = {
        name: DECLARED_CHECKS[name]
        for name in filter_available_relations(project.catalog, DECLARED_CHECKS)
    }
    for name, entries in project.store.definitions.checks().items():
        if entries:
            checks_by_relation[name] = [
                *checks_by_relation.get(name, []),
                *map(checks.declared, entries),
            ]
    relations = [name.lower() for name in only or checks_by_relation]
    if unchecked := [name for name in relations if name not in checks_by_relation]:
        raise ConfigurationError(f"No check is declared for {unchecked[0]!r}")
    return CheckReport(
        materialize(run_checks(project.catalog, relations, checks_by_relation))
    )


def find_null_violations(catalog: Catalog) -> DataFrame:
    """Return the predictions and runs that fail a not-null check, one row per null column."""

    def get_violations(relation: str, id_col: str) -> tuple[str, DataFrame]:
        failure_conditions = {
            check.column: check.fails()
            for check in _get_declared_checks(relation, checks.NOT_NULL)
        }
        violations = checks.find_violations(
            catalog.table(relation), failure_conditions, "column_name"
        )
        return relation, violations.select(
            "column_name",
            F.col(id_col).alias("row_id"),
            "forecast_run_id",
            "model_name",
        )

    return _union_findings(
        [
            get_violations(PREDICTIONS, "forecast_id"),
            get_violations(RUNS, "forecast_run_id"),
        ]
    )


def find_unaccepted_values(catalog: Catalog) -> DataFrame:
    """Return invalid statuses and types in the logs, with counts and first and last seen times."""

    def get_violations(relation: str, timestamp_col: str) -> tuple[str, DataFrame]:
        value_checks = _get_declared_checks(relation, checks.ACCEPTED_VALUES)
        invalid_values = (
            F.when(check.fails(), F.col(check.column)).alias(check.column)
            for check in value_checks
        )
        return relation, (
            catalog.table(relation)
            .select(timestamp_col, *invalid_values)
            .unpivot(timestamp_col, None, "column_name", "bad_value")
            .dropna(subset="bad_value")
            .groupBy("column_name", "bad_value")
            .agg(
                F.count("*").alias("failures"),
                F.min(timestamp_col).alias("first_seen"),
                F.max(timestamp_col).alias("last_seen"),
            )
        )

    return _union_findings(
        [
            get_violations(RUNS, "run_timestamp"),
            get_violations(TRAININGS, "training_timestamp"),
        ]
    )


def find_rule_violations(catalog: Catalog) -> DataFrame:
    """Return the runs whose log row or predictions violate a row count, timestamp or bounds rule."""
    rules = {
        RUNS: {
            "rows_not_negative": F.col("rows_inserted") >= 0,
            "end_after_start": F.col("end_timestamp") >= F.col("start_timestamp"),
        },
        PREDICTIONS: {
            "bounds_enclose": F.col("yhat").between(
                F.col("yhat_lower"), F.col("yhat_upper")
            ),
        },
    }

    def get_violations(relation: str) -> tuple[str, DataFrame]:
        failure_conditions = {
            name: ~condition for name, condition in rules[relation].items()
        }
        violations = checks.find_violations(
            catalog.table(relation), failure_conditions, "rule_name"
        )
        per_run = violations.groupBy("rule_name", "forecast_run_id")
        return relation, per_run.agg(F.count("*").alias("failures"))

    return _union_findings(map(get_violations, rules))


def _get_declared_checks(relation: str, check_name: str) -> list[ColumnCheck]:
    return [check for check in DECLARED_CHECKS[relation] if check.name == check_name]


def _union_findings(findings: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(name).alias("relation"), "*") for name, df in findings
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
