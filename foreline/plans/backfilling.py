"""Backfill the history tables with point-in-time forecast runs as of past month ends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.functions.periods import month_start
from foreline.operators import care_series, shaping, trend_season
from foreline.operators.methods import LEAST_SQUARES
from foreline.operators.panel import SERIES_KEYS, Panel, dated_before
from foreline.plans.forecasting import DEFAULT_LEVEL, Run, log_runs
from foreline.plans.project import Project
from foreline.plans.views import GAPS, VISIT_SUMS, VISITS
from foreline.sources.catalog import Catalog, DerivedView, MaterializedView, View
from foreline.sources.scratch import materialize_each

_RUN_ID_COL = "forecast_run_id"


def backfill(
    project: Project,
    model_name: str,
    start_month: date,
    end_month: date,
    prefix: str = "backfill-",
) -> DataFrame:
    """Add one run per month from ``start_month`` through ``end_month``; return the new log rows.

    Each run uses only data dated in or before its month and, for facts with a load timestamp,
    loaded by that month's end. Months are fitted in parallel by least squares; the stored model is
    not modified. The run id is ``prefix`` plus the month. Already logged ids are skipped, so the
    job is idempotent, even after an interruption, and each model needs a distinct prefix.
    """
    store = project.store
    model = project.registry().lookup(model_name)
    started_at = project.clock()
    months = range(
        start_month.year * 12 + start_month.month - 1,
        end_month.year * 12 + end_month.month,
    )
    as_of_dates = {
        f"{prefix}{_month_start(month):%Y-%m}": _month_start(month + 1)
        for month in months
    }
    for (logged_id,) in (
        store.runs.read()
        .filter(F.col(_RUN_ID_COL).isin(list(as_of_dates)))
        .select(_RUN_ID_COL)
        .collect()
    ):
        as_of_dates.pop(logged_id, None)
    if not as_of_dates:
        return store.runs.scan([])

    visits = MaterializedView(lambda _: _visits_by_arrival(project.catalog))

    def fit_run(run_id: str) -> DataFrame:
        panel_df = Panel(
            [model], _catalog_as_of(project.catalog, visits, as_of_dates[run_id])
        ).rows_to_fit()
        training_df = panel_df.filter(dated_before(F.lit(as_of_dates[run_id])))
        return trend_season.fit_with_input_stats(training_df, SERIES_KEYS).withColumn(
            _RUN_ID_COL, F.lit(run_id)
        )

    fitted = materialize_each(project.spark, fit_run, as_of_dates)
    periods = model.forecast_periods
    predictions = LEAST_SQUARES.predict(
        fitted.filter("is_fitted"), F.lit(periods), DEFAULT_LEVEL
    )
    orphaned_df = store.predictions.read().filter(
        F.col(_RUN_ID_COL).isin(list(as_of_dates))
    )
    store.predictions.append(
        shaping.add_forecast_id(predictions).join(orphaned_df, "forecast_id", "anti")
    )

    summary = (
        fitted.groupBy(_RUN_ID_COL)
        .agg(F.max("input_end"), F.count_if("is_fitted"))
        .collect()
    )
    cutoffs = {run_id: cutoff for run_id, cutoff, _ in summary}
    row_counts = {
        run_id: series_count * max(periods, 0) for run_id, _, series_count in summary
    }
    runs = [Run(model, periods, run_id) for run_id in as_of_dates]
    return log_runs(project, runs, started_at, cutoffs, row_counts, errors={})


def _month_start(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def _visits_by_arrival(catalog: Catalog) -> DataFrame:
    """Pre-aggregate visits by load month. The measures are additive, so one scan serves all runs."""
    load_month = month_start("loaded_at").alias("loaded_at")
    return care_series.visit_sums(catalog.table(VISITS), load_month)


def _catalog_as_of(
    catalog: Catalog, visits_by_arrival: View, as_of_date: date
) -> Catalog:
    """Return a catalog restricted to facts both dated and loaded before ``as_of_date``."""

    def filter_as_of(df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(
            (F.col(date_col) < as_of_date) & (F.col("loaded_at") < F.lit(as_of_date))
        )

    return catalog.with_views(
        {
            GAPS: DerivedView(lambda: filter_as_of(catalog.table(GAPS), "gap_date")),
            VISITS: DerivedView(
                lambda: filter_as_of(catalog.table(VISITS), "visit_date")
            ),
            VISIT_SUMS: DerivedView(
                lambda: filter_as_of(visits_by_arrival(catalog), "visit_month")
            ),
        }
    )
