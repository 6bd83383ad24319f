"""The standard views: four prepared inputs for the registry, and four reports."""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from datetime import date
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.operators import care_series, reports, run_log
from foreline.operators.care_series import CARE_GAP_CUTOFF
from foreline.operators.panel import Panel
from foreline.sources import schemas
from foreline.sources.catalog import Catalog, DerivedView, View
from foreline.sources.literals import create_local_dataframe
from foreline.sources.registry import Model, Registry
from foreline.sources.store import PREDICTIONS, REGISTRY, RUNS

GAPS = "fact_care_gaps"
VISITS = "fact_high_utilizer"
CENTERS = "dim_fqhc"
GAP_SERIES = "care_gaps_by_center"
UTILIZATION = "utilization_by_center"
MART = "care_gap_mart"
LATEST = "forecast_latest"
TREND_LINE = "actual_plus_forecast"
# Intermediate views over the fact tables that several input views can share.
GAP_FLOWS, VISIT_SUMS = "gap_flows", "visit_sums"

INPUT_VIEWS = ("members_by_plan", GAP_SERIES, UTILIZATION, MART)
REPORT_VIEWS = (LATEST, TREND_LINE, "run_summary", "run_health")


def view_sql(name: str, **values: object) -> str:
    """Render the SQL template used to publish a standard view."""
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8").format(**values)


def standard_views(care_gap_cutoff: date = CARE_GAP_CUTOFF) -> dict[str, View]:
    """Return the input, intermediate and report views. ``care_gap_cutoff`` is exclusive."""
    gap_series = partial(care_series.care_gaps_by_center, before=care_gap_cutoff)
    view_specs = {
        "members_by_plan": (care_series.members_by_plan, "fact_care_gap_ff"),
        GAP_SERIES: (gap_series, GAPS, CENTERS),
        VISIT_SUMS: (care_series.visit_sums, VISITS),
        UTILIZATION: (care_series.utilization_by_center, VISIT_SUMS, CENTERS),
        MART: (care_series.care_gap_mart, GAP_FLOWS, VISIT_SUMS, CENTERS),
        "run_summary": (run_log.run_summary, RUNS),
        "run_health": (run_log.run_health, RUNS),
    }
    render_sql = partial(view_sql, care_gap_cutoff=care_gap_cutoff)
    return {
        name: DerivedView(*spec, sql=render_sql(name))
        for name, spec in view_specs.items()
    } | {
        GAP_FLOWS: DerivedView(
            partial(care_series.gap_flows, before=care_gap_cutoff), GAPS, CENTERS
        ),
        LATEST: DerivedView(reports.latest_forecast, PREDICTIONS, RUNS),
        TREND_LINE: trend_line,
    }


def with_shared_scans(catalog: Catalog, relations: Iterable[str]) -> Catalog:
    """Return a catalog in which the given views share a single scan of each fact table."""
    names = {name.lower() for name in relations}
    if {MART, GAP_SERIES} <= names and isinstance(
        catalog.view(GAP_SERIES), DerivedView
    ):
        passthrough_view = DerivedView(lambda series: series, GAP_SERIES)
        catalog = catalog.pinned([GAP_SERIES]).with_views({GAP_FLOWS: passthrough_view})
    return catalog.pinned([VISIT_SUMS]) if {MART, UTILIZATION} <= names else catalog


def with_materialized_views(catalog: Catalog, relations: Iterable[str]) -> Catalog:
    """Apply ``with_shared_scans`` and also materialize the given views for repeated reads."""
    names = list(relations)
    return with_shared_scans(catalog, names).pinned(names)


def shared_panel(catalog: Catalog, models: Sequence[Model]) -> Panel:
    """Build the input panel for ``models``, scanning each fact table once."""
    return Panel(
        models, with_shared_scans(catalog, (model.input_ref for model in models))
    )


def enabled_panel(catalog: Catalog, dates_only: bool = False) -> Panel:
    """Build the input panel for all enabled models.

    ``dates_only`` skips scan sharing, as column-pruned scans are cheaper than shared wide ones.
    """
    models = Registry(catalog.table(REGISTRY)).enabled()
    return Panel(models, catalog) if dates_only else shared_panel(catalog, models)


def current_forecast(catalog: Catalog, panel: Panel) -> DataFrame:
    """Return the current predictions for a panel's models, matching names case-insensitively."""
    names = [name.lower() for name in panel.names]
    model_filter = F.lower("model_name").isin(names)
    view = catalog.view(LATEST)
    # A store-backed history already prunes old runs. For a plain table, push down the model filter.
    if isinstance(view, DerivedView) and view.operator is reports.latest_forecast:
        filtered_view = DerivedView(
            partial(view.operator, wanted=model_filter), *view.relations
        )
        catalog = catalog.with_views({LATEST: filtered_view})
    return catalog.table(LATEST).filter(model_filter)


def model_forecast(catalog: Catalog, model_name: str) -> DataFrame:
    """Return the current predictions for an exact model name, whether or not it is registered."""
    return catalog.table(LATEST).filter(F.col("model_name") == model_name)


def trend_line(catalog: Catalog, only: Container[str] | None = None) -> DataFrame:
    """Return actuals and current forecasts for enabled models, optionally limited to ``only``."""
    enabled_models = Registry(catalog.table(REGISTRY)).enabled()
    models = [
        model for model in enabled_models if only is None or model.model_name in only
    ]
    if not models:
        return create_local_dataframe(catalog.spark, [], schemas.TREND_LINE)
    panel = Panel(
        models, with_materialized_views(catalog, (model.input_ref for model in models))
    )
    return reports.actual_plus_forecast(panel, current_forecast(catalog, panel))


def filter_available_relations(catalog: Catalog, relations: Iterable[str]) -> list[str]:
    """Return ``relations``, excluding input views whose source tables are missing."""
    return [
        name for name in relations if name not in INPUT_VIEWS or catalog.can_read(name)
    ]


def open_catalog(spark: SparkSession, data_dir: str | None = None) -> Catalog:
    """Create a catalog of the source tables and standard views."""
    return Catalog(spark, data_dir, standard_views())


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named source tables or standard views from ``data_dir``."""
    return list(open_catalog(spark, data_dir).tables(names).values())
