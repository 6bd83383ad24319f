"""Publish a project's relations as SQL views that stay current without a manual refresh.

Spark lists a DataFrame's files once, at creation, but lists a SQL view's files on every read. Views
are therefore published as queries over the source files, other views, and the views of the stored
tables, which are refreshed on every commit in this session.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from threading import Event, Thread

from foreline.errors import configured
from foreline.operators.panel import group_by_input
from foreline.plans.project import Project
from foreline.plans.views import trend_line, view_sql
from foreline.sources import files, published
from foreline.sources.catalog import Catalog, DerivedView, SqlView, View
from foreline.sources.published import quote_literal, quote_identifier
from foreline.sources.registry import Model
from foreline.sources.store import REGISTRY


def publish(project: Project, names: Iterable[str]) -> None:
    """Create or replace views for the stored tables, ``names``, and their dependencies.

    A view defined by a Python function has no SQL query, so its file list is fixed at publish time.
    """
    spark, catalog = project.spark, project.catalog
    stored_tables = {REGISTRY: project.store.registry, **project.store.histories}
    for table in stored_tables.values():
        table.publish()
    visited = set(stored_tables)

    def publish_view(name: str) -> None:
        if name in visited or not (view := catalog.view(name)):
            return
        visited.add(name)
        query = _as_sql_view(project, view)
        if query is None:
            published.publish(spark, name, catalog.table(name))
            return
        sources = {}
        for dependency in query.relations(catalog):
            if catalog.view(dependency) and dependency != name:
                publish_view(dependency)
            else:
                sources[dependency] = _qualified_name(catalog, dependency)
        published.publish(spark, name, query.reading(sources))

    for name in names:
        with configured(f"View {name!r} cannot be published"):
            publish_view(name.lower())


def follow_store(project: Project, every_seconds: float = 60) -> Event:
    """Poll for other sessions' commits and refresh the views until the returned event is set."""
    stop_event = Event()
    tables = project.store.histories.values()

    def poll() -> None:
        published_versions = {}
        while not stop_event.wait(every_seconds):
            try:
                versions = {table: table.manifest().version for table in tables}
                for table in tables:
                    if published_versions.get(table) != versions[table]:
                        table.publish()
                published_versions = versions
            except Exception:
                logging.getLogger(__name__).exception(
                    "The store could not be read; trying again"
                )

    Thread(target=poll, name="foreline-follow-store", daemon=True).start()
    return stop_event


def _qualified_name(catalog: Catalog, name: str) -> str:
    if path := catalog.path(name):
        return f"parquet.{quote_identifier(files.qualify_path(catalog.spark, path))}"
    return f"{quote_identifier(catalog.spark.catalog.currentDatabase())}.{quote_identifier(name)}"


def _as_sql_view(project: Project, view: View) -> SqlView | None:
    if view is trend_line:
        return _trend_line_query(project.catalog, project.registry().enabled())
    if isinstance(view, DerivedView) and view.sql:
        return SqlView(view.sql)
    return view if isinstance(view, SqlView) else None


def _trend_line_query(catalog: Catalog, models: Sequence[Model]) -> SqlView:
    """Build the trend line query, with one union branch per group of models sharing an input."""
    input_ctes = []
    actuals_queries = []
    input_end_queries = []
    for index, group in enumerate(group_by_input(models)):
        first_model = group[0]
        names_sql = ", ".join(quote_literal(model.model_name) for model in group)
        is_view = catalog.view(first_model.input_ref) is not None
        in_catalog = is_view or catalog.path(first_model.input_ref)
        source_query = f"""(
            SELECT
                date({quote_identifier(first_model.timestamp_colname)}) AS period,
                string({quote_identifier(first_model.series_colname)}) AS series,
                array({", ".join(f"double({quote_identifier(m.target_colname)})" for m in group)}) AS targets
            FROM {quote_identifier(first_model.input_ref) if in_catalog else first_model.input_ref})"""
        cte_name = f"_stacked_input_{index}"
        # Select the target after unpivoting so Spark can prune the measures when it is unused.
        input_ctes.append(
            f"""{cte_name} AS (
            SELECT model_name, period, series, targets[place] AS value
            FROM (SELECT *, posexplode(array({names_sql})) AS (place, model_name) FROM {source_query}))"""
        )
        actuals_queries.append(f"SELECT * FROM {cte_name}")
        # Select the same columns in both reads of a view so Spark computes its aggregates once.
        max_value_sql = "max(value)" if is_view else "NULL"
        max_period_query = f"(SELECT max(period) AS input_end, {max_value_sql} AS top_value FROM {cte_name})"
        input_end_queries.append(
            f"SELECT explode(array({names_sql})) AS model_name, * FROM {max_period_query}"
        )
    union_all = " UNION ALL ".join
    fragments = {
        "inputs": ", ".join(input_ctes),
        "actuals": union_all(actuals_queries),
        "input_ends": union_all(input_end_queries),
    }
    return SqlView(view_sql("actual_plus_forecast", **fragments))
