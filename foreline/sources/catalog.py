"""Catalog of the tables and views referenced by reports and the registry's ``input_ref``."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from foreline.errors import ConfigurationError, configured
from foreline.session import run_in_parallel
from foreline.sources import files, published, schemas
from foreline.sources.scratch import materialize

View = Callable[["Catalog"], DataFrame]


class DerivedView:
    """A view that applies ``operator`` to ``relations``; ``sql`` is its published definition."""

    def __init__(
        self, operator: Callable[..., DataFrame], *relations: str, sql: str = ""
    ) -> None:
        self.operator = operator
        self.relations = relations
        self.sql = sql

    def __call__(self, catalog: Catalog) -> DataFrame:
        return self.operator(*map(catalog.table, self.relations))


class SqlView:
    """A view defined by a Spark SQL query over other catalog relations."""

    def __init__(self, query: str) -> None:
        self.query = query.strip().removesuffix(";")

    def relations(self, catalog: Catalog) -> list[str]:
        """List the views and file-backed tables the query reads. Spark resolves other names."""
        parser = catalog.spark._jsparkSession.sessionState().sqlParser()
        tree = parser.parsePlan(self.query).treeString()
        names = {
            name.lower()
            for name in re.findall(r"UnresolvedRelation \[([^,\]]+)\]", tree)
        }
        return sorted(
            name for name in names if catalog.view(name) or catalog.path(name)
        )

    def reading(self, tables: Mapping[str, str]) -> str:
        """Return the query with a CTE binding each name in ``tables`` to its table expression."""
        ctes = (
            f"{published.quote_identifier(name)} AS (SELECT * FROM {expr})"
            for name, expr in tables.items()
        )
        return (
            f"WITH {', '.join(ctes)} SELECT * FROM ({self.query}\n)"
            if tables
            else self.query
        )

    def __call__(self, catalog: Catalog) -> DataFrame:
        params = {
            name: f"table_{index}" for index, name in enumerate(self.relations(catalog))
        }
        if not params:
            return catalog.spark.sql(self.query)
        escaped = SqlView(self.query.replace("{", "{{").replace("}", "}}"))
        template = escaped.reading({name: f"{{{key}}}" for name, key in params.items()})
        return catalog.spark.sql(
            template, **{key: catalog.table(n) for n, key in params.items()}
        )


class MaterializedView:
    """A view that is materialized on first read and reuses that result for later reads."""

    def __init__(self, view: View) -> None:
        self._view = view
        self._rows: DataFrame | None = None
        self._computing = Lock()

    def __call__(self, catalog: Catalog) -> DataFrame:
        with self._computing:
            if self._rows is None:
                self._rows = materialize(self._view(catalog))
            return self._rows


class Catalog:
    """Resolves a name to a view, Parquet files or a Spark table, in that order.

    File paths come from ``locations`` and default to ``<data_dir>/<name>.parquet``. Names are
    case-insensitive. A view is a function of the catalog that is re-evaluated on every read, so it
    always reflects the current source data. Within a view, a reference to its own name resolves to
    the source table it shadows.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        views: Mapping[str, View] | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._views = {name.lower(): view for name, view in (views or {}).items()}
        self._locations = {
            name.lower(): path for name, path in (locations or {}).items()
        }

    def define(self, name: str, view: View) -> None:
        """Create or replace a view for the lifetime of this catalog."""
        self._views[name.lower()] = view

    def view(self, name: str) -> View | None:
        """Return the named view, or None if it is not defined."""
        return self._views.get(name.lower())

    def with_views(self, views: Mapping[str, View]) -> Catalog:
        """Return a copy of the catalog with ``views`` added or replaced."""
        overrides = {name.lower(): view for name, view in views.items()}
        return Catalog(
            self.spark, self.data_dir, self._views | overrides, self._locations
        )

    def pinned(self, names: Iterable[str]) -> Catalog:
        """Return a copy that materializes the views in ``names`` on first read, for reuse."""
        views = {name: self.view(name) for name in names}
        pending = {
            name: v
            for name, v in views.items()
            if v and not isinstance(v, MaterializedView)
        }
        return self.with_views(
            {name: MaterializedView(view) for name, view in pending.items()}
        )

    def table(self, name: str) -> DataFrame:
        """Read a table or view, raising if a required table or column is missing."""
        if not (view := self.view(name)):
            return self.source(name)
        with configured(f"View {name!r} cannot be read"):
            return view(self.with_views({name: lambda catalog: catalog.source(name)}))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several tables or views in parallel and return them by name."""
        return run_in_parallel(self.spark, self.table, dict.fromkeys(names))

    def source(self, name: str) -> DataFrame:
        """Read a source table, bypassing any view that shadows it.

        The schema is inferred from the files, so a missing column is never read as nulls.
        """
        path = self.path(name)
        try:
            df = (
                self.spark.read.parquet(path)
                if path
                else self.spark.table(self._in_spark(name))
            )
        except AnalysisException as error:
            raise ConfigurationError(
                f"There is no table or view named {name!r}"
            ) from error
        return schemas.require_columns(df, name)

    def has_source(self, name: str) -> bool:
        """Return whether the named source table exists."""
        return bool(self.path(name)) or self.spark.catalog.tableExists(
            self._in_spark(name)
        )

    def can_read(self, name: str) -> bool:
        """Return whether a relation exists, including all dependencies of a ``DerivedView``."""
        view = self.view(name)
        if isinstance(view, DerivedView):
            return all(map(self.can_read, view.relations))
        return view is not None or self.has_source(name)

    def path(self, name: str) -> str | None:
        """Return the path to a table's files, or None if it does not exist."""
        if name.lower() in self._locations:
            paths = [self._locations[name.lower()]]
        else:
            candidates = (name, name.lower()) if self.data_dir else ()
            paths = [f"{self.data_dir}/{candidate}.parquet" for candidate in candidates]
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query over the catalog's relations, published or not."""
        return SqlView(query)(self)

    def _in_spark(self, name: str) -> str:
        """Return a source table's Spark name, qualified if a published view could shadow it."""
        if published.get_view_origin(self.spark, name) is not None:
            return f"{self.spark.catalog.currentDatabase()}.{name}"
        return name
