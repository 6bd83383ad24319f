"""Context shared by all jobs: the source tables and views, a store, a user and a clock."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foreline.errors import ConfigurationError
from foreline.operators.care_series import CARE_GAP_CUTOFF
from foreline.operators.reports import latest_stored_forecast
from foreline.plans.views import (
    LATEST,
    with_materialized_views,
    standard_views,
    view_sql,
)
from foreline.sources.catalog import Catalog, DerivedView
from foreline.sources.registry import Model, Registry
from foreline.sources.store import REGISTRY, RUNS, ForecastStore


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the logs."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Project:
    """A forecasting project. It is stateless, so any job can reopen it."""

    catalog: Catalog
    store: ForecastStore
    user: str
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str | None,
        store: ForecastStore | str,
        user: str | None = None,
        care_gap_cutoff: date = CARE_GAP_CUTOFF,
    ) -> Project:
        """Open a project from a store, or its path, and the source tables in ``data_dir``.

        Table locations and views saved in the store directory are added to the catalog. History
        tables are read from the store, as is the registry once loaded; until then it falls back to
        its file or the source table of that name. Care-gap series end before ``care_gap_cutoff``.
        """
        if isinstance(store, str):
            store = ForecastStore(spark, store)

        def read_registry(catalog: Catalog) -> DataFrame:
            if store.registry.exists():
                return store.registry.read()
            registry_df = store.definitions.registry()
            return catalog.source(REGISTRY) if registry_df is None else registry_df

        store_views = {
            name: DerivedView(table.read) for name, table in store.histories.items()
        }
        read_latest = partial(latest_stored_forecast, store.predictions)
        store_views |= {
            REGISTRY: read_registry,
            LATEST: DerivedView(read_latest, RUNS, sql=view_sql(LATEST)),
        }
        views = (
            standard_views(care_gap_cutoff) | store.definitions.views() | store_views
        )
        catalog = Catalog(spark, data_dir, views, store.definitions.locations())
        return cls(catalog, store, user or spark.sparkContext.sparkUser())

    @property
    def spark(self) -> SparkSession:
        """The Spark session used by the project's jobs."""
        return self.catalog.spark

    def registry(self) -> Registry:
        """Return the current model registry."""
        return Registry(self.catalog.table(REGISTRY))

    def with_fixed_inputs(self, models: Iterable[Model]) -> Project:
        """Return a copy that materializes the models' inputs once for reuse across job steps."""
        inputs = (model.input_ref for model in models)
        return replace(self, catalog=with_materialized_views(self.catalog, inputs))

    def adopt_history(self, *names: str) -> None:
        """Attach existing history tables from the data directory without copying or modifying them.

        A table with a missing column is rejected.
        """
        for name in names:
            path = self.catalog.path(name)
            if path is None or name not in self.store.histories:
                raise ConfigurationError(
                    f"The data folder has no history named {name!r}"
                )
            self.catalog.source(name)
            self.store.histories[name].attach(path)
