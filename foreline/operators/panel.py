"""Normalize model inputs with different schemas into one long-format panel.

A panel has one row per model and input row: ``model_name``, ``time_grain``, ``series`` (string),
``period`` (date) and ``value`` (double). All other input columns are dropped, so none can become a
feature by accident, and all models share one query plan regardless of how many series they have.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreline.errors import ConfigurationError
from foreline.functions.numeric import is_finite
from foreline.functions.periods import GRAINS
from foreline.sources.catalog import Catalog
from foreline.sources.published import quote_identifier
from foreline.sources.registry import Model, models_to_dataframe
from foreline.sources.scratch import materialize

SERIES_KEYS = ["model_name", "series"]

# A series needs this many input rows, usable or not, to be trained.
MIN_HISTORY = 12

# Inclusive date range per model name, in days since the epoch (as in ``unix_date``).
DaySpans = Mapping[str, tuple[int, int]]


def resolve_input_column(df: DataFrame, name: str, relation: str) -> Column:
    """Resolve a column of ``df`` case-insensitively, raising ``ConfigurationError`` if missing."""
    for candidate in df.columns:
        if candidate.lower() == name.lower():
            return F.col(quote_identifier(candidate))
    raise ConfigurationError(f"Input {relation!r} has no column {name!r}")


def is_usable() -> Column:
    """Return a predicate for panel rows with a non-null period and a finite value."""
    return F.col("period").isNotNull() & is_finite(F.col("value"))


def dated_before(cutoff_date: Column) -> Column:
    """Return a predicate for panel rows whose period is null or before ``cutoff_date``."""
    return F.coalesce(F.col("period") < cutoff_date, F.lit(True))


@dataclass(frozen=True)
class _SharedInput:
    """One scan of ``series``, ``period`` and ``targets`` for models that differ only in target."""

    models: list[Model]
    rows: DataFrame
    targets: list[str]

    @classmethod
    def read(cls, models: list[Model], source_df: DataFrame) -> _SharedInput:
        first_model = models[0]
        targets = {
            f"target_{index}": model.target_colname
            for index, model in enumerate(models)
        }

        def cast_column(name: str, data_type: str, alias: str) -> Column:
            return (
                resolve_input_column(source_df, name, first_model.input_ref)
                .cast(data_type)
                .alias(alias)
            )

        df = source_df.select(
            cast_column(first_model.series_colname, "string", "series"),
            cast_column(first_model.timestamp_colname, "date", "period"),
            *(cast_column(name, "double", alias) for alias, name in targets.items()),
        )
        return cls(models, df, list(targets))

    def stack(self, df: DataFrame) -> DataFrame:
        """Explode each row into one per model, adding ``model_name`` and its index ``place``."""
        exploded_names = F.posexplode(
            F.lit([model.model_name for model in self.models])
        )
        return df.select("*", exploded_names.alias("place", "model_name"))

    def covering(self, day_spans: DaySpans) -> _SharedInput:
        """Filter to the models in ``day_spans`` and the rows within their overall date range."""
        indices = [
            index
            for index, model in enumerate(self.models)
            if model.model_name in day_spans
        ]
        if not indices:
            return _SharedInput(
                self.models, self.rows.filter(F.lit(False)), self.targets
            )
        models = [self.models[index] for index in indices]
        bounds = [day for model in models for day in day_spans[model.model_name]]
        start_date, end_date = (
            F.date_from_unix_date(F.lit(day)) for day in (min(bounds), max(bounds))
        )
        filtered_df = self.rows.filter(F.col("period").between(start_date, end_date))
        return _SharedInput(
            models, filtered_df, [self.targets[index] for index in indices]
        )


def _select_model_column(columns: Sequence[str]) -> Column:
    """Select the column in ``columns`` that corresponds to each stacked row's model.

    Selecting after stacking lets Spark prune all of these columns when the result is unused.
    """
    cases = " ".join(f"WHEN {index} THEN {name}" for index, name in enumerate(columns))
    return F.expr(f"CASE place {cases} END")


def group_by_input(models: Sequence[Model]) -> list[list[Model]]:
    """Group models that differ only in their target and can therefore share a scan."""
    models_by_input = defaultdict(list)
    for model in models:
        input_key = (model.input_ref, model.series_colname, model.timestamp_colname)
        models_by_input[tuple(map(str.lower, input_key))].append(model)
    return list(models_by_input.values())


class Panel:
    """The inputs for a set of models. Construction fails if an input or a column is missing."""

    def __init__(self, models: Sequence[Model], catalog: Catalog) -> None:
        if not models:
            raise ConfigurationError(
                "None of the models asked for is enabled in the registry"
            )
        self.models = list(models)
        self.names = [model.model_name for model in models]
        self._spark = catalog.spark
        tables = catalog.tables(model.input_ref for model in models)
        self._inputs = [
            _SharedInput.read(group, tables[group[0].input_ref])
            for group in group_by_input(models)
        ]

    def names_frame(self) -> DataFrame:
        """Return a DataFrame with one ``model_name`` row per model."""
        return models_to_dataframe(self._spark, self.models).select("model_name")

    def covering(self, day_spans: DaySpans) -> Panel:
        """Return a copy with rows filtered to the models and date ranges in ``day_spans``.

        Models that share a scan use their overall date range, so the filter can be pushed down.
        """
        filtered_panel = copy(self)
        filtered_panel._inputs = [
            shared_input.covering(day_spans) for shared_input in self._inputs
        ]
        return filtered_panel

    def rows_to_fit(self) -> DataFrame:
        """Return ``rows`` for calendar-dependent operations, raising if a time grain is unknown."""
        for model in self.models:
            if model.time_grain not in GRAINS:
                raise ConfigurationError(
                    f"Model {model.model_name!r} has an unknown time grain"
                )
        return self.rows()

    def rows(self) -> DataFrame:
        """Return every input row of every model, unfiltered."""

        def unpivot_targets(shared_input: _SharedInput) -> DataFrame:
            grain = F.get(
                F.lit([model.time_grain for model in shared_input.models]), "place"
            )
            value = _select_model_column(shared_input.targets).alias("value")
            return shared_input.stack(shared_input.rows).select(
                "model_name", grain.alias("time_grain"), "series", "period", value
            )

        return self._union(unpivot_targets)

    def actuals(self) -> DataFrame:
        """Return the rows for reporting, with series names lowercased but no rows merged."""

        def select_actuals(shared_input: _SharedInput) -> DataFrame:
            stacked_df = shared_input.stack(
                shared_input.rows.withColumn("series", F.lower("series"))
            )
            return stacked_df.select(
                "model_name",
                "period",
                "series",
                _select_model_column(shared_input.targets).alias("value"),
            )

        return self._union(select_actuals)

    def aggregate(
        self,
        keys: Sequence[Column | str],
        **measures: Column | Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate each model's rows by ``keys``, which derive from ``series`` and ``period``.

        A measure is an aggregate, or a function that builds one from the model's target. Each input
        is aggregated once for all of its models, which shuffles far less than grouping ``rows``.
        """

        def aggregate_input(shared_input: _SharedInput) -> DataFrame:
            aggregates, output_cols = [], []
            for name, measure in measures.items():
                if isinstance(measure, Column):
                    aggregates.append(measure.alias(name))
                    output_cols.append(name)
                else:
                    target_aggs = {
                        f"{name}_{target}": measure(F.col(target))
                        for target in shared_input.targets
                    }
                    aggregates.extend(
                        column.alias(alias) for alias, column in target_aggs.items()
                    )
                    output_cols.append(
                        _select_model_column(list(target_aggs)).alias(name)
                    )
            aggregated_df = shared_input.rows.groupBy(*keys).agg(*aggregates)
            return shared_input.stack(aggregated_df).select(
                "model_name", *aggregated_df.columns[: len(keys)], *output_cols
            )

        return self._union(aggregate_input)

    def spans(self) -> DataFrame:
        """Return ``input_rows``, ``input_start`` and ``input_end`` per model, even with no rows."""
        return self.aggregate(
            [],
            input_rows=F.count("*"),
            input_start=F.min("period"),
            input_end=F.max("period"),
        )

    def _union(self, transform: Callable[[_SharedInput], DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, map(transform, self._inputs))


def filter_training_series(panel: Panel, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Return the panel rows of non-null series that have at least ``min_rows`` rows."""
    # Short series are the minority, so an anti join against them keeps the right side small.
    short_series_df = panel.aggregate(["series"], size=F.count("*")).filter(
        F.col("size") < min_rows
    )
    return (
        panel.rows()
        .dropna(subset="series")
        .join(materialize(short_series_df), SERIES_KEYS, "left_anti")
        .select(*SERIES_KEYS, "period", "value")
    )


def history_profile(panel: Panel, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Profile each series: row counts, date range, and training eligibility or exclusion reason."""
    profile_df = panel.aggregate(
        ["series"],
        row_count=F.count("*"),
        usable_rows=lambda target: F.count_if(
            F.isnotnull("period") & is_finite(target)
        ),
        distinct_periods=F.count_distinct("period"),
        first_period=F.min("period"),
        last_period=F.max("period"),
    )
    outcome = (
        F.when(F.col("series").isNull(), "null_series")
        .when(F.col("row_count") < min_rows, "too_short")
        .when(F.col("usable_rows") == 0, "no_values")
        .otherwise("trained")
    )
    return profile_df.withColumn("outcome", outcome)
