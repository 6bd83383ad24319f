"""The model registry: a manually maintained list of forecast targets, inputs and horizons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreline.errors import ConfigurationError
from foreline.functions.periods import GRAINS
from foreline.sources import schemas
from foreline.sources.literals import create_local_dataframe


@dataclass(frozen=True)
class Model:
    """One registry row."""

    model_name: str
    input_ref: str
    series_colname: str
    timestamp_colname: str
    target_colname: str
    forecast_periods: int = 12
    time_grain: str = "monthly"
    enabled: bool = True


def _require_complete_model(model: Model) -> Model:
    if None in asdict(model).values():
        raise ConfigurationError(
            f"The registry row of {model.model_name!r} has an empty field"
        )
    return model


class Registry:
    """Looks up models in a registry table of any size, collecting only the rows a job needs."""

    def __init__(self, table: DataFrame) -> None:
        self.table = table.select(*schemas.REGISTRY.names)

    def enabled(self) -> list[Model]:
        """Return all enabled models sorted by name, raising if there are none."""
        models = self._where(F.col("enabled"))
        if not models:
            raise ConfigurationError("No model is enabled in the registry")
        return sorted(
            map(_require_complete_model, models), key=lambda model: model.model_name
        )

    def lookup(self, name: str) -> Model:
        """Return the single enabled model matching ``name`` (case-insensitive)."""
        matches = self._where(F.lower("model_name") == F.lower(F.lit(name)))
        enabled = [model for model in matches if model.enabled]
        if len(enabled) == 1:
            return _require_complete_model(enabled[0])
        outcome = "ambiguous" if enabled else "disabled" if matches else "unknown"
        raise ConfigurationError(f"Model {name!r} is {outcome} in the registry")

    def _where(self, condition: Column) -> list[Model]:
        return [Model(*row) for row in self.table.filter(condition).collect()]


def models_to_dataframe(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Convert models to a DataFrame with the registry schema."""
    return create_local_dataframe(spark, map(asdict, models), schemas.REGISTRY)


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry CSV with values kept verbatim, failing on a header or type mismatch."""
    return spark.read.csv(
        path,
        schema=schemas.REGISTRY,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        escape='"',
        # With the default nullValue, a quoted empty string would be read as null.
        nullValue="\0",
    )


def validate(registry: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each row's first validation error, or null if it is valid."""
    name_key = F.lower("model_name")
    string_cols = [
        field.name for field in schemas.REGISTRY if field.dataType == schemas.TEXT
    ]
    has_blank = F.exists(
        F.array(*string_cols), lambda col: col.isNull() | (F.trim(col) == "")
    )
    problem = (
        F.when(
            F.count(name_key).over(Window.partitionBy(name_key)) > 1, "duplicate_name"
        )
        .when(has_blank, "missing_field")
        .when(F.coalesce("forecast_periods", F.lit(0)) < 1, "bad_horizon")
        .when(~F.col("time_grain").isin(*GRAINS), "bad_grain")
    )
    return registry.select(*schemas.REGISTRY.names, problem.alias("problem"))


def resolve_names(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Return a lookup outcome per distinct ``model_name``, like a batch ``Registry.lookup``."""
    config_cols = [name for name in schemas.REGISTRY.names if name != "enabled"]
    entries = registry.groupBy(F.lower("model_name").alias("name_key")).agg(
        F.count_if("enabled").alias("matches"),
        F.max(F.when(F.col("enabled"), F.struct(*config_cols))).alias("entry"),
    )
    match_count = F.col("matches")
    outcome = (
        F.when(match_count == 1, "found")
        .when(match_count > 1, "ambiguous")
        .when(match_count == 0, "disabled")
        .otherwise("unknown")
    )
    return (
        requests.select(F.col("model_name").alias("requested_name"))
        .distinct()
        .join(entries, F.lower("requested_name") == F.col("name_key"), "left")
        .select(
            "requested_name",
            outcome.alias("outcome"),
            *(
                F.when(match_count == 1, F.col("entry")[name]).alias(name)
                for name in config_cols
            ),
        )
    )
