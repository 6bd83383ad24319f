"""Storage for the state that a forecasting project persists between jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.sources import schemas
from foreline.sources.definitions import ProjectDefinitions
from foreline.sources.history import PredictionHistory
from foreline.sources.registry import Model
from foreline.sources.stored_table import StoredTable

REGISTRY = "forecast_registry"
PREDICTIONS = "forecast_output"
RUNS = "forecast_run"
TRAININGS = "forecast_training"

DEFAULT_DATABASE = "metrics"
DEFAULT_SCHEMA = "outlook"


class ForecastStore:
    """Stores project definitions, the registry, fitted models and history tables under one root.

    Models are stored under ``<database>.<schema>.<model name>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = DEFAULT_DATABASE,
        schema: str = DEFAULT_SCHEMA,
    ) -> None:
        self.database = database
        self.schema = schema
        self.definitions = ProjectDefinitions(spark, root)
        self.registry = StoredTable(spark, f"{root}/{REGISTRY}", schemas.REGISTRY)
        self.predictions = PredictionHistory(spark, f"{root}/{PREDICTIONS}")
        self.runs = StoredTable(spark, f"{root}/{RUNS}", schemas.RUNS)
        self.trainings = StoredTable(spark, f"{root}/{TRAININGS}", schemas.TRAININGS)
        self.rejects = StoredTable(
            spark, f"{root}/forecast_rejects", schemas.REJECTED_PREDICTIONS
        )
        self.models = StoredTable(spark, f"{root}/models", schemas.MODEL_SERIES)
        self.histories = {
            PREDICTIONS: self.predictions,
            RUNS: self.runs,
            TRAININGS: self.trainings,
        }

    def tidy(self) -> list[str]:
        """Compact small recent appends in the history tables and return all unused folders."""
        for history in self.histories.values():
            history.compact()
        tables = (self.registry, self.models, self.rejects, *self.histories.values())
        return [folder for table in tables for folder in table.unused_folders()]

    def qualified_name(self, model: Model) -> str:
        """Return the fully qualified name that a model is stored under."""
        return f"{self.database}.{self.schema}.{model.model_name}"

    def save_models(
        self, models: Iterable[Model], series: DataFrame, method: str
    ) -> None:
        """Overwrite ``models`` with their rows in ``series``, leaving other models unchanged."""
        grains = {self.qualified_name(model): model.time_grain for model in models}
        methods = {f"method of {name}": method for name in grains}
        partition_key = F.concat_ws(
            ".", F.lit(self.database), F.lit(self.schema), "model_name"
        )
        null_cols = dict.fromkeys(
            {*self.models.schema.names} - {*series.columns}, F.lit(None)
        )
        self.models.replace_parts(
            series.withColumns(null_cols), partition_key, list(grains), grains | methods
        )

    def load_models(self, models: Iterable[Model]) -> DataFrame:
        """Load the stored series for ``models`` without scanning other models' files."""
        return self.models.read(map(self.qualified_name, set(models)))

    def input_ends(self, models: Iterable[Model]) -> DataFrame:
        """Return the data cutoff (``input_end``) of the last training run per ``model_name``."""
        max_input_end = F.max("input_end").alias("input_end")
        return self.load_models(models).groupBy("model_name").agg(max_input_end)

    def trained_grains(self, models: Iterable[Model]) -> dict[Model, str | None]:
        """Return the time grain each model was last trained at, or None if it is untrained."""
        metadata = self.models.manifest().notes
        return {model: metadata.get(self.qualified_name(model)) for model in models}

    def trained_methods(self, models: Iterable[Model]) -> dict[Model, str | None]:
        """Return each model's most recent training method, or None if it was not recorded."""
        metadata = self.models.manifest().notes
        return {
            model: metadata.get(f"method of {self.qualified_name(model)}")
            for model in models
        }
