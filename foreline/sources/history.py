"""Prediction history storage, laid out for partition pruning when reading selected runs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foreline.functions.joins import salted_join
from foreline.sources import published, schemas
from foreline.sources.literals import create_local_dataframe
from foreline.sources.stored_table import StoredTable

_PARTITION_COL = "part"
_RUN_ID_COL = "forecast_run_id"
_RUN_SUMMARIES_KEY = "outlines"
_RUN_SUMMARY_SCHEMA = schemas.schema_of(
    model_name=schemas.TEXT, forecast_run_id=schemas.TEXT, count=schemas.BIGINT
)


def _summarize_runs(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("model_name", _RUN_ID_COL).count()


class PredictionHistory(StoredTable):
    """A partitioned predictions table that stores a run summary for each partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, schemas.PREDICTIONS)

    def outline(self) -> DataFrame:
        """Return the prediction ``count`` per ``model_name``, ``forecast_run_id`` and ``part``.

        Only attached folders are always scanned, since they have no stored summary or ``part``.
        """
        return self._outline_of(self._folders())

    def appended_rows(self, run_ids: Sequence[str]) -> dict[str, int]:
        """Count the appended predictions per run for a small set of run IDs."""
        counts = Counter()
        for row in (
            self.outline()
            .dropna(subset=_PARTITION_COL)
            .filter(F.col(_RUN_ID_COL).isin(*run_ids))
            .collect()
        ):
            counts[row[_RUN_ID_COL]] += row["count"]
        return counts

    def of_runs(self, select_runs: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Join the predictions to the runs that ``select_runs`` returns from the run summary.

        The result is a single lazy plan in which Spark prunes partitions with no selected runs.
        """
        folders = self._folders()
        summary = self._outline_of(folders)
        runs = select_runs(summary)
        partitions = (
            summary.dropna(subset=_PARTITION_COL)
            .join(runs, _RUN_ID_COL, "semi")
            .agg(F.collect_set(_PARTITION_COL))
        )
        partition_filter = F.isnull(_PARTITION_COL) | F.array_contains(
            partitions.scalar(), F.col(_PARTITION_COL)
        )
        predictions = (
            self._rows_of(folders).filter(partition_filter).drop(_PARTITION_COL)
        )
        row_counts = summary.groupBy(_RUN_ID_COL).agg(F.sum("count").alias("count"))
        return salted_join(
            predictions, runs, _RUN_ID_COL, row_counts, ["series", "forecast_date"]
        )

    def publish(self) -> None:
        """Publish the table, plus partitioned and run summary views for pruning in SQL."""
        super().publish()
        folders = self._folders()
        published.publish(self.spark, f"{self._name()}_by_part", self._rows_of(folders))
        published.publish(
            self.spark, f"{self._name()}_outline", self._outline_of(folders)
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or incomplete writes, including their run summaries."""
        unused = set(super().unused_folders()) - {f"{self.path}/{_RUN_SUMMARIES_KEY}"}
        return sorted(unused) + self._unused_in(f"{self.path}/{_RUN_SUMMARIES_KEY}")

    def _folders(self) -> list[str]:
        return list(self.manifest().parts.values())

    def _rows_of(self, folders: list[str]) -> DataFrame:
        return self._by_part(self.path, self.schema, lambda df: df, folders)

    def _outline_of(self, folders: list[str]) -> DataFrame:
        return self._by_part(
            f"{self.path}/{_RUN_SUMMARIES_KEY}",
            _RUN_SUMMARY_SCHEMA,
            _summarize_runs,
            folders,
        )

    def _by_part(
        self,
        base_path: str,
        schema: StructType,
        transform_attached: Callable[[DataFrame], DataFrame],
        folders: list[str],
    ) -> DataFrame:
        partitioned_schema = StructType(
            [*schema, StructField(_PARTITION_COL, schemas.TEXT)]
        )
        paths = [
            f"{base_path}/{folder}"
            for folder in folders
            if folder.startswith(f"{_PARTITION_COL}=")
        ]
        reader = self.spark.read.schema(partitioned_schema).option(
            "basePath", base_path
        )
        attached_dfs = (
            transform_attached(self.scan([folder])).withColumn(
                _PARTITION_COL, F.lit(None)
            )
            for folder in folders
            if not folder.startswith(f"{_PARTITION_COL}=")
        )
        partitioned_df = (
            reader.parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], partitioned_schema)
        )
        return reduce(DataFrame.union, attached_dfs, partitioned_df)

    def _merged(self, df: DataFrame) -> DataFrame:
        return super()._merged(df).sortWithinPartitions(_RUN_ID_COL)

    def _write(self, df: DataFrame) -> str:
        folder = f"{_PARTITION_COL}={uuid4().hex}"
        df.select(*self._columns()).write.parquet(f"{self.path}/{folder}")
        _summarize_runs(self.scan([folder])).write.parquet(
            f"{self.path}/{_RUN_SUMMARIES_KEY}/{folder}"
        )
        return folder
