"""Incrementally update the monthly hospital utilization table by merging each load of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreline.operators.care_series import (
    UTILIZATION_MEASURES,
    dated_visits,
    sum_measures,
    with_center_name,
)
from foreline.sources import schemas
from foreline.sources.stored_table import KeyedTable

_KEYS = ("visit_month", "fqhc")
_SUM_COLUMNS = (*UTILIZATION_MEASURES, "fact_rows")
_SCHEMA = schemas.schema_of(
    visit_month=schemas.DATE,
    fqhc=schemas.TEXT,
    **dict.fromkeys(UTILIZATION_MEASURES, schemas.BIGINT),
    fact_rows=schemas.BIGINT,
    last_loaded_at=schemas.TIMESTAMP,
)


class MonthlyUtilization:
    """Totals per month and center. Merging a load reads neither earlier facts nor existing totals."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, _SCHEMA, _KEYS, _SUM_COLUMNS, maxima=["last_loaded_at"]
        )

    def read(self) -> DataFrame:
        """Return the totals across all merged loads, with ``fact_rows`` and ``last_loaded_at``."""
        return self._table.read()

    def merge(self, load_id: str, visits: DataFrame, centers: DataFrame) -> bool:
        """Upsert one load, including late-arriving data. Return False if it was already merged.

        The load id is committed atomically with the totals, so each load is applied exactly once
        even if the job is interrupted.
        """
        load_marker = f"load {load_id}"
        if load_marker in self._table.manifest().notes:
            return False
        agg_exprs = [
            *sum_measures(_SUM_COLUMNS),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        totals_df = (
            dated_visits(visits)
            .withColumns({"fact_rows": F.lit(1), "last_loaded_at": F.col("loaded_at")})
            .groupBy("visit_month", "dim_fqhc_key")
            .agg(*agg_exprs)
        )
        enriched_df = with_center_name(totals_df, centers, "dim_fqhc_key", "fqhc")
        self._table.upsert(
            enriched_df.groupBy(*_KEYS).agg(*agg_exprs), notes={load_marker: True}
        )
        return True
