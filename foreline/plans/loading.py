"""Ingest data from external systems: the registry, raw predictions and status reports.

Every load is idempotent, so retries and accidental reruns do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from foreline.operators import run_log, shaping
from foreline.sources import registry
from foreline.sources.store import ForecastStore


def load_registry(store: ForecastStore, df: DataFrame) -> DataFrame:
    """Overwrite the stored registry, and return it with validation errors in ``problem``."""
    store.registry.replace(df)
    return registry.validate(store.registry.read())


def load_raw_predictions(store: ForecastStore, raw_df: DataFrame) -> DataFrame:
    """Append the runs not yet in the forecast history, and return the appended rows.

    Invalid rows are first written to ``store.rejects`` with a rejection reason.
    """
    new_df = shaping.filter_new_runs(raw_df, store.predictions.outline())
    store.rejects.append(
        shaping.get_rejected_rows(new_df).subtract(store.rejects.read())
    )
    return store.predictions.append(shaping.clean_raw_predictions(new_df))


def load_status_reports(store: ForecastStore, reports: DataFrame) -> DataFrame:
    """Upsert status reports into the run log in a single commit, and return the full log."""
    store.runs.rewrite(lambda runs: run_log.merge_status_reports(runs, reports))
    return store.runs.read()
