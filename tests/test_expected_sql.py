"""Tests that query results match their reference SQL."""

from __future__ import annotations

import pytest

from foreline.queries import (
    clinics,
    forecasts,
    inputs,
    lifecycle,
    monitoring,
    quality,
    reports,
    streams,
)
from foreline.queries.expected import expected_sql
from tests.support import assert_matches_sql, sample_data_dir

CORE_QUERIES = [
    inputs.members_by_plan,
    inputs.care_gaps_by_center,
    inputs.utilization_by_center,
    inputs.care_gap_mart,
    forecasts.forecast_predict,
    reports.forecast_latest,
    reports.actual_plus_forecast,
    reports.center_dashboard,
    monitoring.run_summary,
    monitoring.run_health,
]

ORDERED_QUERIES = [
    lifecycle.forecast_shape,
    reports.current_run_timeline,
    reports.forecast_revisions,
    reports.calibrated_intervals,
    monitoring.run_volume_anomalies,
    monitoring.slow_runs,
    monitoring.failure_streaks,
    monitoring.training_size_changes,
    monitoring.run_training_lineage,
]

OTHER_QUERIES = [
    inputs.actuals_long,
    inputs.training_scope,
    inputs.sufficient_history,
    inputs.fact_exclusion_audit,
    inputs.late_fact_restatements,
    inputs.care_gap_forward_fill,
    lifecycle.project_build,
    lifecycle.train_all_models,
    lifecycle.raw_forecast_load,
    lifecycle.raw_forecast_rejects,
    lifecycle.run_log_upsert,
    forecasts.forecast_fit,
    forecasts.forecast_intervals,
    forecasts.forecast_grains,
    forecasts.rolling_backtest,
    reports.forecast_history,
    reports.forecast_after_actuals,
    reports.forecast_after_series_actuals,
    reports.series_without_forecast,
    reports.annual_outlook,
    reports.forecast_area_rollup,
    reports.forecast_accuracy,
    reports.actuals_outside_interval,
    monitoring.run_coverage,
    monitoring.orphan_predictions,
    monitoring.silent_models,
    monitoring.retraining_due,
    monitoring.registry_lookup,
    monitoring.registry_enabled,
    quality.check_history_tables,
    quality.check_training_inputs,
    quality.check_report_views,
    quality.check_verdicts,
    quality.check_not_null,
    quality.check_unique,
    quality.check_accepted_values,
    quality.check_expression,
    quality.forecast_keys,
    clinics.series_gap_fill,
    clinics.seasonal_naive_forecast,
    clinics.best_method_per_series,
    clinics.intermittent_forecast,
    clinics.level_shift_detection,
    streams.stream_members_by_plan,
    streams.stream_care_gaps_by_center,
    streams.stream_run_health,
    streams.stream_run_status,
    streams.stream_forecast_latest,
    streams.stream_interval_alerts,
]


def check_query_against_sql(spark, data_dir):
    def check(query):
        sql = expected_sql(query.__name__.removeprefix("stream_"))
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    return check


@pytest.mark.parametrize("query", CORE_QUERIES)
def test_query_matches_sql_on_sample_data(spark, all_at_once):
    all_at_once(check_query_against_sql(spark, sample_data_dir("sf0.001")))
