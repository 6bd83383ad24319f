"""Tests that lifecycle jobs match reference SQL on dirty data, except for generated IDs and times."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from foreline.plans.project import utc_now
from foreline.queries import lifecycle
from foreline.queries.expected import expected_sql
from foreline.sources import schemas
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def expected(messy_dir):
    """Return a SQL runner that expands each ``{name}`` to that query's reference SQL."""
    query_names = ("forecast_predict", "train_all_models", "actuals_long", "input_ends")
    subqueries = {name: f"({expected_sql(name)})" for name in query_names}
    return lambda sql: run_sql(sql.format(**subqueries), messy_dir)[1]


@pytest.mark.parametrize(
    "query, models",
    [(lifecycle.training_log, "%"), (lifecycle.train_model, "clinic_visits")],
)
def test_training_records_match_sql(spark, messy_dir, expected, query, models):
    trainings_df = query(spark, messy_dir)
    sql = f"""
        SELECT model_name, 'metrics.outlook.' || model_name, 'ACTIVE', 'SEASONAL_TREND_OLS',
            input_ref, COLUMNS('_colname'), COLUMNS('training_'),
            'svc_forecast', 'metrics', 'outlook'
        FROM {{train_all_models}} NATURAL JOIN forecast_registry WHERE model_name LIKE '{models}'"""
    assert trainings_df.columns == schemas.TRAININGS.names
    assert_same_rows(trainings_df.drop("training_timestamp"), expected(sql))
    assert (
        timedelta(0)
        < utc_now() - trainings_df.first().training_timestamp
        < timedelta(minutes=10)
    )


def test_run_appends_expected_predictions(spark, messy_dir, expected):
    appended_df = lifecycle.forecast_execute(spark, messy_dir)
    sql = """
        SELECT md5('run-0001-' || series || '-' || forecast_date), 'run-0001', model_name, series,
            forecast_date, horizon_periods, yhat
        FROM {forecast_predict} WHERE model_name = 'clinic_visits'"""
    point_forecasts_df = appended_df.select(
        *appended_df.columns[:6], F.col("yhat").cast("double")
    )
    assert_same_rows(point_forecasts_df, expected(sql))
    for lower, yhat, upper in appended_df.select(
        "yhat_lower", "yhat", "yhat_upper"
    ).collect():
        assert lower is upper is None or lower <= yhat <= upper


def test_each_model_uses_its_configured_horizon_and_grain(spark, messy_dir, expected):
    runs = lifecycle.forecast_execute_all(spark, messy_dir).collect()
    sql = """
        SELECT model_name, training_end_date, forecast_periods, time_grain, 'forecast_output',
            'completed', forecast_periods * series_trained, NULL, 'svc_forecast'
        FROM {train_all_models} NATURAL JOIN forecast_registry"""
    assert_same_rows(
        [(row.model_name, *row[3:9], *row[11:]) for row in runs], expected(sql)
    )
    assert len({row.forecast_run_id for row in runs}) == len(runs)
    assert all(
        row.start_timestamp <= row.end_timestamp == row.run_timestamp for row in runs
    )


def test_horizon_override_extends_default_forecast(spark, messy_dir, expected):
    rows = lifecycle.forecast_horizon_override(spark, messy_dir).collect()
    sql = """
        SELECT series, horizon_periods, forecast_date, yhat
        FROM {forecast_predict} WHERE model_name = 'plan_members'"""
    expected_first_year = expected(sql)
    for run_id, years in (("run-default", 1), ("run-long", 2)):
        run_rows = [row for row in rows if row.forecast_run_id == run_id]
        assert len(run_rows) == years * len(expected_first_year)
        logged_counts = {
            (row.forecasting_periods, row.rows_inserted) for row in run_rows
        }
        assert logged_counts == {(12 * years, len(run_rows))}
        assert_same_rows(
            [(*row[1:4], row.yhat) for row in run_rows if row.horizon_periods <= 12],
            expected_first_year,
        )


def test_failed_run_and_later_completed_run_are_both_logged(spark, messy_dir, expected):
    failed_run, completed_run = sorted(
        lifecycle.run_log_failure(spark, messy_dir).collect()
    )
    ((cutoff, row_count),) = expected(
        "SELECT training_end_date, 2 * series_trained FROM {train_all_models}"
        " WHERE model_name = 'center_members'"
    )
    assert failed_run[:8] == (
        "run-1",
        "center_members",
        "failed",
        cutoff,
        2,
        "yearly",
        0,
        0,
    )
    assert failed_run.error_message
    assert completed_run == (
        "run-2",
        "center_members",
        "completed",
        cutoff,
        2,
        "yearly",
        row_count,
        row_count,
        None,
    )


def test_cutoff_can_use_latest_fact_date(spark, messy_dir, expected):
    cutoffs_df = lifecycle.run_log(spark, messy_dir).select("data_as_of_month")
    assert_same_rows(
        cutoffs_df, expected("SELECT max(visit_date) FROM fact_high_utilizer")
    )


def test_end_to_end(spark, messy_dir, expected):
    sql = """
        SELECT model_name, series, period, false, value, NULL, NULL FROM {actuals_long}
        UNION ALL
        SELECT model_name, lower(series), forecast_date, true, NULL, yhat, input_end
        FROM {forecast_predict} JOIN {input_ends} USING (model_name)
        WHERE forecast_date > input_end"""
    result_df = lifecycle.forecast_end_to_end(spark, messy_dir)
    assert_same_rows(result_df.drop("yhat_lower", "yhat_upper"), expected(sql))
