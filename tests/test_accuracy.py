"""Tests for joining predictions to actuals: join semantics and filtering before the shuffle."""

from __future__ import annotations

import re
from dataclasses import asdict
from decimal import Decimal

import pytest

from foreline import Model
from foreline.queries.expected import expected_sql
from foreline.queries.reports import actuals_outside_interval, forecast_accuracy
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_clinic_rows,
    executed_plan,
    prediction_row,
    run_row,
)

VISITS = Model("M", "clinic_monthly", "clinic", "report_month", "visit_count")
REFERRALS_MODEL = Model(
    "referrals", "clinic_monthly", "clinic", "report_month", "referral_count"
)
CALLS_MODEL = Model("calls", "nurse_line_daily", "line_id", "call_date", "call_count")

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


def make_prediction(run_id, series="a", t=1, **overrides):
    defaults = {"yhat": 2, "yhat_lower": 1, "yhat_upper": 3}
    return prediction_row(run_id, series, t, **(defaults | overrides))


@pytest.fixture
def tables(data_dir):
    """Return a writer for forecast history plus six months of ten visits each for clinic ``A``."""

    def write_tables(predictions, runs):
        for table in (
            "fact_care_gap_ff",
            "fact_care_gaps",
            "fact_high_utilizer",
            "dim_fqhc",
        ):
            add_parquet_file(data_dir, table, [])
        add_parquet_file(
            data_dir,
            "forecast_registry",
            map(asdict, [VISITS, REFERRALS_MODEL, CALLS_MODEL]),
        )
        add_parquet_file(data_dir, "clinic_monthly", make_clinic_rows("A", [10] * 6))
        add_parquet_file(data_dir, "nurse_line_daily", [{"line_id": 1}])
        add_parquet_file(data_dir, "forecast_output", predictions)
        add_parquet_file(data_dir, "forecast_run", runs)
        return str(data_dir)

    return write_tables


@pytest.fixture
def long_log(tables, configure):
    """Write a run log that is too large to broadcast and has one run of an enabled model."""
    configure(
        {BROADCAST_THRESHOLD_SETTING: "8k", "spark.sql.maxMetadataStringLength": "2000"}
    )
    trial_ids = [f"trial {i}" for i in range(20_000)]
    predictions = [
        make_prediction(trial_id, t=0, model_name=trial_id) for trial_id in trial_ids
    ]
    predictions += [make_prediction("run", t=t) for t in range(4, 9)]
    return tables(predictions, map(run_row, [*trial_ids, "run"]))


def assert_prefilters_before_shuffle(report_df):
    plan = executed_plan(report_df)
    assert not re.search(r"hashpartitioning\(forecast_run_id", plan)
    assert "GreaterThanOrEqual(report_month,2020-05-01)" in plan
    assert not re.search("referral_count|nurse_line_daily", plan)
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*forecast_date#\d+ <= input_end", plan
    )


def test_actuals_outside_interval_filters_before_shuffle(spark, long_log):
    outside_interval_df = actuals_outside_interval(spark, long_log)
    assert_prefilters_before_shuffle(outside_interval_df)
    assert_same_rows(
        outside_interval_df.select("forecast_id", "excess"),
        [("run-a-4", 7.0), ("run-a-5", 7.0)],
    )


def test_forecast_accuracy_filters_before_shuffle(spark, long_log):
    accuracy_df = forecast_accuracy(spark, long_log)
    assert_prefilters_before_shuffle(accuracy_df)
    assert_same_rows(accuracy_df, [("M", 1, 2, -8.0, 8.0, 8.0, 0.8, 0.0)])


@pytest.mark.parametrize("other", ["unregistered", None])
def test_run_is_current_if_latest_for_another_model(spark, tables, other):
    hour_by_run_id = {"superseded": 7, "shared": 8, "successor": 9, "own": 10}
    predictions = [
        make_prediction(run_id) for run_id in ("superseded", "shared", "own")
    ]
    predictions += [
        make_prediction(run_id, model_name="trial")
        for run_id in ("superseded", "successor")
    ]
    predictions.append(make_prediction("shared", model_name=other))
    input_dir = tables(predictions, (run_row(*run) for run in hour_by_run_id.items()))
    outside_interval_df = actuals_outside_interval(spark, input_dir).select(
        "forecast_id"
    )
    assert_same_rows(outside_interval_df, [("shared-a-1",), ("own-a-1",)])


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("report", [actuals_outside_interval, forecast_accuracy])
def test_join_matches_sql_with_nulls_and_duplicates(
    spark, configure, tables, data_dir, report, limit
):
    configure({BROADCAST_THRESHOLD_SETTING: limit})
    overrides = [
        {name: None} for name in make_prediction("run") if name != "forecast_id"
    ]
    overrides += [{}, {"series": "A"}, {"model_name": "M"}, {"horizon_periods": 2}]
    # These two bounds differ as decimals but are equal when cast to double.
    overrides += [{"yhat_lower": -(10**12) + Decimal(n).scaleb(-9)} for n in (0, 1)]
    predictions = [make_prediction("run") | override for override in overrides]
    predictions += [
        make_prediction(run_id, t=t)
        for run_id in ("run", "unlogged")
        for t in range(-1, 8)
    ]
    runs = [
        run_row("run"),
        run_row("run"),
        run_row("run", forecasting_periods=3),
        run_row(None),
    ]
    edge_case_rows = [
        *make_clinic_rows("a", [None, 20]),
        *make_clinic_rows(None, [5, 5]),
        {"clinic": "A"},
    ]
    add_parquet_file(data_dir, "clinic_monthly", edge_case_rows)
    input_dir = tables(predictions, runs)
    assert_matches_sql(
        report(spark, input_dir), expected_sql(report.__name__), input_dir
    )


@pytest.mark.parametrize(
    "predictions", [[], [make_prediction("run", forecast_date=None)]]
)
@pytest.mark.parametrize("report", [actuals_outside_interval, forecast_accuracy])
def test_report_is_empty_without_forecast_dates(spark, tables, report, predictions):
    assert report(spark, tables(predictions, [run_row("run")])).collect() == []
