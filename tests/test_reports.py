"""Unit tests for series aggregations, reports and data quality checks on small datasets."""

from __future__ import annotations

from dataclasses import asdict

from foreline import Model, forecast, train
from foreline.operators import care_series, checks, reports, run_log
from foreline.queries import inputs, lifecycle
from foreline.queries.reports import center_dashboard
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_timestamp,
    make_clinic_rows,
    make_source_df,
    month,
    prediction_row,
    run_row,
)


def test_distinct_member_count_is_exact_across_bigint_key_range(spark):
    keys = [*range(-130, 130), 2**32, 2**32 + 64, 2**63 - 1, -(2**63)]
    rows = [
        {"health_plan": "Gold", "dim_member_key": key} for key in [*keys, *keys, None]
    ]
    gaps_df = make_source_df(
        spark, "fact_care_gap_ff", [*rows, {"health_plan": "Empty"}]
    )
    expected = [(None, "Gold", len(keys)), (None, "Empty", 0)]
    assert_same_rows(care_series.members_by_plan(gaps_df), expected)


def test_care_gap_series_drop_unknown_members_but_not_unknown_centers(spark):
    valid_row = {
        "gap_date": month(0, 31),
        "dim_member_key": 5,
        "open_care_gaps_count": 2,
    }
    invalid_overrides = [{"dim_member_key": key} for key in (-1, None)]
    invalid_overrides += [{"gap_date": day} for day in (None, month(1))]
    gaps_df = make_source_df(
        spark,
        "fact_care_gaps",
        [
            valid_row,
            valid_row,
            *(valid_row | override for override in invalid_overrides),
        ],
    )
    series_df = care_series.care_gaps_by_center(
        gaps_df, make_source_df(spark, "dim_fqhc", []), before=month(1)
    )
    assert series_df.collect() == [(None, month(0), 1, None, None, 4, None)]


def test_latest_forecast_prioritizes_data_cutoff_over_run_time(spark):
    run_rows = [
        run_row("earlier", 9, data_as_of_month=month(1)),
        run_row("winner", 10, data_as_of_month=month(1), status="failed"),
        run_row("older data", 11, data_as_of_month=month(0)),
        run_row("no output", 12, data_as_of_month=month(2)),
        run_row("no cutoff", 13, data_as_of_month=None),
    ]
    prediction_rows = map(
        prediction_row, ["earlier", "winner", "older data", "no cutoff", "no log"]
    )
    tables = make_source_df(spark, "forecast_output", prediction_rows), make_source_df(
        spark, "forecast_run", run_rows
    )

    assert reports.latest_forecast(*tables).select("forecast_run_id").collect() == [
        ("winner",)
    ]
    assert_same_rows(
        reports.current_run_timeline(*tables).select(
            "forecast_run_id", "valid_from", "valid_to"
        ),
        [
            ("earlier", make_timestamp(9), make_timestamp(10)),
            ("winner", make_timestamp(10), None),
        ],
    )


def test_other_statuses_count_as_neither_success_nor_failure(spark):
    row_counts_by_status = {"completed": 24, "failed": 0, "running": 0}
    run_rows = [
        run_row(status, status=status, rows_inserted=n)
        for status, n in row_counts_by_status.items()
    ]
    (daily_summary,) = run_log.run_health(
        make_source_df(spark, "forecast_run", run_rows)
    ).collect()
    assert daily_summary[2:] == (3, 1, 1, 8.0, 24, 0)


def test_data_quality_checks_report_exact_failure_counts(spark):
    run_values = [
        ("a", "completed", 0),
        ("a", "bad", -1),
        (None, None, None),
        (None, "failed", 5),
    ]
    run_rows = [
        run_row(run_id, status=status, rows_inserted=n)
        for run_id, status, n in run_values
    ]
    runs_df = make_source_df(spark, "forecast_run", run_rows)
    quality_checks = [
        *checks.not_null("forecast_run_id"),
        checks.unique("forecast_run_id"),
        checks.accepted_values("status", "completed", "failed"),
        checks.expression("rows_inserted", lambda col: col >= 0),
    ]
    expected = {"not_null": 2, "unique": 1, "accepted_values": 1, "expression": 1}
    assert (
        dict(
            checks.count_failures(runs_df, quality_checks).drop("column_name").collect()
        )
        == expected
    )
    assert [
        r.failures
        for r in checks.count_failures(runs_df.limit(0), quality_checks).collect()
    ] == [0] * 4


def test_dashboard_is_empty_when_models_are_missing(
    spark, project, data_dir, messy_dir
):
    dashboard_df = center_dashboard(spark, str(data_dir))
    assert (
        dashboard_df.isEmpty()
        and dashboard_df.dtypes == center_dashboard(spark, messy_dir).dtypes
    )


def test_training_scope_is_independent_of_time_grain(spark, data_dir):
    model = Model(
        "m", "clinic_monthly", "clinic", "report_month", "visit_count", 1, "Monthly"
    )
    add_parquet_file(data_dir, "forecast_registry", [asdict(model)])
    add_parquet_file(data_dir, "clinic_monthly", make_clinic_rows("North", range(12)))
    assert inputs.training_scope(spark, str(data_dir)).count() == 12


def test_grand_total_is_returned_for_empty_fact_table(spark, data_dir):
    add_parquet_file(data_dir, "fact_care_gap_ff", [])
    totals_df = inputs.approx_members_by_plan(spark, str(data_dir))
    assert totals_df.collect() == [("all", None, None, 0, 0)]


def test_rejects_exclude_invalid_rows_from_already_stored_runs(spark, data_dir):
    add_parquet_file(data_dir, "forecast_output", [prediction_row("stored")])
    add_parquet_file(
        data_dir,
        "forecast_raw",
        [{"forecast_run_id": run_id} for run_id in ("stored", "new")],
    )
    rejects_df = lifecycle.raw_forecast_rejects(spark, str(data_dir))
    assert [row.forecast_run_id for row in rejects_df.collect()] == ["new"]
