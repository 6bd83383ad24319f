"""Tests for build, train and forecast jobs against a store, including their failure modes."""

from __future__ import annotations

from dataclasses import asdict, replace
from hashlib import md5

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foreline import (
    ConfigurationError,
    Cutoff,
    ForecastFailed,
    Project,
    RunIdInUse,
    build,
    forecast,
    forecast_all,
    refresh_forecasts,
    train,
    train_all,
)
from foreline.plans.loading import load_registry
from foreline.sources import schemas
from foreline.sources.registry import models_to_dataframe
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_timestamp,
    make_clinic_rows,
    month,
    stop_at,
)


def replace_registry(project, *model_overrides):
    """Replace the registry with one variant of the ``Visits`` model per set of overrides."""
    base_model = project.registry().lookup("visits")
    models = [replace(base_model, **overrides) for overrides in model_overrides]
    load_registry(project.store, models_to_dataframe(project.spark, models))


def collect_predictions(project, run_id):
    rows = (
        project.store.predictions.read()
        .filter(f"forecast_run_id = '{run_id}'")
        .collect()
    )
    return {(row.series, row.forecast_date): float(row.yhat) for row in rows}


def get_current_run_ids(project):
    return [
        row.forecast_run_id
        for row in project.catalog.table("forecast_latest").collect()
    ]


def test_training_logs_full_input_but_fits_only_series_with_enough_history(
    project, data_dir
):
    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows(None, [1] * 12, first=-2)
    )
    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("Blank", [None] * 12, first=1)
    )
    (result,) = train(
        replace(project, clock=lambda: make_timestamp(8)), "VISITS"
    ).collect()

    (record,) = project.store.trainings.read().collect()
    assert record == result[:15]
    assert record[:4] == (
        "Visits",
        "metrics.outlook.Visits",
        make_timestamp(8),
        "ACTIVE",
    )
    assert record[5:9] == ("clinic_monthly", "CLINIC", "report_month", "visit_count")
    assert record[9:] == (59, month(-2), month(12), "tester", "metrics", "outlook")
    assert (result.series_total, result.series_trained) == (4, 2)


def test_runs_append_keyed_predictions_and_log_per_run_row_counts(project):
    train(project, "visits")
    model_manifest = project.store.models.manifest()
    fake_clock_project = replace(
        project, clock=iter([make_timestamp(1), make_timestamp(2)]).__next__
    )
    (first_run,) = forecast(fake_clock_project, "visits", run_id="r1").collect()
    (second_run,) = forecast(project, "visits", run_id="r2", periods=12).collect()

    assert first_run[:7] == (
        "r1",
        "Visits",
        make_timestamp(2),
        month(11),
        3,
        "monthly",
        "forecast_output",
    )
    assert first_run[7:] == (
        "completed",
        6,
        make_timestamp(1),
        make_timestamp(2),
        None,
        "tester",
    )
    assert (second_run.forecasting_periods, second_run.rows_inserted) == (12, 24)
    assert (
        collect_predictions(project, "r1").items()
        <= collect_predictions(project, "r2").items()
    )
    assert project.store.models.manifest() == model_manifest

    history_df = project.store.predictions.read()
    assert history_df.schema == schemas.PREDICTIONS
    key = md5(b"r1-North-2021-02-01").hexdigest()
    expected = (key, "r1", "Visits", "North", month(13), 2, 36, 36, 36)
    assert history_df.filter(history_df.forecast_id == key).collect() == [expected]


def test_stored_model_is_reused_until_retrained(spark, project, data_dir, tmp_path):
    train(project, "visits")
    forecast(project, "visits", run_id="a")
    original_predictions = collect_predictions(project, "a")

    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("New", [1, 1], first=11)
    )
    reopened_project = Project.open(spark, str(data_dir), str(tmp_path / "store"))
    with stop_at("models"):
        train(reopened_project, "visits")
    assert forecast(
        reopened_project, "visits", run_id="b"
    ).first().data_as_of_month == month(12)
    train(reopened_project, "visits")
    forecast(reopened_project, "visits", run_id="c")

    assert (
        collect_predictions(project, "a")
        == collect_predictions(project, "b")
        == original_predictions
    )
    assert {series for series, _ in collect_predictions(project, "c")} == {
        "North",
        "South",
        "New",
    }
    assert get_current_run_ids(project) == ["c"] * 9
    assert project.store.trainings.read().count() == 2


def test_interval_level_and_decimals_are_configurable_per_run(project, data_dir):
    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("Noisy", [3, 9, 4] * 4)
    )
    train(project, "visits")
    forecast(project, "visits", run_id="usual", periods=1)
    forecast(project, "visits", run_id="narrow", periods=1, level=0.5, decimals=0)

    noisy_df = project.store.predictions.read().filter("series = 'Noisy'")
    narrow, default = noisy_df.orderBy("forecast_run_id").collect()
    assert narrow.yhat == round(default.yhat) != default.yhat
    assert (
        default.yhat_lower + 1
        < narrow.yhat_lower
        < narrow.yhat_upper
        < default.yhat_upper - 1
    )


def test_cutoff_source_is_configurable(project, data_dir):
    train(project, "visits")
    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("North", [0], first=20)
    )
    add_parquet_file(data_dir, "nurse_line_daily", [{"call_date": month(30, day=17)}])
    cutoffs = {
        Cutoff("nurse_line_daily", "CALL_DATE"): month(30, day=17),
        Cutoff(of_training=True): month(11),
    }
    for cutoff, expected_date in cutoffs.items():
        assert (
            forecast(project, "visits", cutoff=cutoff).first().data_as_of_month
            == expected_date
        )


def test_failures_are_logged_and_raised_without_writing_predictions(
    project, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("x" * 900)

    with pytest.raises(ForecastFailed, match="not been trained"):
        forecast(project, "visits", run_id="untrained")
    train(project, "visits")
    with pytest.raises(ForecastFailed, match="at least 1"):
        forecast(project, "visits", run_id="no horizon", periods=0)
    monkeypatch.setattr(project.store.predictions, "append", raise_os_error)
    with pytest.raises(ForecastFailed) as exc_info:
        forecast(project, "visits", run_id="no disk")
    replace_registry(project, {"time_grain": "weekly"})
    with pytest.raises(ForecastFailed, match="retrain"):
        forecast(project, "visits", run_id="other grain")

    runs_by_id = {
        row.forecast_run_id: row for row in project.store.runs.read().collect()
    }
    outcomes = [
        (row.status, row.rows_inserted, row.data_as_of_month)
        for row in runs_by_id.values()
    ]
    assert outcomes == [("failed", 0, month(11))] * 4
    assert len(runs_by_id["no disk"].error_message) == 500
    assert isinstance(exc_info.value.__cause__, OSError)
    assert project.store.predictions.read().isEmpty()
    with pytest.raises(RunIdInUse):
        forecast(project, "visits", run_id="untrained")


def test_run_interrupted_before_log_commit_is_excluded_from_latest_forecast(project):
    train(project, "visits")
    with stop_at("forecast_run"):
        forecast(project, "visits", run_id="stopped")
    assert (
        len(collect_predictions(project, "stopped")) == 6
        and get_current_run_ids(project) == []
    )

    with pytest.raises(RunIdInUse):
        forecast(project, "visits", run_id="stopped")
    forecast(project, "visits", run_id="again")
    assert get_current_run_ids(project) == ["again"] * 6
    assert collect_predictions(project, "again") == collect_predictions(
        project, "stopped"
    )


@pytest.mark.parametrize("job", [train, forecast])
@pytest.mark.parametrize("name", ["retired", "nobody"])
def test_jobs_reject_disabled_or_unknown_models(project, job, name):
    with pytest.raises(ConfigurationError):
        job(project, name)
    assert not any(table.exists() for table in project.store.histories.values())


@pytest.mark.parametrize(
    "mistake", [{"time_grain": "hourly"}, {"target_colname": "typo"}]
)
def test_misconfigured_model_aborts_training_before_any_write(project, mistake):
    replace_registry(project, {}, {"model_name": "Broken", **mistake})
    with pytest.raises(ConfigurationError):
        train_all(project)
    assert not project.store.models.exists() and not project.store.trainings.exists()


def test_training_fails_on_dropped_column_and_succeeds_on_added_column(
    spark, project, data_dir, tmp_path
):
    build(project, model_name="visits")
    model_manifest = project.store.models.manifest()
    reports = pq.read_table(data_dir / "clinic_monthly.parquet").drop_columns(
        "visit_count"
    )
    reports = reports.append_column("calls", pa.array([3] * len(reports)))
    add_parquet_file(tmp_path / "later", "clinic_monthly", reports)
    reopened_project = Project.open(
        spark, str(tmp_path / "later"), str(tmp_path / "store")
    )

    for job in (
        train_all,
        lambda project: project.catalog.table("actual_plus_forecast"),
    ):
        with pytest.raises(ConfigurationError, match="no column 'visit_count'"):
            job(reopened_project)
    assert project.store.models.manifest() == model_manifest

    replace_registry(reopened_project, {"target_colname": "calls"})
    assert train(reopened_project, "visits").first().series_trained == 2


def test_rejects_fact_table_missing_required_column(project, data_dir):
    add_parquet_file(
        data_dir, "fact_care_gap_ff", pa.table({"vb_report_month": [month(0)]})
    )
    with pytest.raises(ConfigurationError, match="no column 'health_plan'"):
        project.catalog.table("members_by_plan")


def test_failing_models_do_not_block_other_models(project):
    project.catalog.define(
        "nothing", lambda catalog: catalog.table("clinic_monthly").limit(0)
    )
    quarterly_model = {
        "model_name": "Quarters",
        "time_grain": "quarterly",
        "forecast_periods": 2,
    }
    empty_input_model = {"model_name": "Empty", "input_ref": "nothing"}
    replace_registry(project, {}, quarterly_model, empty_input_model)
    counts_df = train_all(project).select(
        "model_name", "training_rows", "series_trained"
    )
    assert_same_rows(
        counts_df, [("Visits", 35, 2), ("Quarters", 35, 2), ("Empty", 0, 0)]
    )

    train(project, "visits")
    missing_input_model = {"model_name": "Lost", "input_ref": "gone"}
    replace_registry(
        project,
        {},
        quarterly_model,
        empty_input_model,
        {"model_name": "Late"},
        missing_input_model,
    )
    with pytest.raises(ForecastFailed, match="^Late: .*trained; Lost: .*'gone'$"):
        forecast_all(project)

    assert_same_rows(
        project.store.runs.read().select("model_name", "status", "rows_inserted"),
        [
            ("Visits", "completed", 6),
            ("Quarters", "completed", 4),
            ("Empty", "completed", 0),
            ("Late", "failed", 0),
            ("Lost", "failed", 0),
        ],
    )
    predictions = project.store.predictions.read().collect()
    assert len({row.forecast_id for row in predictions}) == 10
    assert {r.forecast_date for r in predictions if r.model_name == "Quarters"} == {
        month(12),
        month(15),
    }


def test_build_preserves_history_tables_and_publishes_live_views(
    spark, tmp_path, project, data_dir
):
    for table in (
        "fact_care_gap_ff",
        "fact_care_gaps",
        "fact_high_utilizer",
        "dim_fqhc",
    ):
        add_parquet_file(data_dir, table, [])
    build(project, model_name="visits")
    history_manifests = [table.manifest() for table in project.store.histories.values()]
    build(project, full_refresh=True)

    assert [
        table.manifest() for table in project.store.histories.values()
    ] == history_manifests
    assert (
        spark.sql("SELECT * FROM actual_plus_forecast WHERE is_forecast").count() == 6
    )

    add_parquet_file(
        data_dir, "fact_care_gap_ff", [{"health_plan": "Gold", "dim_member_key": 1}]
    )
    assert project.catalog.table("members_by_plan").collect() == [(None, "Gold", 1)]
    assert project.catalog.sql(
        "SELECT sum(member_count) FROM Members_By_Plan"
    ).first() == (1,)


def test_refresh_forecasts_returns_actuals_and_forecasts(project, data_dir):
    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("NORTH", [5] * 12, first=-2)
    )
    result_df = refresh_forecasts(project)

    assert result_df.filter("NOT is_forecast").count() == 47
    assert_same_rows(
        result_df.filter("is_forecast").select(
            "series", "period", "value", "data_as_of_month"
        ),
        [
            ("north", month(12), 5.0, month(11)),
            *(
                ("north", month(12 + step), 34.0 + 2 * step, month(11))
                for step in range(3)
            ),
            *(("south", month(12 + step), 7.0, month(11)) for step in range(3)),
        ],
    )


def test_model_names_differing_by_case_have_separate_predictions(
    project, data_dir, caplog
):
    referral_rows = [
        row | {"referral_count": 2} for row in make_clinic_rows("East", [1] * 12)
    ]
    add_parquet_file(data_dir, "clinic_monthly", referral_rows)
    uppercase_model = replace(project.registry().lookup("visits"), model_name="VISITS")
    add_parquet_file(
        data_dir,
        "forecast_registry",
        [asdict(uppercase_model) | {"target_colname": "referral_count"}],
    )
    counts_df = (
        refresh_forecasts(project).filter("is_forecast").groupBy("model_name").count()
    )

    assert dict(counts_df.collect()) == {"Visits": 9, "VISITS": 3}
    assert "duplicate_name" in caplog.text
