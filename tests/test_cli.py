"""End-to-end CLI tests, from an empty store to an exported report."""

from __future__ import annotations

import re
from dataclasses import asdict

import pytest

from foreline.cli import main
from foreline.sources import schemas
from tests.support import (
    add_parquet_file,
    make_timestamp,
    make_clinic_rows,
    month,
    prediction_row,
    run_row,
)


@pytest.fixture
def foreline(spark, tmp_path, data_dir):
    add_parquet_file(data_dir, "clinic_monthly", make_clinic_rows("North", range(12)))
    path_args = ["--store", str(tmp_path / "store"), "--data", str(data_dir)]
    return lambda *args: main([*path_args, *map(str, args)])


def test_full_workflow_with_single_input_table(
    spark, foreline, tmp_path, data_dir, capsys
):
    registry_path = tmp_path / "registry.csv"
    row = "visits,clinic_monthly,clinic,report_month,visit_count,2,monthly,true"
    registry_path.write_text(f"{','.join(schemas.REGISTRY.names)}\n{row}\n")

    assert foreline("build", "--registry", registry_path) == 0
    assert foreline("train") == 0
    assert foreline("forecast", "visits", "--periods", 5) == 0
    assert foreline("export", "actual_plus_forecast", tmp_path / "report") == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 12 + 5
    assert foreline("check") == 0

    add_parquet_file(
        data_dir,
        "run_status_feed",
        [run_row("odd", forecasting_periods=1, rows_inserted=-1)],
    )
    assert foreline("load-statuses", data_dir / "run_status_feed.parquet") == 0
    assert foreline("check") == 1
    stdout = capsys.readouterr().out.replace(" ", "")
    failed_checks = re.findall(
        r"^\|(\w+)\|(\w+)\|(\w+)\|([1-9]\d*)\|$", stdout, re.MULTILINE
    )
    assert failed_checks == [("forecast_run", "rows_inserted", "expression", "1")]


def test_care_gap_cutoff_is_configurable(spark, foreline, tmp_path, data_dir):
    add_parquet_file(data_dir, "dim_fqhc", [])
    add_parquet_file(data_dir, "fact_high_utilizer", [])
    care_gaps = [{"gap_date": month(t), "dim_member_key": 1} for t in (70, 71, 72)]
    add_parquet_file(data_dir, "fact_care_gaps", care_gaps)
    output_path = str(tmp_path / "mart")

    assert (
        foreline("--care-gap-cutoff", month(72), "export", "care_gap_mart", output_path)
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2


def test_load_predictions_appends_new_runs_to_adopted_history(
    foreline, project, data_dir
):
    add_parquet_file(data_dir, "forecast_output", [prediction_row("old")])
    raw_row = {
        "model_name": "m",
        "series": "a",
        "ts": make_timestamp(0),
        "forecast": 1.0,
    }
    add_parquet_file(
        data_dir,
        "forecast_raw",
        [raw_row | {"forecast_run_id": run_id} for run_id in ("old", "new")],
    )

    assert foreline("adopt", "forecast_output") == 0
    assert foreline("load-predictions", data_dir / "forecast_raw.parquet") == 0
    assert foreline("tidy") == 0
    predictions = project.store.predictions.read().collect()
    assert sorted(row.forecast_run_id for row in predictions) == ["new", "old"]


def test_refresh_runs_valid_models_and_reports_failures(
    foreline, project, data_dir, capsys
):
    missing_input_model = asdict(project.registry().lookup("visits")) | {
        "model_name": "Lost",
        "input_ref": "gone",
    }
    add_parquet_file(data_dir, "forecast_registry", [missing_input_model])

    assert foreline("refresh-due", "--method", "pooled") == 1
    assert "These models failed: Lost" in capsys.readouterr().err
    assert foreline("backfill", "visits", "2020-11", "2020-12", "--prefix", "old-") == 0
    assert project.store.runs.read().filter("status = 'completed'").count() == 3


def test_error_prints_message_and_returns_nonzero_exit_code(foreline, project, capsys):
    assert foreline("train", "retired") == 1
    assert "'retired' is disabled" in capsys.readouterr().err
