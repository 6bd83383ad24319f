"""Published views match the catalog's views and stay up to date when queried through SQL."""

from __future__ import annotations

import re
import time
from dataclasses import asdict

import pytest

from foreline import Model, Project, build, follow_store, forecast, train
from foreline.plans.views import INPUT_VIEWS, REPORT_VIEWS
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_clinic_rows,
    executed_plan,
    make_source_df,
    month,
    prediction_row,
    run_row,
)

FACTS = ("fact_care_gap_ff", "fact_care_gaps", "fact_high_utilizer", "dim_fqhc")


@pytest.fixture(scope="module")
def messy_project(spark, messy_dir, tmp_path_factory):
    project = Project.open(
        spark.newSession(), messy_dir, str(tmp_path_factory.mktemp("store"))
    )
    project.adopt_history("forecast_output", "forecast_run")
    build(project, model_name="clinic_visits")
    return project


@pytest.mark.parametrize("query", [*INPUT_VIEWS, *REPORT_VIEWS])
def test_published_view_matches_catalog(messy_project, all_at_once):
    def assert_view_matches(name):
        published_df = messy_project.spark.table(name)
        catalog_df = messy_project.catalog.table(name)
        assert published_df.dtypes == catalog_df.dtypes
        assert_same_rows(published_df, catalog_df.collect())

    all_at_once(assert_view_matches)


def test_actual_plus_forecast_prunes_partitions_and_reuses_aggregates(messy_project):
    messy_project.spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = executed_plan(messy_project.spark.table("actual_plus_forecast"))
    assert plan.count("fact_care_gap_ff.parquet") == 1
    assert re.search(r"PartitionFilters: [^\]]*array_contains\(\w*Subquery", plan)


def test_date_only_view_queries_share_scans_and_prune_measure_columns(messy_project):
    messy_project.spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    date_cols = {
        "members_by_plan": "vb_report_month",
        "care_gaps_by_center": "gap_month",
        "utilization_by_center": "visit_month",
        "care_gap_mart": "report_month",
        "actual_plus_forecast": "period",
    }
    queries = (
        f"SELECT count(*), max({date_col}) FROM {view}"
        for view, date_col in date_cols.items()
    )
    plan = executed_plan(messy_project.spark.sql(" UNION ALL ".join(queries)))
    assert sorted(re.findall(r"/(fact_\w+)\.parquet", plan)) == sorted(FACTS[:3])
    assert not re.search(r"ReadSchema: .*(total_|_count)", plan)


def test_actual_plus_forecast_preserves_nulls_and_duplicates(spark, data_dir, tmp_path):
    members_model = Model(
        "m", "members_by_plan", "health_plan", "vb_report_month", "member_count"
    )
    empty_model = Model(
        "empty", "clinic_monthly", "clinic", "report_month", "visit_count"
    )
    add_parquet_file(
        data_dir,
        "forecast_registry",
        map(asdict, [members_model, members_model, empty_model]),
    )
    add_parquet_file(data_dir, "clinic_monthly", [])
    member = {"health_plan": "A", "vb_report_month": month(1), "dim_member_key": 1}
    add_parquet_file(data_dir, "fact_care_gap_ff", [member, member, {}])
    project = Project.open(spark.newSession(), str(data_dir), str(tmp_path / "store"))
    predictions = [
        prediction_row("run", t=t, yhat=yhat) for t, yhat in ((1, 5), (2, None), (3, 7))
    ]
    predictions.append(prediction_row("run", model_name="empty"))
    project.store.predictions.append(
        make_source_df(spark, "forecast_output", predictions)
    )
    project.store.runs.append(make_source_df(spark, "forecast_run", [run_row("run")]))
    build(project)

    result_df = project.spark.table("actual_plus_forecast")
    expected = [
        (None, None, 0.0),
        ("a", month(1), 1.0),
        ("a", month(2), None),
        ("a", month(3), 7.0),
    ]
    assert_same_rows(result_df.select("series", "period", "value"), expected * 2)
    assert_same_rows(
        result_df.select("series", "period"), [row[:2] for row in expected] * 2
    )


def test_new_facts_and_runs_are_visible_without_rebuild(
    spark, project, data_dir, tmp_path
):
    def fetch_rows(query):
        return [tuple(row) for row in spark.sql(query).collect()]

    for table in FACTS:
        add_parquet_file(data_dir, table, [])
    build(project)
    forecast_count_sql = "SELECT count(*) FROM actual_plus_forecast WHERE is_forecast"
    assert fetch_rows("SELECT * FROM members_by_plan") == [] and fetch_rows(
        forecast_count_sql
    ) == [(0,)]

    add_parquet_file(
        data_dir, "fact_care_gap_ff", [{"health_plan": "Gold", "dim_member_key": 1}]
    )
    reopened_project = Project.open(spark, str(data_dir), str(tmp_path / "store"))
    train(reopened_project, "visits")
    forecast(reopened_project, "visits", run_id="first")
    assert fetch_rows("SELECT * FROM members_by_plan") == [(None, "Gold", 1)]
    assert fetch_rows(forecast_count_sql) == [(6,)]

    forecast(reopened_project, "visits", run_id="second", periods=5)
    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("North", [1], first=12)
    )
    assert fetch_rows(forecast_count_sql) == [(8,)]
    assert fetch_rows("SELECT DISTINCT forecast_run_id FROM forecast_latest") == [
        ("second",)
    ]
    assert fetch_rows("SELECT forecast_run_id FROM run_summary") == [
        ("second",),
        ("first",),
    ]
    assert fetch_rows("SELECT count(*) FROM forecast_output") == [(16,)]


def test_follow_store_picks_up_runs_from_other_sessions(
    spark, project, data_dir, tmp_path
):
    build(project)
    writer_project = Project.open(
        spark.newSession(), str(data_dir), str(tmp_path / "store")
    )
    train(writer_project, "visits")
    forecast(writer_project, "visits")

    stop_event = follow_store(project, every_seconds=0.1)
    deadline = time.monotonic() + 60
    while spark.table("forecast_latest").isEmpty() and time.monotonic() < deadline:
        time.sleep(0.1)
    stop_event.set()
    assert spark.table("forecast_latest").count() == 6


def test_model_name_with_special_characters_can_be_published(spark, project, data_dir):
    name = "it's a \\ ${name} {too}"
    model = asdict(project.registry().lookup("visits")) | {"model_name": name}
    add_parquet_file(data_dir, "forecast_registry", [model])
    build(project, model_name=name)
    last_periods_df = spark.sql(
        "SELECT model_name, max(period) FROM actual_plus_forecast GROUP BY 1"
    )
    assert_same_rows(last_periods_df, [(name, month(14)), ("Visits", month(11))])


def test_view_from_another_project_is_not_treated_as_source(spark, project, tmp_path):
    build(project)
    assert not Project.open(spark, None, str(tmp_path / "other")).catalog.has_source(
        "forecast_run"
    )
