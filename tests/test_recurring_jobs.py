"""Tests for selective model retraining and historical monthly backfills."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from foreline import Model, backfill, forecast, refresh_due, train
from foreline.plans.loading import load_registry
from foreline.queries import lifecycle
from foreline.queries.expected import expected_sql
from foreline.sources.registry import models_to_dataframe
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_clinic_rows,
    month,
    run_sql,
    stop_at,
    written_plans,
)

OUTCOME_COLUMNS = (
    "model_name",
    "reason",
    "trained",
    "status",
    "data_as_of_month",
    "rows_inserted",
)


def test_refresh_retrains_only_due_models_and_isolates_failures(
    spark, project, data_dir
):
    def register_models(**overrides_by_model):
        models = [
            replace(base_model, model_name=name, **overrides)
            for name, overrides in overrides_by_model.items()
        ]
        load_registry(project.store, models_to_dataframe(spark, models))

    base_model = project.registry().lookup("visits")
    catalog = project.catalog
    first_year_df = catalog.table("clinic_monthly")
    for name in ("fixed", "lost"):
        catalog.define(name, lambda _: first_year_df)
    static_input = {"input_ref": "fixed"}
    failing_input = {"input_ref": "lost"}
    register_models(
        grows={}, rests=static_input, moved=static_input, lost=failing_input
    )
    train(project, "grows", method="pooled")
    first_refresh = refresh_due(project)
    assert not first_refresh.failures
    assert dict(first_refresh.outcomes.groupBy("reason").count().collect()) == {
        "current": 1,
        "never_trained": 3,
    }

    add_parquet_file(
        data_dir, "clinic_monthly", make_clinic_rows("New", [1, 1], first=11)
    )
    catalog.define(
        "lost", lambda _: first_year_df.filter(F.raise_error("unreadable").isNull())
    )
    changed_target = static_input | {"target_colname": "referral_count"}
    register_models(
        grows={},
        rests=static_input,
        moved=changed_target,
        lost=failing_input,
        odd={"time_grain": "hourly"},
    )
    second_refresh = refresh_due(project)

    assert_same_rows(
        second_refresh.outcomes.select(*OUTCOME_COLUMNS),
        [
            ("grows", "new_data", True, "completed", month(12), 9),
            ("rests", "current", False, "completed", month(11), 6),
            ("moved", "config_changed", True, "completed", month(11), 0),
            ("lost", "input_missing", False, "failed", None, 0),
            ("odd", "never_trained", False, "failed", month(12), 0),
        ],
    )
    assert (
        "unreadable" in second_refresh.failures["lost"]
        and "grain" in second_refresh.failures["odd"]
    )
    training_counts_df = (
        project.store.trainings.read().groupBy("model_name", "model_type").count()
    )
    assert {
        row.model_name: (row.model_type[:6], row["count"])
        for row in training_counts_df.collect()
    } == {
        "grows": ("POOLED", 2),
        "rests": ("SEASON", 1),
        "moved": ("SEASON", 2),
        "lost": ("SEASON", 1),
    }
    assert catalog.table("forecast_latest").filter("model_name = 'lost'").count() == 6


def test_backfill_excludes_late_arriving_facts_until_loaded(spark, project, data_dir):
    def make_visit_row(visit_month, visits, arrival_month):
        loaded_at = datetime.combine(month(arrival_month, day=28), datetime.min.time())
        fact = {
            "visit_date": month(visit_month),
            "dim_fqhc_key": 1,
            "total_ed_visits": visits,
        }
        return fact | {"loaded_at": loaded_at}

    add_parquet_file(data_dir, "dim_fqhc", [{"dim_fqhc_key": 1, "fqhc": "Oak"}])
    on_time_rows = [make_visit_row(t, 5, arrival_month=t) for t in range(20)]
    add_parquet_file(
        data_dir,
        "fact_high_utilizer",
        [*on_time_rows, make_visit_row(11, 99, arrival_month=13)],
    )
    model = Model(
        "ed", "utilization_by_center", "fqhc", "visit_month", "total_ed_visits", 1
    )
    load_registry(project.store, models_to_dataframe(spark, [model]))
    train(project, "ed")
    forecast(project, "ed", run_id="today")
    original_manifest = project.store.models.manifest()

    backfill(project, "ed", month(11), month(11))
    with stop_at("forecast_run"):
        backfill(project, "ED", month(10), month(13))
    runs_df = backfill(project, "ED", month(10), month(13, day=9))
    assert backfill(project, "ed", month(10), month(13)).isEmpty()

    assert_same_rows(
        runs_df.select("forecast_run_id", "data_as_of_month", "rows_inserted"),
        [(f"backfill-{month(t):%Y-%m}", month(t), int(t > 10)) for t in (10, 12, 13)],
    )
    backfilled_df = project.store.predictions.read().filter(
        "forecast_run_id != 'today'"
    )
    assert_same_rows(
        backfilled_df.select("forecast_date", F.col("yhat") == 5),
        [(month(12), True), (month(13), True), (month(14), False)],
    )
    assert project.catalog.table("forecast_latest").first().forecast_run_id == "today"
    assert project.store.models.manifest() == original_manifest


def test_backfilled_runs_match_point_in_time_least_squares(spark, messy_dir):
    rows = lifecycle.forecast_backfill(spark, messy_dir).collect()
    for t in (48, 53, 59):
        as_of_filter = (
            f"visit_date < DATE '{month(t + 1)}' AND loaded_at < DATE '{month(t + 1)}'"
        )
        sql = f"""
            WITH fact_high_utilizer AS (FROM main.fact_high_utilizer WHERE {as_of_filter})
            FROM ({expected_sql("forecast_predict")}) WHERE model_name = 'center_ed_visits'"""
        run_rows = [
            row for row in rows if row.forecast_run_id == f"backfill-{month(t):%Y-%m}"
        ]
        assert_same_rows([row[2:7] for row in run_rows], run_sql(sql, messy_dir)[1])
        assert {row.rows_inserted for row in run_rows} == {len(run_rows)}


def test_backfill_scans_input_in_a_separate_job_per_month(project, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with written_plans() as plans:
        runs_df = backfill(project, "visits", month(10), month(12))
    scan_counts = [plan.count("clinic_monthly.parquet") for plan in plans]
    assert [count for count in scan_counts if count] == [1, 1, 1]
    assert_same_rows(runs_df.select("rows_inserted"), [(0,), (6,), (6,)])
