"""Physical plan properties that determine whether queries scale to large, skewed tables."""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from foreline.operators import trend_season
from foreline.operators.ordered import HOT_KEY_ROWS_SETTING
from foreline.operators.reports import latest_forecast, logged_predictions
from foreline.plans.incremental import MonthlyUtilization
from foreline.plans.training import train
from foreline.plans.views import read_tables
from foreline.queries import (
    clinics,
    forecasts,
    inputs,
    lifecycle,
    monitoring,
    quality,
    reports,
)
from foreline.streaming.live_table import join_fixed
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_source_df,
    no_jobs,
    prediction_row,
    run_row,
    sample_data_dir,
    written_plans,
)

# Disable automatic broadcast joins and lower the thresholds so that the hot keys of the messy
# tables count as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
}


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "query",
    [
        inputs.care_gaps_by_center,
        inputs.training_scope,
        quality.check_unique,
        reports.forecast_history,
        reports.forecast_latest,
        reports.forecast_accuracy,
        reports.forecast_after_series_actuals,
        monitoring.slow_runs,
    ],
)
def test_unaggregated_joins_use_skew_join_optimization(
    spark, configure, messy_dir, all_at_once
):
    configure(LARGE_SCALE_SETTINGS)
    plan = all_at_once(lambda query: executed_plan(query(spark, messy_dir)))
    assert "skew=true" in plan
    assert not re.search("CartesianProduct|NestedLoop", plan)


def test_fact_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = executed_plan(inputs.care_gap_mart(spark, sample_data_dir("sf0.001")))
    (scan,) = (line for line in plan.splitlines() if "fact_care_gaps.parquet" in line)
    assert (
        "LessThan(gap_date,2025-03-01)" in scan
        and "Not(EqualTo(dim_member_key,-1))" in scan
    )
    assert "total_open_care_gaps" not in scan and "loaded_at" not in scan


def test_models_share_input_scan_and_avoid_python_udfs(spark):
    plan = executed_plan(forecasts.forecast_predict(spark, sample_data_dir("sf0.001")))
    assert plan.count("clinic_monthly.parquet") == 1
    assert not re.search("remark|Python|Pandas", plan)


def test_latest_input_period_lookup_prunes_measure_columns(spark):
    plan = executed_plan(
        reports.forecast_after_actuals(spark, sample_data_dir("sf0.001"))
    )
    assert set(re.findall(r"/fact_\w+\.parquet.*ReadSchema: struct<(.*)>", plan)) == {
        "vb_report_month:date",
        "gap_date:date,dim_member_key:bigint",
        "visit_date:date",
    }


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_SETTINGS])
def test_latest_forecast_is_lazy_and_prunes_superseded_partitions(
    spark, project, configure, settings
):
    configure(settings)
    store = project.store
    models = [str(i) for i in range(300)]
    for hour in (1, 2):
        predictions = (
            prediction_row(f"{model}/{hour}", model_name=model) for model in models
        )
        stored_df = store.predictions.append(
            make_source_df(spark, "forecast_output", predictions)
        )
        runs = (run_row(f"{model}/{hour}", hour) for model in models)
        store.runs.append(make_source_df(spark, "forecast_run", runs))
        # Corrupt the files of the superseded runs so the test fails if they are opened.
        for file in stored_df.inputFiles() if hour == 1 else ():
            Path(urlparse(file).path).write_text("not Parquet")

    with no_jobs(spark):
        latest_df = project.catalog.table("forecast_latest")
    run_ids = sorted(row.forecast_run_id for row in latest_df.collect())
    assert run_ids == sorted(f"{model}/2" for model in models)


@pytest.mark.parametrize(
    "query",
    [
        reports.actual_plus_forecast,
        forecasts.forecast_predict,
        lifecycle.forecast_end_to_end,
        quality.check_verdicts,
    ],
)
def test_query_scans_each_fact_table_once(spark, query):
    with written_plans() as plans:
        plans.append(executed_plan(query(spark, sample_data_dir("sf0.001"))))
    scans = re.findall(r"/(fact_\w+)\.parquet", "".join(plans))
    assert sorted(scans) == ["fact_care_gap_ff", "fact_care_gaps", "fact_high_utilizer"]


def test_incremental_merge_does_not_read_existing_aggregates(
    spark, messy_dir, tmp_path
):
    source_dfs = read_tables(spark, messy_dir, "fact_high_utilizer", "dim_fqhc")
    table = MonthlyUtilization(spark, str(tmp_path / "monthly_sums"))
    table.merge("first", *source_dfs)
    with written_plans() as plans:
        table.merge("second", *source_dfs)
    assert len(plans) == 1 and "monthly_sums" not in plans[0]


def test_stream_static_join_spreads_hot_key_across_tasks(spark, configure):
    configure(LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.enabled": "false"})
    join_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 50)
    events_df = spark.range(20_000, numPartitions=40).select(join_key.alias("id"))
    joined_df = join_fixed(
        events_df, spark.range(40).withColumn("known", F.lit(True)), ["id"], "left"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6000
    assert joined_df.filter("known").count() == events_df.filter("id < 40").count()


def test_predicting_from_a_stored_model_needs_no_shuffle(project):
    train(project, "visits")
    fitted_df = project.store.load_models(project.registry().enabled()).filter(
        "is_fitted"
    )
    assert "Exchange" not in executed_plan(trend_season.predict(fitted_df, 12))


@pytest.mark.parametrize(
    "query", [clinics.robust_trend_fit, clinics.smoothing_weight_search]
)
def test_arrow_udf_is_evaluated_once(spark, messy_dir, query):
    plan = executed_plan(query(spark, messy_dir))
    assert plan.count("ArrowEvalPython") == plan.count("run(") == 1


@pytest.fixture
def uneven_runs(spark):
    """Return skewed predictions and their run log.

    Includes a large run with duplicates and nulls, a small run and a run missing from the log.
    """
    large_run_rows = [
        prediction_row("large", str(n), t) for n in range(200) for t in range(3)
    ]
    edge_case_rows = [
        *large_run_rows[:5],
        prediction_row("large", None),
        prediction_row(None),
    ]
    other_rows = [
        prediction_row("small", model_name="n"),
        *[prediction_row("unlogged")] * 30,
    ]
    predictions_df = make_source_df(
        spark, "forecast_output", large_run_rows + edge_case_rows + other_rows
    )
    return predictions_df, make_source_df(
        spark, "forecast_run", map(run_row, ["large", "small", "empty"])
    )


def assert_join_spread_across_tasks(configure, build_report):
    expected = build_report().collect()
    configure(
        LARGE_SCALE_SETTINGS
        | {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS_SETTING: "20"}
    )
    rows = build_report().withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len(rows) == 607 and max(Counter(row.task for row in rows).values()) < 300


def test_latest_forecast_spreads_large_run_across_tasks(configure, uneven_runs):
    assert_join_spread_across_tasks(configure, lambda: latest_forecast(*uneven_runs))


def test_only_out_of_interval_rows_are_deduplicated(spark, messy_dir):
    plan = executed_plan(reports.actuals_outside_interval(spark, messy_dir))
    after_join, _, before_join = plan.partition("Join")
    dedup_pattern = re.compile(r"Aggregate\(keys?=\[[^\]]*forecast_id")
    assert dedup_pattern.search(after_join) and not dedup_pattern.search(before_join)


def test_forecast_history_spreads_large_run_across_tasks(configure, uneven_runs):
    assert_join_spread_across_tasks(configure, lambda: logged_predictions(*uneven_runs))


def test_large_stored_run_is_spread_across_tasks(project, configure, uneven_runs):
    predictions_df, runs_df = uneven_runs
    project.store.predictions.append(predictions_df)
    project.store.runs.append(runs_df)
    assert_join_spread_across_tasks(
        configure, lambda: project.catalog.table("forecast_latest")
    )
