"""Loads and merges are idempotent and can be retried after an interruption."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from foreline.plans.incremental import MonthlyUtilization
from foreline.plans.loading import load_raw_predictions, load_status_reports
from foreline.plans.views import read_tables
from foreline.queries.expected import expected_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    make_source_df,
    month,
    run_row,
    stop_at,
)


def raw_row(series, ts, forecast, upper_bound=None):
    forecast_values = {"forecast": forecast, "upper_bound": upper_bound}
    return {
        "forecast_run_id": "r",
        "model_name": "m",
        "series": series,
        "ts": ts,
        **forecast_values,
    }


@pytest.mark.parametrize("stopped_table", ["forecast_rejects", "forecast_output"])
def test_retried_load_writes_predictions_and_rejects_exactly_once(
    spark, project, stopped_table
):
    raw_rows = [
        raw_row('"North"', datetime(2020, 2, 1), 2.5, math.inf),
        raw_row('"North"', datetime(2020, 1, 1, 8), 0.1),
        raw_row("North", datetime(2020, 1, 1, 7), 0.43, 1.0),
        raw_row(None, make_timestamp(1), 1.0),
        raw_row("North", None, 1.0),
        *[
            raw_row("North", make_timestamp(1), math.nan)
            | {"forecast_run_id": "all bad"}
        ]
        * 2,
    ]
    raw_df = make_source_df(spark, "forecast_raw", raw_rows)
    store = project.store
    with stop_at(stopped_table):
        load_raw_predictions(store, raw_df)
    load_raw_predictions(store, raw_df)

    assert load_raw_predictions(store, raw_df).isEmpty()
    assert_same_rows(
        store.predictions.read().select(
            "forecast_date", "horizon_periods", "yhat", "yhat_upper"
        ),
        [(month(0), 1, Decimal("0.43"), 1), (month(1), 2, Decimal("2.5"), None)],
    )
    assert_same_rows(
        store.rejects.read().select("reason", "copies"),
        [("no_series", 1), ("no_time", 1), ("bad_forecast", 2)],
    )


def test_status_reports_are_upserted_into_run_log(spark, project):
    store = project.store
    existing_runs = [
        run_row("moves on", status="running"),
        run_row("outdated"),
        run_row("tied"),
    ]
    store.runs.append(make_source_df(spark, "forecast_run", existing_runs))
    rows_before = store.runs.read().collect()
    report_rows = [
        run_row("moves on", 9, status="failed"),
        run_row("outdated", 8, status="running"),
        run_row("tied", 9, status="failed"),
        run_row("new", 9, status="running"),
        run_row("new", 9, status="pending"),
    ]
    reports_df = make_source_df(spark, "run_status_feed", report_rows)
    reports_df = reports_df.select(*reversed(reports_df.columns))

    with stop_at("forecast_run"):
        load_status_reports(store, reports_df)
    assert_same_rows(store.runs.read(), rows_before)

    merged_rows = load_status_reports(store, reports_df).collect()
    unchanged = [("outdated", "completed"), ("tied", "completed")]
    assert_same_rows(
        [(row.forecast_run_id, row.status) for row in merged_rows],
        [("moves on", "failed"), ("new", "running"), *unchanged],
    )
    assert_same_rows(load_status_reports(store, reports_df), merged_rows)


def test_incremental_merges_match_full_recompute(spark, messy_dir, tmp_path):
    visits_df, centers_df = read_tables(
        spark, messy_dir, "fact_high_utilizer", "dim_fqhc"
    )
    batches = [
        visits_df.filter(F.pmod(F.hash("loaded_at"), F.lit(3)) == n) for n in range(3)
    ]
    path = str(tmp_path / "utilization")

    assert MonthlyUtilization(spark, path).merge("first", batches[0], centers_df)
    with stop_at("utilization"):
        MonthlyUtilization(spark, path).merge("second", batches[1], centers_df)
    table = MonthlyUtilization(spark, path)
    applied = [
        table.merge(*batch, centers_df)
        for batch in zip(("first", "second", "third"), batches)
    ]

    assert applied == [False, True, True]
    totals_df = table.read().drop("fact_rows", "last_loaded_at")
    assert_matches_sql(totals_df, expected_sql("utilization_by_center"), messy_dir)
    assert_same_rows(
        table.read().agg(F.sum("fact_rows"), F.max("last_loaded_at")),
        visits_df.dropna(subset="visit_date")
        .agg(F.count("*"), F.max("loaded_at"))
        .collect(),
    )
