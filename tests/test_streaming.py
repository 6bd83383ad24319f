"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foreline.plans.views import model_forecast, open_catalog
from foreline.queries import streams
from foreline.queries.expected import expected_sql
from foreline.sources.schemas import SOURCE_TABLES
from foreline.streaming.forecasts import live_interval_alerts, live_latest_forecast
from foreline.streaming.live_table import read_parquet_stream
from foreline.streaming.runs import live_run_health, live_run_status
from foreline.streaming.series import live_care_gaps_by_center, live_members_by_plan
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    make_clinic_rows,
    make_source_df,
    prediction_row,
    run_row,
    stop_at,
    written_plans,
)

# Maps each expected batch result to (streaming job, streaming tables, static tables).
JOBS = {
    "members_by_plan": (live_members_by_plan, ["fact_care_gap_ff"], []),
    "care_gaps_by_center": (live_care_gaps_by_center, ["fact_care_gaps"], ["dim_fqhc"]),
    "run_health": (live_run_health, ["forecast_run"], []),
    "run_status": (live_run_status, ["run_status_feed"], []),
    "forecast_latest": (live_latest_forecast, ["forecast_output", "forecast_run"], []),
    "interval_alerts": (live_interval_alerts, ["clinic_monthly"], ["clinic_forecast"]),
}


@pytest.fixture
def arrivals(spark, data_dir):
    def read_stream(table):
        (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        return read_parquet_stream(
            spark, str(data_dir / f"{table}.parquet"), SOURCE_TABLES[table]
        )

    return read_stream


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_resumes_from_saved_state(
    spark, messy_dir, data_dir, arrivals, path, name
):
    job, streaming_tables, static_tables = JOBS[name]
    catalog = open_catalog(spark, messy_dir)
    catalog.define(
        "clinic_forecast", lambda catalog: model_forecast(catalog, "clinic_visits")
    )

    for batch_index in range(2):
        for table in streaming_tables:
            rows = pq.read_table(f"{messy_dir}/{table}.parquet")
            add_parquet_file(
                data_dir, table, rows.take(list(range(batch_index, len(rows), 2)))
            )
        result_df = job(
            *map(arrivals, streaming_tables), *map(catalog.table, static_tables), path
        ).catch_up()

    assert_matches_sql(result_df, expected_sql(name), messy_dir)


@pytest.mark.parametrize(
    "query", [streams.stream_care_gaps_by_center, streams.stream_interval_alerts]
)
def test_stream_static_join_matches_batch_without_broadcast(
    spark, configure, messy_dir, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sql = expected_sql(query.__name__.removeprefix("stream_"))
    assert_matches_sql(query(spark, messy_dir), sql, messy_dir)


@pytest.mark.parametrize("after_commit", [False, True])
def test_micro_batch_replay_is_idempotent(data_dir, arrivals, path, after_commit):
    def ingest_and_count_members(*member_keys):
        add_parquet_file(
            data_dir,
            "fact_care_gap_ff",
            [{"dim_member_key": key} for key in member_keys],
        )
        (row,) = (
            live_members_by_plan(arrivals("fact_care_gap_ff"), path)
            .catch_up()
            .collect()
        )
        return row.member_count

    assert ingest_and_count_members(1, 1, None) == 1
    with stop_at("table", after_commit):
        ingest_and_count_members(1, 2)
    assert ingest_and_count_members(2, 3, None) == 3


def test_table_restored_without_checkpoint_is_rejected(
    data_dir, arrivals, tmp_path, path
):
    for run_id in ("a", "b"):
        add_parquet_file(data_dir, "forecast_run", [run_row(run_id)])
        live_run_health(arrivals("forecast_run"), path).catch_up()
    shutil.copytree(f"{path}/table", tmp_path / "restored" / "table")

    with pytest.raises(
        StreamingQueryException, match="ahead of the stream's checkpoint"
    ):
        live_run_health(arrivals("forecast_run"), str(tmp_path / "restored")).catch_up()


def test_file_with_old_modification_time_is_processed(data_dir, arrivals, path):
    source_dir = data_dir / "forecast_run.parquet"
    add_parquet_file(data_dir, "forecast_run", [run_row("a")])
    live_run_health(arrivals("forecast_run"), path).catch_up()
    processed_files = set(source_dir.iterdir())
    add_parquet_file(data_dir, "forecast_run", [run_row("b")])
    (late_file,) = set(source_dir.iterdir()) - processed_files
    os.utime(late_file, (10**9, 10**9))

    assert (
        live_run_health(arrivals("forecast_run"), path).catch_up().first().total_runs
        == 2
    )


def test_active_stream_detects_stuck_run(data_dir, arrivals, path):
    job = live_run_status(arrivals("run_status_feed"), path)
    query = job.follow("0 seconds")

    def ingest_and_get_statuses(*status_events):
        add_parquet_file(data_dir, "run_status_feed", status_events)
        query.processAllAvailable()
        return job.read().select("forecast_run_id", "status", "reports", "is_stuck")

    try:
        running_event = run_row("a", 9, status="running")
        assert_same_rows(
            ingest_and_get_statuses(running_event), [("a", "running", 1, False)]
        )
        updated_df = ingest_and_get_statuses(
            running_event, run_row("a", 8, status="pending"), run_row("b", 11)
        )
        assert_same_rows(
            updated_df, [("a", "running", 2, True), ("b", "completed", 1, False)]
        )
    finally:
        query.stop()


def test_latest_forecast_waits_for_run_log_and_recovers_from_interruptions(
    spark, data_dir, arrivals, path
):
    def ingest_and_get_forecast_ids(predictions=(), runs=()):
        add_parquet_file(data_dir, "forecast_output", predictions)
        add_parquet_file(data_dir, "forecast_run", runs)
        job = live_latest_forecast(
            arrivals("forecast_output"), arrivals("forecast_run"), path
        )
        return sorted(row.forecast_id for row in job.catch_up().collect())

    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_scratch_files = set(scratch_dir.rglob("*.parquet"))
    initial_predictions = [
        prediction_row("old"),
        prediction_row("new"),
        prediction_row("new"),
    ]
    assert ingest_and_get_forecast_ids(initial_predictions, [run_row("old", 9)]) == [
        "old-a-1"
    ]

    with stop_at("runs", after_commit=True):
        ingest_and_get_forecast_ids(
            [prediction_row("old", "late")], [run_row("new", 10)]
        )
    with stop_at("table", after_commit=True):
        ingest_and_get_forecast_ids([prediction_row("new", "b")])
    assert ingest_and_get_forecast_ids() == ["new-a-1", "new-a-1", "new-b-1"]

    old_forecast_ids = ["old-a-1", "old-elsewhere-1", "old-late-1"]
    forecast_ids = ingest_and_get_forecast_ids(
        [prediction_row("old", "elsewhere", model_name="another")]
    )
    assert forecast_ids == ["new-a-1", "new-a-1", "new-b-1", *old_forecast_ids]
    assert set(scratch_dir.rglob("*.parquet")) == initial_scratch_files


def test_small_batch_reads_only_affected_buckets(configure, data_dir, arrivals, path):
    def ingest_runs(run_ids, num_buckets):
        add_parquet_file(
            data_dir,
            "forecast_output",
            [prediction_row(run_id, model_name=run_id) for run_id in run_ids],
        )
        add_parquet_file(data_dir, "forecast_run", map(run_row, run_ids))
        input_streams = arrivals("forecast_output"), arrivals("forecast_run")
        return live_latest_forecast(*input_streams, path, num_buckets).catch_up()

    configure({"spark.sql.maxMetadataStringLength": "9000"})
    initial_files = ingest_runs([str(i) for i in range(40)], num_buckets=8).inputFiles()
    with written_plans() as plans:
        updated_df = ingest_runs(["new"], num_buckets=3)

    assert updated_df.count() == 41 and "".join(plans).count(f"{path}/table/") == 1
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in set(initial_files) & set(updated_df.inputFiles())
            }
        )
        == 7
    )


def test_alerts_keep_initial_forecast_bounds_after_restart(
    spark, data_dir, arrivals, path
):
    def ingest_and_get_alerts(visit_counts, upper_bound):
        bounds = {"yhat_lower": Decimal(0), "yhat_upper": Decimal(upper_bound)}
        forecast_df = make_source_df(
            spark, "forecast_output", [prediction_row("r", "oak", 0, **bounds)]
        )
        add_parquet_file(
            data_dir,
            "clinic_monthly",
            [make_clinic_rows("Oak", [n])[0] for n in visit_counts],
        )
        alerts_df = live_interval_alerts(
            arrivals("clinic_monthly"), forecast_df, path
        ).catch_up()
        return alerts_df.select("visit_count", "side")

    assert_same_rows(ingest_and_get_alerts([10, 11], upper_bound=10), [(11, "above")])
    assert_same_rows(
        ingest_and_get_alerts([11, 12], upper_bound=99), [(11, "above"), (12, "above")]
    )
