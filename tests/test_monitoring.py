"""Hand-computed cases for run reports, run alerts and forward-filled member care gaps."""

from __future__ import annotations

from datetime import timedelta

from foreline.operators import care_facts, run_alerts, run_log
from tests.support import (
    assert_same_rows,
    make_timestamp,
    make_source_df,
    month,
    run_row,
)


def test_run_summary_and_health_are_sorted_newest_first(spark):
    next_day = make_timestamp(0) + timedelta(days=1)
    run_rows = [
        run_row("morning", 8, model_name="a"),
        run_row("next b", model_name="b", run_timestamp=next_day + timedelta(hours=1)),
        run_row("noon", 12, model_name="c"),
        run_row("next a", model_name="a", run_timestamp=next_day),
    ]
    runs_df = make_source_df(spark, "forecast_run", run_rows).repartition(4)
    run_ids = [row.forecast_run_id for row in run_log.run_summary(runs_df).collect()]
    health_keys = [
        (row.run_date.day, row.model_name)
        for row in run_log.run_health(runs_df).collect()
    ]
    assert run_ids == ["next b", "next a", "noon", "morning"]
    assert health_keys == [(11, "a"), (11, "b"), (10, "a"), (10, "c")]


def test_only_completed_run_ends_failure_streak(spark):
    statuses = [
        "completed",
        "failed",
        "running",
        "failed",
        "completed",
        "Failed",
        "failed",
    ]
    run_rows = [
        run_row(str(n), n, status=s, error_message=f"e{n}")
        for n, s in enumerate(statuses)
    ]
    assert_same_rows(
        run_alerts.failure_streaks(make_source_df(spark, "forecast_run", run_rows)),
        [
            (
                "1",
                "m",
                2,
                make_timestamp(1),
                make_timestamp(3),
                "e3",
                make_timestamp(4),
            ),
            ("6", "m", 1, make_timestamp(6), make_timestamp(6), "e6", None),
        ],
    )


def test_slow_runs_exceed_three_times_median_runtime(spark):
    runtimes_by_model = {"m": [1, 2, 4, 6, 15, 16], "too few": [1, 1, 1, 50]}
    run_rows = [
        run_row(
            f"{model} {n}",
            model_name=model,
            end_timestamp=make_timestamp(0, 0, seconds),
        )
        for model, runtimes in runtimes_by_model.items()
        for n, seconds in enumerate(runtimes)
    ]
    run_rows.append(run_row("failed", status="failed", end_timestamp=make_timestamp(5)))
    slow_runs_df = run_alerts.slow_runs(make_source_df(spark, "forecast_run", run_rows))
    assert slow_runs_df.collect() == [("m 5", "m", make_timestamp(9), 16, 5.0, 3.2)]


def test_volume_anomalies_use_median_of_up_to_five_previous_runs(spark):
    row_counts = [100, 900, 110, 50, None, 211, 55, 221]
    run_rows = [
        run_row(str(n), n, rows_inserted=count) for n, count in enumerate(row_counts)
    ]
    assert_same_rows(
        run_alerts.volume_anomalies(make_source_df(spark, "forecast_run", run_rows)),
        [
            ("3", "m", make_timestamp(3), 50, 110.0, "drop"),
            ("5", "m", make_timestamp(5), 211, 105.0, "jump"),
            ("7", "m", make_timestamp(7), 221, 110.0, "jump"),
        ],
    )


def test_member_center_is_forward_filled_until_next_record(spark):
    columns = (
        "dim_member_key",
        "gap_date",
        "dim_accountable_fqhc_key",
        "total_open_care_gaps",
    )
    records = [(7, month(58), 1, 9), (7, month(58, 20), 1, 3), (7, month(60), 2, None)]
    records += [(8, month(61), 2, 5), (8, month(62), 1, 6), (-1, month(59), 1, 4)]
    gaps_df = make_source_df(
        spark,
        "fact_care_gaps",
        [dict(zip(columns, r), loaded_at=make_timestamp(0)) for r in records],
    )
    assert_same_rows(
        care_facts.forward_fill_member_gaps(gaps_df),
        [
            (1, month(58), 1, 0, 3),
            (1, month(59), 1, 1, 3),
            (2, month(60), 1, 0, 0),
            (2, month(61), 2, 1, 5),
        ],
    )
