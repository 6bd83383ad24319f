"""The pooled forecaster: accuracy on held-out periods, and behavior on awkward series."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from foreline import ConfigurationError, Model, Project, forecast_all, train, train_all
from foreline.functions.periods import MONTHLY
from foreline.operators import pooled
from foreline.plans.loading import load_registry
from foreline.queries import holdouts, lifecycle
from foreline.queries.expected import expected_sql
from foreline.sources.registry import models_to_dataframe
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    make_clinic_rows,
    month,
    run_sql,
    sample_data_dir,
    make_series_df,
)

# The most that each query's summed error may be, as a share of its baseline's.
ERROR_LIMITS = {
    holdouts.forecast_holdout: 0.65,
    holdouts.short_series_forecast: 0.95,
    holdouts.rate_forecast: 0.7,
    holdouts.pooled_forecast: 0.92,
    holdouts.daily_forecast_holdout: 0.9,
}

CLINIC_SQL_TEMPLATE = (
    "SELECT clinic, date_trunc('month', report_month)::DATE, {} FROM clinic_monthly"
)
RATES_SQL = (
    CLINIC_SQL_TEMPLATE.format("no_show_rate") + " WHERE no_show_rate BETWEEN 0 AND 1"
)
VISITS = CLINIC_SQL_TEMPLATE.format("visit_count")
CALLS = "FROM nurse_line_daily"
CENTERS_SQL = f"""
    SELECT fqhc, visit_month, total_ed_visits FROM ({expected_sql("utilization_by_center")})"""

# Each query's values, the start and length of its held-out span, and the season of its baseline.
HOLDOUT_SPECS = {
    holdouts.forecast_holdout: (VISITS, "2024-07-01", "1 YEAR", None),
    holdouts.short_series_forecast: (VISITS, "2024-07-01", "1 YEAR", None),
    holdouts.rate_forecast: (RATES_SQL, "2024-07-01", "1 YEAR", None),
    holdouts.pooled_forecast: (
        CENTERS_SQL,
        "2024-06-01",
        "1 YEAR",
        ("month", "1 YEAR"),
    ),
    holdouts.daily_forecast_holdout: (
        CALLS,
        "2025-06-05",
        "14 DAY",
        ("isodow", "7 DAY"),
    ),
}

# The time and the targets of each table that a held-out value can come from.
TARGET_OVERRIDES = {
    "clinic_monthly": (
        "report_month",
        "visit_count * 9 AS visit_count, 5e-1 AS no_show_rate",
    ),
    "fact_high_utilizer": ("visit_date", "total_ed_visits * 9 AS total_ed_visits"),
    "nurse_line_daily": ("call_date", "call_count * 9 AS call_count"),
}


def copy_with_modified_targets(source, folder, starts):
    """Copy a data folder, changing the targets of each table in ``starts`` from that day on."""
    for path in Path(source).glob("*.parquet"):
        rows = f"FROM {path.stem}"
        if path.stem in starts:
            day, changes = TARGET_OVERRIDES[path.stem]
            later = f"coalesce({day} >= '{starts[path.stem]}', false)"
            changed = f"SELECT * REPLACE ({changes}) {rows} WHERE {later}"
            rows += f" WHERE NOT {later} UNION ALL {changed}"
        columns, values = run_sql(rows, source)
        add_parquet_file(folder, path.stem, (dict(zip(columns, row)) for row in values))
    return str(folder)


@pytest.mark.parametrize("query", ERROR_LIMITS)
def test_held_out_accuracy(spark, all_at_once, query):
    rows = all_at_once(lambda each: each(spark, sample_data_dir("sf0.1")).toPandas())
    assert len(rows) >= 1000
    own, baseline = (
        (rows[name] - rows.actual).abs().sum() for name in ("yhat", "baseline")
    )
    assert own <= ERROR_LIMITS[query] * baseline
    if "yhat_lower" in rows:
        assert (
            0.85 <= rows.actual.between(rows.yhat_lower, rows.yhat_upper).mean() <= 0.99
        )


@pytest.mark.parametrize("query", ERROR_LIMITS)
def test_predictions_stay_in_range_on_messy_rows(spark, messy_dir, all_at_once, query):
    rows = all_at_once(lambda each: each(spark, messy_dir).toPandas())
    amounts = rows.filter(["yhat_lower", "yhat", "yhat_upper"]).to_numpy()
    assert len(rows) and np.isfinite(amounts).all()
    assert (np.diff(amounts, prepend=0) >= 0).all()
    assert query is not holdouts.rate_forecast or (amounts <= 1).all()


@pytest.mark.parametrize("query", HOLDOUT_SPECS)
def test_rows_actuals_and_baselines(spark, messy_dir, all_at_once, query):
    values, start, span, season = HOLDOUT_SPECS[query]
    slot, length = season or ("year", "0 DAY")
    is_short = query is holdouts.short_series_forecast
    sql = f"""
        WITH v AS (
            SELECT s, p, avg(y) AS y FROM ({values}) t (s, p, y) WHERE y IS NOT NULL GROUP BY ALL
        ), known AS (
            SELECT s, count(*) AS n, arg_max(y, p) AS latest FROM v WHERE p < '{start}' GROUP BY s
        ), ago AS (FROM v WHERE p < '{start}' AND p >= DATE '{start}' - INTERVAL {length})
        SELECT v.s, v.p, {"n," if is_short else ""} v.y, coalesce(ago.y, latest)
        FROM v JOIN known USING (s) LEFT JOIN ago ON ago.s = v.s AND {slot}(ago.p) = {slot}(v.p)
        WHERE (n < 12) = {is_short}
            AND v.p >= '{start}' AND v.p < DATE '{start}' + INTERVAL {span}"""
    predictions = ("yhat", "yhat_lower", "yhat_upper")
    found = all_at_once(
        lambda each: each(spark, messy_dir).drop(*predictions).collect()
    )
    assert found
    assert_same_rows(found, run_sql(sql, messy_dir)[1])


@pytest.mark.parametrize("query", HOLDOUT_SPECS)
def test_no_query_sees_its_held_out_span(spark, messy_dir, tmp_path, all_at_once):
    def check(query):
        starts = dict.fromkeys(TARGET_OVERRIDES, HOLDOUT_SPECS[query][1])
        changed_dir = copy_with_modified_targets(
            messy_dir, tmp_path / query.__name__, starts
        )
        results = (
            query(spark, folder).collect() for folder in (messy_dir, changed_dir)
        )
        before, after = ({row[:2]: row for row in rows} for rows in results)
        assert any(row.actual != after[key].actual for key, row in before.items())
        assert all(
            row.yhat == pytest.approx(after[key].yhat) for key, row in before.items()
        )

    all_at_once(check)


def test_held_out_values_do_not_move_the_predictions(spark, tmp_path):
    past = np.random.default_rng(2).poisson(50, size=(4, 54)).tolist()

    def predicted(later):
        folder = tmp_path / str(later)
        for number, visits in enumerate(past):
            add_parquet_file(
                folder,
                "clinic_monthly",
                make_clinic_rows(str(number), [*visits, later]),
            )
        return holdouts.forecast_holdout(spark, str(folder)).drop("actual").collect()

    rows = predicted(0)
    assert_same_rows(predicted(9999), rows)
    assert [row.baseline for row in sorted(rows)] == [visits[-1] for visits in past]


def test_a_saved_model_replaces_the_last(spark, tmp_path):
    for noise in (0.1, 0.2):
        model = pooled.SharedModel(
            "yearly", "rate", noise, [0.5, 0.0], [[1.0, 0.0], [0.0, 2.0]]
        )
        model.save(spark, str(tmp_path))
    assert pooled.SharedModel.load(spark, str(tmp_path)) == model


def get_series_forecast(spark, series, name):
    prepared = pooled.prepare(make_series_df(spark, series), MONTHLY, "count")
    model = pooled.fit_shared_model(prepared, MONTHLY, "count")
    rows = pooled.predict(prepared, model, month(48), 12).collect()
    return [
        row.yhat for row in sorted(rows, key=lambda row: row.t) if row.series == name
    ]


def test_a_new_series_borrows_the_season_that_its_first_months_resemble(spark):
    t, dice = np.arange(60), np.random.default_rng(4)
    winter, summer = (np.exp(sign * 0.4 * np.cos(t * np.pi / 6)) for sign in (1, -1))
    series = {
        str(number): dict(
            enumerate(500 * shape[:48] * dice.lognormal(sigma=0.02, size=48))
        )
        for number, shape in enumerate([winter, summer] * 15)
    }
    series["new"] = {period: 100 * summer[period] for period in range(42, 48)}
    assert get_series_forecast(spark, series, "new") == pytest.approx(
        100 * summer[48:], rel=0.05
    )


def test_a_false_zero_is_ignored(spark):
    series = {str(number): dict.fromkeys(range(48), 200) for number in range(5)}
    series["0"][47] = 0
    assert get_series_forecast(spark, series, "0") == pytest.approx(
        [200] * 12, rel=0.01
    )


def test_without_established_series_the_level_is_continued(spark):
    assert get_series_forecast(spark, {"only": {3: 8}}, "only") == pytest.approx(
        [8] * 12
    )


def test_registered_models_stay_in_range_and_beat_least_squares(spark):
    rows = lifecycle.learned_forecast_lifecycle(
        spark, sample_data_dir("sf0.1")
    ).toPandas()
    amounts = rows[["yhat_lower", "yhat", "yhat_upper"]].to_numpy()
    assert np.isfinite(amounts).all() and (np.diff(amounts, prepend=0) >= 0).all()
    rates = rows[rows.model_name.isin(["Clinic_No_Shows", "mart_closure_rate"])]
    assert rates.yhat_upper.max() <= 1

    ratios = []
    for _, own in rows.dropna().groupby("model_name"):
        assert (
            0.85 <= own.actual.between(own.yhat_lower, own.yhat_upper).mean() <= 0.995
        )
        ratios.append(
            (own.yhat - own.actual).abs().sum()
            / (own.baseline - own.actual).abs().sum()
        )
    assert len(ratios) == 13 and max(ratios) <= 1.05 and np.mean(ratios) <= 0.9


def test_a_trial_withholds_the_last_horizon_of_each_model(spark, messy_dir, tmp_path):
    withholding = """JOIN grains USING (time_grain) WHERE enabled"""
    kept = """AND target = lower(target_colname) QUALIFY period IS NULL OR period
        < date_trunc(unit, max(period) OVER (PARTITION BY model_name))
            - step * (forecast_periods - 1)"""
    sql = expected_sql("forecast_predict").replace("WHERE enabled", withholding)
    sql = sql.replace("AND target = lower(target_colname)", kept)
    trial = lifecycle.learned_forecast_lifecycle(spark, messy_dir)
    expected = run_sql(
        f"WITH grains AS ({expected_sql('grains')}) FROM ({sql})", messy_dir
    )[1]
    assert_same_rows([(*row[:4], row.baseline) for row in trial.collect()], expected)

    last_day = "SELECT max(call_date) FROM nurse_line_daily"
    [(day,)] = run_sql(last_day, messy_dir)[1]
    starts = {"nurse_line_daily": day, "clinic_monthly": month(63)}
    changed_dir = copy_with_modified_targets(messy_dir, tmp_path, starts)
    again = lifecycle.learned_forecast_lifecycle(spark, changed_dir)
    assert_same_rows(again.drop("actual"), trial.drop("actual").collect())


def test_a_later_job_runs_each_model_by_its_own_method(
    spark, project, data_dir, tmp_path
):
    falling = zip(
        make_clinic_rows("Last", range(55, -1, -5)),
        np.linspace(0.56, 0.01, 12).tolist(),
    )
    add_parquet_file(
        data_dir,
        "clinic_monthly",
        [row | {"no_show_rate": rate} for row, rate in falling],
    )
    totals = enumerate(make_clinic_rows("Sum", [None] * 12))
    add_parquet_file(
        data_dir,
        "clinic_monthly",
        [row | {"referral_count": 7 * t} for t, row in totals],
    )
    targets = dict.fromkeys(("line", "rate"), "no_show_rate")
    targets |= {"count": "visit_count", "total": "referral_count"}
    layout = ("clinic_monthly", "clinic", "report_month")
    models = [Model(name, *layout, target, 6) for name, target in targets.items()]
    load_registry(project.store, models_to_dataframe(spark, models))

    with pytest.raises(ConfigurationError, match="no method 'magic'"):
        train(project, "rate", "magic")
    records = train_all(project, "pooled").collect()
    assert {row.model_type for row in records} == {"POOLED_STATE_SPACE"}
    train(project, "line")
    forecast_all(Project.open(spark, str(data_dir), str(tmp_path / "store")))

    rows = project.store.predictions.read().toPandas().set_index("model_name")
    assert rows.yhat["line"].max() < 0 <= rows.yhat_lower[["rate", "count"]].min()
    assert rows.yhat_upper["rate"].max() <= 1
    assert sorted(rows.yhat["total"]) == [7 * t for t in range(12, 18)]


def test_learning_sends_the_series_to_python_once_and_in_small_batches(
    spark, monkeypatch
):
    def note_and_collect(rows):
        plans.append(rows._jdf.queryExecution().sparkPlan().toString())
        return collect(rows)

    batch_bytes = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(batch_bytes)
    values = make_series_df(spark, {"a": {t: 10 + t % 5 for t in range(36)}})
    prepared = pooled.prepare(values, MONTHLY, "count")
    plans, collect = [], type(prepared).collect
    monkeypatch.setattr(type(prepared), "collect", note_and_collect)
    pooled.fit_shared_model(prepared, MONTHLY, "count")
    assert "".join(plans).count("ArrowEvalPython") == 1
    assert spark.conf.get(batch_bytes) == "4m"
