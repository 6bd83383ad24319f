"""Check methods with no SQL equivalent against plain Python on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from foreline.functions.periods import MONTHLY
from foreline.operators import diagnostics
from foreline.queries import clinics, inputs, monitoring, reports
from foreline.queries.expected import expected_sql
from tests.support import (
    assert_same_rows,
    month,
    run_sql,
    sample_data_dir,
    make_series_df,
)


def select(sql_template, source, folder):
    return run_sql(sql_template.format(f"({expected_sql(source)})"), folder)[1]


def clinic_histories(folder, min_observations):
    histories = defaultdict(dict)
    for clinic, t, y in select(
        "SELECT clinic, t, y FROM {} ORDER BY t", "clinic_values", folder
    ):
        histories[clinic][t] = y
    return {
        clinic: points
        for clinic, points in histories.items()
        if len(points) >= min_observations
    }


def test_seasonal_smoothing_matches_python_reference(spark, messy_dir):
    expected = []
    for clinic, values in clinic_histories(messy_dir, 12).items():
        first_year, last_period = range(min(values), min(values) + 12), max(values)
        level, trend = fmean(values[t] for t in first_year if t in values), 0
        season = {t % 12: values.get(t, level) - level for t in first_year}
        for t in range(first_year.stop, last_period + 1):
            error = values[t] - level - trend - season[t % 12] if t in values else 0
            level, trend = level + trend + 0.3 * error, trend + 0.02 * error
            season[t % 12] += 0.2 * error
        for h, t in enumerate(range(last_period + 1, last_period + 13), start=1):
            expected.append((clinic, h, month(t), level + h * trend + season[t % 12]))
    assert_same_rows(clinics.seasonal_smoothing_forecast(spark, messy_dir), expected)


def test_smoothing_weight_search_minimizes_sse(spark, messy_dir):
    def smooth(values, alpha):
        sse, level = 0, values[0]
        for value in values[1:]:
            sse = sse + (value - level) ** 2
            level = level + alpha * (value - level)
        return sse, level

    histories = clinic_histories(messy_dir, 12)
    result_rows = clinics.smoothing_weight_search(spark, messy_dir).collect()
    assert sorted(row.clinic for row in result_rows) == sorted(histories)
    for row in result_rows:
        values = list(histories[row.clinic].values())
        assert row.observations == len(values)
        assert (row.sse, row.yhat) == pytest.approx(smooth(values, row.alpha))
        assert row.sse == pytest.approx(
            min(smooth(values, n / 100)[0] for n in range(1, 100))
        )


def test_robust_trend_minimizes_absolute_error(spark, messy_dir):
    histories = clinic_histories(messy_dir, 12)
    result_rows = clinics.robust_trend_fit(spark, messy_dir).collect()
    assert sorted(row.clinic for row in result_rows) == sorted(histories)
    for row in result_rows:
        points = histories[row.clinic]
        t, y = np.array(list(points.items())).T
        pairs = combinations(points.items(), 2)
        lines = (y0 + (y1 - y0) / (t1 - t0) * (t - t0) for (t0, y0), (t1, y1) in pairs)
        fit_error = np.abs(y - row.intercept - row.slope * (t - t[-1])).sum()
        assert (row.observations, row.last_month) == (len(t), month(max(points)))
        assert row.total_abs_error == pytest.approx(fit_error, abs=1e-6)
        assert fit_error == pytest.approx(
            min(np.abs(y - line).sum() for line in lines), abs=1e-6
        )


def test_clusters_converge_with_low_within_cluster_variance(spark):
    folder, profiles = sample_data_dir("sf0.01"), {}
    for clinic, points in clinic_histories(folder, 24).items():
        values_by_month = [
            [y for t, y in points.items() if t % 12 == month_index]
            for month_index in range(12)
        ]
        if all(values_by_month) and (level := fmean(map(fmean, values_by_month))) > 0:
            profiles[clinic] = [fmean(values) / level for values in values_by_month]

    result_pdf = clinics.seasonal_profile_clusters(spark, folder).toPandas()
    assert sorted(result_pdf.clinic) == sorted(profiles)
    features = np.array([profiles[clinic] for clinic in result_pdf.clinic])
    centroids = np.array(
        [
            features[result_pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(result_pdf.cluster_id)
    assert list(result_pdf.distance) == pytest.approx(distances.min(axis=1))
    assert (result_pdf.distance**2).sum() <= 0.55 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("level, expected", [(0, []), (3, [("a", 0.0), ("b", 0.0)])])
def test_clustering_handles_fewer_profiles_than_clusters(spark, level, expected):
    constant_series = dict.fromkeys(range(24), level)
    no_january = {t: 5 for t in range(40) if t % 12}
    series_df = make_series_df(
        spark, {"a": constant_series, "b": constant_series, "c": no_january}
    )
    result_df = diagnostics.seasonal_clusters(series_df, MONTHLY, clusters=4)
    assert_same_rows(result_df.select("series", "distance"), expected)


def assert_close_counts(result_df, exact_rows):
    """Assert the last column, an approximate distinct count, is within 5% and the others match."""
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    estimates = result_df.collect()
    assert_same_rows([row[:-1] for row in estimates], exact_counts)
    for row in estimates:
        assert abs(row[-1] - exact_counts[row[:-1]]) <= 0.05 * exact_counts[row[:-1]]


@pytest.fixture(params=["messy", "sample"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_data_dir("sf0.01")


def test_approx_member_counts_with_totals(spark, folder):
    exact_sql = """
        SELECT ['plan_month', 'plan', 'month', 'all'][grouping(health_plan, vb_report_month) + 1],
            health_plan, vb_report_month, count(*), count(DISTINCT dim_member_key)
        FROM fact_care_gap_ff GROUP BY CUBE (health_plan, vb_report_month)"""
    assert_close_counts(
        inputs.approx_members_by_plan(spark, folder), run_sql(exact_sql, folder)[1]
    )


def test_approx_rolling_member_counts(spark, folder):
    exact_sql = """
        WITH gaps AS (SELECT *, dim_accountable_fqhc_key AS center FROM {})
        SELECT m.center, m.gap_month, count(*), count(DISTINCT dim_member_key)
        FROM (SELECT DISTINCT center, gap_month FROM gaps) m JOIN gaps g
            ON g.center IS NOT DISTINCT FROM m.center
            AND date_diff('month', g.gap_month, m.gap_month) BETWEEN 0 AND 11
        GROUP BY ALL"""
    estimates_df = inputs.approx_rolling_members(spark, folder)
    assert_close_counts(estimates_df, select(exact_sql, "member_gaps", folder))


def assert_close_percentiles(result_df, sorted_groups):
    values_by_key = {row[:-1]: row[-1] for row in sorted_groups}
    result_rows = result_df.collect()
    assert len(result_rows) == len(values_by_key)
    for *key, count, max_value, p50, p90, p99 in result_rows:
        values = values_by_key[tuple(key)]
        assert (count, max_value) == pytest.approx((len(values), values[-1]))
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            start = max(math.floor((quantile - 0.01) * count) - 1, 0)
            assert (
                pytest.approx(estimate)
                in values[start : math.ceil((quantile + 0.01) * count) + 1]
            )


def test_runtime_percentiles(spark, folder):
    exact_sql = """
        SELECT date_trunc('month', run_timestamp)::DATE, time_grain,
            list_sort(list(runtime_seconds))
        FROM {} WHERE status = 'completed' AND runtime_seconds >= 0 GROUP BY ALL"""
    estimates_df = monitoring.approx_runtime_percentiles(spark, folder)
    assert_close_percentiles(estimates_df, select(exact_sql, "timed_runs", folder))


def test_error_percentiles(spark, messy_dir):
    exact_sql = "SELECT model_name, list_sort(list(abs(miss))) FROM {} GROUP BY ALL"
    estimates_df = reports.approx_error_percentiles(spark, messy_dir)
    assert_close_percentiles(estimates_df, select(exact_sql, "past_errors", messy_dir))
