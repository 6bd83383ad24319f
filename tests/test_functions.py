"""Tests for calendar arithmetic, surrogate keys and numeric kernels."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foreline.functions import kernels
from foreline.functions.keys import surrogate_key
from foreline.functions.numeric import normal_quantile
from foreline.functions.periods import (
    GRAINS,
    period_index,
    period_start,
    seconds_between,
)
from tests.support import make_timestamp, make_source_df, prediction_row

PERIOD_START_BY_GRAIN = {
    "daily": lambda day: day,
    "weekly": lambda day: day - timedelta(days=day.weekday()),
    "monthly": lambda day: day.replace(day=1),
    "quarterly": lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1),
    "yearly": lambda day: date(day.year, 1, 1),
}


@pytest.mark.parametrize("name", GRAINS)
def test_periods_match_calendar_before_and_after_period_zero(spark, name):
    grain = GRAINS[name]
    days_df = spark.range(-800, 800).select(
        F.date_add(F.lit(date(2020, 1, 1)), F.col("id").cast("int")).alias("day"),
        F.lit(name).alias("time_grain"),
    )
    fixed_index_col = grain.index("day")
    row_index_col = period_index("day")
    rows = days_df.select(
        "day",
        fixed_index_col,
        row_index_col,
        grain.start(fixed_index_col),
        period_start(row_index_col),
    ).collect()

    for day, index, row_index, start, row_start in rows:
        assert index == row_index
        assert start == row_start == PERIOD_START_BY_GRAIN[name](day)
    indexes = sorted({row[1] for row in rows})
    assert indexes == list(range(indexes[0], indexes[-1] + 1))


def test_seconds_between_counts_second_boundaries(spark):
    intervals = [
        (make_timestamp(0, 0, 0.9), make_timestamp(0, 0, 1.1)),
        (make_timestamp(0, 0, 1.1), make_timestamp(0, 0, 0.9)),
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100_000),
        ),
        (make_timestamp(0), None),
    ]
    run_rows = [
        {"start_timestamp": start, "end_timestamp": end} for start, end in intervals
    ]
    runs_df = make_source_df(spark, "forecast_run", run_rows)
    seconds = runs_df.select(
        seconds_between("start_timestamp", "end_timestamp")
    ).collect()
    assert [row[0] for row in seconds] == [1, -1, 1, None]


def test_surrogate_keys_are_stable_and_distinguish_null_positions(spark):
    rows = [
        prediction_row("r1", "North", t=48),
        prediction_row("r1", "2024-01-01", forecast_date=None),
        prediction_row("r1", None, t=48),
    ]
    key = surrogate_key("forecast_run_id", "series", "forecast_date")
    keys = [
        row[0]
        for row in make_source_df(spark, "forecast_output", rows).select(key).collect()
    ]
    assert keys[0] == "1e9db23da6fb177936418904d985d7e0"
    assert len(set(keys)) == 3


def test_normal_quantile_for_interval_levels():
    assert normal_quantile(0.8) == pytest.approx(1.281551566)
    assert normal_quantile(0.95) == pytest.approx(1.959963985)
    with pytest.raises(ValueError):
        normal_quantile(95)


def pad_series(points, padding):
    """Return kernel inputs ``(t, y, mask)`` for one series, padded by repeating its last point."""
    t, y = np.array(sorted(points.items())).T
    mask = np.arange(len(t) + padding) < len(t)
    t, y = (
        np.pad(column, (0, padding), mode="edge") for column in (t, y.astype(float))
    )
    return t[None], y[None], mask[None]


series_points = st.dictionaries(
    st.integers(-40, 40),
    st.integers(-3, 3) | st.integers(0, 10**6),
    min_size=2,
    max_size=20,
)


@settings(deadline=None, database=None, derandomize=True)
@given(series_points, st.integers(0, 5))
def test_least_absolute_line_matches_brute_force_search(points, padding):
    def total_absolute_error(t0, y0, slope):
        return sum(abs(y - y0 - slope * (t - t0)) for t, y in points.items())

    pairs = combinations(points.items(), 2)
    min_error = min(
        total_absolute_error(t0, y0, (y1 - y0) / (t1 - t0))
        for (t0, y0), (t1, y1) in pairs
    )

    ((intercept, slope, fit_error),) = kernels.least_absolute_line(
        *pad_series(points, padding)
    )
    assert fit_error == pytest.approx(min_error, rel=1e-9, abs=1e-6)
    assert fit_error == pytest.approx(
        total_absolute_error(max(points), intercept, slope), abs=1e-6
    )


@settings(deadline=None, database=None, derandomize=True)
@given(series_points, st.integers(1, 5))
def test_padding_does_not_affect_kernel_results(points, padding):
    noise, population = np.array([0.3]), np.array([0])
    priors = {"prior_means": np.zeros((1, 5)), "prior_covariances": np.eye(5)[None]}
    for kernel in (
        kernels.best_smoothing_weight,
        lambda *series: kernels.effect_moments(*series, noise, season=4),
        lambda *series: kernels.final_states(*series, noise, population, **priors),
    ):
        np.testing.assert_allclose(
            kernel(*pad_series(points, padding)), kernel(*pad_series(points, 0))
        )


@pytest.mark.parametrize(("count", "length"), [(3000, 2), (600, 1000), (2, 300_000)])
def test_kernel_chunk_size_is_bounded(spark, count, length):
    def describe_chunk(t, y, mask, series_ids):
        return np.column_stack([y[:, -1], series_ids, np.full(len(y), len(y))])

    def make_point(t):
        return F.struct(t.alias("t"), (t + F.col("id")).cast("double").alias("value"))

    points = F.transform(F.sequence(F.lit(1), F.col("length")), make_point)
    series_df = spark.range(count, numPartitions=1).withColumn("length", F.lit(length))
    result_col = kernels.apply_series_kernel(describe_chunk, "points", F.col("id"))
    rows = series_df.withColumn("points", points).select("id", result_col).collect()
    assert [(n, *result[:2]) for n, result in rows] == [
        (n, n + length, n) for n in range(count)
    ]
    max_chunk_size = max(result[2] for _, result in rows)
    assert max_chunk_size <= 1024 and max_chunk_size * length <= max(2**18, length)
