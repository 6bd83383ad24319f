"""Approximate distinct counts and percentiles using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.periods import MONTHLY, month_start
from foreline.operators.care_series import GAP_CENTER, member_gaps
from foreline.operators.run_log import timed_runs
from foreline.sources.scratch import materialize

# 2**14 HyperLogLog buckets give a standard error of 0.8%; small sets use far less memory.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000
_PERCENTILES = (50, 90, 99)


def _build_member_sketches(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.count("*").alias("fact_rows"),
        F.hll_sketch_agg("dim_member_key", _HLL_LG_CONFIG_K).alias("members"),
    )


def members_by_plan_with_totals(plan_gaps: DataFrame) -> DataFrame:
    """Estimate distinct members per plan and month, per plan, per month and overall.

    Sketches are built once at the finest grain and merged for each rollup level. The grand total
    row is returned even for empty input.
    """
    keys = ("health_plan", "vb_report_month")
    rollup_level = F.get(
        F.lit(["plan_month", "plan", "month"]), F.grouping_id().cast("int")
    )
    agg_exprs = (
        F.zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
    )
    sketches = materialize(_build_member_sketches(plan_gaps, *keys))
    grouped = sketches.groupingSets([keys, keys[:1], keys[1:]], *keys)
    grand_total = sketches.agg(F.lit("all").alias("rollup_level"), *agg_exprs)
    return (
        grouped.agg(rollup_level.alias("rollup_level"), *agg_exprs)
        .unionByName(grand_total, allowMissingColumns=True)
        .select("rollup_level", *keys, "fact_rows", "approx_members")
    )


def rolling_distinct_members(gaps: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct members per center and month over a trailing window of ``months``."""
    center_window = Window.partitionBy(GAP_CENTER).orderBy(MONTHLY.index("gap_month"))
    trailing_window = center_window.rangeBetween(1 - months, 0)
    return _build_member_sketches(member_gaps(gaps), GAP_CENTER, "gap_month").select(
        GAP_CENTER,
        "gap_month",
        F.sum("fact_rows").over(trailing_window).alias("window_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("members").over(trailing_window)).alias(
            "approx_members"
        ),
    )


def _max_and_percentiles(value: Column, unit: str) -> list[Column]:
    """Return aggregates for the exact maximum and for approximate percentiles sharing one sketch."""
    estimates = F.percentile_approx(
        value, [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return [
        F.max(value).alias(f"max_{unit}"),
        *(estimates[i].alias(f"p{p}_{unit}") for i, p in enumerate(_PERCENTILES)),
    ]


def runtime_percentiles(runs: DataFrame) -> DataFrame:
    """Return the maximum and percentile runtimes of completed runs per month and grain."""
    return (
        timed_runs(runs)
        .groupBy(month_start("run_timestamp").alias("run_month"), "time_grain")
        .agg(
            F.count("*").alias("runs"),
            *_max_and_percentiles(F.col("runtime_seconds"), "seconds"),
        )
    )


def error_percentiles(errors: DataFrame) -> DataFrame:
    """Return the maximum and percentiles of absolute forecast error per model."""
    return errors.groupBy("model_name").agg(
        F.count("*").alias("pairs"), *_max_and_percentiles(F.abs("error"), "error")
    )
