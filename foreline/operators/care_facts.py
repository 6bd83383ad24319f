"""Analyze care-gap facts: excluded rows, late-arriving data and forward-filled membership."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.periods import MONTHLY, month_start
from foreline.operators.care_series import (
    CARE_GAP_CUTOFF,
    GAP_CENTER,
    UNKNOWN_MEMBER,
    member_gaps,
    sum_measures,
)
from foreline.operators.panel import MIN_HISTORY


def _open_gaps() -> Column:
    return F.zeroifnull("total_open_care_gaps")


def exclusion_audit(
    gaps: DataFrame, centers: DataFrame, before: date = CARE_GAP_CUTOFF
) -> DataFrame:
    """Total the fact rows and open gaps by month and outcome.

    A row's outcome is the first filter that excludes it, or ``trained`` if none does.
    """
    gap_date = F.col("gap_date")
    outcome = F.col("outcome")
    row_exclusion_reason = (
        F.when(gap_date.isNull(), "no_date")
        .when(
            F.coalesce("dim_member_key", F.lit(UNKNOWN_MEMBER)) == UNKNOWN_MEMBER,
            "no_member",
        )
        .when(gap_date >= before, "after_cutoff")
    )
    totals_by_key = gaps.groupBy(
        row_exclusion_reason.alias("outcome"),
        GAP_CENTER,
        month_start(gap_date).alias("gap_month"),
    ).agg(F.count("*").alias("fact_rows"), F.sum(_open_gaps()).alias("open_gaps"))

    sum_exprs = sum_measures(["fact_rows", "open_gaps"])
    exclusion_reason = (
        F.when(outcome.isNotNull(), outcome)
        .when(F.col("dim_fqhc_key").isNull(), "unknown_center")
        .when(F.col("fqhc_short").isNull(), "unnamed_center")
    )
    totals_by_name = (
        totals_by_key.join(centers, F.col(GAP_CENTER) == F.col("dim_fqhc_key"), "left")
        .groupBy(exclusion_reason.alias("outcome"), "fqhc_short", "gap_month")
        .agg(*sum_exprs)
    )

    month_count = F.count("*").over(Window.partitionBy("outcome", "fqhc_short"))
    history_outcome = F.when(month_count < MIN_HISTORY, "short_history").otherwise(
        "trained"
    )
    classified_df = totals_by_name.withColumn(
        "outcome", F.coalesce(outcome, history_outcome)
    )
    return classified_df.groupBy("outcome", "gap_month").agg(*sum_exprs)


def late_restatements(gaps: DataFrame, grace_days: int = 7) -> DataFrame:
    """Find center months restated by facts loaded more than ``grace_days`` after month end."""
    load_date = F.to_date("loaded_at")
    is_late = load_date > F.date_add(F.last_day("gap_date"), grace_days)
    first_reported = F.col("first_reported")
    restated = F.col("restated")
    return (
        member_gaps(gaps)
        .groupBy(GAP_CENTER, "gap_month")
        .agg(
            F.count_if(is_late).alias("late_rows"),
            F.sum(F.when(is_late, 0).otherwise(_open_gaps())).alias("first_reported"),
            F.sum(_open_gaps()).alias("restated"),
            F.max(F.datediff(load_date, "gap_date")).alias("max_delay_days"),
        )
        .filter(F.col("late_rows") > 0)
        .select(
            GAP_CENTER,
            "gap_month",
            "late_rows",
            first_reported,
            restated,
            F.try_divide(restated - first_reported, first_reported).alias(
                "change_ratio"
            ),
            "max_delay_days",
        )
    )


def forward_fill_member_gaps(
    gaps: DataFrame, before: date = CARE_GAP_CUTOFF
) -> DataFrame:
    """Count members and open gaps per center and month, forward-filling each member's last record.

    To avoid a row per member per month, each record emits a positive delta in the month it takes
    effect and a negative delta in the month it is superseded. Running sums of the deltas give each
    center's totals.
    """
    t = F.col("t")
    end_t = MONTHLY.index(F.lit(before - timedelta(days=1))) + 1
    record = F.struct("gap_date", "loaded_at", "total_open_care_gaps", GAP_CENTER)
    member_window = Window.partitionBy("dim_member_key").orderBy(t)
    intervals_df = (
        member_gaps(gaps, before)
        .groupBy("dim_member_key", MONTHLY.index("gap_date").alias("t"))
        .agg(F.max(record).alias("record"))
        .select(
            "record.*",
            t,
            F.coalesce(F.lead(t).over(member_window), end_t).alias("replaced_t"),
        )
    )

    def build_delta(month_col: str, sign: int) -> Column:
        return F.struct(F.col(month_col).alias("t"), F.lit(sign).alias("sign"))

    sign = F.col("sign")
    boundary_events = F.inline(
        F.array(build_delta("t", 1), build_delta("replaced_t", -1))
    )
    deltas_df = (
        intervals_df.select(GAP_CENTER, "total_open_care_gaps", boundary_events)
        .groupBy(GAP_CENTER, t)
        .agg(
            F.sum(sign).alias("members"),
            F.sum(sign * _open_gaps()).alias("gaps"),
            F.count_if(sign > 0).alias("fresh"),
        )
    )

    center_window = Window.partitionBy(GAP_CENTER).orderBy(t)
    running_totals_df = deltas_df.withColumns(
        {
            "member_count": F.sum("members").over(center_window),
            "open_gaps": F.sum("gaps").over(center_window),
            "next_t": F.lead(t).over(center_window),
        }
    )
    member_count = F.col("member_count")
    month = F.col("month")
    return (
        running_totals_df.filter(member_count > 0)
        .withColumn("month", F.explode(F.sequence(t, F.col("next_t") - 1)))
        .select(
            GAP_CENTER,
            MONTHLY.start(month).alias("report_month"),
            member_count,
            (member_count - F.when(month == t, F.col("fresh")).otherwise(0)).alias(
                "carried_members"
            ),
            "open_gaps",
        )
    )
