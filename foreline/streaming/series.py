"""Incrementally update the prepared input series from streaming fact data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.operators.care_series import (
    CARE_GAP_CUTOFF,
    GAP_CENTER,
    GAP_MEASURES,
    center_names,
    member_gaps,
    sum_measures,
)
from foreline.streaming.live_table import LiveTable, join_fixed, maintain_distinct_count


def live_members_by_plan(plan_gaps: DataFrame, path: str) -> LiveTable:
    """Maintain exact distinct member counts per report date and plan."""
    keys = ["vb_report_month", "health_plan"]
    return maintain_distinct_count(
        plan_gaps, path, keys, F.col("dim_member_key"), "member_count"
    )


def live_care_gaps_by_center(
    gaps: DataFrame, centers: DataFrame, path: str, before: date = CARE_GAP_CUTOFF
) -> LiveTable:
    """Maintain exact distinct member counts and gap totals per center and month.

    ``centers`` is a static dimension table.
    """
    keys = ["fqhc", "gap_month"]
    member_key = F.col("dim_member_key")
    facts_df = member_gaps(gaps, before).select(
        GAP_CENTER, "gap_month", member_key, *GAP_MEASURES
    )
    joined_df = join_fixed(
        facts_df, center_names(centers, GAP_CENTER, "fqhc_short"), [GAP_CENTER], "left"
    )
    return maintain_distinct_count(
        joined_df, path, keys, member_key, "member_count", *sum_measures(GAP_MEASURES)
    )
