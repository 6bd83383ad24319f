"""Aggregate health-care facts into monthly series for model training.

Centers are grouped by name, so keys that share a name are combined, and facts for unknown or
unnamed centers are grouped under null. The center table grows with the network, so it has no
broadcast hint: Spark broadcasts it while it is small and splits skewed partitions once it is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.periods import month_start

UNKNOWN_MEMBER = -1
GAP_CENTER = "dim_accountable_fqhc_key"

# Default end date (exclusive) of the care-gap series.
CARE_GAP_CUTOFF = date(2025, 3, 1)

GAP_MEASURES = (
    "total_open_care_gaps",
    "total_closed_care_gaps",
    "open_care_gaps_count",
    "closed_care_gaps_count",
)
UTILIZATION_MEASURES = (
    "total_ed_visits",
    "total_avoidable_ed_visits",
    "total_ip_stays",
    "total_readmissions",
)


def sum_measures(measures: Sequence[str]) -> list[Column]:
    """Return a sum expression per measure, aliased to its name. An all-null group sums to null."""
    return [F.sum(measure).alias(measure) for measure in measures]


def center_names(centers: DataFrame, join_key: str, name: str) -> DataFrame:
    """Select the center key as ``join_key`` and the ``name`` column as ``fqhc``."""
    return centers.select(
        F.col("dim_fqhc_key").alias(join_key), F.col(name).alias("fqhc")
    )


def with_center_name(
    facts: DataFrame, centers: DataFrame, join_key: str, name: str
) -> DataFrame:
    """Left-join ``centers`` on ``join_key`` to add its ``name`` column as ``fqhc``."""
    return facts.join(center_names(centers, join_key, name), join_key, "left")


def member_gaps(gaps: DataFrame, before: date | None = None) -> DataFrame:
    """Filter to dated care-gap records of known members and add ``gap_month``."""
    gap_date = F.col("gap_date")
    # Filter on the stored date, not the derived month, so predicate pushdown can skip row groups.
    in_range = gap_date < before if before else gap_date.isNotNull()
    is_known_member = F.col("dim_member_key") != UNKNOWN_MEMBER
    return gaps.filter(is_known_member & in_range).withColumn(
        "gap_month", month_start(gap_date)
    )


def center_gaps(
    gaps: DataFrame, centers: DataFrame, before: date = CARE_GAP_CUTOFF
) -> DataFrame:
    """Return the records included in the care-gap series, with their center's short name."""
    valid_df = member_gaps(gaps, before)
    return with_center_name(valid_df, centers, GAP_CENTER, "fqhc_short")


def dated_visits(visits: DataFrame) -> DataFrame:
    """Filter to utilization records with a non-null date and add ``visit_month``."""
    visit_date = F.col("visit_date")
    return visits.filter(visit_date.isNotNull()).withColumn(
        "visit_month", month_start(visit_date)
    )


def _count_members(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact distinct ``member_count`` and the sums of ``measures`` per group.

    Member keys are sequential, so each range of 64 keys is packed into one bitmap. This shuffles
    fewer rows than a plain distinct count and still distributes large groups across partitions.
    """
    bucket = F.shiftright("dim_member_key", 6)
    bitmask = F.expr("shiftleft(1L, int(dim_member_key & 63))")
    member_count = F.zeroifnull(F.sum(F.bit_count("members")))
    return (
        df.groupBy(*keys, bucket)
        .agg(F.bit_or(bitmask).alias("members"), *sum_measures(measures))
        .groupBy(*keys)
        .agg(member_count.alias("member_count"), *sum_measures(measures))
    )


def members_by_plan(plan_gaps: DataFrame) -> DataFrame:
    """Count distinct members with a care gap per report date and health plan, without filtering."""
    return _count_members(plan_gaps, ["vb_report_month", "health_plan"])


def care_gaps_by_center(
    gaps: DataFrame, centers: DataFrame, before: date = CARE_GAP_CUTOFF
) -> DataFrame:
    """Count distinct members and sum open and closed gaps per center short name and month."""
    return _count_members(
        center_gaps(gaps, centers, before), ["fqhc", "gap_month"], GAP_MEASURES
    )


def gap_flows(
    gaps: DataFrame, centers: DataFrame, before: date = CARE_GAP_CUTOFF
) -> DataFrame:
    """Sum opened and closed gaps like ``care_gaps_by_center``, skipping its costly member count."""
    sum_exprs = sum_measures(("open_care_gaps_count", "closed_care_gaps_count"))
    totals_by_key = (
        member_gaps(gaps, before).groupBy(GAP_CENTER, "gap_month").agg(*sum_exprs)
    )
    joined_df = with_center_name(totals_by_key, centers, GAP_CENTER, "fqhc_short")
    return joined_df.groupBy("fqhc", "gap_month").agg(*sum_exprs)


def visit_sums(visits: DataFrame, *extra_keys: Column) -> DataFrame:
    """Pre-aggregate utilization per center key and month, ahead of any join to the center table."""
    keys = ("dim_fqhc_key", "visit_month", *extra_keys)
    return dated_visits(visits).groupBy(*keys).agg(*sum_measures(UTILIZATION_MEASURES))


def utilization_by_center(
    visits_by_key: DataFrame, centers: DataFrame, name: str = "fqhc"
) -> DataFrame:
    """Aggregate the output of ``visit_sums`` by month and the center's ``name`` column."""
    joined_df = with_center_name(visits_by_key, centers, "dim_fqhc_key", name)
    return joined_df.groupBy("visit_month", "fqhc").agg(
        *sum_measures(UTILIZATION_MEASURES)
    )


def care_gap_mart(
    flows: DataFrame, visits_by_key: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute backlog, opened and closed gaps, closure rate and ED visits per center and month.

    Returns one row per row of ``gap_flows``. Unnamed centers get zero visits, because a null name
    may represent different centers in the two fact tables.
    """
    utilization_df = utilization_by_center(visits_by_key, centers, "fqhc_short")
    utilization_df = utilization_df.withColumnRenamed("visit_month", "gap_month")
    opened = F.col("open_care_gaps_count")
    closed = F.col("closed_care_gaps_count")
    cumulative_window = Window.partitionBy("fqhc").orderBy("gap_month")
    return flows.join(utilization_df, ["gap_month", "fqhc"], "left").select(
        F.col("fqhc").alias("fqhc_short"),
        F.col("gap_month").alias("report_month"),
        F.sum(opened).over(cumulative_window).alias("backlog_open_care_gaps"),
        opened.alias("eligible_open_care_gaps"),
        closed.alias("eligible_closed_care_gaps"),
        F.try_divide(closed, opened + closed).alias("closure_rate"),
        F.zeroifnull("total_ed_visits").alias("er_visit_count"),
    )
