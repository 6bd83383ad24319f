"""Queries that prepare training series from fact tables and audit which rows are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreline.operators import care_facts, panel, sketches
from foreline.plans.views import enabled_panel, open_catalog, read_tables


def members_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct members with a care gap per report month and health plan."""
    return open_catalog(spark, data_dir).table("members_by_plan")


def care_gaps_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and open and closed care gaps per health center and month."""
    return open_catalog(spark, data_dir).table("care_gaps_by_center")


def utilization_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum emergency visits, hospital stays and readmissions per health center and month."""
    return open_catalog(spark, data_dir).table("utilization_by_center")


def care_gap_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five monthly metrics per center that the mart models forecast."""
    return open_catalog(spark, data_dir).table("care_gap_mart")


def actuals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows of all enabled models in long format."""
    return enabled_panel(open_catalog(spark, data_dir)).actuals()


def training_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows for each enabled model."""
    return panel.filter_training_series(enabled_panel(open_catalog(spark, data_dir)))


def sufficient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training eligibility and any exclusion reason per enabled model and series."""
    return panel.history_profile(enabled_panel(open_catalog(spark, data_dir)))


def fact_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the care-gap facts that each filter excludes from training, per month."""
    return care_facts.exclusion_audit(
        *read_tables(spark, data_dir, "fact_care_gaps", "dim_fqhc")
    )


def late_fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the centers and months whose open gap counts were restated by late-arriving facts."""
    return care_facts.late_restatements(*read_tables(spark, data_dir, "fact_care_gaps"))


def care_gap_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and open gaps per center and month, forward-filling each member's status."""
    return care_facts.forward_fill_member_gaps(
        *read_tables(spark, data_dir, "fact_care_gaps")
    )


def approx_members_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per plan and month, with subtotals for each and a grand total."""
    return sketches.members_by_plan_with_totals(
        *read_tables(spark, data_dir, "fact_care_gap_ff")
    )


def approx_rolling_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per center over the trailing twelve months."""
    return sketches.rolling_distinct_members(
        *read_tables(spark, data_dir, "fact_care_gaps")
    )
