"""Forecast centers, service areas and the network separately, then reconcile the hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreline.functions.keys import null_safe_join_condition
from foreline.functions.periods import MONTHLY
from foreline.operators import trend_season
from foreline.operators.panel import MIN_HISTORY
from foreline.sources.scratch import materialize

_HIERARCHY_KEYS = ("rollup_level", "service_area", "fqhc")


def forecasts_at_every_level(
    center_months_df: DataFrame, centers_df: DataFrame, start: date, periods: int
) -> DataFrame:
    """Return each node's ``base_yhat`` and ``centers`` count for ``periods`` months from ``start``.

    ``center_months_df`` holds monthly panel rows keyed by center name. Only centers with enough
    history before ``start`` are included. Each name maps to the area of its lowest ``dim_fqhc_key``.
    """
    history_df = center_months_df.filter(F.col("period") < start).dropna(
        subset=["series", "value"]
    )
    first_area = F.min_by("service_area", "dim_fqhc_key").alias("service_area")
    area_lookup_df = centers_df.groupBy("fqhc").agg(first_area)
    eligible_centers_df = materialize(
        history_df.groupBy(F.col("series").alias("fqhc"))
        .agg(F.collect_list(F.struct("period", "value")).alias("months"))
        .filter(F.size("months") >= MIN_HISTORY)
        .join(area_lookup_df, "fqhc")
    )
    null_key = F.lit(None).cast("string")
    area = F.col("service_area")
    center_name = F.col("fqhc")
    levels = (
        ("center", area, center_name),
        ("area", area, null_key),
        ("network", null_key, null_key),
    )
    nodes = (
        F.struct(
            *(F.lit(value).alias(key) for value, key in zip(level, _HIERARCHY_KEYS))
        )
        for level in levels
    )
    node_centers_df = eligible_centers_df.select(
        F.explode(F.array(*nodes)).alias("series"), "months"
    )
    node_totals_df = (
        node_centers_df.select("series", F.inline("months"))
        .groupBy("series", F.lit(MONTHLY.name).alias("time_grain"), "period")
        .agg(F.sum("value").alias("value"))
    )
    first_t = MONTHLY.index(F.lit(start))
    return (
        trend_season.fit(node_totals_df, ["series"])
        .join(
            node_centers_df.groupBy("series").agg(F.count("*").alias("centers")),
            "series",
        )
        .withColumn(
            "t", F.explode(F.sequence(first_t, first_t + (periods - 1), F.lit(1)))
        )
        .transform(trend_season.evaluate)
        .withColumns(
            {"forecast_date": MONTHLY.start(F.col("t")), "base_yhat": F.col("yhat")}
        )
        .select("series.*", "forecast_date", "centers", "base_yhat")
    )


def reconcile(base_df: DataFrame) -> DataFrame:
    """Add a coherent ``yhat`` that minimizes squared adjustments weighted by inverse center count.

    This is structural scaling (Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*,
    section 11.3), solved without matrices. The network forecast is the mean of the three levels'
    totals. Each area takes the mean of its base forecast and its centers' total, plus a share of the
    network residual proportional to its center count. Its centers split the adjustment equally.
    """
    base_df = materialize(base_df)
    level = F.col("rollup_level")
    base_yhat = F.col("base_yhat")
    num_centers = F.col("centers")
    lower_levels_sum = F.sum(F.when(level != "network", base_yhat))
    network_df = base_df.groupBy("forecast_date").agg(
        (F.sum(base_yhat) / 3).alias("network_yhat"),
        ((F.sum(base_yhat) / 3 - lower_levels_sum / 2) / F.max(num_centers)).alias(
            "lack_per_center"
        ),
    )
    areas_df = (
        base_df.filter(level != "network")
        .groupBy("service_area", "forecast_date")
        .agg(
            (F.sum(base_yhat) / 2).alias("area_mean"),
            F.sum(F.when(level == "center", base_yhat)).alias("center_sum"),
            F.max(num_centers).alias("area_centers"),
        )
    )
    area_yhat = F.col("area_mean") + F.col("area_centers") * F.col("lack_per_center")
    yhat = (
        F.when(level == "network", F.col("network_yhat"))
        .when(level == "area", area_yhat)
        .otherwise(
            base_yhat + (area_yhat - F.col("center_sum")) / F.col("area_centers")
        )
    )
    join_condition = null_safe_join_condition(
        "row", "area", ["service_area", "forecast_date"]
    )
    return (
        base_df.join(F.broadcast(network_df), "forecast_date")
        .alias("row")
        .join(materialize(areas_df).alias("area"), join_condition, "left")
        .select(*(f"row.{name}" for name in base_df.columns), yhat.alias("yhat"))
    )
