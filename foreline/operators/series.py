"""Regular time series with one value per series and calendar period.

Values are rows of ``series``, period index ``t`` and ``value``. Rows for the same period are
aggregated map-side before the shuffle by series, so the data a task holds for a series is bounded
by the number of periods, regardless of the input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.numeric import array_sum
from foreline.functions.periods import GRAINS, Grain, period_index, period_start
from foreline.operators.panel import is_usable


def to_panel(
    df: DataFrame, series: str, time: str, target: str, grain: Grain
) -> DataFrame:
    """Convert one target column of a table to panel rows, bypassing the registry."""
    return df.select(
        F.col(series).alias("series"),
        F.lit(grain.name).alias("time_grain"),
        F.col(time).alias("period"),
        F.col(target).cast("double").alias("value"),
    )


def period_means(panel_rows: DataFrame, grain: Grain) -> DataFrame:
    """Average the usable values per non-null series and period, omitting empty periods."""
    return (
        panel_rows.filter(F.col("series").isNotNull() & is_usable())
        .groupBy("series", grain.index("period").alias("t"))
        .agg(F.avg("value").alias("value"))
    )


def totals_at_every_grain(panel_rows: DataFrame) -> DataFrame:
    """Sum values per series and period at every time grain, returning panel rows.

    Periods that are incomplete as of the last reported date are excluded, since their partial
    totals would look like a decline.
    """
    valid_rows = panel_rows.filter(F.col("series").isNotNull() & is_usable())
    max_date = valid_rows.agg(F.max("period")).scalar()
    t = F.col("t")
    return (
        valid_rows.groupBy("series", "period")
        .agg(F.sum("value").alias("value"))
        # Partition by series so coarser rollups and downstream model fits need no further shuffle.
        .repartition("series")
        .withColumn("time_grain", F.explode(F.lit(list(GRAINS))))
        .groupBy("series", "time_grain", period_index("period").alias("t"))
        .agg(F.sum("value").alias("value"))
        .filter(F.date_sub(period_start(t + 1), 1) <= max_date)
        .select("series", "time_grain", period_start(t).alias("period"), "value")
    )


def collect_sorted_points() -> Column:
    """Aggregate values into ``points``, an array of (``t``, ``value``) structs, oldest first."""
    return F.sort_array(F.collect_list(F.struct("t", "value"))).alias("points")


def histories(values: DataFrame, min_observations: int = 1) -> DataFrame:
    """Return one row of ``points`` for each series with at least ``min_observations`` values."""
    series_points = (
        values.repartition("series").groupBy("series").agg(collect_sorted_points())
    )
    return series_points.filter(F.size("points") >= min_observations)


def last_point(points: Column | str = "points") -> Column:
    """Return the latest point in a sorted ``points`` array."""
    return F.element_at(points, -1)


def mean_value(points: Column) -> Column:
    """Return the mean value of ``points``, or null if the array is empty."""
    return F.try_divide(array_sum(points, lambda point: point["value"]), F.size(points))


def with_horizons(series: DataFrame, grain: Grain, periods: int) -> DataFrame:
    """Explode each series into ``periods`` rows after its last point, each with ``t`` and a date."""
    return (
        series.withColumn("last_t", last_point()["t"])
        .withColumn(
            "horizon_periods", F.explode(F.sequence(F.lit(1), F.lit(periods), F.lit(1)))
        )
        .withColumn("t", F.col("last_t") + F.col("horizon_periods"))
        .withColumn("forecast_date", grain.start(F.col("t")))
    )


def fill_gaps(values: DataFrame, grain: Grain) -> DataFrame:
    """Return a row for every period from each series' first observation to its last.

    Missing values are forward-filled in ``carried`` and linearly interpolated in ``interpolated``.
    """
    series_window = Window.partitionBy("series").orderBy("t")
    t = F.col("t")
    value = F.col("value")
    offset = F.col("age")
    span = F.col("span")
    segments = values.withColumns(
        {
            "span": F.coalesce(F.lead(t).over(series_window) - t, F.lit(1)),
            "rise": F.coalesce(F.lead(value).over(series_window) - value, F.lit(0.0)),
        }
    )
    return segments.withColumn("age", F.explode(F.sequence(F.lit(0), span - 1))).select(
        "series",
        grain.start(t + offset).alias("period"),
        F.when(offset == 0, value).alias("observed"),
        value.alias("carried"),
        (value + F.col("rise") * offset / span).alias("interpolated"),
        offset,
    )
