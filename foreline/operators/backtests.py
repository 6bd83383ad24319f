"""Backtest forecasters on held-out periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions.periods import Grain
from foreline.operators import trend_season
from foreline.operators.series import last_point, period_means


def rolling_backtest(
    panel_df: DataFrame, grain: Grain, origins: Sequence[date], periods: int
) -> DataFrame:
    """Compute errors for the default forecaster and seasonal naive baseline per origin and horizon.

    An origin is the first day of the first forecast period. All origins are fitted in one job,
    each on the rows dated before it.
    """
    keys = ["series", "origin"]
    exploded_df = panel_df.withColumn("origin", F.explode(F.lit(list(origins))))
    train_df = exploded_df.filter(F.col("period") < F.col("origin"))

    t, horizon = F.col("t"), F.col("horizon_periods")
    slot_window = Window.partitionBy("series", "slot")
    series_window = Window.partitionBy("series")

    def build_origin_struct(origin: date) -> Column:
        origin_t = grain.index(F.lit(origin))
        latest_value = F.max_by("value", F.when(t < origin_t, t))
        return F.struct(
            F.lit(origin).alias("origin"),
            (t - origin_t + 1).alias("horizon_periods"),
            F.coalesce(
                latest_value.over(slot_window), latest_value.over(series_window)
            ).alias("baseline"),
        )

    predictions_df = (
        period_means(panel_df, grain)
        .repartition("series")
        .withColumn("slot", grain.slot(t))
        .withColumn("origins", F.array(*map(build_origin_struct, origins)))
        .select("series", t, "value", F.inline("origins"))
        .filter(horizon.between(1, periods))
        .join(trend_season.fit(train_df, keys), keys)
        .transform(trend_season.evaluate)
    )
    error = F.col("yhat") - F.col("value")
    return predictions_df.groupBy("origin", horizon).agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("baseline") - F.col("value"))).alias("naive_mae"),
    )


@dataclass(frozen=True)
class Holdout:
    """A holdout window of ``periods`` periods beginning at ``start``.

    The baseline is the last training value of each series. With ``seasonal_baseline``, it is the
    value in the same slot of the last training season, where available.
    """

    grain: Grain
    start: date
    periods: int
    seasonal_baseline: bool = False

    def _first_t(self) -> Column:
        return self.grain.index(F.lit(self.start))

    def training(self, values: DataFrame) -> DataFrame:
        """Return the training split: the values before the holdout window."""
        return values.filter(F.col("t") < self._first_t())

    def compare(self, forecast: DataFrame, values: DataFrame) -> DataFrame:
        """Inner-join predictions to their held-out ``actual`` values and add a ``baseline``.

        ``forecast`` must include the training ``points`` of each series.
        """
        first_t, t = self._first_t(), F.col("t")
        baseline = last_point()
        if self.seasonal_baseline:
            last_season_t = (
                first_t - self.grain.season_length + self.grain.slot(t - first_t)
            )
            matches = F.filter("points", lambda point: point["t"] == last_season_t)
            baseline = F.coalesce(F.get(matches, 0), baseline)
        holdout_df = values.filter(t.between(first_t, first_t + self.periods - 1))
        return (
            forecast.withColumns(
                {"baseline": baseline["value"], "history": F.size("points")}
            )
            .drop("points")
            .join(holdout_df.withColumnRenamed("value", "actual"), ["series", "t"])
            .withColumn("period", self.grain.start(t))
        )
