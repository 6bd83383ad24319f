"""Exploratory time series diagnostics: robust trends, level shifts and seasonal profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foreline.functions import kernels
from foreline.functions.numeric import TIE_TOLERANCE, array_sum
from foreline.functions.periods import Grain
from foreline.operators.panel import MIN_HISTORY
from foreline.operators.series import histories, last_point
from foreline.session import run_in_parallel
from foreline.sources.scratch import materialize


def robust_trend(
    values: DataFrame, grain: Grain, min_observations: int = MIN_HISTORY
) -> DataFrame:
    """Fit an outlier-resistant trend line to each series using least absolute deviations.

    ``intercept`` is the fitted value at the series' ``last_period``.
    """
    trend_fit = kernels.apply_series_kernel(kernels.least_absolute_line, "points")
    return histories(values, max(min_observations, 2)).select(
        "series",
        F.size("points").cast("bigint").alias("observations"),
        grain.start(last_point()["t"]).alias("last_period"),
        *(
            trend_fit[i].alias(name)
            for i, name in enumerate(("intercept", "slope", "total_abs_error"))
        ),
    )


def detect_level_shifts(
    values: DataFrame, grain: Grain, threshold: float = 0.25
) -> DataFrame:
    """Find the largest sustained level shift in each series, breaking ties by earliest period.

    Each full season of values is compared with the preceding season, so seasonality cancels out.
    ``is_shift`` indicates whether the change exceeds ``threshold`` times the earlier level.
    """
    season_length = grain.season_length
    series_window = Window.partitionBy("series")
    ordered_window = series_window.orderBy("t")
    candidates_df = values.select(
        "series",
        "t",
        F.avg("value")
        .over(ordered_window.rowsBetween(-season_length, -1))
        .alias("mean_before"),
        F.avg("value")
        .over(ordered_window.rowsBetween(0, season_length - 1))
        .alias("mean_after"),
        F.lag("t", season_length).over(ordered_window).alias("from_t"),
        F.lead("t", season_length - 1).over(ordered_window).alias("to_t"),
    ).dropna(subset=["from_t", "to_t"])

    mean_before = F.col("mean_before")
    mean_after = F.col("mean_after")
    abs_change = F.abs(mean_after - mean_before)
    is_shift = abs_change > threshold * F.abs(mean_before) + TIE_TOLERANCE
    period = grain.start(F.col("t"))
    shift = F.struct(
        period.alias("shift_period"),
        mean_before,
        mean_after,
        is_shift.alias("is_shift"),
    )
    return (
        candidates_df.withColumn("sharpest", F.max(abs_change).over(series_window))
        .filter(abs_change >= F.col("sharpest") - TIE_TOLERANCE)
        .groupBy("series")
        .agg(F.min(shift).alias("shift"))
        .select("series", "shift.*")
    )


def seasonal_profiles(values: DataFrame, grain: Grain) -> DataFrame:
    """Compute each series' ``profile``: its seasonal slot means, normalized by their average.

    Each series requires two seasons' worth of values covering every slot, and a positive mean.
    """
    slots = range(grain.season_length)
    slot_means = [
        F.avg(F.when(grain.slot(F.col("t")) == slot, F.col("value"))) for slot in slots
    ]
    level = array_sum("means", lambda mean: mean) / grain.season_length
    return (
        values.groupBy("series")
        .agg(F.count("*").alias("observations"), F.array(*slot_means).alias("means"))
        .filter((F.col("observations") >= 2 * grain.season_length) & (level > 0))
        .withColumn("profile", F.transform("means", lambda mean: mean / level))
        .drop("means")
    )


def _assign_clusters(profiles: DataFrame, clusters: int, n_init: int) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    if not profiles.agg(F.min("profile") != F.max("profile")).first()[0]:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=100, tol=1e-6, predictionCol="cluster_id"
        )
        return kmeans.fit(features_df)

    models = run_in_parallel(profiles.sparkSession, fit, range(n_init)).values()
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def seasonal_clusters(
    values: DataFrame, grain: Grain, clusters: int, n_init: int = 4
) -> DataFrame:
    """Cluster series by seasonal profile and report each one's ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used.
    """
    clustered_df = _assign_clusters(
        materialize(seasonal_profiles(values, grain)), clusters, n_init
    )
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        F.array(
            *(F.avg(F.get("profile", i)) for i in range(grain.season_length))
        ).alias("center")
    )
    diffs = F.zip_with("profile", "center", lambda value, mean: value - mean)
    distance = F.sqrt(array_sum(diffs, lambda diff: diff * diff))
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        "series", "observations", "cluster_id", distance.alias("distance")
    )
