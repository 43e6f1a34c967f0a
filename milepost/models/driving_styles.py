"""Clustering of vehicles into driving styles by mean speed, speed variability and speeding rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.detectors.radar import is_speeding
from milepost.functions.columns import indicator
from milepost.functions.speed import plausible_moving_speed
from milepost.models.features import feature_vector, sort_deterministically
from milepost.rules import SPEED_LIMIT
from milepost.session import cached, run_concurrently
from milepost.sources.scratch import materialize

_FEATURES = ("mean_spd", "sd_spd", "speeding_share")
# K-means can converge to a poor local optimum, so run it with multiple seeds.
_KMEANS_RUNS = 2
_MIN_STDDEV = 1e-9


def speed_profiles(
    reports_df: DataFrame, min_reports: int = 20, speed_limit: int = SPEED_LIMIT
) -> DataFrame:
    """Compute each vehicle's mean speed, speed standard deviation and speeding rate.

    Only plausible moving reports are used, and vehicles with fewer than `min_reports` of them are dropped.
    """
    return (
        reports_df.filter(plausible_moving_speed().isNotNull())
        .groupBy("vid")
        .agg(
            F.count("*").alias("n"),
            F.avg("spd").alias("mean_spd"),
            F.stddev_pop("spd").alias("sd_spd"),
            F.avg(indicator(is_speeding(speed_limit))).alias("speeding_share"),
        )
        .filter(F.col("n") >= min_reports)
        .drop("n")
    )


def cluster_driving_styles(profiles_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add each vehicle's `cluster_no` using k-means on the standardised profiles. Cluster 0 is the slowest."""
    profiles_df = materialize(profiles_df, "profiles")
    stddevs = profiles_df.agg(*map(F.stddev_pop, _FEATURES)).first()
    scaled_features = [
        F.col(name) / stddev
        for name, stddev in zip(_FEATURES, stddevs)
        if (stddev or 0) > _MIN_STDDEV
    ]
    if not scaled_features:
        return profiles_df.withColumn("cluster_no", F.lit(0))

    features_df = profiles_df.withColumn("features", feature_vector(scaled_features))
    with cached(sort_deterministically(features_df, ["vid"])) as training_df:
        fit_tasks = [
            partial(KMeans(k=n_clusters, seed=seed, tol=0.01).fit, training_df)
            for seed in range(_KMEANS_RUNS)
        ]
        model = min(
            run_concurrently(profiles_df.sparkSession, *fit_tasks),
            key=lambda candidate: candidate.summary.trainingCost,
        )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *profiles_df.columns, F.get(cluster_ranks, "prediction").alias("cluster_no")
    )
