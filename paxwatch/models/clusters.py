"""K-means clustering of routes by seasonal profile."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxwatch.schemas import ROUTE
from paxwatch.session import run_concurrently
from paxwatch.storage import paths
from paxwatch.storage.scratch import checkpoint, write_table

_MONTHS = range(1, 13)


def _assign_clusters(points: DataFrame, k: int, seeds: Sequence[int]) -> DataFrame:
    """Add ``cluster_no`` from the best of several k-means runs, since one run can converge to a poor local optimum."""
    k = points.select("point").distinct().limit(k).count()
    if k < 2:
        return points.withColumn("cluster_no", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    # Use k initialisation steps: when a few points dominate, each step may find only one new centroid.
    estimators = [
        KMeans(
            k=k,
            initSteps=k,
            seed=seed,
            maxIter=300,
            tol=1e-9,
            predictionCol="cluster_no",
        )
        for seed in seeds
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(vectors).drop("features")


def seasonal_clusters(
    profile: DataFrame,
    model_dir: str,
    k: int = 4,
    min_years: int = 3,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Group routes into ``k`` clusters by seasonal profile, and save each cluster's centroid and size."""
    seasonal_indices = [
        F.max(F.when(F.col("month") == month, F.col("seasonal_index")))
        for month in _MONTHS
    ]
    eligible = profile.filter(F.col("full_years") >= min_years)
    assignments = _assign_clusters(
        checkpoint(
            eligible.groupBy(*ROUTE).agg(F.array(*seasonal_indices).alias("point"))
        ),
        k,
        seeds,
    )

    centroid = F.array(*(F.avg(F.element_at("point", month)) for month in _MONTHS))
    centroids = assignments.groupBy("cluster_no").agg(
        centroid.alias("centre"), F.count("*").alias("routes")
    )
    saved_centroids = write_table(centroids, paths.join(model_dir, "centres"))

    squared_diffs = F.zip_with(
        "point", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    # The broadcast side has at most k rows.
    return assignments.join(F.broadcast(saved_centroids), "cluster_no").select(
        *ROUTE,
        F.array_position("point", F.array_max("point")).cast("int").alias("peak_month"),
        "cluster_no",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
