"""Lloyd's k-means with user-supplied initial centroids, which MLlib's estimator does not support."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.iteration import non_adaptive_execution
from tidemill.plans.sizing import get_shuffle_partitions

Centroids = list[tuple[float, ...]]


def nearest_cluster(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return the 1-based index of the nearest centroid. Ties go to the lowest index."""

    def squared_distance(centroid: tuple[float, ...]) -> Column:
        deltas = [
            F.col(name) - value
            for name, value in zip(feature_cols, centroid, strict=True)
        ]
        return sum(delta * delta for delta in deltas)

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int")


def centroids_to_dataframe(
    spark: SparkSession, centroids: Centroids, columns: Sequence[str]
) -> DataFrame:
    """Return one row per centroid, with its ``cluster_no``."""
    data = {"cluster_no": pa.array(range(1, len(centroids) + 1), pa.int32())}
    for axis, column in enumerate(columns):
        data[column] = pa.array(
            [centroid[axis] for centroid in centroids], pa.float64()
        )
    return spark.createDataFrame(pa.table(data))


def fit_centroids(
    df: DataFrame,
    feature_cols: Sequence[str],
    initial_centroids: Centroids,
    iterations: int,
) -> Centroids:
    """Run up to ``iterations`` k-means updates, stopping early once the centroids no longer change."""
    spark = df.sparkSession
    centroids = list(initial_centroids)
    # Only one partial sum per task and cluster is shuffled.
    with non_adaptive_execution(
        spark, tasks=max(1, min(len(initial_centroids), get_shuffle_partitions(spark)))
    ):
        cached_df = df.select(*feature_cols).persist()
        try:
            for _ in range(iterations):
                previous_centroids = centroids
                centroids = _move(cached_df, feature_cols, centroids)
                if centroids == previous_centroids:
                    break
        finally:
            cached_df.unpersist()
    return centroids


def _move(
    df: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> Centroids:
    """Recompute each centroid as the mean of its points. An empty cluster keeps its centroid."""
    cluster_rows = (
        df.groupBy(nearest_cluster(feature_cols, centroids))
        .avg(*feature_cols)
        .collect()
    )
    means = {cluster_no: tuple(mean) for cluster_no, *mean in cluster_rows}
    return [
        means.get(cluster_no, centroid)
        for cluster_no, centroid in enumerate(centroids, start=1)
    ]
