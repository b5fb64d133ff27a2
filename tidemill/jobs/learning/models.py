"""K-means clustering, linear regression and Gaussian classification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of
from tidemill.functions.numbers import is_finite
from tidemill.jobs.learning.features import FEATURE_COUNT, filter_valid_features
from tidemill.ml.gaussian import predict_class, fit_gaussians
from tidemill.ml.kmeans import centroids_to_dataframe, fit_centroids, nearest_cluster
from tidemill.ml.regression import fit_linear_regression, predict_prequential
from tidemill.sources.formats import CSV, PARQUET
from tidemill.sources.tables import read_table
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun

_POSITION_COLUMNS = ("pos_x", "pos_y")


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    points: str | None = None,
    centroids: str | None = None,
    clusters: int = 4,
    iterations: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Run k-means on 2D points, write the cluster assignments, and return the centroids with their cluster sizes.

    Centroids are initialized from the first points of the table at ``centroids``, which defaults to the input points.
    """
    has_valid_position = all_of(map(is_finite, _POSITION_COLUMNS))
    points_df = (
        read_table(spark, data_dir, "feature_points", points)
        .where(has_valid_position)
        .select("point_id", *_POSITION_COLUMNS)
    )
    seeds_df = read_table(spark, data_dir, "feature_points", centroids or points).where(
        has_valid_position
    )
    initial_centroids = [
        tuple(row)
        for row in seeds_df.orderBy("point_id")
        .limit(clusters)
        .select(*_POSITION_COLUMNS)
        .collect()
    ]
    fitted_centroids = fit_centroids(
        points_df, _POSITION_COLUMNS, initial_centroids, iterations
    )

    assignments = PARQUET.store(
        points_df.withColumn(
            "cluster_no", nearest_cluster(_POSITION_COLUMNS, fitted_centroids)
        ),
        output,
    )
    cluster_sizes = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("point_count")
    )
    return (
        centroids_to_dataframe(spark, fitted_centroids, ["centroid_x", "centroid_y"])
        .join(cluster_sizes, "cluster_no", "left")
        .fillna(0, "point_count")
    )


def linear_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    points: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Fit a least-squares regression of ``response`` on ``pos_x``, and write its coefficients and error as CSV."""
    model_df = fit_linear_regression(
        read_table(spark, data_dir, "feature_points", points), "pos_x", "response"
    )
    return CSV.store(
        model_df.withColumnsRenamed({"intercept": "theta0", "slope": "theta1"}), output
    )


def incremental_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    min_points: int = 10,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Run online linear regression, predicting each incoming point's response before training on that point."""
    run = StreamRun(spark, stream)
    points = run.read(data_dir, "feature_points").select(
        "point_id", "pos_x", "response"
    )

    def predict_batch(batch: MicroBatch) -> DataFrame:
        predictions = predict_prequential(
            batch, batch.rows(), "pos_x", "response", "point_id", min_points
        )
        return predictions.select("point_id", "trained_on", "prediction")

    return run.append_each(run.stream(points, arrival="point_id"), predict_batch)


def gaussian_class_scores(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Fit a Gaussian per class, write the models to a table, and predict the most likely class for each point."""
    points = filter_valid_features(read_table(spark, data_dir, "feature_points"))
    models_df = PARQUET.store(
        fit_gaussians(points, "features", "class_no", FEATURE_COUNT), models
    )
    return predict_class(points, "features", models_df).select(
        "point_id", "predicted_class", "log_density"
    )
