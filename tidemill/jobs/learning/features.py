"""Feature vector preprocessing and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions import vectors
from tidemill.ml.moments import mean_vectors, second_moments
from tidemill.ml.scaler import Scaler, ScalerModel
from tidemill.sources.formats import PARQUET
from tidemill.sources.tables import read_table, read_table_stream
from tidemill.storage import SharedPath
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun

FEATURE_COUNT = 8


def filter_valid_features(points: DataFrame) -> DataFrame:
    return points.where(vectors.is_valid_vector("features", FEATURE_COUNT))


def feature_scaler(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Fit a standard scaler on the feature table, save it, and apply the saved model to the stream of points.

    An existing model is reused without refitting, so scaling stays consistent when the job resumes.
    """
    run = StreamRun(spark, stream)
    scaler_params = {"inputCol": "features", "outputCol": "standardised"}

    def fit_and_save(path: SharedPath) -> None:
        fitted_model = Scaler(**scaler_params).fit(
            filter_valid_features(read_table(spark, data_dir, "feature_points"))
        )
        PARQUET.write(fitted_model.to_rows(spark), path.uri)

    model_path = SharedPath(spark, model) if model else run.folder / "model"
    model_path.publish(fit_and_save)
    scaler_model = ScalerModel.from_rows(
        spark.read.parquet(model_path.uri), **scaler_params
    )
    scaled_df = scaler_model.transform(
        filter_valid_features(read_table_stream(spark, data_dir, "feature_points"))
    )
    exploded_df = scaled_df.select(
        "point_id", F.posexplode("standardised").alias("position", "scaled")
    )
    return run.append(
        exploded_df.select(
            "point_id", (F.col("position") + 1).alias("feature_no"), "scaled"
        )
    )


def vector_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature vector's norms, plus its dot product with and distances from the mean vector."""
    points = filter_valid_features(read_table(spark, data_dir, "feature_points"))
    mean_vector = F.lit(mean_vectors(points, "features").first()["mean"]).cast(
        "array<double>"
    )
    return points.select(
        "point_id",
        vectors.l1_norm("features").alias("l1_norm"),
        vectors.l2_norm("features").alias("l2_norm"),
        vectors.max_norm("features").alias("max_norm"),
        vectors.dot("features", mean_vector).alias("dot_mean"),
        vectors.euclidean_distance("features", mean_vector).alias("euclidean_distance"),
        vectors.cosine_distance("features", mean_vector).alias("cosine_distance"),
    )


def vector_moment_matrix(
    spark: SparkSession, data_dir: str, *, dimensions: int = 64
) -> DataFrame:
    """Compute the second-moment matrix of the unit-normalised embeddings with a bias term of 1 appended.

    Returns the upper triangle of the mean outer product, as used in the least-squares normal equations.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select(
        F.col("embedding").cast("array<double>")
    )
    valid_embeddings = embeddings.where(
        vectors.is_valid_vector("embedding", dimensions)
        & (vectors.max_norm("embedding") > 0)
    )
    moments = second_moments(
        valid_embeddings.select(
            F.array_append(vectors.normalize("embedding"), 1.0).alias("biased")
        ),
        "biased",
    )
    return moments.select(
        (F.col("row") + 1).alias("row_no"),
        (F.col("column") + 1).alias("col_no"),
        "moment",
    )
