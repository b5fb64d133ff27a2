"""Per-class multivariate Gaussian models, with support for singular covariance matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.vectors import subtract
from tidemill.ml.moments import as_matrix, mean_vectors, second_moments
from tidemill.plans.sizing import collect_bounded, materialize_on_driver

# Eigenvalues at or below this fraction of the largest eigenvalue are treated as zero.
_RANK_TOLERANCE = 1e-9
# Limit on the total number of values across all models, since every scoring task loads all of them.
_MAX_MODEL_VALUES = 16_000_000


def fit_gaussians(
    df: DataFrame, vector_col: str, label_col: str, dimensions: int
) -> DataFrame:
    """Fit one Gaussian per integer label, returning its ``mean``, ``whitening`` and ``log_scale``.

    Labels whose vectors are all identical are omitted. The log density of ``x`` is
    ``log_scale - |whitening (x - mean)|^2 / 2``. It uses the pseudo-inverse and the pseudo-determinant
    of the population covariance (divisor n).
    """
    labelled_df = df.select(
        F.col(label_col).cast("int").alias("label"), F.col(vector_col).alias("vector")
    ).dropna()
    means_df = F.broadcast(
        materialize_on_driver(
            mean_vectors(labelled_df, "vector", ["label"]),
            _MAX_MODEL_VALUES // dimensions**2,
        )
    )
    centred_df = labelled_df.join(means_df, "label").withColumn(
        "vector", subtract("vector", "mean")
    )

    def decompose_covariance(moments: pa.Table) -> pa.Table:
        covariance = np.zeros((dimensions, dimensions))
        covariance[moments["row"].to_numpy(), moments["column"].to_numpy()] = moments[
            "moment"
        ].to_numpy()
        eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
        is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max()
        whitening = (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])).T
        return pa.table(
            {
                "label": moments["label"][:1],
                "whitening": pa.array(
                    [whitening.tolist()], pa.list_(pa.list_(pa.float64()))
                ),
                "log_scale": [
                    -(
                        dimensions * math.log(2 * math.pi)
                        + np.log(eigenvalues[is_nonzero]).sum()
                    )
                    / 2
                ],
            }
        )

    covariances = second_moments(centred_df, "vector", "label").groupBy("label")
    params_df = covariances.applyInArrow(
        decompose_covariance,
        "label int, whitening array<array<double>>, log_scale double",
    )
    return params_df.where(F.size("whitening") > 0).join(means_df, "label")


def predict_class(df: DataFrame, vector_col: str, models_df: DataFrame) -> DataFrame:
    """Add the label with the highest density as ``predicted_class``, along with its ``log_density``.

    Ties go to the lowest label.
    """
    dimensions = models_df.agg(F.max(F.size("mean"))).first()[0] or 1
    model_rows = (
        collect_bounded(models_df, _MAX_MODEL_VALUES // dimensions**2)
        .sort_by("label")
        .to_pylist()
    )
    models = [
        (
            row["label"],
            np.array(row["mean"]),
            np.array(row["whitening"]),
            row["log_scale"],
        )
        for row in model_rows
    ]
    broadcast_models = df.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("predicted_class int, log_density double")
    def score(vectors: pa.Array) -> pa.Array:
        matrix = as_matrix(vectors)
        labels = np.zeros(len(matrix), np.int32)
        max_log_density = np.full(len(matrix), -np.inf)
        for label, mean, whitening, log_scale in reversed(broadcast_models.value):
            log_density = (
                log_scale - np.square((matrix - mean) @ whitening.T).sum(axis=1) / 2
            )
            is_best = log_density >= max_log_density
            labels[is_best], max_log_density[is_best] = label, log_density[is_best]
        null_mask = np.full(len(matrix), not broadcast_models.value)
        columns = pa.array(labels, mask=null_mask), pa.array(
            max_log_density, mask=null_mask
        )
        return pa.StructArray.from_arrays(
            columns, names=["predicted_class", "log_density"]
        )

    return df.withColumn(
        "_best", score(F.col(vector_col).cast("array<double>"))
    ).select(*df.columns, "_best.*")
