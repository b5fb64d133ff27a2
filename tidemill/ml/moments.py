"""Means and second moments of a column of fixed-length vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Return a zero-copy matrix view of an Arrow array of equal-length vectors, with one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def position_statistics(
    df: DataFrame, vector_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``mean`` and sample standard ``deviation`` per key and 0-based vector ``position``.

    A constant position yields exactly its value and 0, with no floating-point error.
    """
    exploded_df = df.select(*keys, F.posexplode(vector_col).alias("position", "value"))
    has_variance = F.min("value") < F.max("value")
    return exploded_df.groupBy(*keys, "position").agg(
        F.when(has_variance, F.avg("value")).otherwise(F.min("value")).alias("mean"),
        F.when(has_variance, F.stddev_samp("value")).otherwise(0.0).alias("deviation"),
    )


def mean_vectors(df: DataFrame, vector_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the element-wise ``mean`` vector per key."""
    entries = F.sort_array(F.collect_list(F.struct("position", "mean")))
    return (
        position_statistics(df, vector_col, keys)
        .groupBy(*keys)
        .agg(entries["mean"].alias("mean"))
    )


def second_moments(
    df: DataFrame, vector_col: str, label_col: str | None = None
) -> DataFrame:
    """Compute the upper triangle of the mean outer product per integer label, as ``row``, ``column`` and ``moment``.

    Each Arrow batch is pre-aggregated by matrix multiplication, which avoids exploding to one row per
    vector and pair of positions.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = as_matrix(batch["vector"])
            labels = batch["label"].to_numpy()
            row_indices, col_indices = np.triu_indices(matrix.shape[1])
            for label in np.unique(labels):
                label_vectors = matrix[labels == label]
                totals = (label_vectors.T @ label_vectors)[row_indices, col_indices]
                constant_arrays = [
                    np.full(len(totals), value, dtype=np.int64)
                    for value in (label, len(label_vectors))
                ]
                yield pa.record_batch(
                    [*constant_arrays, row_indices, col_indices, totals],
                    names=["label", "vectors", "row", "column", "total"],
                )

    labelled_df = df.select(
        (F.col(label_col) if label_col else F.lit(0)).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    partials_df = labelled_df.mapInArrow(
        compute_partial_sums,
        "label long, vectors long, row long, column long, total double",
    )
    moments_df = partials_df.groupBy("label", "row", "column").agg(
        (F.sum("total") / F.sum("vectors")).alias("moment")
    )
    label_exprs = (
        [F.col("label").cast(df.schema[label_col].dataType).alias(label_col)]
        if label_col
        else []
    )
    return moments_df.select(
        *label_exprs, F.col("row").cast("int"), F.col("column").cast("int"), "moment"
    )
