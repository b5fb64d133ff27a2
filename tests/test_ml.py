"""Tests for ML models on datasets with known results."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.support import assert_same_rows, get_data_dir
from tidemill.jobs.learning.features import filter_valid_features
from tidemill.ml.gaussian import predict_class, fit_gaussians
from tidemill.ml.kmeans import fit_centroids
from tidemill.ml.regression import fit_linear_regression
from tidemill.ml.scaler import Scaler
from tidemill.sources.tables import read_table


def test_gaussian_density_with_singular_covariance(spark):
    collinear_df = spark.createDataFrame(
        [([1.0, 1.0], 4), ([-1.0, -1.0], 4)], "x array<double>, label int"
    )
    test_df = spark.createDataFrame([([0.0, 0.0],), ([1.0, 1.0],)], "x array<double>")
    predictions = sorted(
        predict_class(
            test_df, "x", fit_gaussians(collinear_df, "x", "label", 2)
        ).collect()
    )
    assert [math.exp(row.log_density) for row in predictions] == pytest.approx(
        [0.11254, 0.068259], abs=1e-5
    )


def test_classifier_beats_majority_baseline_on_held_out_data(spark):
    labelled_df = filter_valid_features(
        read_table(spark, get_data_dir("sf0.01"), "feature_points")
    ).dropna(subset="class_no")
    train_df, test_df = labelled_df.randomSplit([2.0, 1.0], seed=1)
    predictions = predict_class(
        test_df, "features", fit_gaussians(train_df, "features", "class_no", 8)
    ).collect()
    majority_class_count = max(
        sum(row.class_no == label for row in predictions) for label in range(3)
    )
    assert (
        sum(row.predicted_class == row.class_no for row in predictions)
        > majority_class_count
    )


def test_kmeans_leaves_empty_cluster_centroid_unchanged(spark):
    points_df = spark.createDataFrame([(0.0,), (2.0,)], "x double")
    assert fit_centroids(points_df, ["x"], [(5.0,), (5.0,), (90.0,)], iterations=3) == [
        (1.0,),
        (5.0,),
        (90.0,),
    ]


def test_linear_regression_requires_two_distinct_x_values(spark):
    points_df = spark.createDataFrame(
        [(0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (4.0, math.nan)], "x double, y double"
    )
    assert_same_rows(
        fit_linear_regression(points_df, "x", "y"), [(None, None, 3, None)]
    )


def test_scaler_can_be_saved_and_loaded_in_pipeline(spark, tmp_path):
    points_df = spark.createDataFrame(
        [([1.0, 0.1],), ([3.0, 0.1],), ([5.0, 0.1],)], "v array<double>"
    )
    stages = [
        Scaler(inputCol="v", outputCol="z"),
        SQLTransformer(statement="SELECT z[0], z[1] FROM __THIS__"),
    ]
    Pipeline(stages=stages).fit(points_df).save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(
        loaded_model.transform(points_df), [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]
    )
