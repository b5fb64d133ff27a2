"""``pyspark.ml`` pipeline stages that standardise features to zero mean and unit variance.

MLlib's scaler requires its own vector type. This one works on plain arrays, and its model can also be stored as a table.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.vectors import subtract
from tidemill.ml.moments import position_statistics


class ScalerModel(
    Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Standardises a vector column of a batch or streaming DataFrame. Zero-variance features become 0."""

    means = Param(
        Params._dummy(),
        "means",
        "the mean of each position",
        TypeConverters.toListFloat,
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "the deviation of each position",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    @classmethod
    def from_rows(cls, stats_df: DataFrame, **params: object) -> ScalerModel:
        """Build a model from a DataFrame with the ``mean`` and ``deviation`` of each vector ``position``."""
        rows = sorted(stats_df.select("position", "mean", "deviation").collect())
        return cls(
            means=[row.mean for row in rows],
            deviations=[row.deviation for row in rows],
            **params,
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        positions_df = spark.range(
            0, len(self.getOrDefault(self.means)), numPartitions=1
        )
        position = F.col("id").cast("int")
        values = [
            F.get(self._literal(param), position)
            for param in (self.means, self.deviations)
        ]
        return positions_df.select(position, *values).toDF(
            "position", "mean", "deviation"
        )

    def _literal(self, param: Param) -> Column:
        return F.lit(self.getOrDefault(param)).cast("array<double>")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = F.zip_with(
            subtract(self.getInputCol(), self._literal(self.means)),
            self._literal(self.deviations),
            lambda centred, stddev: F.when(stddev > 0, centred / stddev).otherwise(0.0),
        )
        return dataset.withColumn(self.getOutputCol(), scaled)


class Scaler(
    Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the mean and sample standard deviation of each feature in a vector column."""

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        stats_df = position_statistics(dataset, self.getInputCol())
        return ScalerModel.from_rows(
            stats_df, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )
