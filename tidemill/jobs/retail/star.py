"""Fact and dimension tables of the retail star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column
from tidemill.sources.kinds import DIMENSION_FOREIGN_KEYS
from tidemill.sources.tables import read_table

CHANNELS = ("store", "catalog", "web")


def money(amount: ColumnLike) -> Column:
    return as_column(amount).cast("decimal(28,2)")


class StarSchema:
    def __init__(self, spark: SparkSession, data_dir: str):
        self._lines = read_table(spark, data_dir, "retail_lines")
        self._dimensions = read_table(spark, data_dir, "retail_dimensions")
        self.inventory = read_table(spark, data_dir, "retail_inventory")

    def sales(self, *channels: str) -> DataFrame:
        """Return the sales facts for the given channels, defaulting to all three."""
        return self._lines.where(
            ~F.col("is_return") & F.col("channel").isin(*(channels or CHANNELS))
        )

    def returns(self, *channels: str) -> DataFrame:
        return self._lines.where(
            F.col("is_return") & F.col("channel").isin(*(channels or CHANNELS))
        )

    def dimension(self, kind: str, join_key: str) -> DataFrame:
        """Return one dimension as a flat table, with its surrogate key aliased to ``join_key``."""
        dimension_df = self._dimensions.where(F.col("kind") == kind)
        return dimension_df.select(
            F.col("dim_sk").alias(join_key),
            *DIMENSION_FOREIGN_KEYS.get(kind, "").split(),
            f"{kind}.*",
        )

    def restrict(
        self, facts: DataFrame, join_key: str, kind: str, condition: Column
    ) -> DataFrame:
        """Filter facts with a semi join on ``join_key`` to the dimension rows that satisfy ``condition``."""
        return facts.join(
            self.dimension(kind, join_key).where(condition), join_key, "semi"
        )
