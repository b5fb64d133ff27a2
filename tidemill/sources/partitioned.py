"""Partitioned Parquet tables with dynamic and static partition overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.storage import SharedPath

DEFAULT_PARTITION = "__DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table created by the current run.

    Partition values are strings; null and empty values map to ``DEFAULT_PARTITION``.
    """

    path: SharedPath
    partition_by: Sequence[str]
    schema: StructType

    @classmethod
    def create(
        cls, df: DataFrame, path: SharedPath, partition_by: Sequence[str]
    ) -> PartitionedTable:
        cast_df = df.withColumns(
            {column: F.col(column).cast("string") for column in partition_by}
        )
        table = cls(path, partition_by, cast_df.schema)
        table._routed(df).write.partitionBy(*partition_by).parquet(path.uri)
        return table

    def overwrite_touched(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = (
            self._routed(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(*self.partition_by).parquet(self.path.uri)

    def overwrite_named(self, partition_value: str, df: DataFrame) -> None:
        """Overwrite one top-level partition, even if ``df`` is empty (static partition overwrite)."""
        if not partition_value.replace("_", "").replace("-", "").isalnum():
            raise ValueError(
                f"a partition to name consists of letters, digits, _ and -, unlike {partition_value!r}"
            )
        partition_col, *subpartition_cols = self.partition_by
        rebalanced_df = self._routed(
            df.withColumn(partition_col, F.lit(partition_value))
        ).drop(partition_col)
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*subpartition_cols).parquet(
            (self.path / f"{partition_col}={partition_value}").uri
        )

    def read(self) -> DataFrame:
        return self.path.spark.read.schema(self.schema).parquet(self.path.uri)

    def _routed(self, df: DataFrame) -> DataFrame:
        """Normalize partition values and rebalance by them to avoid small files.

        The rebalance hint lets Spark split skewed partitions.
        """
        partition_exprs = {
            column: F.coalesce(
                F.nullif(F.col(column).cast("string"), F.lit("")),
                F.lit(DEFAULT_PARTITION),
            )
            for column in self.partition_by
        }
        return (
            df.withColumns(partition_exprs)
            .select(*self.schema.names)
            .hint("rebalance", *self.partition_by)
        )
