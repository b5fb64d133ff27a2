"""Explode rows over integer ranges of arbitrary length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.plans.sizing import get_shuffle_partitions

_BLOCK_SIZE = 4096


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str, spread: bool = True
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive. An empty range produces no rows.

    Ranges are split into blocks first to avoid building very large arrays. With ``spread``, the blocks
    are repartitioned so that a long range is expanded across many tasks.
    """
    bounds_df = df.withColumns(
        {"_first": first.cast("long"), "_last": last.cast("long")}
    )
    blocks_df = bounds_df.where(F.col("_first") <= F.col("_last")).withColumn(
        "_first",
        F.explode(F.sequence("_first", "_last", F.lit(_BLOCK_SIZE).cast("long"))),
    )
    if spread:
        blocks_df = blocks_df.repartition(get_shuffle_partitions(df.sparkSession))
    block_values = F.sequence(
        "_first", F.least("_last", F.col("_first") + (_BLOCK_SIZE - 1))
    )
    return blocks_df.withColumn(output_col, F.explode(block_values)).drop(
        "_first", "_last"
    )
