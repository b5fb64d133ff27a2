"""Skew handling for many-to-many joins in which a few keys produce most of the work.

Adaptive query execution balances a join by input size. When a key repeats on both sides, a small
input can still produce most of the row pairs. This module counts pairs per key first, then splits the cross
product of each hot key into a grid of tiles that separate tasks join (fragment and replicate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of, all_not_null
from tidemill.plans.sizing import (
    get_max_slices,
    get_min_slice_rows,
    materialize_on_driver,
)

# Comparing a pair is much cheaper than shuffling a row, so task sizing counts this many pairs as one row.
_PAIRS_PER_ROW = 10


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Run a skew-aware ``inner``, ``left``, ``semi`` or ``anti`` equi-join with an additional condition.

    Both sides are scanned once more than in a regular join. They must share no column names except the join keys.
    """
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = (
        all_of(F.col(key) == F.col(alias) for key, alias in right_key_aliases.items())
        & condition
    )
    grids_df = _compute_tile_grids(left, right, keys, splits_right=how == "inner")
    if grids_df is None:
        return left.join(
            right.withColumnsRenamed(right_key_aliases), join_condition, how
        ).drop(*right_key_aliases.values())

    # Rows with a null join key never match, so salt them with a row hash to spread them across partitions.
    salted_row = F.when(all_not_null(*keys), F.col("_row")).otherwise(
        F.hash(*left.columns)
    )
    left_tiled = _place(left, grids_df, keys, "_row", "_column").withColumn(
        "_row", salted_row
    )
    right_tiled = _place(
        right.where(all_not_null(*keys)), grids_df, keys, "_column", "_row"
    )
    tile_aliases = {"_row": "_right_row", "_column": "_right_column"}
    num_partitions = get_max_slices(left.sparkSession)
    joined_df = left_tiled.repartition(num_partitions, *keys, *tile_aliases).join(
        right_tiled.repartition(num_partitions, *keys, *tile_aliases)
        .withColumnsRenamed(right_key_aliases | tile_aliases)
        .hint("merge"),
        join_condition
        & all_of(F.col(axis) == F.col(alias) for axis, alias in tile_aliases.items()),
        how,
    )
    return joined_df.drop(
        *right_key_aliases.values(), *tile_aliases, *tile_aliases.values()
    )


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], splits_right: bool
) -> DataFrame | None:
    """Compute the tile grid dimensions, ``_rows`` and ``_columns``, for the keys with the most row pairs.

    Return ``None`` if a regular join is sufficient: no key needs tiling, and pairs do not greatly outnumber rows.
    """
    spark = left.sparkSession
    observation = Observation()
    left_counts_df = left.groupBy(*keys).agg(F.count("*").alias("_height"))
    right_counts_df = right.groupBy(*keys).agg(F.count("*").alias("_width"))
    left_count = F.col("_height").cast("double")
    right_count = F.col("_width")
    pair_count = left_count * right_count
    metrics = (
        F.sum(pair_count).alias("pairs"),
        F.max(pair_count).alias("most"),
        F.sum(left_count + right_count).alias("rows"),
    )
    key_counts_df = left_counts_df.join(right_counts_df, list(keys)).observe(
        observation, *metrics
    )
    top_keys_df = materialize_on_driver(
        key_counts_df.orderBy(pair_count.desc()).limit(get_max_slices(spark)),
        get_max_slices(spark),
    )
    if top_keys_df.isEmpty():
        return None

    stats = observation.get
    pairs_per_task = max(
        _PAIRS_PER_ROW * get_min_slice_rows(spark),
        stats["pairs"] / get_max_slices(spark),
    )
    if stats["most"] <= pairs_per_task and stats["pairs"] <= max(
        pairs_per_task, _PAIRS_PER_ROW * stats["rows"]
    ):
        return None
    num_tiles = F.ceil(pair_count / pairs_per_task)
    grid_rows = (
        F.least(num_tiles, F.ceil(F.sqrt(num_tiles * left_count / right_count)))
        if splits_right
        else num_tiles
    )
    grid_shape = grid_rows.cast("int").alias("_rows"), F.ceil(
        num_tiles / grid_rows
    ).cast("int").alias("_columns")
    return F.broadcast(top_keys_df.select(*keys, *grid_shape))


def _place(
    df: DataFrame,
    grids_df: DataFrame,
    keys: Sequence[str],
    hash_axis: str,
    replica_axis: str,
) -> DataFrame:
    """Hash each row to one index on ``hash_axis`` of its key's grid and replicate it along ``replica_axis``."""
    num_buckets, num_replicas = (
        F.coalesce(f"{axis}s", F.lit(1)) for axis in (hash_axis, replica_axis)
    )
    bucket_index = F.pmod(F.hash(*df.columns), num_buckets)
    replica_index = F.explode(F.sequence(F.lit(0), num_replicas - 1))
    return df.join(grids_df, list(keys), "left").select(
        *df.columns, bucket_index.alias(hash_axis), replica_index.alias(replica_axis)
    )
