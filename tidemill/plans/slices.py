"""Split the sorted rows of a hot key into contiguous slices that separate tasks can process.

Boundaries are sampled, as in a range partitioner, but are fixed before any row is assigned to a
slice. A task that is retried after executor loss therefore sees the same slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.columns import long_array, evaluate_once
from tidemill.plans.sizing import (
    collect_bounded,
    get_max_slices,
    get_min_slice_rows,
    get_target_slice_rows,
)

SLICE = "_slice"

_SAMPLES_PER_SLICE = 32
_MIN_GLOBAL_SLICE_ROWS = 500


@dataclass(frozen=True)
class SlicedRows:
    """A DataFrame with a ``_slice`` column, and the range of slice IDs for each hot key.

    Slice IDs increase with the sort order and are unique across keys. The column is null for keys
    that were not split.
    """

    rows: DataFrame
    chains: tuple[range, ...]


def composite_sort_key(columns: Sequence[str]) -> Column:
    """Build a single sort key equivalent to ordering by ``columns`` ascending with nulls first."""
    fields = [F.col(name).alias(f"field{index}") for index, name in enumerate(columns)]
    return F.struct(*fields) if fields else F.lit(0)


def slice_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows:
    """Find the keys with more rows than the target slice size and split them into ranges of ``order_by``.

    If ``keys`` is empty, the whole table is treated as one hot key.
    """
    spark = df.sparkSession
    total_rows = df.count()
    if keys:
        slice_size = get_target_slice_rows(spark, total_rows)
    else:
        slice_size = max(
            min(_MIN_GLOBAL_SLICE_ROWS, get_min_slice_rows(spark)),
            math.ceil(total_rows / get_max_slices(spark)),
        )
    unsliced = SlicedRows(df.withColumn(SLICE, F.lit(None).cast("int")), ())
    if total_rows <= slice_size:
        return unsliced

    boundaries_df = _sample_slice_boundaries(df, keys, order_by, slice_size)
    boundaries_table = collect_bounded(
        boundaries_df, _SAMPLES_PER_SLICE * get_max_slices(spark)
    )
    slice_ranges: list[range] = []
    for boundaries in boundaries_table["_cuts"]:
        first_slice = slice_ranges[-1].stop if slice_ranges else 0
        slice_ranges.append(range(first_slice, first_slice + len(boundaries) + 1))
    if not slice_ranges:
        return unsliced
    lookup_table = boundaries_table.append_column(
        "_first_slice", [[slice_range.start for slice_range in slice_ranges]]
    )
    lookup_df = spark.createDataFrame(
        lookup_table, boundaries_df.schema.toNullable().add("_first_slice", "long")
    )
    return SlicedRows(
        _assign_slices(df, keys, order_by, lookup_df, max(map(len, slice_ranges))),
        tuple(slice_ranges),
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_size: int
) -> DataFrame:
    """Return, for each hot key, the sorted upper boundaries of slices of about ``slice_size`` rows.

    The sample has about 32 rows per slice and the result about one boundary per slice, so both are
    bounded by ``get_max_slices`` regardless of table size.
    """
    stride = min(slice_size, _SAMPLES_PER_SLICE)
    sample_df = df.select(
        composite_sort_key(keys).alias("_hot_key"),
        composite_sort_key(order_by).alias("_cut"),
    )
    sample_df = sample_df.sample(fraction=stride / slice_size, seed=0)
    if not keys:
        sorted_samples = F.sort_array(F.collect_list("_cut"))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % stride == 0
        )
        return sample_df.groupBy("_hot_key").agg(boundaries.alias("_cuts"))
    position = F.row_number().over(Window.partitionBy("_hot_key").orderBy("_cut"))
    boundaries_df = sample_df.withColumn("_place", position).where(
        F.col("_place") % stride == 0
    )
    return boundaries_df.groupBy("_hot_key").agg(
        F.sort_array(F.collect_list("_cut")).alias("_cuts")
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries_df: DataFrame,
    max_slices_per_key: int,
) -> DataFrame:
    """Assign a slice ID to each row of a hot key."""
    if keys:
        joined_df = df.join(
            F.broadcast(boundaries_df),
            composite_sort_key(keys) == F.col("_hot_key"),
            "left",
        )
    else:
        joined_df = df.withColumns(
            {"_cuts": boundaries_df.select("_cuts").scalar(), "_first_slice": F.lit(0)}
        )
    joined_df = _count_boundaries_below(
        joined_df, F.col("_cuts"), composite_sort_key(order_by), max_slices_per_key
    )
    # Block predicate pushdown into the binary search, where a filter on the slice would triple in size at each step.
    slice_id = evaluate_once((F.col("_first_slice") + F.col("_passed")).cast("int"))
    return joined_df.select(*df.columns, slice_id.alias(SLICE))


def quantiles(column: str, num_buckets: int) -> Column:
    """Return an aggregate of the approximate quantiles that split a numeric column into equal-frequency buckets."""
    probabilities = F.expr(
        f"array({', '.join(f'{index / num_buckets}D' for index in range(1, num_buckets))})"
    )
    return F.percentile_approx(column, probabilities, 4 * num_buckets)


def with_bucket_index(
    df: DataFrame, value: Column, boundaries: Sequence[int], name: str
) -> DataFrame:
    """Add the bucket index of an integer value: the number of distinct boundaries strictly below it."""
    distinct_boundaries = sorted(set(boundaries))
    bucketed_df = _count_boundaries_below(
        df, long_array(distinct_boundaries), value, len(distinct_boundaries)
    )
    return bucketed_df.select(*df.columns, evaluate_once(F.col("_passed")).alias(name))


def _count_boundaries_below(
    df: DataFrame, boundaries: Column, value: Column, max_boundaries: int
) -> DataFrame:
    """Add ``_passed``, the number of boundaries below ``value``, using a binary search unrolled into generated code."""
    df = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_count = F.col("_passed") + (1 << bit)
        df = df.withColumn(
            "_passed",
            F.when(
                F.get(boundaries, candidate_count - 1) < value, candidate_count
            ).otherwise(F.col("_passed")),
        )
    return df
