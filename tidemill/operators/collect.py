"""Aggregations that collect a group's values into a single string or map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null, make_struct
from tidemill.operators.ordered import OrderedRows
from tidemill.plans.slices import SLICE, composite_sort_key


def concat_ordered_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    text_col: str,
    output_col: str,
    separator: str = ",",
) -> DataFrame:
    """Concatenate each key's non-null strings in order with ``separator``, omitting keys that have none.

    A hot key's rows are sorted and concatenated per slice, so the final task only merges the partial results.
    """

    def concat_sorted(sort_key: Column, input_col: str) -> Column:
        entries = F.sort_array(
            F.collect_list(make_struct(position=sort_key, piece=F.col(input_col)))
        )
        return F.array_join(entries["piece"], separator).alias(output_col)

    ordered_rows = OrderedRows.by(df.where(all_not_null(text_col)), keys, order_cols)
    partials_df = ordered_rows.sliced.groupBy(*ordered_rows.groups).agg(
        concat_sorted(composite_sort_key(order_cols), text_col)
    )
    return (
        partials_df.groupBy(*keys).agg(concat_sorted(F.col(SLICE), output_col))
        if SLICE in partials_df.columns
        else partials_df
    )


def collect_value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return a map per key from each non-null value to its count, in ascending order of value."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    entries = F.sort_array(
        F.collect_list(F.when(all_not_null(value_col), F.struct(value_col, "_count")))
    )
    return counts_df.groupBy(*keys).agg(F.map_from_entries(entries).alias(output_col))
