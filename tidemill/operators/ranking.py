"""Ranking, top-N and row numbering without sorting an entire key or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemill.functions.columns import indicator, make_struct
from tidemill.operators.folds import MAX, MIN, SUM
from tidemill.operators.ordered import (
    OrderedRows,
    lag,
    lead,
    partition_agg,
    remaining,
    row_number,
    running_agg,
)
from tidemill.plans.slices import composite_sort_key

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def descending_sort_key(df: DataFrame, column: str) -> Column:
    """Return an ascending sort key that orders a numeric column descending, with nulls last."""
    value = F.col(column)
    # Use the bitwise complement for integers, since negating the minimum value overflows.
    inverted = (
        F.bitwise_not(value)
        if isinstance(df.schema[column].dataType, IntegralType)
        else 0 - value
    )
    return make_struct(is_null=value.isNull(), mirrored=inverted)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(
        df, keys, F.min_by(F.struct(*df.columns), composite_sort_key(order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, using partial aggregation before the shuffle."""
    return _select_row_per_key(
        df, keys, F.max_by(F.struct(*df.columns), composite_sort_key(order_by))
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], row_agg: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(row_agg.alias("_row")).select("_row.*")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ascending ``order_by``, numbered from 1 in ``rank_col``.

    For small ``n``, Spark's window group limit keeps only ``n`` rows per key and task before the shuffle.
    Above the threshold for that optimization, hot keys are sliced instead.
    """
    if keys and n <= int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        ranked_df = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        sortable_df = df.withColumn("_order", F.struct(*order_by))
        ranked_df = (
            OrderedRows.by(sortable_df, keys, ["_order"])
            .add(**{rank_col: row_number()})
            .rows.drop("_order")
        )
    return ranked_df.where(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows overall by ascending ``order_by``, numbered from 1. Intended for small ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    sorted_rows = F.sort_array(
        F.collect_list(
            make_struct(order=F.struct(*order_by), row=F.struct(*df.columns))
        )
    )
    indexed_df = top_df.agg(sorted_rows.alias("listed")).select(F.posexplode("listed"))
    return indexed_df.select("col.row.*", (F.col("pos") + 1).alias(rank_col))


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index. ``order_by`` must uniquely identify each row."""
    return (
        OrderedRows.by(df, [], order_by)
        .add(**{index_col: row_number()})
        .rows.withColumn(index_col, F.col(index_col) - 1)
    )


def with_ranks(
    df: DataFrame, keys: Sequence[str], rank_by: Column, tiebreaker: str
) -> DataFrame:
    """Add ``row_no``, ``rank_no``, ``dense_rank_no``, ``rank_fraction`` and ``cumulative_share``.

    These are SQL's ``ROW_NUMBER``, ``RANK``, ``DENSE_RANK``, ``PERCENT_RANK`` and ``CUME_DIST``, as
    64-bit values. Rows with equal ``rank_by`` are peers; ``tiebreaker`` orders them for ``row_no``.
    """
    value = F.col("_value")
    row_no = F.col("row_no")
    partition_size = F.col("_size")
    is_first_peer = ~value.eqNullSafe(F.col("_before"))
    is_last_peer = ~value.eqNullSafe(F.col("_after"))
    ranked = (
        OrderedRows.by(
            df.withColumn("_value", make_struct(value=rank_by)),
            keys,
            ["_value", tiebreaker],
        )
        .add(
            row_no=row_number(),
            _size=partition_agg(SUM, indicator()),
            _before=lag(value),
            _after=lead(value),
        )
        .add(
            rank_no=running_agg(MAX, F.when(is_first_peer, row_no)),
            dense_rank_no=running_agg(SUM, indicator(is_first_peer)),
            _last_peer=remaining(MIN, F.when(is_last_peer, row_no)),
        )
    )
    return ranked.rows.select(
        *df.columns,
        "row_no",
        "rank_no",
        "dense_rank_no",
        ((F.col("rank_no") - 1) / F.greatest(partition_size - 1, F.lit(1))).alias(
            "rank_fraction"
        ),
        (F.col("_last_peer") / partition_size).alias("cumulative_share"),
    )
