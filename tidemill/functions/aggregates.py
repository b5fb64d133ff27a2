"""Aggregate functions composed of built-in ones, so they pre-aggregate on tables and on streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column, make_struct, sum_or_zero
from tidemill.functions.text import md5_prefix

_SKETCH_LOG_SIZE = 14


def weighted_average(value: ColumnLike, weight: ColumnLike) -> Column:
    """A struct of ``weight`` and ``mean`` over the rows with a value and a positive weight."""
    value = as_column(value)
    weight = as_column(weight)
    counted = F.when(value.isNotNull() & (weight > 0), weight)
    return make_struct(
        weight=sum_or_zero(counted), mean=F.sum(value * counted) / F.sum(counted)
    )


def first_non_null(value: ColumnLike, order: ColumnLike) -> Column:
    """The first value by ``order`` that is not null."""
    return F.min_by(value, F.when(as_column(value).isNotNull(), as_column(order)))


def last_non_null(value: ColumnLike, order: ColumnLike) -> Column:
    """The last value by ``order`` that is not null."""
    return F.max_by(value, F.when(as_column(value).isNotNull(), as_column(order)))


def arg_max(result: ColumnLike, value: ColumnLike, arrival: ColumnLike) -> Column:
    """``result`` in the row with the largest non-null value. The lowest arrival number wins a tie."""
    return F.max_by(
        result,
        F.when(as_column(value).isNotNull(), F.struct(value, F.bitwise_not(arrival))),
    )


def approx_distinct(value: ColumnLike) -> Column:
    """The number of distinct non-null values, from their 16,384 smallest hashes; the standard error is 0.8%.

    A union trims the sketch to exactly those hashes, so neither order nor repeats can move the estimate.
    """
    sketch = F.theta_sketch_agg(value, _SKETCH_LOG_SIZE)
    return F.theta_sketch_estimate(F.theta_union(sketch, sketch, _SKETCH_LOG_SIZE))


def checksum(*columns: ColumnLike) -> Column:
    """The exact sum of a hash of each row's columns, joined by bars with null as empty text."""
    line = F.concat_ws(
        "|",
        *[
            F.coalesce(as_column(column).cast("string"), F.lit(""))
            for column in columns
        ],
    )
    return sum_or_zero(md5_prefix(line).cast("decimal(28,0)"))
