"""Time-based and count-based window assignment, and operations over whole windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, as_column, indicator, make_struct
from tidemill.functions.numbers import floor_div
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import LAST, SUM
from tidemill.operators.ordered import OrderedRows, partition_agg, row_number


def tumbling_window(time_col: ColumnLike, size_ms: int, offset_ms: int = 0) -> Column:
    """Return the ``window`` grouping column for tumbling windows, aligned to the epoch plus the offset."""
    return sliding_window(time_col, size_ms, size_ms, offset_ms)


def sliding_window(
    time_col: ColumnLike, size_ms: int, slide_ms: int, offset_ms: int = 0
) -> Column:
    """Return the ``window`` grouping column for windows that start every ``slide_ms``.

    Spark does not support gaps between windows. If the slide exceeds the size, the column covers the
    whole slide interval; filter with ``in_sliding_window`` to drop the rows in the gaps.
    """
    durations = max(size_ms, slide_ms), slide_ms, offset_ms % slide_ms
    return F.window(time_col, *[f"{duration} milliseconds" for duration in durations])


def in_sliding_window(
    time_col: ColumnLike, size_ms: int, slide_ms: int, offset_ms: int = 0
) -> Column:
    return (
        F.lit(True)
        if slide_ms <= size_ms
        else F.pmod(epoch_ms(time_col) - offset_ms, F.lit(slide_ms)) < size_ms
    )


def get_window_start(window: ColumnLike = "window") -> Column:
    return as_column(window)["start"].cast("timestamp_ntz")


def assign_count_windows(row_num: ColumnLike, size: int, slide: int) -> Column:
    """Return the indices of the count windows that contain ``row_num``, the 1-based row number within a key.

    Window ``i`` (0-based) contains the ``size`` rows after the first ``i * slide`` rows.
    """
    if size < 1 or slide < 1:
        raise ValueError(f"size and slide must be positive, not {size} and {slide}")
    index = as_column(row_num) - 1
    first_window = F.greatest(floor_div(index - size, slide) + 1, F.lit(0))
    last_window = floor_div(index, slide)
    return F.when(
        first_window <= last_window, F.sequence(first_window, last_window)
    ).otherwise(F.array())


def with_eviction_columns(
    df: DataFrame, window_keys: Sequence[str], arrival_col: str, value_col: str
) -> DataFrame:
    """Add the evictor inputs: ``rows_after``, the number of later arrivals in the window, and its ``last_value``.

    Count-based eviction keeps ``rows_after < n``; delta-based eviction compares against ``last_value``.
    """
    ordered = OrderedRows.by(df, window_keys, [arrival_col]).add(
        _place=row_number(),
        _size=partition_agg(SUM, indicator()),
        _last=partition_agg(LAST, make_struct(value=F.col(value_col))),
    )
    rows_after = F.col("_size") - F.col("_place")
    return ordered.rows.select(
        *df.columns,
        rows_after.alias("rows_after"),
        F.col("_last.value").alias("last_value"),
    )


def with_median_flag(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``is_middle``, flagging the one or two rows per key whose mean is the median of a non-null column.

    This avoids Spark's ``median``, which holds all distinct values of a group in one task's memory.
    """
    ranked = OrderedRows.by(df, keys, [value_col, id_col]).add(
        _place=row_number(), _size=partition_agg(SUM, indicator())
    )
    is_middle = F.abs(2 * F.col("_place") - F.col("_size") - 1) <= 1
    return ranked.rows.select(*df.columns, is_middle.alias("is_middle"))
