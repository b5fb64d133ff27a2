"""Maximum value over the intervals that contain a point, computed without joining intervals to points.

Each interval is split into segments on the coarsest of several grids whose cells are no longer than the interval. Every
segment then touches a cell boundary, so a running maximum in each direction finds the maximum over the segments that
contain a point. Each point probes its cell in every grid. Segments are pre-aggregated by position, so the number of
rows in a cell is bounded by the cell width, regardless of key skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.folds import MAX, aggregate_by_key
from tidemill.operators.ordered import WindowSpecs, remaining, running_agg

_CELL_FANOUT = 16


def max_over_covering_intervals(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    point_col: str,
    value_col: str,
    longest: int,
) -> DataFrame:
    """Return, per key and distinct point, the maximum value over the key's intervals that contain it, or null if none do.

    Intervals are defined by the inclusive integer bounds ``first`` and ``last``. Intervals longer than
    ``longest`` are split into more segments. Empty intervals, null bounds and null points are ignored.
    """
    cell_widths = [max(longest, 1)]
    while cell_widths[-1] > 1:
        cell_widths.append(math.ceil(cell_widths[-1] / _CELL_FANOUT))
    probes_df = points_df.select(
        *keys,
        point_col,
        F.explode(F.lit(cell_widths)).alias("_width"),
        F.lit(True).alias("_asks"),
    )
    segments_df = _pieces(intervals_df, keys, point_col, value_col, cell_widths)
    combined_df = segments_df.unionByName(
        probes_df.where(F.col(point_col).isNotNull()), allowMissingColumns=True
    )
    positions_df = aggregate_by_key(
        combined_df,
        [*keys, "_width", point_col],
        dict.fromkeys(["_onward", "_up_to", "_asks"], MAX),
    )

    cell_windows = WindowSpecs.by([*keys, "_width", "_cell"], [point_col])
    max_value = F.greatest(
        running_agg(MAX, "_onward").within(cell_windows),
        remaining(MAX, "_up_to").within(cell_windows),
    )
    grid_maxima_df = (
        positions_df.withColumn("_cell", _cell_start(point_col))
        .withColumn(value_col, max_value)
        .where("_asks")
    )
    return aggregate_by_key(grid_maxima_df, [*keys, point_col], {value_col: MAX})


def _pieces(
    intervals_df: DataFrame,
    keys: Sequence[str],
    point_col: str,
    value_col: str,
    cell_widths: Sequence[int],
) -> DataFrame:
    """Split each interval into one segment per grid cell.

    A segment runs either from ``point_col`` to the end of its cell (``_onward``) or from the start of its cell
    to ``point_col`` (``_up_to``).
    """
    cell_width = F.coalesce(
        *[
            F.when(F.col("last") - F.col("first") + 1 >= width, width)
            for width in cell_widths
        ]
    )
    cell_starts = F.explode(
        F.sequence(_cell_start("first"), _cell_start("last"), F.col("_width"))
    )
    segments_df = intervals_df.withColumn("_width", cell_width.cast("long")).withColumn(
        "_cell", cell_starts
    )
    reaches_cell_end = F.col("last") >= F.col("_cell") + F.col("_width") - 1
    return segments_df.select(
        *keys,
        "_width",
        F.when(reaches_cell_end, F.greatest("first", "_cell"))
        .otherwise(F.col("last"))
        .alias(point_col),
        F.when(reaches_cell_end, F.col(value_col)).alias("_onward"),
        F.when(~reaches_cell_end, F.col(value_col)).alias("_up_to"),
    )


def _cell_start(position_col: str) -> Column:
    return F.col(position_col) - F.pmod(position_col, "_width")
