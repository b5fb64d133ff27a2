"""Window frames defined by a time range or by a per-row offset."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import SUM
from tidemill.operators.joins import join_on
from tidemill.operators.ordered import OrderedRows, running_agg
from tidemill.plans.lineage import materialize
from tidemill.plans.slices import SLICE


@dataclass(frozen=True)
class TimeFrame:
    """The sum of a column from ``lower_ms`` to ``upper_ms`` relative to a row's time, both inclusive.

    If ``lower_ms`` is None, the frame starts at the key's first row (unbounded preceding).
    """

    column: str
    lower_ms: int | None
    upper_ms: int

    @property
    def edges(self) -> tuple[int, ...]:
        """The offsets at which running totals are needed: the frame's end and, if bounded, 1 ms before its start."""
        return (
            (self.upper_ms,)
            if self.lower_ms is None
            else (self.upper_ms, self.lower_ms - 1)
        )

    def total(self, running_total_at: Callable[[str, int], Column]) -> Column:
        end, *start = [
            or_zero(running_total_at(self.column, offset_ms))
            for offset_ms in self.edges
        ]
        return end - start[0] if start else end


def with_frame_totals(
    ordered_rows: OrderedRows,
    frames: Mapping[str, TimeFrame],
    wanted: Column | None = None,
) -> DataFrame:
    """Add the sum over each frame, returning only the rows that match ``wanted`` if given. An empty frame sums to 0.

    The input must be ordered by a non-null time and an id that is unique among the returned rows. A frame's sum
    is the difference of two running totals, so the cost is independent of the number of rows in the frame.
    Use integer or decimal columns, since subtracting doubles loses precision.
    """
    time_col, id_col = ordered_rows.order
    wanted = F.lit(True) if wanted is None else wanted
    time_window = Window.partitionBy(*ordered_rows.groups).orderBy(epoch_ms(time_col))

    def running_total_at(column: str, offset_ms: int) -> Column:
        return F.sum(column).over(
            time_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        )

    totals = {name: frame.total(running_total_at) for name, frame in frames.items()}
    unsliced_totals_df = (
        ordered_rows.where(F.col(SLICE).isNull()).derive(**totals).rows.where(wanted)
    )
    if not ordered_rows.chains:
        return unsliced_totals_df
    hot_df = ordered_rows.where(F.col(SLICE).isNotNull()).rows
    hot_totals_df = hot_df.where(wanted).join(
        _lookup_frame_totals(hot_df, ordered_rows, frames, wanted), id_col
    )
    return (
        unsliced_totals_df.unionByName(hot_totals_df)
        if ordered_rows.keys
        else hot_totals_df
    )


def _lookup_frame_totals(
    df: DataFrame,
    ordered_rows: OrderedRows,
    frames: Mapping[str, TimeFrame],
    wanted: Column,
) -> DataFrame:
    """Compute the frame totals for hot keys.

    A frame boundary can fall in any slice, so each one becomes a probe row that reads the running total there.
    """
    keys, (time_col, id_col) = ordered_rows.keys, ordered_rows.order
    offsets_ms = sorted(
        {offset_ms for frame in frames.values() for offset_ms in frame.edges}
    )
    sum_cols = {frame.column: f"_sum_{frame.column}" for frame in frames.values()}
    value_exprs = [F.col(column).alias(name) for column, name in sum_cols.items()]
    values_df = df.select(*keys, id_col, epoch_ms(time_col).alias("_at"), *value_exprs)
    probes_df = df.where(wanted).withColumn("_edge", F.explode(F.lit(offsets_ms)))
    probes_df = probes_df.select(
        *keys, id_col, (epoch_ms(time_col) + F.col("_edge")).alias("_at"), "_edge"
    )
    timeline_df = materialize(
        values_df.unionByName(probes_df, allowMissingColumns=True)
    )
    # Value rows have a null _edge, so they sort before probe rows with the same timestamp.
    ordered_timeline = OrderedRows.by(timeline_df, keys, ["_at", "_edge", id_col])
    running_totals = ordered_timeline.add(
        **{name: running_agg(SUM, name) for name in sum_cols.values()}
    )

    def running_total_at(column: str, offset_ms: int) -> Column:
        return F.max(F.when(F.col("_edge") == offset_ms, F.col(sum_cols[column])))

    totals = [
        frame.total(running_total_at).alias(name) for name, frame in frames.items()
    ]
    return (
        running_totals.rows.where(F.col("_edge").isNotNull())
        .groupBy(id_col)
        .agg(*totals)
    )


def with_value_at_offset(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    offset: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``value`` from the row that is ``offset`` rows ahead within the same key, or null if there is none.

    ``lead`` and ``lag`` require a constant offset, so this uses a self-join on the row number.
    """
    lookup_df = df.select(
        *keys, F.col(row_number_col).alias("_target"), value.alias(output_col)
    )
    probes_df = df.withColumn("_target", F.col(row_number_col) + offset)
    return join_on(
        probes_df, lookup_df, [*keys, "_target"], "left", null_safe=keys
    ).select(*df.columns, output_col)
