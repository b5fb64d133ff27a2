"""Skew-resistant window functions over each key's ordered rows.

``Window.partitionBy(key)`` sorts all rows of a key in one task. This module splits a hot key into
consecutive slices. Each slice is windowed independently and then corrected with a *carry*: an aggregate
of the preceding or following slices. Without hot keys, the plan is a regular window.

    ordered = OrderedRows.by(payments, ["account_id"], ["ts", "seq"])
    ordered.add(balance=running_agg(SUM, "amount"), previous=lag("amount")).rows
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemill.functions.columns import ColumnLike, any_of, as_column, make_struct
from tidemill.operators.folds import FIRST, LAST, SUM, AssociativeAggregate
from tidemill.plans.sizing import materialize_on_driver
from tidemill.plans.slices import SLICE, composite_sort_key, slice_hot_keys

# Number of rows before and after the current row within its slice.
_ROWS_BEFORE = "_rows_before"
_ROWS_AFTER = "_rows_after"


@dataclass(frozen=True)
class WindowSpecs:
    """Ascending and descending window specs over the same partitioning."""

    forward: WindowSpec
    backward: WindowSpec

    @classmethod
    def by(cls, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpecs:
        window = Window.partitionBy(*keys)
        return cls(
            window.orderBy(*order_by),
            window.orderBy(*[F.desc(name) for name in order_by]),
        )

    @property
    def entire(self) -> WindowSpec:
        return self.forward.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


class WindowFunction(ABC):
    """A window function that can be evaluated slice by slice."""

    value: Column

    @abstractmethod
    def within(self, windows: WindowSpecs) -> Column:
        """Return the local result, treating the window partition as if it held all of the key's rows."""

    def contribution(self, windows: WindowSpecs) -> Column:
        """Return the row's input to its slice summary."""
        return self.value

    @abstractmethod
    def summary(self, contribution: Column, position: Column) -> Column:
        """Aggregate a slice into the summary used to compute the carries."""

    @abstractmethod
    def carry(self, summary: Column, slice_windows: WindowSpecs) -> Column:
        """Compute a slice's carry from the slice summaries of the same key."""

    @abstractmethod
    def corrected(self, local: Column, carry: Column) -> Column:
        """Combine the local result and carry into the result for the whole key. Unsliced keys have a null carry."""


@dataclass(frozen=True)
class CumulativeAggregate(WindowFunction):
    """An aggregate from the key's first row to the current row, or from the current row to the last."""

    fold: AssociativeAggregate
    value: Column
    with_current: bool
    ahead: bool

    def within(self, windows: WindowSpecs) -> Column:
        agg, window = (
            (self.fold.reversed(), windows.backward)
            if self.ahead
            else (self.fold, windows.forward)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.with_current else -1
        )
        return agg.aggregate(self.value).over(frame)

    def summary(self, contribution: Column, position: Column) -> Column:
        return self.fold.of_group(contribution, position)

    def carry(self, summary: Column, slice_windows: WindowSpecs) -> Column:
        return replace(self, value=summary, with_current=False).within(slice_windows)

    def corrected(self, local: Column, carry: Column) -> Column:
        return (
            self.fold.merge(local, carry)
            if self.ahead
            else self.fold.merge(carry, local)
        )


@dataclass(frozen=True)
class PartitionAggregate(WindowFunction):
    """An aggregate over all rows of the key."""

    fold: AssociativeAggregate
    value: Column

    def within(self, windows: WindowSpecs) -> Column:
        return self.fold.aggregate(self.value).over(windows.entire)

    def summary(self, contribution: Column, position: Column) -> Column:
        return self.fold.of_group(contribution, position)

    def carry(self, summary: Column, slice_windows: WindowSpecs) -> Column:
        return replace(self, value=summary).within(slice_windows)

    def corrected(self, local: Column, carry: Column) -> Column:
        return F.coalesce(carry, local)


@dataclass(frozen=True)
class OffsetFunction(WindowFunction):
    """The value ``offset`` rows after the current row (lead), or before it if negative (lag).

    A slice's summary holds its boundary values, nearest first, each wrapped in a struct to preserve nulls.
    """

    value: Column
    offset: int

    def within(self, windows: WindowSpecs) -> Column:
        return F.lead(self.value, self.offset).over(windows.forward)

    def contribution(self, windows: WindowSpecs) -> Column:
        wrapped = make_struct(value=self.value)
        step = 1 if self.offset > 0 else -1
        if self.offset == step:
            return F.array(wrapped)
        is_boundary = F.lead(wrapped, -step).over(windows.forward).isNull()
        neighbors = [
            F.lead(wrapped, offset).over(windows.forward)
            for offset in range(step, self.offset, step)
        ]
        return F.when(is_boundary, F.array(wrapped, *neighbors))

    def summary(self, contribution: Column, position: Column) -> Column:
        return F.array_compact(
            (FIRST if self.offset > 0 else LAST).of_group(contribution, position)
        )

    def carry(self, summary: Column, slice_windows: WindowSpecs) -> Column:
        frame = (
            slice_windows.forward if self.offset > 0 else slice_windows.backward
        ).rowsBetween(1, abs(self.offset))
        return F.slice(
            F.flatten(F.collect_list(summary).over(frame)), 1, abs(self.offset)
        )

    def corrected(self, local: Column, carry: Column) -> Column:
        carry_offset = abs(self.offset) - F.col(
            _ROWS_AFTER if self.offset > 0 else _ROWS_BEFORE
        )
        return F.when(carry_offset <= 0, local).otherwise(
            F.get(carry, carry_offset.cast("int") - 1)["value"]
        )


def running_agg(agg: AssociativeAggregate, value: ColumnLike) -> CumulativeAggregate:
    """Aggregate the current row and all preceding rows."""
    return CumulativeAggregate(agg, as_column(value), with_current=True, ahead=False)


def preceding_agg(agg: AssociativeAggregate, value: ColumnLike) -> CumulativeAggregate:
    """Aggregate all preceding rows, excluding the current row."""
    return CumulativeAggregate(agg, as_column(value), with_current=False, ahead=False)


def remaining(agg: AssociativeAggregate, value: ColumnLike) -> CumulativeAggregate:
    """Aggregate the current row and all following rows."""
    return CumulativeAggregate(agg, as_column(value), with_current=True, ahead=True)


def following_agg(agg: AssociativeAggregate, value: ColumnLike) -> CumulativeAggregate:
    """Aggregate all following rows, excluding the current row."""
    return CumulativeAggregate(agg, as_column(value), with_current=False, ahead=True)


def partition_agg(agg: AssociativeAggregate, value: ColumnLike) -> PartitionAggregate:
    """Aggregate all rows of the key."""
    return PartitionAggregate(agg, as_column(value))


def row_number() -> CumulativeAggregate:
    """Return the 1-based row number as a 64-bit integer."""
    return running_agg(SUM, F.lit(1).cast("long"))


def lag(value: ColumnLike, offset: int = 1) -> OffsetFunction:
    """Return the value ``offset`` rows before the current row, or null if there is no such row."""
    return OffsetFunction(as_column(value), -_require_positive(offset))


def lead(value: ColumnLike, offset: int = 1) -> OffsetFunction:
    """Return the value ``offset`` rows after the current row, or null if there is no such row."""
    return OffsetFunction(as_column(value), _require_positive(offset))


def _require_positive(offset: int) -> int:
    if offset < 1:
        raise ValueError(f"an offset must be at least 1, not {offset}")
    return offset


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within a key. Null is treated as a regular key value. Any number of
    ``add`` calls share one shuffle.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    chains: tuple[range, ...]

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Detect and slice hot keys. This scans ``df``, so cache or materialize it first if it is expensive."""
        slicing = slice_hot_keys(df, keys, order_by)
        return cls(slicing.rows, tuple(keys), tuple(order_by), slicing.chains)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE)

    @property
    def groups(self) -> tuple[str, ...]:
        """The partition columns that identify a task-sized group. Grouping by them needs no extra shuffle."""
        return (*self.keys, SLICE) if self.chains or not self.keys else self.keys

    def derive(self, **columns: Column) -> OrderedRows:
        """Add or replace columns that depend only on the current row."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def where(self, condition: ColumnLike) -> OrderedRows:
        return replace(self, sliced=self.sliced.where(as_column(condition)))

    def drop(self, *columns: str) -> OrderedRows:
        return replace(self, sliced=self.sliced.drop(*columns))

    def add(self, **functions: WindowFunction) -> OrderedRows:
        """Add or replace one column per window function."""
        windows = WindowSpecs.by(self.groups, self.order)
        local_cols = {name: func.within(windows) for name, func in functions.items()}
        windowed_df = self.sliced.withColumns(local_cols)
        if not self.chains or not functions:
            return replace(self, sliced=windowed_df)

        row_num = F.row_number().over(windows.forward)
        local_df = self.sliced.select(
            "*",
            (row_num - 1).alias(_ROWS_BEFORE),
            (F.count("*").over(windows.entire) - row_num).alias(_ROWS_AFTER),
            *[value.alias(f"_local_{name}") for name, value in local_cols.items()],
        )
        dtypes = dict(windowed_df.dtypes)
        corrected_cols = {
            name: func.corrected(F.col(f"_local_{name}"), F.col(f"_carry_{name}")).cast(
                dtypes[name]
            )
            for name, func in functions.items()
        }
        joined_df = local_df.join(
            F.broadcast(self._carries(functions, windows)), SLICE, "left"
        )
        return replace(
            self,
            sliced=joined_df.withColumns(corrected_cols).select(*windowed_df.columns),
        )

    def _carries(
        self, functions: Mapping[str, WindowFunction], windows: WindowSpecs
    ) -> DataFrame:
        """Compute the carries. There is one row per slice, so the size is bounded by the cluster's parallelism."""
        carry_funcs = {f"_carry_{name}": func for name, func in functions.items()}
        position = F.col("_position")
        slice_windows = WindowSpecs.by(["_chain"], [SLICE])
        contributions = [
            func.contribution(windows).alias(name) for name, func in carry_funcs.items()
        ]
        summaries = [
            func.summary(F.col(name), position).alias(name)
            for name, func in carry_funcs.items()
        ]
        carries = [
            func.carry(F.col(name), slice_windows).alias(name)
            for name, func in carry_funcs.items()
        ]

        hot_df = self.sliced.where(F.col(SLICE).isNotNull())
        contributions_df = hot_df.select(
            SLICE, composite_sort_key(self.order).alias("_position"), *contributions
        )
        summary_df = (
            contributions_df.where(
                any_of(F.col(name).isNotNull() for name in carry_funcs)
            )
            .groupBy(SLICE)
            .agg(*summaries)
        )
        slice_rows = [
            {SLICE: slice_id, "_chain": chain.start}
            for chain in self.chains
            for slice_id in chain
        ]
        slices_df = hot_df.sparkSession.createDataFrame(
            pa.Table.from_pylist(slice_rows)
        ).join(summary_df, SLICE, "left")
        return materialize_on_driver(
            slices_df.select(F.col(SLICE).cast("int"), *carries), len(slice_rows)
        )
