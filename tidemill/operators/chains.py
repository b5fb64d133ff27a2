"""Greedy chain selection: select each key's first row, then repeatedly the first row beyond the last selected one.

A window function cannot express this, since each selection depends on the previous one. Instead, each row's successor is
found independently by binary search, and the chain is then traced by pointer doubling over whole Arrow batches.

For a hot key, a chain can only enter a slice at one of the slice's leading rows. One parallel pass computes a shortcut
from each candidate entry point to the chain's exit from that slice. Running the same selection over these shortcuts
yields each slice's actual entry point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.operators.folds import MAX
from tidemill.operators.ordered import OrderedRows, preceding_agg, lag
from tidemill.plans.sizing import materialize_on_driver
from tidemill.plans.slices import SLICE

_POSITION_COLUMN = "_chain_position"
_MARK_COLUMN = "_chain_mark"
_CHAIN_START_COLUMN = "_opens_chain"


@dataclass(frozen=True)
class Chain:
    """Selects a row if ``is_beyond`` holds for its ``position`` and the ``mark`` of the last selected row.

    Both columns must be numeric and non-null, and positions must be strictly increasing within a key. ``is_beyond``
    compares NumPy arrays and must be monotonic: once true, it stays true for greater positions and for smaller marks.
    It must be false for a row's own position and mark.
    """

    position: Column
    mark: Column
    is_beyond: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def follow(self, ordered_rows: OrderedRows) -> DataFrame:
        """Return the rows selected by the chain."""
        scanner = _ChainScanner(self.is_beyond)
        marked_rows = ordered_rows.derive(
            **{_POSITION_COLUMN: self.position, _MARK_COLUMN: self.mark}
        )
        df = marked_rows.sliced
        if ordered_rows.chains:
            with_entry_df = df.join(
                F.broadcast(_find_slice_entry_points(marked_rows, scanner)),
                SLICE,
                "left",
            )
            df = with_entry_df.where(
                F.col(SLICE).isNull() | (F.col(_POSITION_COLUMN) >= F.col("_entry"))
            )
        return _select_chain_rows(
            df, ordered_rows.groups, ordered_rows.order, scanner
        ).select(*ordered_rows.rows.columns)


def _select_chain_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    scanner: _ChainScanner,
) -> DataFrame:
    is_chain_start = F.lag(F.lit(False), default=True).over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    sorted_df = df.withColumn(_CHAIN_START_COLUMN, is_chain_start).sortWithinPartitions(
        *partition_cols, *order_cols
    )
    return sorted_df.mapInArrow(scanner.take, sorted_df.schema)


def _find_slice_entry_points(
    ordered_rows: OrderedRows, scanner: _ChainScanner
) -> DataFrame:
    """Return the position at which the chain enters each slice, omitting slices that it skips entirely."""
    lagged_df = ordered_rows.add(
        _behind=lag(_POSITION_COLUMN), _reach=preceding_agg(MAX, _MARK_COLUMN)
    ).sliced.where(all_not_null(SLICE))
    preceding_cols = F.coalesce("_behind", _POSITION_COLUMN).alias(
        "behind"
    ), F.coalesce("_reach", _MARK_COLUMN).alias("reach")
    hot_df = (
        lagged_df.select(SLICE, _POSITION_COLUMN, _MARK_COLUMN, *preceding_cols)
        .repartition(SLICE)
        .sortWithinPartitions(SLICE, _POSITION_COLUMN)
    )
    shortcuts_df = hot_df.mapInArrow(
        scanner.shortcuts, hot_df.select(SLICE, _POSITION_COLUMN, _MARK_COLUMN).schema
    )

    slice_owners = [
        {SLICE: slice_id, "_owner": slices.start}
        for slices in ordered_rows.chains
        for slice_id in slices
    ]
    with_owner_df = shortcuts_df.join(
        F.broadcast(
            hot_df.sparkSession.createDataFrame(pa.Table.from_pylist(slice_owners))
        ),
        SLICE,
    )
    entries_df = _select_chain_rows(
        with_owner_df, ["_owner"], [_POSITION_COLUMN], scanner
    ).select(SLICE, F.col(_POSITION_COLUMN).alias("_entry"))
    return materialize_on_driver(entries_df, len(slice_owners))


@dataclass(frozen=True)
class _ChainScanner:
    """Traces chains through the sorted Arrow batches of a single partition."""

    is_beyond: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def take(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the selected rows of each batch.

        The end of each chain points to the first row of the next group, so all chains in a batch form one path.
        """
        last_mark = None
        for batch in filter(len, batches):
            is_chain_start, positions, marks = (
                np.asarray(batch[name])
                for name in (_CHAIN_START_COLUMN, _POSITION_COLUMN, _MARK_COLUMN)
            )
            num_rows = len(batch)
            group_ends = np.append(np.flatnonzero(is_chain_start), num_rows)[
                np.cumsum(is_chain_start)
            ]
            successors = np.append(
                self._first_beyond(positions, marks, np.arange(num_rows), group_ends),
                num_rows,
            )
            path = np.array(
                [
                    (
                        0
                        if is_chain_start[0]
                        else np.count_nonzero(
                            ~self.is_beyond(positions[: group_ends[0]], last_mark)
                        )
                    )
                ]
            )
            while path[-1] < num_rows:
                path = np.append(path, successors[path])
                successors = successors[successors]
            if len(path := path[path < num_rows]):
                last_mark = marks[path[-1]]
                yield batch.take(path)

    def shortcuts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each slice's candidate entry points, each with the mark of the last row its chain selects in the slice."""
        for slice_id, chunks in groupby(
            _split_batches_by_slice(batches), lambda chunk: chunk[SLICE][0]
        ):
            entry_positions = exit_marks = max_prior_mark = None
            for chunk in chunks:
                _, positions, marks, previous_positions, max_prior_marks = map(
                    np.asarray, chunk.columns
                )
                if max_prior_mark is None:
                    entry_positions = positions[:0]
                    exit_marks = marks[:0]
                    max_prior_mark = max_prior_marks[0]
                is_candidate = ~self.is_beyond(previous_positions, max_prior_mark)
                entry_positions = np.append(entry_positions, positions[is_candidate])
                exit_marks = self._advance(
                    np.append(exit_marks, marks[is_candidate]), positions, marks
                )
            yield pa.record_batch(
                {
                    SLICE: pa.repeat(slice_id, len(entry_positions)),
                    _POSITION_COLUMN: entry_positions,
                    _MARK_COLUMN: exit_marks,
                }
            )

    def _advance(
        self, current_marks: np.ndarray, positions: np.ndarray, marks: np.ndarray
    ) -> np.ndarray:
        """Advance each chain from its mark in ``current_marks`` through these rows and return the updated marks."""
        num_rows = len(positions)
        successors = self._first_beyond(positions, marks, 0, num_rows)
        last_indices = np.where(successors < num_rows, successors, np.arange(num_rows))
        for _ in range(num_rows.bit_length()):
            last_indices = last_indices[last_indices]
        first_indices = self._first_beyond(positions, current_marks, 0, num_rows)
        return np.where(
            first_indices < num_rows,
            marks[last_indices.take(first_indices, mode="clip")],
            current_marks,
        )

    def _first_beyond(
        self,
        positions: np.ndarray,
        marks: np.ndarray,
        starts: np.ndarray | int,
        stops: np.ndarray | int,
    ) -> np.ndarray:
        """Binary search ``[start, stop)`` for the index of the first row beyond each mark, or ``stop`` if there is none."""
        low = starts - 1
        for bit in reversed(range(len(positions).bit_length())):
            probe = np.minimum(low + (1 << bit), stops - 1)
            low = np.where(self.is_beyond(positions[probe], marks), low, probe)
        return low + 1


def _split_batches_by_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch[SLICE], prepend=-1, append=-1))
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))
