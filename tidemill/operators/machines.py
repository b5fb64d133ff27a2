"""Finite state machines evaluated over each key's ordered rows.

Each event is a state-to-state mapping, and composing mappings is associative. A single pass therefore computes each
row's state for every possible entry state of its slice. The per-slice mappings then resolve the actual entry states.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tidemill.functions.columns import or_zero, all_not_null
from tidemill.operators.ordered import OrderedRows
from tidemill.plans.lineage import materialize
from tidemill.plans.sizing import collect_bounded
from tidemill.plans.slices import SLICE

STATE_BEFORE = "found_state"
STATE_AFTER = "reached_state"
IS_LAST = "_is_last"


@dataclass(frozen=True)
class FiniteStateMachine:
    """A transition table from (state, event) to the next state. Undefined transitions leave the state unchanged."""

    transitions: Mapping[tuple[str, str], str]
    initial: str

    @cached_property
    def _states(self) -> list[str]:
        source_states = [state for state, _ in self.transitions]
        return list(
            dict.fromkeys([self.initial, *source_states, *self.transitions.values()])
        )

    @cached_property
    def _events(self) -> list[str]:
        return sorted({event for _, event in self.transitions})

    @cached_property
    def _moves(self) -> np.ndarray:
        """Transition matrix of state indices: an identity row, one row per event, then one row per jump target."""
        events = None, *self._events
        event_maps = [
            [self.transitions.get((state, event), state) for state in self._states]
            for event in events
        ]
        jump_maps = [[state] * len(self._states) for state in self._states]
        return np.array(
            [
                [self._states.index(state) for state in row]
                for row in event_maps + jump_maps
            ],
            np.int32,
        )

    def allows(self, state: Column, event: Column) -> Column:
        return F.array_contains(
            F.lit([list(pair) for pair in self.transitions]), F.array(state, event)
        )

    def run(
        self, ordered: OrderedRows, event: Column, jump: Column | None = None
    ) -> DataFrame:
        """Add ``found_state`` (before the row), ``reached_state`` (after it) and ``_is_last`` (in its key or slice).

        If ``jump`` names a state, the row transitions directly to that state and its event is ignored.
        """
        jump_index = F.array_position(
            F.lit(self._states), F.lit(jump).cast("string")
        ) + len(self._events)
        move_index = F.coalesce(
            jump_index, F.array_position(F.lit(self._events), event), F.lit(0)
        )
        window = Window.partitionBy(*ordered.groups).orderBy(*ordered.order)
        helper_cols = {
            "_move": move_index,
            "_place": F.row_number().over(window),
            IS_LAST: F.lead(move_index).over(window).isNull(),
        }
        sorted_df = ordered.sliced.withColumns(helper_cols).sortWithinPartitions(
            *ordered.groups, *ordered.order
        )
        state_map_type = ArrayType(IntegerType())
        schema = (
            sorted_df.schema.toNullable()
            .add("_before", state_map_type)
            .add("_after", state_map_type)
        )
        mapped_df, entry_state = sorted_df.mapInArrow(
            partial(_compose_transitions, self._moves), schema
        ), F.lit(0)
        if ordered.chains:
            mapped_df = materialize(mapped_df)
            entry_state = or_zero(
                F.get(
                    F.lit(_compute_entry_states(mapped_df, ordered.chains)),
                    F.col(SLICE),
                )
            )
        before, after = (
            F.get(F.lit(self._states), F.get(map_col, entry_state))
            for map_col in ("_before", "_after")
        )
        return mapped_df.select(
            *ordered.rows.columns,
            before.alias(STATE_BEFORE),
            after.alias(STATE_AFTER),
            IS_LAST,
        )


def _compose_transitions(
    moves: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add mappings from the group's entry state to the states before and after each row, via a doubling prefix scan."""
    identity = carry = moves[0]
    for batch in filter(len, batches):
        maps = np.vstack((carry, moves[batch["_move"].to_numpy()]))
        row_numbers = batch["_place"].to_numpy()
        lookback = np.minimum(np.append(0, row_numbers - 1), np.arange(len(maps)))
        stride = 1
        while len(active := np.flatnonzero(lookback >= stride)):
            maps[active] = np.take_along_axis(
                maps[active], maps[active - stride], axis=1
            )
            stride *= 2
        carry = maps[-1]
        offsets = np.arange(len(maps), dtype=np.int32) * len(identity)
        for name, values in (
            ("_before", np.where(row_numbers[:, None] == 1, identity, maps[:-1])),
            ("_after", maps[1:]),
        ):
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, values.ravel())
            )
        yield batch


def _compute_entry_states(mapped_df: DataFrame, chains: tuple[range, ...]) -> list[int]:
    last_rows = collect_bounded(
        mapped_df.where(all_not_null(SLICE) & F.col(IS_LAST)).select(SLICE, "_after"),
        chains[-1].stop,
    )
    slice_maps = dict(zip(*last_rows.to_pydict().values(), strict=True))
    entry_states = []
    for chain in chains:
        state = 0
        for slice_id in chain:
            entry_states.append(state)
            state = slice_maps[slice_id][state] if slice_id in slice_maps else state
    return entry_states
