"""Vectorized deterministic transducers that process thousands of inputs at once."""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

from tidemill.llm.arrays import GOLDEN_RATIO_64

# End-of-input sentinel: one more than the largest Unicode code point.
END_SYMBOL = 0x110000
START_STATE = 0

_SYMBOL_BITS = 21
_TABLE_BITS = 20
_MAX_TRANSITIONS = 600_000


class Transducer:
    """Assigns ids to the states of ``transition_fn(state, symbol) -> (state, output)`` and caches its transitions.

    Real text uses few of the possible transitions, so each is compiled lazily on first use. A direct-mapped
    cache in front of the compiled transitions serves nearly all lookups without leaving NumPy.
    """

    def __init__(
        self,
        start: Hashable,
        transition_fn: Callable[[Hashable, int], tuple[Hashable, int]],
    ):
        self._start, self._follow = start, transition_fn
        self._table = np.empty((1 << _TABLE_BITS, 2), np.int64)
        self._forget()

    def number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def step(
        self, state_ids: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state id and the output for each (state id, symbol) pair."""
        keys = state_ids << _SYMBOL_BITS | symbols
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _TABLE_BITS)
        ).view(np.int64)
        cached_keys, transitions = self._table.take(slots, axis=0).T
        if len(misses := np.flatnonzero(cached_keys != keys)):
            transitions[misses] = [
                self._transition(key) for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = np.column_stack(
                (keys[misses], transitions[misses])
            )
        return transitions & 0xFFFFFFFF, transitions >> 32

    def bound_memory(self) -> None:
        """Clear the caches if they exceed the size limit. This invalidates state ids, so call it between inputs."""
        if len(self._compiled) > _MAX_TRANSITIONS:
            self._forget()

    def _forget(self) -> None:
        self._states, self._numbers, self._compiled = (
            [self._start],
            {self._start: START_STATE},
            {},
        )
        self._table.fill(-1)

    def _transition(self, key: int) -> int:
        if key not in self._compiled:
            state_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            next_state, output = self._follow(self._states[state_id], symbol)
            self._compiled[key] = output << 32 | self.number(next_state)
        return self._compiled[key]
