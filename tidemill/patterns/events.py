"""Event sequences and pattern step definitions for pattern matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.ordered import OrderedRows
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.ordered import buffer_until_watermark


@dataclass(frozen=True)
class EventSequence:
    """Events to match per key, ordered by event time and then by a unique ID. Both must be non-null."""

    rows: DataFrame
    keys: Sequence[str]
    time: str
    row_id: str
    batch: MicroBatch | None = None

    @property
    def order(self) -> list[str]:
        return [self.time, self.row_id]

    @property
    def may_continue(self) -> bool:
        """Whether more events can arrive in a later micro-batch."""
        return self.batch is not None and not self.batch.final

    def in_event_time(self, state_name: str = "waiting") -> EventSequence:
        """In streaming mode, return the events that the watermark has passed and buffer the rest."""
        if self.batch is None:
            return self
        return replace(
            self,
            rows=buffer_until_watermark(
                self.batch, self.rows, epoch_ms(self.time), state_name
            ),
        )

    def time_is_up(self, start: Column, within_ms: int) -> Column:
        """Return whether all events less than ``within_ms`` after ``start`` have arrived."""
        return (
            F.lit(True)
            if self.batch is None
            else self.batch.has_passed(epoch_ms(start) + (within_ms - 1))
        )

    def resumed(self, state_name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with the unresolved rows from the previous micro-batch."""
        return df if self.batch is None else self.batch.with_state(state_name, df)

    def postpone(self, state_name: str, df: DataFrame) -> None:
        """Save rows as state to reprocess in the next micro-batch."""
        if self.batch is not None:
            self.batch.carry_over(state_name, df)

    def ordered(self, df: DataFrame) -> OrderedRows:
        return OrderedRows.by(df, self.keys, self.order)

    def shared(self, df: DataFrame) -> DataFrame:
        """In streaming mode, share ``df`` so that both the matches and the unresolved events can reuse it."""
        return df if self.batch is None else self.batch.share(df)


@dataclass(frozen=True)
class PatternStep:
    """A group of events, one per condition, repeated between ``least`` and ``most`` times.

    A greedy step prefers more repetitions and a reluctant step fewer. ``most=None`` means unbounded.
    """

    name: str
    conditions: tuple[Column, ...]
    least: int = 1
    most: int | None = 1
    greedy: bool = True

    def __post_init__(self) -> None:
        if (
            not self.conditions
            or self.least < 0
            or (self.most is not None and self.most < max(self.least, 1))
        ):
            raise ValueError(f"step {self.name!r} can never take an event")

    @property
    def width(self) -> int:
        return len(self.conditions)

    @property
    def flags(self) -> dict[str, Column]:
        """One named boolean column per condition, in order, indicating whether the row satisfies it."""
        return {
            f"_is_{self.name}_{index}": is_true(condition)
            for index, condition in enumerate(self.conditions)
        }


def one(name: str, condition: Column) -> PatternStep:
    return PatternStep(name, (condition,))


def optional(name: str, *conditions: Column) -> PatternStep:
    return PatternStep(name, conditions, least=0)


def repeat(
    name: str,
    *conditions: Column,
    least: int = 1,
    most: int | None = None,
    greedy: bool = True,
) -> PatternStep:
    return PatternStep(name, conditions, least, most, greedy)
