"""Event patterns that combine strict contiguity, relaxed contiguity and repeated steps within a time window.

    Pattern.begin("errors", is_error, at_least=3)
        .followed_by_any("cart", is_cart)
        .followed_by("buy", is_buy, given=F.col("buy.price") > F.col("cart.price"))
        .matches(events, within_ms=600_000)

Window functions compute the run lengths of repeated steps, and each subsequent step is one time-bounded join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partialmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import any_of, is_true
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import MIN
from tidemill.operators.joins import IntervalJoinSpec, interval_join
from tidemill.operators.ordered import lead, remaining, row_number
from tidemill.operators.ranking import first_per_key
from tidemill.patterns.events import EventSequence
from tidemill.plans.lineage import materialize


class Contiguity(Enum):
    """Which events after the previous step can match: the adjacent one, the first matching one, or any matching one."""

    NEXT = auto()
    FIRST = auto()
    ANY = auto()


@dataclass(frozen=True)
class _StepSpec:
    name: str
    condition: Column
    contiguity: Contiguity
    at_least: int | None
    given: Column
    reads: Sequence[str]


@dataclass(frozen=True)
class Pattern:
    """A sequence of named steps. Each matches one event or, with ``at_least``, a greedy run of consecutive events."""

    steps: tuple[_StepSpec, ...] = ()

    @classmethod
    def begin(
        cls, name: str, condition: Column, *, at_least: int | None = None
    ) -> Pattern:
        """Start a pattern. Any event that satisfies ``condition`` can begin a match, so matches may overlap."""
        return cls().then(Contiguity.ANY, name, condition, at_least=at_least)

    def then(
        self,
        contiguity: Contiguity,
        name: str,
        condition: Column,
        *,
        at_least: int | None = None,
        given: Column | bool = True,
        reads: Sequence[str] = (),
    ) -> Pattern:
        """Append a step. ``condition`` is evaluated on the columns of a single event.

        ``given`` can reference this step, the previous step and any earlier steps listed in ``reads``, as structs.
        """
        return Pattern(
            (
                *self.steps,
                _StepSpec(
                    name, is_true(condition), contiguity, at_least, F.lit(given), reads
                ),
            )
        )

    next = partialmethod(then, Contiguity.NEXT)
    followed_by = partialmethod(then, Contiguity.FIRST)
    followed_by_any = partialmethod(then, Contiguity.ANY)

    def matches(
        self, events: EventSequence, within_ms: int, name: str = "in_time"
    ) -> DataFrame:
        """Return the matches whose last event occurs less than ``within_ms`` after their first.

        Each row has the keys and one struct per step, holding the columns of the step's first event, that event's
        position within the key (``place``) and the ``count`` of matched events. When streaming, events are buffered
        and each start event is resolved once its time window has expired.
        """
        first_step = self.steps[0]
        last_step = self.steps[-1]
        if last_step.at_least is not None:
            raise ValueError(
                "a pattern cannot end with a repeated step, which might go on beyond the time limit"
            )
        events_df = events.resumed(name, events.rows)
        events.postpone(
            name, events_df.where(~events.time_is_up(F.col(events.time), within_ms))
        )
        candidates = self._candidates(events, events_df)

        start_time_col = f"{first_step.name}.{events.time}"
        partial_df = candidates[first_step.name].where(
            events.time_is_up(F.col(start_time_col), within_ms)
        )
        for prev_step, step in pairwise(self.steps):
            prefix_df = (
                partial_df if prev_step is first_step else materialize(partial_df)
            )
            extended_df = _extend_partial_matches(
                prefix_df,
                candidates[step.name],
                (prev_step, step),
                events,
                start_time_col,
                within_ms,
            )
            partial_df = extended_df.where(
                epoch_ms(f"{step.name}.{events.time}") - epoch_ms(start_time_col)
                < within_ms
            )
        return partial_df.select(*events.keys, *candidates)

    def _candidates(self, events: EventSequence, df: DataFrame) -> dict[str, DataFrame]:
        repeated_steps = [step for step in self.steps if step.at_least is not None]
        ordered = events.ordered(df).add(
            _place=row_number(),
            **{f"_{s.name}": lead(s.condition) for s in repeated_steps},
        )
        position = F.col("_place")
        run_ends = {
            f"_{s.name}": remaining(
                MIN, F.when(~is_true(F.col(f"_{s.name}")), position)
            )
            for s in repeated_steps
        }
        indexed_df = materialize(
            ordered.add(**run_ends).rows.where(
                any_of(step.condition for step in self.steps)
            )
        )

        def select_candidates(step: _StepSpec) -> DataFrame:
            count = (
                F.lit(1)
                if step.at_least is None
                else F.col(f"_{step.name}") - position + 1
            )
            event = (
                F.struct(*df.columns)
                .withField("place", position)
                .withField("count", count)
            )
            matching_df = indexed_df.where(
                step.condition & (count >= (step.at_least or 1))
            )
            return matching_df.select(*events.keys, event.alias(step.name))

        return {step.name: select_candidates(step) for step in self.steps}


def _extend_partial_matches(
    partial_df: DataFrame,
    candidates_df: DataFrame,
    step_pair: tuple[_StepSpec, _StepSpec],
    events: EventSequence,
    start_time_col: str,
    within_ms: int,
) -> DataFrame:
    (prev_step, step), keys = step_pair, list(events.keys)
    position = F.col(f"{step.name}.place")
    next_position = F.col(f"{prev_step.name}.place") + F.col(f"{prev_step.name}.count")

    def join_later_candidates(left_df: DataFrame, left_time_col: str) -> DataFrame:
        join_spec = IntervalJoinSpec(
            keys, left_time_col, f"{step.name}.{events.time}", 0, within_ms - 1
        )
        return interval_join(left_df, candidates_df, join_spec).where(
            (position >= next_position) & step.given
        )

    if step.contiguity is Contiguity.NEXT:
        joined_df = partial_df.withColumn("_at", next_position).join(
            candidates_df.withColumn("_at", position), [*keys, "_at"]
        )
        return joined_df.where(step.given).drop("_at")
    if step.contiguity is Contiguity.ANY:
        return join_later_candidates(partial_df, start_time_col)

    # Partial matches that agree on the referenced steps share the same first match, so deduplicate before the join.
    referenced_steps = list(dict.fromkeys([prev_step.name, *step.reads]))
    keyed_df = partial_df.withColumn(
        "_read", F.array(*[f"{name}.place" for name in referenced_steps])
    )
    matches_df = join_later_candidates(
        keyed_df.select(*keys, "_read", *referenced_steps).distinct(),
        f"{prev_step.name}.{events.time}",
    )
    first_matches_df = first_per_key(
        matches_df.drop(*referenced_steps), [*keys, "_read"], [f"{step.name}.place"]
    )
    return keyed_df.join(first_matches_df, [*keys, "_read"]).drop("_read")
