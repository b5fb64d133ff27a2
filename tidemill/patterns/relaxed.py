"""Patterns of single-event steps with relaxed contiguity, completed within a time window.

When streaming, each start event is resolved and evicted from state as soon as its window expires. These
matchers therefore accept events in arrival order, without sorting them by event time first.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of, any_of, make_struct
from tidemill.functions.temporal import epoch_ms
from tidemill.operators.folds import FIRST, MAX
from tidemill.operators.joins import IntervalJoinSpec, interval_join
from tidemill.operators.ordered import preceding_agg, following_agg
from tidemill.patterns.events import EventSequence
from tidemill.plans.lineage import materialize


@dataclass(frozen=True)
class RelaxedPattern:
    """A sequence of named steps whose last event occurs less than ``within_ms`` after the first.

    Results contain the keys and one struct per step with the event's time and id.
    """

    events: EventSequence
    steps: Mapping[str, Column]
    within_ms: int
    relevant: DataFrame

    @classmethod
    def over(
        cls,
        events: EventSequence,
        steps: Mapping[str, Column],
        within_ms: int,
        name: str = "in_time",
    ) -> RelaxedPattern:
        relevant_df = events.resumed(name, events.rows.where(any_of(steps.values())))
        pattern = cls(events, steps, within_ms, relevant_df)
        events.postpone(
            name, relevant_df.where(~pattern._time_is_up(F.col(events.time)))
        )
        return pattern

    def _time_is_up(self, start_time: Column) -> Column:
        return self.events.time_is_up(start_time, self.within_ms)

    def next_matches(self) -> DataFrame:
        """Return one row per start event, with each step bound to the next matching event.

        If a match timed out, the steps that were not reached within the window are null.
        """
        time_col = self.events.time
        event = F.struct(*self.events.order)
        (first_step, start_condition), *later_steps = self.steps.items()
        ordered, matched_events = self.events.ordered(self.relevant), {}
        for step, condition in reversed(later_steps):
            ordered = ordered.add(
                _next=following_agg(
                    FIRST,
                    F.when(condition, make_struct(**{step: event}, **matched_events)),
                )
            )
            matched_events = {
                name: F.col("_next")[name] for name in (step, *matched_events)
            }
        step_columns = [
            F.when(
                epoch_ms(matched_event[time_col]) - epoch_ms(time_col) < self.within_ms,
                matched_event,
            ).alias(step)
            for step, matched_event in matched_events.items()
        ]
        resolved_df = ordered.rows.where(
            start_condition & self._time_is_up(F.col(time_col))
        )
        return resolved_df.select(
            *self.events.keys, event.alias(first_step), *step_columns
        )

    def all_matches(self) -> DataFrame:
        """Return one row per complete match, with each step bound to any matching event.

        ``is_next`` flags the matches in which every step is bound to the next matching event. Successors are
        precomputed per event, which avoids another join on the large result. Matches are built backwards from
        their last event, which is usually the most selective. The latest start that can reach each event is also
        precomputed, so only suffixes that can complete a match within the window are materialized.
        """
        keys, (time_col, id_col) = self.events.keys, self.events.order
        step_pairs = list(itertools.pairwise(self.steps))
        first_step = list(self.steps)[0]
        last_step = list(self.steps)[-1]
        successors = {
            f"_after_{step}": following_agg(
                FIRST, F.when(self.steps[next_step], F.col(id_col))
            )
            for step, next_step in step_pairs
        }
        ordered = self.events.ordered(self.relevant).add(**successors)
        ordered = ordered.derive(
            **{
                f"_start_{first_step}": F.when(
                    self._time_is_up(F.col(time_col)), epoch_ms(time_col)
                )
            }
        )
        for step, next_step in step_pairs:
            ordered = ordered.add(
                **{
                    f"_start_{next_step}": preceding_agg(
                        MAX, F.when(self.steps[step], F.col(f"_start_{step}"))
                    )
                }
            )

        def is_within_window(step: str, end_time_col: str) -> Column:
            return epoch_ms(end_time_col) - F.col(f"_start_{step}") < self.within_ms

        candidate_filters = {
            step: condition & is_within_window(step, time_col)
            for step, condition in self.steps.items()
        }
        candidates_df = materialize(
            ordered.rows.where(any_of(candidate_filters.values()))
        )

        def select_candidates(step: str, *columns: str) -> DataFrame:
            return candidates_df.where(candidate_filters[step]).select(
                *keys, F.struct(time_col, id_col).alias(step), *columns
            )

        matches_df = select_candidates(last_step)
        for step, next_step in reversed(step_pairs):
            join_spec = IntervalJoinSpec(
                keys,
                f"{step}.{time_col}",
                f"{last_step}.{time_col}",
                0,
                self.within_ms - 1,
            )
            suffixes_df = (
                matches_df if next_step == last_step else materialize(matches_df)
            )
            joined_df = interval_join(
                select_candidates(step, f"_after_{step}", f"_start_{step}"),
                suffixes_df,
                join_spec,
            )
            is_match = (F.col(step) < F.col(next_step)) & is_within_window(
                step, f"{last_step}.{time_col}"
            )
            matches_df = joined_df.where(is_match).drop(f"_start_{step}")
        is_next = all_of(
            F.col(f"_after_{step}") == F.col(next_step)[id_col]
            for step, next_step in step_pairs
        )
        return matches_df.select(*keys, *self.steps, is_next.alias("is_next"))
