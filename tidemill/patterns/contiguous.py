"""Contiguous event patterns: find all matches, or only those selected by an after-match skip strategy."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import (
    all_of,
    any_of,
    is_true,
    indicator,
    or_zero,
    all_not_null,
    make_struct,
    explode_when,
)
from tidemill.operators.chains import Chain
from tidemill.operators.folds import MAX, SUM
from tidemill.operators.joins import join_on
from tidemill.operators.ordered import OrderedRows, preceding_agg, lag, running_agg
from tidemill.operators.ranges import explode_range
from tidemill.patterns.events import EventSequence, PatternStep
from tidemill.patterns.preferred import MATCH, ROW_POSITION, with_preferred_match
from tidemill.patterns.skips import SkipStrategy, Span
from tidemill.plans.lineage import materialize
from tidemill.streaming.ordered import with_stateful_window_functions

SKIP_RULE = "skip_rule"

_MAX_POSITION = 2**62


def find_all_matches(
    events: EventSequence,
    steps: Sequence[PatternStep],
    state_name: str = "recent_events",
) -> DataFrame:
    """Return every match of a bounded-length pattern, including overlapping matches.

    Each row contains the keys and ``events``, an array with the time and ID of each matched event.
    """
    if any(step.most is None for step in steps):
        raise ValueError("listing every match needs an upper limit on every step")
    flagged_event = make_struct(
        event=F.struct(*events.order),
        **{flag: condition for step in steps for flag, condition in step.flags.items()},
    )
    df = events.rows.select(*events.keys, *events.order, flagged_event.alias("_back_0"))
    max_length = sum(step.most * step.width for step in steps)
    lags = {
        f"_back_{offset}": lag("_back_0", offset) for offset in range(1, max_length)
    }
    if events.batch:
        df = with_stateful_window_functions(
            events.batch, df, events.keys, events.order, lags, state_name
        )
    else:
        df = events.ordered(df).add(**lags).rows

    alternatives = []
    for counts in filter(
        any, itertools.product(*[range(step.least, step.most + 1) for step in steps])
    ):
        flags = [
            flag
            for step, count in zip(steps, counts, strict=True)
            for flag in list(step.flags) * count
        ]
        lagged_rows = [
            F.col(f"_back_{offset}") for offset in reversed(range(len(flags)))
        ]
        is_match = all_of(
            row[flag] for row, flag in zip(lagged_rows, flags, strict=True)
        )
        alternatives.append(
            (
                is_match,
                make_struct(events=F.array(*[row["event"] for row in lagged_rows])),
            )
        )
    return df.select(*events.keys, explode_when(*alternatives))


def find_preferred_matches(
    events: EventSequence,
    steps: Sequence[PatternStep],
    skip_strategies: Mapping[str, SkipStrategy],
    measures: Mapping[str, Column] | None = None,
    state_name: str = "undecided",
) -> DataFrame:
    """Scan each key from its first event and return the preferred match at every start a skip rule allows.

    Each row contains the keys, the ``skip_rule`` that selected it, the time and ID of its ``first`` and ``last``
    events, and each step's repetition count. ``measures`` are aggregates over the matched events and can use the
    ``step`` column, which names the step that matched each event. The first step must not be optional.
    """
    df = events.resumed(
        state_name, events.rows.withColumn("_rules", F.lit(list(skip_strategies)))
    )
    ordered = with_preferred_match(
        _segment_hot_keys(events.ordered(df), steps), steps, events.may_continue
    )
    ordered = replace(ordered, sliced=events.shared(ordered.sliced))
    match_span, step_spans = _spans(steps)
    is_open = F.col(MATCH)["is_open"]

    resume_position = F.coalesce(
        *[
            F.when(F.col(SKIP_RULE) == rule, strategy(match_span, step_spans))
            for rule, strategy in skip_strategies.items()
        ]
    )
    selected_df = events.shared(
        _apply_skip_rules(
            ordered, F.when(is_open, _MAX_POSITION).otherwise(resume_position)
        )
    )
    events.postpone(
        state_name,
        _get_unresolved_events(ordered, selected_df.where(is_open)).select(*df.columns),
    )

    counts = {
        step.name: F.col(MATCH)["counts"][index] for index, step in enumerate(steps)
    }
    match_cols = {
        "first": F.struct(*events.order),
        "last": F.col(MATCH)["last"],
        **counts,
    }
    matches_df = selected_df.where(~is_open).withColumns(match_cols)
    output_cols = [*events.keys, SKIP_RULE, *match_cols]
    if not measures:
        return matches_df.select(*output_cols)

    step_name = F.coalesce(
        *[
            F.when(F.col("_member") < span.stop, step)
            for step, span in step_spans.items()
        ]
    )
    positions_df = explode_range(
        matches_df, match_span.start, match_span.stop - 1, "_member", spread=False
    ).select(
        *ordered.keys,
        F.col("_member").alias(ROW_POSITION),
        step_name.alias("step"),
        F.struct(*output_cols).alias("_of"),
    )
    matched_events_df = join_on(
        positions_df,
        ordered.rows,
        [*ordered.keys, ROW_POSITION],
        null_safe=ordered.keys,
    )
    aggregates = [measure.alias(column) for column, measure in measures.items()]
    return matched_events_df.groupBy("_of").agg(*aggregates).select("_of.*", *measures)


def _segment_hot_keys(
    ordered: OrderedRows, steps: Sequence[PatternStep]
) -> OrderedRows:
    """Split hot keys after every event that matches no step, since no match can span such an event.

    Each segment is matched as a separate key, so the many subsequent passes rarely need slicing.
    """
    if not ordered.chains:
        return ordered
    matches_no_step = ~is_true(
        any_of(condition for step in steps for condition in step.conditions)
    )
    segmented = ordered.add(
        _stretch=preceding_agg(SUM, indicator(matches_no_step))
    ).derive(_stretch=or_zero("_stretch"))
    return OrderedRows.by(
        materialize(segmented.rows), [*ordered.keys, "_stretch"], ordered.order
    )


def _spans(steps: Sequence[PatternStep]) -> tuple[Span, dict[str, Span]]:
    """Return the span of the match starting at the current row, and the span of each of its steps."""
    lengths = [
        F.col(MATCH)["counts"][index] * step.width for index, step in enumerate(steps)
    ]
    boundaries = list(itertools.accumulate(lengths, initial=F.col(ROW_POSITION)))
    step_spans = {
        step.name: Span(*pair)
        for step, pair in zip(steps, itertools.pairwise(boundaries), strict=True)
    }
    return Span(boundaries[0], boundaries[-1]), step_spans


def _apply_skip_rules(ordered: OrderedRows, resume_position: Column) -> DataFrame:
    """For each rule, select the matches that start at or after the previous selected match's resume position.

    A match that no earlier match could skip is always selected, which rules out the matches it skips. Only the
    remaining matches in a chain of overlapping ones depend on earlier selections, so those chains are traversed.
    """
    candidates = (
        ordered.where(all_not_null(MATCH))
        .derive(**{SKIP_RULE: F.explode("_rules")})
        .derive(_resume=resume_position)
    )
    keys = [*ordered.keys, SKIP_RULE]
    candidates = replace(candidates, keys=tuple(keys)).drop("_rules")
    if candidates.chains:
        candidates = OrderedRows.by(materialize(candidates.rows), keys, [ROW_POSITION])
    is_unskippable = ~is_true(F.col("_furthest") > F.col(ROW_POSITION))
    with_max_resume = candidates.add(_furthest=preceding_agg(MAX, "_resume"))
    with_chain_id = with_max_resume.add(
        _chain=running_agg(MAX, F.when(is_unskippable, F.col("_resume")))
    )
    eligible_df = materialize(
        with_chain_id.rows.where(
            is_unskippable | (F.col(ROW_POSITION) >= F.col("_chain"))
        )
    )
    overlap_chains = OrderedRows.by(
        eligible_df.where(~is_unskippable), [*keys, "_chain"], [ROW_POSITION]
    )
    resolved_df = Chain(
        F.col(ROW_POSITION), F.greatest("_resume", F.col(ROW_POSITION) + 1), operator.ge
    ).follow(overlap_chains)
    return eligible_df.where(is_unskippable).unionByName(resolved_df)


def _get_unresolved_events(
    ordered: OrderedRows, open_matches_df: DataFrame
) -> DataFrame:
    """Return the events to reprocess in the next batch. Each rule restarts at the single open match it reached."""
    restarts_df = open_matches_df.groupBy(*ordered.keys).agg(
        F.collect_list(F.struct(SKIP_RULE, ROW_POSITION)).alias("_stops")
    )
    pending_rules = F.filter(
        "_stops", lambda restart: restart[ROW_POSITION] <= F.col(ROW_POSITION)
    )[SKIP_RULE]
    events_df = join_on(
        ordered.rows, restarts_df, ordered.keys, null_safe=ordered.keys
    ).withColumn("_rules", pending_rules)
    return events_df.where(F.size("_rules") > 0)
