"""After-match skip strategies, which determine where matching resumes for strictly contiguous patterns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Span:
    """A range of event positions within a key, from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: Column
    stop: Column


SkipStrategy = Callable[[Span, Mapping[str, Span]], Column]
"""Maps the spans of a match and its steps to the first position at which the next match may start."""


def to_next(match: Span, _: Mapping[str, Span]) -> Column:
    """Resume at the event after the start of the match, so that each event starts at most one match."""
    return match.start + 1


def past_last(match: Span, _: Mapping[str, Span]) -> Column:
    """Resume after the last event of the match, so that matches do not overlap."""
    return match.stop


def skip_to_first(step: str, required: bool = False) -> SkipStrategy:
    """Resume at the first event of a step. If the step is empty, fall back to ``to_next``, or fail if ``required``."""
    return _skip_to_step(step, lambda span: span.start, required)


def skip_to_last(step: str, required: bool = False) -> SkipStrategy:
    """Resume at the last event of a step. If the step is empty, fall back to ``to_next``, or fail if ``required``."""
    return _skip_to_step(step, lambda span: span.stop - 1, required)


def _skip_to_step(
    step: str, get_position: Callable[[Span], Column], required: bool
) -> SkipStrategy:
    def skip(match: Span, step_spans: Mapping[str, Span]) -> Column:
        error = F.raise_error(f"cannot skip to step {step}, which took no event")
        span = step_spans[step]
        return F.when(span.start < span.stop, get_position(span)).otherwise(
            error if required else to_next(match, step_spans)
        )

    return skip
