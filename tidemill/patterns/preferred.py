"""Find the preferred match of a strictly contiguous pattern at each start row, using regex semantics.

Steps are evaluated in reverse order. After each step, every row holds the match of the pattern suffix against
the events that follow it, which the preceding step reads from later rows with ``lead``. This resolves all start
rows at once, in a few window passes and without backtracking.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of, is_true, all_not_null, make_struct
from tidemill.functions.numbers import truncating_div
from tidemill.operators.folds import MIN
from tidemill.operators.ordered import OrderedRows, lead, remaining, row_number
from tidemill.patterns.events import PatternStep

ROW_POSITION = "_place"
MATCH = "_match"


def with_preferred_match(
    ordered: OrderedRows, steps: Sequence[PatternStep], may_continue: bool
) -> OrderedRows:
    """Add each row's position (``_place``) and the ``_match`` starting at that row, or null if there is none.

    A match holds its ``last`` event and the repetition ``counts`` per step. If future events could still change
    the match, ``is_open`` is true and neither field is populated.
    """
    if steps[0].least < 1:
        raise ValueError("a pattern must start with a step that is not optional")
    substeps = [substep for step in steps for substep in _split_step(step)]
    event = F.struct(*ordered.order)
    empty_counts = F.array().cast("array<long>")
    open_match = F.when(
        F.lit(may_continue),
        make_struct(is_open=F.lit(True), last=F.lit(None), counts=F.lit(None)),
    )

    ordered = ordered.add(**{ROW_POSITION: row_number()})
    ordered = ordered.derive(
        **{MATCH: make_struct(is_open=F.lit(False), last=event, counts=empty_counts)}
    )
    for substep in reversed(substeps):
        if substep.most is None:
            ordered = _prepend_unbounded(ordered, substep, open_match)
        else:
            ordered = _prepend_bounded(
                ordered, substep, open_match, starts_here=substep is substeps[0]
            )

    counts = [
        sum(
            F.col(MATCH)["counts"][index]
            for index, substep in enumerate(substeps)
            if substep.name == step.name
        )
        for step in steps
    ]
    return ordered.derive(**{MATCH: F.col(MATCH).withField("counts", F.array(*counts))})


def _split_step(step: PatternStep) -> Iterator[PatternStep]:
    """Split an unbounded step into its required repetitions and a zero-or-more step. Yield a bounded step as is."""
    if step.most is not None:
        yield step
        return
    if step.least:
        yield replace(step, most=step.least)
    yield replace(step, least=0)


def _prepend_count(count: Column | int, suffix_match: Column) -> Column:
    return suffix_match.withField(
        "counts", F.array_prepend(suffix_match["counts"], F.lit(count).cast("long"))
    )


def _prepend_bounded(
    ordered: OrderedRows, step: PatternStep, open_match: Column, starts_here: bool
) -> OrderedRows:
    """Prepend a bounded step to the pattern suffix, trying each repetition count in order of preference."""
    start_offset = 0 if starts_here else 1
    leads = {}

    def look_ahead(column: str, offset: int) -> Column:
        if offset == 0:
            return F.col(column)
        leads[f"{column}_at_{offset}"] = lead(column, offset)
        return F.col(f"{column}_at_{offset}")

    counts = range(step.least, step.most + 1)
    alternatives = []
    for count in reversed(counts) if step.greedy else counts:
        flags = list(step.flags) * count
        # Null, rather than false, if the available events all match but the input ends too early.
        is_match = all_of(
            look_ahead(flag, start_offset + index) for index, flag in enumerate(flags)
        )
        suffix_match = look_ahead(MATCH, start_offset + len(flags) - 1)
        alternatives.append(
            F.when(is_match, _prepend_count(count, suffix_match)).when(
                is_match.isNull(), open_match
            )
        )
    return (
        ordered.derive(**step.flags)
        .add(**leads)
        .derive(**{MATCH: F.coalesce(*alternatives)})
        .drop(*step.flags, *leads)
    )


def _prepend_unbounded(
    ordered: OrderedRows, step: PatternStep, open_match: Column
) -> OrderedRows:
    """Prepend a zero-or-more step to the pattern suffix by choosing where to exit the run of matching groups."""
    position = F.col(ROW_POSITION)
    suffix_match = F.col(MATCH)
    run_end = F.col("_run_end")
    best_exit = F.col("_leave")
    leads = {
        flag: lead(condition, offset)
        for offset, (flag, condition) in enumerate(step.flags.items(), start=1)
    }
    run_continues = all_of(F.col(flag) for flag in leads)
    ordered = _with_strided_min(
        ordered.add(**leads),
        "_run_end",
        F.when(~is_true(run_continues), position),
        step.width,
    )

    end_of_input_match = F.when(run_continues.isNull(), open_match)
    exit_match = (
        F.coalesce(end_of_input_match, suffix_match)
        if step.greedy
        else F.coalesce(suffix_match, end_of_input_match)
    )
    exit_candidate = make_struct(
        run_end=run_end,
        preference=-position if step.greedy else position,
        rest=exit_match,
    )
    ordered = _with_strided_min(
        ordered, "_leave", F.when(all_not_null(exit_match), exit_candidate), step.width
    )

    count = truncating_div(F.abs(best_exit["preference"]) - position, step.width)
    extended_match = F.when(
        best_exit["run_end"] == run_end, _prepend_count(count, best_exit["rest"])
    )
    return ordered.derive(**{MATCH: extended_match}).drop("_run_end", "_leave", *leads)


def _with_strided_min(
    ordered: OrderedRows, name: str, value: Column, stride: int
) -> OrderedRows:
    """Add the minimum of ``value`` over the current row and the rows a multiple of ``stride`` after it."""
    phase = (F.col(ROW_POSITION) % stride).cast("int")
    phase_mins = {
        f"_phase_{index}": remaining(MIN, F.when(phase == index, value))
        for index in range(stride)
    }
    return (
        ordered.add(**phase_mins)
        .derive(**{name: F.get(F.array(*phase_mins), phase)})
        .drop(*phase_mins)
    )
