"""Patterns whose conditions depend on the previous event or on the events matched so far.

Each event is labelled with its run (gaps and islands), and measures are aggregated per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, or_zero, make_struct
from tidemill.operators.folds import LAST, MAX, SUM
from tidemill.operators.ordered import lag, partition_agg, row_number, running_agg
from tidemill.patterns.events import EventSequence


def find_increasing_runs(
    events: EventSequence, value_col: str, name: str = "open_streaks"
) -> DataFrame:
    """Return the maximal strictly increasing runs, with their keys, ``first`` and ``last`` events, and ``length``."""
    events_df = events.resumed(name, events.rows)
    run_start = F.when(~is_true(F.col(value_col) > F.col("_before")), F.col("_place"))
    ordered = events.ordered(events_df).add(_place=row_number(), _before=lag(value_col))
    labelled_df = events.shared(
        ordered.add(
            _run=running_agg(MAX, run_start), _last_run=partition_agg(MAX, run_start)
        ).rows
    )
    is_open = F.lit(events.may_continue) & (F.col("_run") == F.col("_last_run"))
    events.postpone(name, labelled_df.where(is_open).select(*events_df.columns))

    event = F.struct(*events.order, value_col)
    measures = (
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        F.count("*").alias("length"),
    )
    return (
        labelled_df.where(~is_open)
        .groupBy(*events.keys, "_run")
        .agg(*measures)
        .drop("_run")
    )


def valleys(
    events: EventSequence, value_col: str, name: str = "open_valleys"
) -> DataFrame:
    """Find V-shaped patterns: a maximal strict decrease followed by a maximal strict increase.

    Each row has the keys, the ``start``, ``bottom`` and ``end`` events, the ``length`` in events, and
    ``mean_falling``, the mean value from the start (exclusive) to the bottom (inclusive). The end of one
    valley can be the start of the next.
    """
    events_df = events.resumed(name, events.rows)
    event = F.struct(*events.order, value_col)
    position = F.col("_place")
    prev_value = F.col("_previous")[value_col]
    is_falling = is_true(F.col(value_col) < prev_value)
    is_rising = is_true(F.col(value_col) > prev_value)
    # A run starts where a decrease begins or the value is unchanged, and includes the increase that follows.
    run_start = F.when(
        ~is_rising & ~(is_falling & is_true(prev_value < F.col("_two_back"))),
        make_struct(place=position, falls=is_falling),
    )
    ordered = events.ordered(events_df).add(
        _place=row_number(), _previous=lag(event), _two_back=lag(value_col, 2)
    )
    labelled_df = events.shared(
        ordered.add(
            _run=running_agg(LAST, run_start),
            _last_run=partition_agg(LAST, run_start),
            _last_place=partition_agg(MAX, position),
        ).rows
    )
    retain_from = F.when(
        F.col("_last_run.falls"), F.col("_last_run.place") - 1
    ).otherwise(F.col("_last_place"))
    events.postpone(
        name, labelled_df.where(position >= retain_from).select(*events_df.columns)
    )

    is_open = F.lit(events.may_continue) & (F.col("_run") == F.col("_last_run"))
    valleys_df = (
        labelled_df.where(F.col("_run.falls") & ~is_open)
        .groupBy(*events.keys, F.col("_run.place").alias("_run"))
        .agg(
            F.min("_previous").alias("start"),
            F.max(F.when(is_falling, event)).alias("bottom"),
            F.max(F.when(is_rising, event)).alias("end"),
            (F.count("*") + 1).alias("length"),
            F.avg(F.when(is_falling, F.col(value_col))).alias("mean_falling"),
        )
    )
    return valleys_df.where(F.col("end").isNotNull()).drop("_run")


def take_while(
    events: EventSequence,
    anchor: Column,
    follower: Column,
    amount: Column,
    predicate: Callable[[Column, Column], Column],
    name: str = "open_runs",
) -> DataFrame:
    """Match the consecutive follower events after each anchor event for as long as ``predicate`` is true.

    ``predicate(total, count)`` receives the running sum of ``amount``, which must be an exact numeric, and the
    running count of followers, both including the current event. An event that satisfies ``follower`` is never
    an anchor. Each row has the keys, the ``anchor`` and ``last`` events, and the ``count`` and ``total`` of the
    matched followers. Anchors with no matched followers are omitted.
    """
    events_df = events.resumed(name, events.rows)
    is_follower = is_true(follower)
    position = F.col("_place")
    event = F.struct(*events.order)
    run_start = F.when(~is_follower, make_struct(place=position, sum=or_zero("_sum")))
    total = F.col("_sum") - F.col("_run.sum")
    count = position - F.col("_run.place")
    break_position = F.when(
        ~is_true(F.when(is_follower, predicate(total, count)).otherwise(anchor)),
        position,
    )
    labelled_df = events.shared(
        events.ordered(events_df)
        .add(_place=row_number(), _sum=running_agg(SUM, F.when(is_follower, amount)))
        .add(_run=running_agg(LAST, run_start))
        .add(
            _broken=running_agg(MAX, break_position),
            _last_break=partition_agg(MAX, break_position),
            _last_run=partition_agg(MAX, "_run.place"),
        )
        .rows
    )
    run_position = F.col("_run.place")
    is_open = F.lit(events.may_continue) & is_true(
        (run_position == F.col("_last_run")) & (or_zero("_last_break") < run_position)
    )
    events.postpone(name, labelled_df.where(is_open).select(*events_df.columns))

    matches_df = (
        labelled_df.where((or_zero("_broken") < run_position) & ~is_open)
        .groupBy(*events.keys, run_position.alias("_start"))
        .agg(
            F.min(event).alias("anchor"),
            F.max(event).alias("last"),
            F.count_if(is_follower).alias("count"),
            F.sum(F.when(is_follower, amount)).alias("total"),
        )
    )
    return matches_df.where(F.col("count") > 0).drop("_start")
