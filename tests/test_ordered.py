"""Tests that ordered per-key operators return the same results with and without hot-key slicing."""

from __future__ import annotations

import operator
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tidemill.functions.temporal import epoch_ms, from_epoch_ms
from tidemill.operators.chains import Chain
from tidemill.operators.collect import concat_ordered_by_key
from tidemill.operators.covering import max_over_covering_intervals
from tidemill.operators.folds import FIRST, LAST, MAX, MIN, SUM, aggregate_by_key
from tidemill.operators.frames import TimeFrame, with_frame_totals
from tidemill.operators.machines import STATE_BEFORE, FiniteStateMachine
from tidemill.operators.ordered import (
    OrderedRows,
    preceding_agg,
    lag,
    following_agg,
    lead,
    partition_agg,
    remaining,
    row_number,
    running_agg,
)
from tidemill.operators.ranking import descending_sort_key, top_n_per_key, with_ranks
from tidemill.operators.scan import StateMachine, run_state_machine
from tidemill.operators.sessions import to_event_sessions, merge_sessions
from tidemill.operators.windows import with_median_flag
from tidemill.plans.sizing import MIN_SLICE_ROWS
from tidemill.session import using_settings


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: about half the keys are 1 and a quarter are null; timestamps include ties and nulls."""
    choice = random.Random(7).choice
    data = [
        (
            n,
            choice([1, 1, None, n]),
            choice([None, *range(-5, 30)]),
            choice([None, *range(-3, 6)]),
        )
        for n in range(240)
    ]
    return (
        spark.createDataFrame(data, "id long, key long, ms long, value long")
        .coalesce(2)
        .withColumn("ts", from_epoch_ms("ms"))
        .cache()
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_measures_match_native_window_functions(rows, keys, either_slicing):
    window = Window.partitionBy(*keys).orderBy("ms", "id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cases = {
        "place": (row_number(), F.row_number().over(window)),
        "total": (
            running_agg(SUM, "value"),
            F.sum("value").over(window.rowsBetween(start, 0)),
        ),
        "highest": (
            preceding_agg(MAX, "value"),
            F.max("value").over(window.rowsBetween(start, -1)),
        ),
        "seen": (
            preceding_agg(LAST, "value"),
            F.last("value", True).over(window.rowsBetween(start, -1)),
        ),
        "coming": (
            following_agg(FIRST, "value"),
            F.first("value", True).over(window.rowsBetween(1, end)),
        ),
        "lowest": (
            remaining(MIN, "value"),
            F.min("value").over(window.rowsBetween(0, end)),
        ),
        "closing": (
            partition_agg(LAST, "value"),
            F.last("value", True).over(window.rowsBetween(start, end)),
        ),
        "back": (lag("value"), F.lag("value").over(window)),
        "far_back": (lag("value", 20), F.lag("value", 20).over(window)),
        "ahead": (lead("value", 3), F.lead("value", 3).over(window)),
    }
    result = OrderedRows.by(rows, keys, ["ms", "id"]).add(
        **{name: measure for name, (measure, _) in cases.items()}
    )
    assert_same_rows(
        result.rows,
        rows.withColumns(
            {name: native_expr for name, (_, native_expr) in cases.items()}
        ),
    )


def test_measures_handle_slices_emptied_by_filter(rows, tiny_slices):
    predicate = F.col("id") % 17 == 0
    window = Window.partitionBy("key").orderBy("ms", "id")
    result = (
        OrderedRows.by(rows, ["key"], ["ms", "id"])
        .where(predicate)
        .add(back=lag("id", 3), place=row_number())
    )
    expected = rows.where(predicate).withColumns(
        {"back": F.lag("id", 3).over(window), "place": F.row_number().over(window)}
    )
    assert_same_rows(result.rows, expected)


def test_slicing_bounds_group_size_for_skewed_keys(spark):
    skewed_df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    )
    with using_settings(spark, {MIN_SLICE_ROWS: 100}):
        ordered_rows = OrderedRows.by(skewed_df, ["key"], ["id"])
    assert len(ordered_rows.chains) == 1
    assert (
        ordered_rows.sliced.groupBy(*ordered_rows.groups)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 90_000 / 8
    )


def test_ranks_match_native_ranking_functions(rows, either_slicing):
    window = Window.partitionBy("key").orderBy(F.desc("value"))
    rank_cols = [
        rank_fn().over(window)
        for rank_fn in (F.rank, F.dense_rank, F.percent_rank, F.cume_dist)
    ]
    expected = rows.select(
        "*", F.row_number().over(window.orderBy(F.desc("value"), "id")), *rank_cols
    )
    assert_same_rows(
        with_ranks(rows, ["key"], descending_sort_key(rows, "value"), "id"), expected
    )


def test_top_n_is_independent_of_window_group_limit_threshold(spark, rows, tiny_slices):
    order_by = [descending_sort_key(rows, "value"), F.col("id")]
    expected = top_n_per_key(rows, ["key"], order_by, 40, "rank")
    with using_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 5}):
        assert_same_rows(top_n_per_key(rows, ["key"], order_by, 40, "rank"), expected)


def test_frame_totals_match_native_range_windows(rows, either_slicing):
    non_null_df = rows.where("ms IS NOT NULL")
    window = Window.partitionBy("key").orderBy("ms")
    frames = {
        "past": TimeFrame("value", None, 0),
        "around": TimeFrame("value", -7, 2),
        "soon": TimeFrame("id", 1, 1),
    }
    expected = {
        name: F.coalesce(
            F.sum(frame.column).over(
                window.rangeBetween(
                    frame.lower_ms or Window.unboundedPreceding, frame.upper_ms
                )
            ),
            F.lit(0),
        )
        for name, frame in frames.items()
    }
    assert_same_rows(
        with_frame_totals(OrderedRows.by(non_null_df, ["key"], ["ts", "id"]), frames),
        non_null_df.withColumns(expected),
    )


def test_median_and_ordered_concat_handle_hot_keys(rows, tiny_slices):
    non_null_df = rows.where("value IS NOT NULL")
    median_df = with_median_flag(non_null_df, ["key"], "value", "id").where("is_middle")
    assert_same_rows(
        median_df.groupBy("key").avg("value"),
        non_null_df.groupBy("key").agg(F.median("value")),
    )

    values_by_key = defaultdict(list)
    for row in sorted(non_null_df.collect()):
        values_by_key[row.key].append(str(row.value))
    concat_df = concat_ordered_by_key(
        rows.withColumn("text", F.col("value").cast("string")),
        ["key"],
        ["id"],
        "text",
        "list",
    )
    assert_same_rows(
        concat_df, [(key, ",".join(values)) for key, values in values_by_key.items()]
    )


@pytest.mark.parametrize("forgets", [True, False])
def test_run_state_machine_matches_sequential_loop(spark, rows, forgets):
    def step(state, value):
        state = (
            None
            if forgets and value is None
            else ((state or 0) * 3 + (value or 0)) % 1009
        )
        return state, state if value != 0 else None

    states, expected = {}, []
    for row in sorted(rows.collect()):
        states[row.key], output = step(states.get(row.key), row.value)
        expected += [(row.id, output)] if output is not None else []
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = run_state_machine(
            rows, ["key"], ["id"], StateMachine(step, ["value"], "long")
        )
        assert_same_rows(result_df.select("id", "output"), expected)


@pytest.mark.parametrize("batch_rows", [3, 1000])
def test_chain_matches_sequential_loop(spark, rows, batch_rows, either_slicing):
    input_df = rows.withColumn(
        "resume",
        F.col("id") + 1 + F.when(F.col("id") % 11 == 0, 45).otherwise(F.col("id") % 7),
    )
    resume_id_by_key, expected = {}, []
    for row in sorted(input_df.collect()):
        if row.id >= resume_id_by_key.get(row.key, row.id):
            resume_id_by_key[row.key] = row.resume
            expected.append((row.id,))
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        selected_df = Chain(F.col("id"), F.col("resume"), operator.ge).follow(
            OrderedRows.by(input_df, ["key"], ["id"])
        )
        assert_same_rows(selected_df.select("id"), expected)


def test_non_converging_chain_propagates_across_all_slices(spark, tiny_slices):
    ordered_rows = OrderedRows.by(spark.range(480), [], ["id"])
    assert len(ordered_rows.chains[0]) > 12
    selected_df = Chain(F.col("id"), F.col("id") + 7, operator.ge).follow(ordered_rows)
    assert_same_rows(selected_df, [(row_id,) for row_id in range(0, 480, 7)])


@pytest.mark.parametrize("longest", [0, 300])
def test_max_over_covering_intervals_matches_brute_force(spark, longest):
    rng = random.Random(3)
    starts = [(rng.choice([1, 1, None]), rng.randint(-900, 900)) for _ in range(120)]
    intervals = [
        (key, first, first + rng.choice([-1, 0, 1, 5, 18, 40]), rng.randint(10, 99))
        for key, first in starts
    ]
    intervals += [(1, -150, 149, 5), (1, 400, 1100, 3), (1, None, 0, 100)]
    points = [(key, point) for key in (1, 2, None) for point in range(-950, 950)]
    expected = [
        (
            key,
            point,
            max(
                (
                    v
                    for k, first, last, v in intervals[:-1]
                    if k == key and first <= point <= last
                ),
                default=None,
            ),
        )
        for key, point in points
    ]
    intervals_df = spark.createDataFrame(
        intervals, "key int, first long, last long, value int"
    )
    points_df = spark.createDataFrame(
        [*points, points[0], (1, None)], "key int, at long"
    )
    assert_same_rows(
        max_over_covering_intervals(
            points_df, intervals_df, ["key"], "at", "value", longest
        ),
        expected,
    )


def test_non_converging_finite_state_machine_matches_sequential_loop(
    spark, rows, either_slicing
):
    transitions = {
        ("N", "left"): "W",
        ("W", "left"): "S",
        ("S", "left"): "N",
        ("N", "flip"): "S",
        ("S", "flip"): "N",
    }
    events_df = rows.withColumn(
        "event", F.when(F.col("value") > 0, "left").when(F.col("value") < 0, "flip")
    )
    states, expected = {}, []
    for row in sorted(events_df.collect()):
        expected.append((row.id, state_before := states.get(row.key, "N")))
        states[row.key] = transitions.get((state_before, row.event), state_before)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result_df = FiniteStateMachine(transitions, "N").run(
            OrderedRows.by(events_df, ["key"], ["id"]), F.col("event")
        )
        assert_same_rows(result_df.select("id", STATE_BEFORE), expected)


def test_merge_sessions_combines_overlapping_and_adjacent_windows(
    spark, either_slicing
):
    times_by_key = {
        "a": [1, 10],
        "b": [1, 3, 5],
        "c": [6, 11],
        "d": [0, 3, 3, 6, 9, 13],
    }
    events_df = spark.createDataFrame(
        [
            (key, n, ms)
            for key in times_by_key
            for n, ms in enumerate(times_by_key[key])
        ],
        "key string, id int, ms long",
    )
    event_sessions_df = to_event_sessions(
        events_df.withColumns({"ts": from_epoch_ms("ms"), "events": F.lit(1)}), "ts", 3
    )
    sessions_df = merge_sessions(event_sessions_df, ["key"], "id", {"events": SUM})
    expected = [
        ("a", 1, 4, 1),
        ("a", 10, 13, 1),
        ("b", 1, 8, 3),
        ("c", 6, 9, 1),
        ("c", 11, 14, 1),
        ("d", 0, 12, 5),
        ("d", 13, 16, 1),
    ]
    assert_same_rows(
        sessions_df.select(
            "key", epoch_ms("session_start"), epoch_ms("session_end"), "events"
        ),
        expected,
    )


def test_rejects_invalid_arguments(rows):
    with pytest.raises(ValueError, match="positive"):
        to_event_sessions(rows, "ts", 0)
    with pytest.raises(Exception, match="a session gap must be positive"):
        to_event_sessions(rows, "ts", F.col("value")).collect()
    with pytest.raises(ValueError, match="at least 1"):
        lag("value", 0)
    with pytest.raises(ValueError, match="need an order"):
        aggregate_by_key(rows, ["key"], {"value": LAST})
