"""Compare the library's joins with Spark's nested-loop join on the same condition."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tidemill.functions.temporal import from_epoch_ms
from tidemill.operators.changelog import SIGN_COLUMN, apply_changes
from tidemill.operators.joins import (
    AsOfJoinSpec,
    IntervalJoinSpec,
    asof_join,
    interval_join,
    range_join,
)
from tidemill.plans.lineage import materialize
from tidemill.plans.sizing import MAX_BROADCAST_BYTES
from tidemill.plans.tiles import tiled_join
from tidemill.session import using_settings
from tidemill.streaming.joins import (
    bounded_join,
    membership_join,
    temporal_join,
    unbounded_join,
)
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.updating import PREVIOUS_TOTAL, TOTAL, update_totals


def make_join_input(spark, prefix, seed):
    """Create a DataFrame with a hot key, nulls, and timestamps roughly ordered by ID."""
    choice = random.Random(seed).choice
    rows = [
        (n, choice([1, 1, 1, 2, None, n]), choice([None, *range(n - 6, n)]))
        for n in range(60)
    ]
    df = spark.createDataFrame(
        rows, f"{prefix}_id long, key long, {prefix}_ms long"
    ).coalesce(1)
    return df.withColumn(f"{prefix}_ts", from_epoch_ms(f"{prefix}_ms")).cache()


@pytest.fixture(scope="module")
def left(spark):
    return make_join_input(spark, "l", 1)


@pytest.fixture(scope="module")
def right(spark):
    return make_join_input(spark, "r", 2)


def reference_join(left, right, condition, how):
    joined_df = left.join(
        right.withColumnRenamed("key", "r_key"),
        (F.col("key") == F.col("r_key")) & condition,
        how,
    )
    return ids(joined_df)


def ids(joined_df):
    return joined_df.select(
        *[column for column in ("l_id", "r_id") if column in joined_df.columns]
    )


def run_stream_join(spark, left, right, join_batch):
    run = StreamRun(spark, StreamOptions(batches=3, max_delay_ms=6))
    sources = {
        name: run.stream(df, name, f"{name}_id").with_event_time(f"{name}_ts")
        for name, df in (("l", left), ("r", right))
    }
    return run.append_each(
        sources, lambda batch: join_batch(batch, batch.rows("l"), batch.rows("r"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_tiled_join(left, right, how, tiny_slices):
    condition = F.col("l_ms") > F.col("r_ms") + 20
    assert_same_rows(
        ids(tiled_join(left, right, ["key"], condition, how)),
        reference_join(left, right, condition, how),
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark, tiny_slices):
    skewed_df = materialize(spark.range(200).withColumn("key", F.lit(1)))
    left = skewed_df.toDF("l", "key")
    right = skewed_df.toDF("r", "key")
    partition_counts_df = (
        tiled_join(left, right, ["key"], F.lit(True))
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 200 * 200
    assert max_partition_rows < total_rows / 3


@pytest.mark.parametrize(
    ("how", "lower", "upper"),
    [("inner", 0, 0), ("right", -4, -1), ("full", -2, 3), ("semi", 1, 2)],
)
def test_interval_join(left, right, how, lower, upper):
    joined_df = interval_join(
        left, right, IntervalJoinSpec(["key"], "l_ts", "r_ts", lower, upper), how
    )
    assert_same_rows(
        ids(joined_df),
        reference_join(
            left, right, (F.col("r_ms") - F.col("l_ms")).between(lower, upper), how
        ),
    )


@pytest.mark.parametrize(("lower", "upper"), [(-9, -2), (-3, 4), (2, 9)])
def test_bounded_stream_join(spark, left, right, lower, upper):
    spec = IntervalJoinSpec(["key"], "l_ts", "r_ts", lower, upper)
    joined_df = run_stream_join(
        spark,
        left,
        right,
        lambda batch, *sides: bounded_join(batch, *sides, spec, "full"),
    )
    assert_same_rows(
        ids(joined_df),
        reference_join(
            left, right, (F.col("r_ms") - F.col("l_ms")).between(lower, upper), "full"
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_unbounded_stream_join_retracts_null_padded_rows(spark, left, right, how):
    condition = F.col("r_ms") > F.col("l_ms") + 25
    changelog_df = run_stream_join(
        spark,
        left,
        right,
        lambda batch, *sides: unbounded_join(batch, *sides, ["key"], condition, how),
    )
    assert_same_rows(
        ids(apply_changes(changelog_df)), reference_join(left, right, condition, how)
    )
    assert changelog_df.where(F.col(SIGN_COLUMN) < 0).isEmpty() == (how == "inner")


def test_stream_anti_join_tracks_membership_changes(spark, left, right):
    def join_batch(batch, left_df, right_df):
        counts_df = update_totals(batch, right_df, ["key"], F.lit(1))
        return membership_join(
            batch,
            left_df,
            counts_df,
            ["key"],
            F.col(PREVIOUS_TOTAL) % 2 == 1,
            F.col(TOTAL) % 2 == 1,
            "anti",
        )

    odd_count_keys_df = right.groupBy("key").count().where("count % 2 = 1")
    assert_same_rows(
        ids(apply_changes(run_stream_join(spark, left, right, join_batch))),
        ids(left.join(odd_count_keys_df, "key", "anti")),
    )


def test_left_asof_join(left, right, either_slicing):
    candidates_df = left.join(
        right.withColumnRenamed("key", "r_key"),
        F.expr("key = r_key AND r_ms <= l_ms"),
        "left",
    )
    expected_df = candidates_df.groupBy("l_id").agg(
        F.max(F.struct("r_ms", "r_id"))["r_id"]
    )
    assert_same_rows(
        ids(
            asof_join(
                left, right, AsOfJoinSpec(["key"], "l_ts", "r_ts", "r_id"), "left"
            )
        ),
        expected_df,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 100_000])
def test_temporal_stream_join_with_and_without_broadcast(
    spark, left, right, broadcast_bytes
):
    spec = AsOfJoinSpec(["key"], "l_ts", "r_ts", "r_id")
    with using_settings(spark, {MAX_BROADCAST_BYTES: broadcast_bytes}):
        joined_df = run_stream_join(
            spark, left, right, lambda batch, *sides: temporal_join(batch, *sides, spec)
        )
    assert_same_rows(ids(joined_df), ids(asof_join(left, right, spec)))


@pytest.mark.parametrize("broadcast_bytes", [0, 100_000])
def test_range_join_with_ranges_of_any_length(spark, left, broadcast_bytes):
    bounds = [
        (0, 0),
        (-3, 4),
        (7, 8),
        (5, 37),
        (9, 2),
        (None, 5),
        (-(2**63), 2**63 - 1),
    ]
    ranges_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(bounds)], "r_id long, low long, high long"
    )
    value = F.col("l_ms")
    low = F.col("low")
    high = F.col("high")
    with using_settings(spark, {MAX_BROADCAST_BYTES: broadcast_bytes}):
        joined_df = range_join(left, ranges_df, value, low, high)
    assert_same_rows(
        ids(joined_df), ids(left.join(ranges_df, value.between(low, high)))
    )
