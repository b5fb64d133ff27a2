"""Tests for DataFrame operator behavior that the job result tests do not cover."""

from __future__ import annotations

import asyncio
from contextlib import asynccontextmanager, nullcontext

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tidemill.operators.changelog import as_additions, apply_changes, compute_changelog
from tidemill.operators.enrich import ServiceConfig, enrich
from tidemill.operators.projection import select_columns
from tidemill.operators.ranges import explode_range
from tidemill.operators.sampling import sample_size
from tidemill.operators.sets import count_rows_per_side


def test_changelog_transforms_old_multiset_into_new(spark):
    old_df, new_df = (
        spark.createDataFrame([(value,) for value in values], "x int")
        for values in ([1, 1, 1, None, 2], [1, None, None, 2, 3])
    )
    changelog_df = compute_changelog(old_df, new_df)
    assert_same_rows(changelog_df, [(1, -1), (1, -1), (None, 1), (3, 1)])
    assert_same_rows(apply_changes(as_additions(old_df).union(changelog_df)), new_df)


def test_explode_range_spans_multiple_blocks(spark):
    bounds_df = spark.createDataFrame(
        [(-1, 10_000), (5, 4), (None, 1)], "low long, high long"
    )
    assert_same_rows(
        explode_range(bounds_df, F.col("low"), F.col("high"), "n").select("n"),
        spark.range(-1, 10_001),
    )


def test_sample_is_independent_of_partitioning_and_slicing(request, spark):
    expected = sample_size(
        spark.range(300, numPartitions=1), "id", 50, 9, with_replacement=True
    ).collect()
    request.getfixturevalue("tiny_slices")
    assert_same_rows(
        sample_size(
            spark.range(300).repartition(5), "id", 50, 9, with_replacement=True
        ),
        expected,
    )


def test_select_columns_by_name_position_and_range(spark):
    df = spark.createDataFrame([], "a int, b int, c int, d int")
    assert select_columns(df, 4, ("a", 2)).columns == ["d", "a", "b"]
    for invalid_selector in (0, "e", ("c", "a")):
        with pytest.raises(ValueError):
            select_columns(df, invalid_selector)


def test_set_operations_require_matching_column_types(spark):
    with pytest.raises(ValueError, match="equal column types"):
        count_rows_per_side(
            spark.range(1), spark.range(1).select(F.col("id").cast("int"))
        )


def test_enrich_runs_concurrently_up_to_capacity_and_preserves_order(spark):
    @asynccontextmanager
    async def connect():
        in_flight = set()

        async def count_in_flight(request_id):
            in_flight.add(request_id)
            await asyncio.sleep(0.001 * (request_id % 4))
            in_flight.remove(request_id)
            return len(in_flight) + 1

        yield count_in_flight

    enriched_rows = enrich(
        spark.range(40, numPartitions=1),
        ServiceConfig(connect, "int", capacity=3),
        ["id"],
        "seen",
    ).collect()
    assert [row.id for row in enriched_rows] == list(range(40))
    assert max(row.seen for row in enriched_rows) == 3


def test_enrich_timeout_raises_unless_fallback_is_configured(spark):
    def connect():
        return nullcontext(lambda seconds: asyncio.sleep(30 * seconds, "answered"))

    df = spark.range(2, numPartitions=1)
    fallback_config = ServiceConfig(
        connect, "string", timeout_s=0.5, on_timeout=lambda _: "timed out"
    )
    assert_same_rows(
        enrich(df, fallback_config, ["id"], "answer"),
        [(0, "answered"), (1, "timed out")],
    )
    with pytest.raises(PythonException, match="TimeoutError"):
        enrich(
            df, ServiceConfig(connect, "string", timeout_s=0.5), ["id"], "answer"
        ).collect()
