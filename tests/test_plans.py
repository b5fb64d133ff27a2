"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan
from tidemill.graph.generators import rmat
from tidemill.jobs.payments.history import transactions_near_errors
from tidemill.jobs.shop.analysis import (
    hourly_calendar_fill,
    order_rankings,
    rate_period_activity,
)
from tidemill.jobs.warehouse.lines import monthly_sales_outliers
from tidemill.jobs.warehouse.trade import top_orders_per_customer
from tidemill.plans.iteration import iterate
from tidemill.plans.sizing import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    materialize_on_driver,
)
from tidemill.session import using_settings


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward):
    plan = physical_plan(monthly_sales_outliers(spark, awkward))
    assert "GreaterThanOrEqual(l_shipdate" in plan
    assert (
        "struct<l_partkey:bigint,l_extendedprice:double,l_shipdate:timestamp_ntz>"
        in plan
    )


def test_multiple_window_passes_share_one_shuffle(spark, awkward, either_slicing):
    assert count_shuffles(order_rankings(spark, awkward)) == 1


def test_slicing_triggers_bounded_number_of_jobs_per_window_pass(
    spark, awkward, tiny_slices
):
    sc = spark.sparkContext
    sc.addJobTag("sliced")
    try:
        order_rankings(spark, awkward).collect()
    finally:
        sc.removeJobTag("sliced")
    assert 0 < len(sc._jsc.sc().statusTracker().getJobIdsForTag("sliced")) <= 22


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"row_number\(\), 5, Partial",
        physical_plan(top_orders_per_customer(spark, awkward)),
    )


def test_rmat_generation_does_not_shuffle(spark):
    assert count_shuffles(rmat(spark, 10, 16, seed=1)) == 0


@pytest.mark.parametrize(
    "job", [transactions_near_errors, rate_period_activity, hourly_calendar_fill]
)
def test_jobs_without_join_key_avoid_cartesian_and_nested_loop_joins(
    spark, awkward, job
):
    assert not re.search(
        "CartesianProduct|NestedLoop", physical_plan(job(spark, awkward))
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(100, False), (100_000, True)])
def test_broadcast_depends_on_measured_size(spark, limit, is_broadcast):
    with using_settings(
        spark, {MAX_BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = spark.range(10).join(broadcast_if_small(spark.range(100)), "id")
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_materialize_on_driver_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        materialize_on_driver(spark.range(6), 5)


def test_iterate_truncates_lineage(spark):
    result_df = iterate(
        spark.range(1),
        lambda df: df.withColumn("id", F.col("id") + 1),
        goes_on=F.max("id") < 6,
        stride=2,
    )
    assert result_df.first().id == 6
    assert "Project" not in physical_plan(result_df)
