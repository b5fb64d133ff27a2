"""Run iterative DataFrame computations without unbounded growth of the query plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.plans.lineage import SnapshotStore
from tidemill.plans.sizing import get_shuffle_partitions
from tidemill.session import using_settings

StepFunction = Callable[[DataFrame], DataFrame]


def non_adaptive_execution(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Temporarily disable adaptive query execution (AQE) for a loop whose sizing and skew are handled up front.

    Without AQE, each step runs as one job and reuses the partitioning and generated code of the previous step.
    """
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": tasks,
        "spark.sql.codegen.useIdInClassName": False,
    }
    return using_settings(spark, settings)


def iterate(
    state_df: DataFrame,
    step: StepFunction,
    iterations: int | None = None,
    goes_on: Column | None = None,
    stride: int = 1,
) -> DataFrame:
    """Apply ``step`` up to ``iterations`` times, stopping once the aggregate ``goes_on`` is no longer true.

    ``stride`` is the number of steps that run as one job between snapshots. Raising it helps if a step
    reads its input only once, and requires steps after convergence to be no-ops.
    """
    if iterations is None and goes_on is None:
        raise ValueError(
            "an iteration needs a number of steps or a condition to stop at"
        )
    snapshots, completed_steps = SnapshotStore(), 0
    metrics = {} if goes_on is None else {"goes_on": goes_on}
    while iterations is None or completed_steps < iterations:
        for _ in range(
            stride if iterations is None else min(stride, iterations - completed_steps)
        ):
            state_df = step(state_df)
            completed_steps = completed_steps + 1
        state_df, observed_metrics = snapshots.save(state_df, **metrics)
        if not observed_metrics.get("goes_on", True):
            break
    return state_df


def expand_frontier(
    seed_df: DataFrame,
    expand: StepFunction,
    keys: Sequence[str],
    iterations: int | None = None,
) -> DataFrame:
    """Grow a set of rows with distinct keys breadth-first, expanding only the rows added by the previous step.

    The keys of each step are partitioned once and cached, so only new rows need to be shuffled.
    """
    num_partitions = get_shuffle_partitions(seed_df.sparkSession)
    visited_key_dfs = []
    frontier_df, observed_metrics = SnapshotStore().save(seed_df, rows=F.count("*"))
    visited_df = frontier_df
    try:
        while observed_metrics["rows"] and (
            iterations is None or len(visited_key_dfs) < iterations
        ):
            visited_key_dfs.append(
                frontier_df.select(*keys).repartition(num_partitions, *keys).persist()
            )
            expanded_df = expand(frontier_df).repartition(num_partitions, *keys)
            unvisited_df = expanded_df.join(
                reduce(DataFrame.union, visited_key_dfs), list(keys), "anti"
            )
            frontier_df, observed_metrics = SnapshotStore().save(
                unvisited_df, rows=F.count("*")
            )
            visited_df = visited_df.unionByName(frontier_df)
    finally:
        for keys_df in visited_key_dfs:
            keys_df.unpersist()
    return visited_df
