"""Truncate lineage by writing tables to shared storage, where they survive executor loss.

A materialized table also gives the optimizer accurate size statistics. Size estimates would otherwise
compound across iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation

from tidemill.session import using_settings
from tidemill.storage import RollingPaths, new_scratch_path

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_STEP_PATHS: ContextVar[list[RollingPaths]] = ContextVar("steps")

Arguments = ParamSpec("Arguments")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so that plans can reuse them without recomputation."""
    return SnapshotStore().save(rows)[0]


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the shuffle files as soon as the table is written.

    Use only for plans without cached inputs, since recomputing a lost cache block would need those files.
    """
    with using_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(rows)


def settled(operator: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate an operator to materialize its result and delete the intermediate tables written during the call."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        token = _STEP_PATHS.set(tracked_paths := [])
        try:
            rows = operator(*args, **kwargs)
        finally:
            _STEP_PATHS.reset(token)
        result_df = materialize_and_clean_shuffle(rows)
        for paths in tracked_paths:
            paths.trim(keep=0)
        return result_df

    return wrapper


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the table on exit."""
    token = _STEP_PATHS.set(tracked_paths := [])
    try:
        materialized_df = materialize_and_clean_shuffle(rows)
    finally:
        _STEP_PATHS.reset(token)
    try:
        yield materialized_df
    finally:
        for paths in tracked_paths:
            paths.trim(keep=0)


class SnapshotStore:
    """Stores successive snapshots of an iteration's table, retaining only the two most recent."""

    def __init__(self) -> None:
        self._versions = RollingPaths(keep=2)
        _STEP_PATHS.get([]).append(self._versions)

    def save(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write ``rows`` to Parquet and return the reloaded DataFrame with the metrics observed during the write."""
        spark = rows.sparkSession
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = (
            rows.observe(observation, *metric_columns) if metric_columns else rows
        )
        path = new_scratch_path(spark, "snapshot")
        self._versions.publish(
            path, lambda attempt_path: observed_df.write.parquet(attempt_path.uri)
        )
        return spark.read.schema(rows.schema).parquet(path.uri), (
            observation.get if metric_columns else {}
        )
