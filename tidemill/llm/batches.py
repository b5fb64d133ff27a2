"""Helpers for running vectorized code over the Arrow batches of a DataFrame."""

from __future__ import annotations

import ctypes
import gc
import math
import sys
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.llm.arrays import run_start_mask
from tidemill.plans.sizing import get_shuffle_partitions
from tidemill.session import configure_session

Columns = Mapping[str, Any]
Tool = TypeVar("Tool")

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each Arrow batch to the columns that ``func`` returns for it.

    Columns in ``schema`` that ``func`` does not return are passed through from the input. Batches with a ``text``
    column are first split on row boundaries into slices of about 512 KiB.
    """
    configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            columns = func(batch)
            arrays = [
                columns[name] if name in columns else batch[name]
                for name in arrow_schema.names
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stateful variant of ``map_batches``: ``func`` consumes a partition's batches and yields all output columns."""
    configure_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_slice_batches(batches)):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def sum_over_batches(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all batches into a fixed-shape array, which ``add_batch`` updates in place.

    Each task computes one partial sum. These are combined by tree aggregation, so the driver collects only the total.
    """

    def make_aggregator(
        accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    ) -> Callable:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in _slice_batches(batches):
                accumulate(total, batch)
            if total.any():
                yield pa.record_batch({"part": [total.tobytes()]})

        return aggregate_partition

    def merge_partial_sums(
        total: np.ndarray, partial_sums: pa.RecordBatch | pa.Table
    ) -> None:
        for partial_sum in partial_sums["part"]:
            total += np.frombuffer(partial_sum.as_buffer()).reshape(shape)

    sums_df = df.mapInArrow(make_aggregator(add_batch), "part binary")
    for num_partitions in (
        math.isqrt(get_shuffle_partitions(configure_session(df.sparkSession))),
        1,
    ):
        sums_df = sums_df.repartition(num_partitions).mapInArrow(
            make_aggregator(merge_partial_sums), "part binary"
        )
    result = np.zeros(shape)
    merge_partial_sums(result, sums_df.toArrow())
    return result


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        if "text" not in batch.schema.names:
            yield batch
            continue
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(cumulative_bytes // _SLICE_BYTES)),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)


class WorkerSingleton(Generic[Tool]):
    """An object that each Python worker builds once from broadcast arguments and reuses across tasks.

    The arguments must have a known size bound. The object may cache state for speed, but that must not affect results.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Tool], *args: Any):
        sc = configure_session(spark).sparkContext
        self._shared = sc.broadcast(
            {"recipe": zlib.compress(cloudpickle.dumps((factory, args)), level=1)}
        )

    @classmethod
    def of(cls, spark: SparkSession, value: Tool) -> WorkerSingleton[Tool]:
        """Wrap an already constructed value."""
        return cls(spark, lambda: value)

    def get(self) -> Tool:
        worker_cache = self._shared.value
        if "tool" not in worker_cache:
            # Instances from earlier jobs contain reference cycles; collect them before allocating this one.
            _release_memory()
            factory, args = cloudpickle.loads(zlib.decompress(worker_cache["recipe"]))
            worker_cache["tool"] = factory(*args)
            _release_memory()
        return worker_cache["tool"]


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across jobs and would otherwise retain their peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
