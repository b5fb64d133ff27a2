"""Join table-wide per-hash aggregates back to rows without exploding to one row per hash.

Rows are split into logical partitions and hashes into the same number of buckets. That number scales with the table,
so their size stays constant. Each partition pre-aggregates its entries and sends one binary payload to each bucket.
The bucket merges them and returns the totals of the shared hashes. However frequent a hash is, each partition sends
and receives it only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.llm.arrays import concat_ranges, run_start_mask
from tidemill.llm.batches import Columns
from tidemill.session import configure_session

PORTION_ENTRIES = 1 << 18

_ENTRY_DTYPE = np.dtype("<i8")


class HashAggregation(NamedTuple):
    """Definition of a two-phase aggregation keyed by hash.

    ``entries`` converts a partition to an integer matrix with ``width`` columns, the first of which is the hash.
    ``combine`` reduces entries sorted by hash to a few per hash, and must accept its own output. ``is_shared`` returns
    a mask of the final totals to send back to the partitions.
    """

    width: int
    entries: Callable[[pa.Table], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray]
    is_shared: Callable[[np.ndarray], np.ndarray]


def map_with_totals(
    rows: DataFrame,
    size: Column,
    aggregation: HashAggregation,
    compute: Callable[[pa.Table, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition and the sorted totals of its shared hashes, and return the resulting columns.

    ``rows`` must be materialized, with at most ``size`` entries per row. Rows with the same ``doc_id`` go to the same
    partition. A partition with no shared hashes produces no output.
    """
    configure_session(rows.sparkSession)
    num_partitions = math.ceil(
        (rows.agg(F.sum(size)).first()[0] or 1) / PORTION_ENTRIES
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def aggregate_partition(partition: pa.Table) -> pa.Table:
        entries = aggregation.combine(_sort_by_hash(aggregation.entries(partition)))
        buckets, payloads = _pack_by_partition(entries, entries[:, 0] % num_partitions)
        return pa.table(
            {
                "bucket": buckets,
                "asker": pa.repeat(partition["portion"][0], len(payloads)),
                "pack": payloads,
            }
        )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        entries, counts = unpack(bucket["pack"], aggregation.width)
        totals = aggregation.combine(_sort_by_hash(entries))
        partition_ids = np.repeat(bucket["asker"].to_numpy(), counts)
        totals = totals[aggregation.is_shared(totals)]
        request_starts = np.flatnonzero(run_start_mask(partition_ids, entries[:, 0]))
        request_indices, total_indices = matches(entries[request_starts, 0], totals)
        partition_ids, payloads = _pack_by_partition(
            totals.take(total_indices, axis=0),
            partition_ids[request_starts[request_indices]],
        )
        return pa.table({"asker": partition_ids, "pack": payloads})

    def apply_totals(partition: pa.Table, packed_totals: pa.Table) -> pa.Table:
        if not len(packed_totals):
            return arrow_schema.empty_table()
        totals = _sort_by_hash(
            unpack(packed_totals["pack"], aggregation.width)[0], kind="stable"
        )
        return pa.table(compute(partition, totals), schema=arrow_schema)

    partitioned = rows.withColumn(
        "portion", F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))
    )
    partial_totals = partitioned.groupBy("portion").applyInArrow(
        aggregate_partition, "bucket long, asker long, pack binary"
    )
    shared_totals = partial_totals.groupBy("bucket").applyInArrow(
        merge_bucket, "asker long, pack binary"
    )
    # Re-alias with toDF: one side of a cogroup must not carry columns that the other side is derived from.
    return (
        partitioned.toDF(*partitioned.columns)
        .groupBy("portion")
        .cogroup(shared_totals.groupBy("asker"))
        .applyInArrow(apply_totals, schema)
    )


def make_combiner(*reductions: np.ufunc) -> Callable[[np.ndarray], np.ndarray]:
    """Return a combiner that reduces sorted entries to one per hash, using one reduction per value column."""

    def combine(entries: np.ndarray) -> np.ndarray:
        is_first = run_start_mask(entries[:, 0])
        totals = entries.compress(is_first, axis=0)
        duplicate_indices = np.flatnonzero(~is_first)
        for column, reduction in enumerate(reductions, start=1):
            reduction.at(
                totals[:, column],
                duplicate_indices - np.arange(len(duplicate_indices)) - 1,
                entries[duplicate_indices, column],
            )
        return totals

    return combine


def matches(hashes: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join ``hashes`` to the sorted ``totals`` on hash and return both sides' indices, in order."""
    group_starts = np.flatnonzero(run_start_mask(totals[:, 0]))
    group_indices = (
        pc.index_in(pa.array(hashes), pa.array(totals[group_starts, 0]))
        .fill_null(-1)
        .to_numpy()
    )
    matched = np.flatnonzero(group_indices >= 0)
    counts = np.diff(group_starts, append=len(totals))[group_indices[matched]]
    return np.repeat(matched, counts), concat_ranges(
        group_starts[group_indices[matched]], counts
    )


def unpack(payloads: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary payloads into one matrix of entries, and return it with the entry count of each payload."""
    entries = np.frombuffer(b"".join(payloads.to_numpy()), _ENTRY_DTYPE).reshape(
        -1, width
    )
    return entries, pc.binary_length(payloads).to_numpy() // (
        width * _ENTRY_DTYPE.itemsize
    )


def pack(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the entries between each pair of consecutive ``offsets`` into one binary payload."""
    byte_offsets = pa.array(
        offsets * entries.shape[1] * _ENTRY_DTYPE.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(entries.astype(_ENTRY_DTYPE, copy=False).tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def _pack_by_partition(
    entries: np.ndarray, partition_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    sort_keys = np.sort(partition_ids << 32 | np.arange(len(entries)))
    group_starts = np.flatnonzero(run_start_mask(sort_keys >> 32))
    return sort_keys[group_starts] >> 32, pack(
        entries.take(sort_keys & 0xFFFFFFFF, axis=0),
        np.append(group_starts, len(entries)),
    )


def _sort_by_hash(entries: np.ndarray, kind: str | None = None) -> np.ndarray:
    return entries.take(np.argsort(entries[:, 0], kind=kind), axis=0)
