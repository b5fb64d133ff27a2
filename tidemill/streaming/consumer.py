"""Consume a stored, partitioned message log from configurable start offsets.

Each record has a ``topic``, ``partition_no``, ``offset_no`` and broker timestamp ``appended_at``.
Offsets are stored as tables with one ``next_offset`` per partition. Reads are parallelized by file rather
than by log partition, so a skewed partition is still read by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.columns import all_of
from tidemill.operators.folds import MAX, aggregate_by_key
from tidemill.storage import SharedPath
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source

PARTITION_KEYS = ["topic", "partition_no"]

_OFFSET_SCHEMA = "topic string, partition_no int, next_offset long"
_CONSUMED_OFFSETS = "offsets_reached"
_MAX_PUSHDOWN_PARTITIONS = 100

StartPosition = Literal["earliest", "latest"] | datetime | DataFrame
"""Start position: earliest, latest, the first record appended at or after a timestamp, or stored offsets."""


def resolve_start_offsets(log_df: DataFrame, start: StartPosition) -> DataFrame:
    """Return the start offset for each partition. Partitions not listed are read from the beginning."""
    if isinstance(start, DataFrame):
        return start.select(*PARTITION_KEYS, "next_offset")
    if start == "earliest":
        return log_df.where(F.lit(False)).select(
            *PARTITION_KEYS, F.col("offset_no").alias("next_offset")
        )
    offset = F.max("offset_no") + 1
    if isinstance(start, datetime):
        is_at_or_after_start = F.col("appended_at") >= F.lit(start.isoformat()).cast(
            "timestamp_ntz"
        )
        offset = F.coalesce(
            F.min(F.when(is_at_or_after_start, F.col("offset_no"))), offset
        )
    elif start != "latest":
        raise ValueError(f"unknown start position {start!r}")
    return log_df.groupBy(*PARTITION_KEYS).agg(offset.alias("next_offset"))


def _build_offset_filter(offsets_df: DataFrame) -> Column:
    """Build a pushdown predicate that lets the scan skip row groups entirely before the given offsets.

    It covers only the partitions with the highest offsets; the rest are filtered by the join with all offsets.
    """
    top_offsets = (
        offsets_df.orderBy(F.desc("next_offset"), *PARTITION_KEYS)
        .limit(_MAX_PUSHDOWN_PARTITIONS)
        .collect()
    )
    return all_of(
        (F.col("topic") != topic)
        | (F.col("partition_no") != partition_no)
        | (F.col("offset_no") >= offset)
        for topic, partition_no, offset in top_offsets
        if offset is not None
    )


@dataclass(frozen=True)
class Consumer:
    """A named consumer of a message log, which is provided as both a batch ``table`` and a file ``stream``."""

    run: StreamRun
    name: str
    table: DataFrame
    stream: DataFrame

    def consume(
        self, start: StartPosition, batch_fn: Callable[[MicroBatch, DataFrame], object]
    ) -> None:
        """Call ``batch_fn`` with each micro-batch's unread records, then commit the consumed offsets.

        ``start`` applies only to a new consumer; an existing one resumes from its last commit. Files may not be
        in offset order, so offsets are committed only after all files have been read. After a failure,
        the query's checkpoint skips files that were already processed.
        """
        if not self._commits.children():
            self._commit(resolve_start_offsets(self.table, start))
        last_commit_path = self._commits.children()[-1]

        def process_batch(batch: MicroBatch) -> None:
            records_df = batch.rows()
            offsets_df = batch.spark.read.schema(_OFFSET_SCHEMA).parquet(
                last_commit_path.uri
            )
            is_unread = F.col("next_offset").isNull() | (
                F.col("offset_no") >= F.col("next_offset")
            )
            batch_fn(
                batch,
                records_df.join(offsets_df, PARTITION_KEYS, "left")
                .where(is_unread)
                .select(*records_df.columns),
            )
            seen_offsets_df = offsets_df.union(
                records_df.select(*PARTITION_KEYS, F.col("offset_no") + 1)
            )
            batch.save(
                _CONSUMED_OFFSETS,
                aggregate_by_key(
                    batch.with_state(_CONSUMED_OFFSETS, seen_offsets_df),
                    PARTITION_KEYS,
                    {"next_offset": MAX},
                ),
            )

        self.run.process(
            Source(self.stream.where(_build_offset_filter(self.offsets()))),
            process_batch,
            query=self.name,
        )
        self._commit(self.run.table(_CONSUMED_OFFSETS, query=self.name))

    def offsets(self) -> DataFrame:
        """Return the last committed offsets, which another consumer can use as its start position."""
        return self.run.spark.read.schema(_OFFSET_SCHEMA).parquet(
            self._commits.children()[-1].uri
        )

    @property
    def _commits(self) -> SharedPath:
        return self.run.folder / "offsets" / self.name

    def _commit(self, offsets_df: DataFrame) -> None:
        commit_path = self._commits / f"commit-{len(self._commits.children()):06d}"
        commit_path.publish(
            lambda staging_path: offsets_df.write.parquet(staging_path.uri)
        )
