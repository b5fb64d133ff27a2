"""Consume all topics in the message log from different starting offsets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator, or_zero
from tidemill.functions.numbers import floor_div
from tidemill.operators.folds import MAX, MIN, SUM, aggregate_by_key
from tidemill.sources.tables import read_table, read_table_stream
from tidemill.streaming.consumer import PARTITION_KEYS, Consumer
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun


def topic_start_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    modes: Sequence[str] = ("earliest", "timestamp", "offsets"),
    start_time: str = "2024-03-07 00:00:00",
    offsets: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Run one consumer per start mode and report each consumer's progress per partition.

    The modes are ``earliest``, ``latest``, ``timestamp`` and ``offsets``. The ``offsets`` mode starts from a
    Parquet table in the format of a consumer's committed offsets, defaulting to the midpoint of each partition.
    """
    message_log = read_table(spark, data_dir, "topic_records")
    run = StreamRun(spark, stream)
    mid_offset = (
        F.min("offset_no") + floor_div(F.max("offset_no") - F.min("offset_no"), 2)
    ).alias("next_offset")
    start_offsets = (
        spark.read.parquet(offsets)
        if offsets
        else message_log.groupBy(*PARTITION_KEYS).agg(mid_offset)
    )
    start_positions = {
        "timestamp": datetime.fromisoformat(start_time),
        "offsets": start_offsets,
    }

    payload_bytes = or_zero(F.length("payload")).cast("long").alias("payload_bytes")
    records = read_table_stream(spark, data_dir, "topic_records").select(
        *PARTITION_KEYS, "offset_no", payload_bytes
    )
    reports = []
    for mode in modes:
        Consumer(run, mode, message_log, records).consume(
            start_positions.get(mode, mode), _update_partition_progress
        )
        reports.append(
            run.table("progress", query=mode).select(
                F.lit(mode).alias("start_mode"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def _update_partition_progress(batch: MicroBatch, records: DataFrame) -> None:
    progress_cols = {
        "first_offset": F.col("offset_no"),
        "next_offset": F.col("offset_no") + 1,
        "record_count": indicator(),
    }
    aggs = {
        "first_offset": MIN,
        "next_offset": MAX,
        "record_count": SUM,
        "payload_bytes": SUM,
    }
    consumed = records.withColumns(progress_cols).select(*PARTITION_KEYS, *aggs)
    batch.save(
        "progress",
        aggregate_by_key(batch.with_state("progress", consumed), PARTITION_KEYS, aggs),
    )
