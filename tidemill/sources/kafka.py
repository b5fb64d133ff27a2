"""Read live Kafka topics using the stored message log's schema, so the same decoders work for both.

Requires the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.session import configure_session

StartPosition = Literal["earliest", "latest"] | datetime | Mapping[int, int]
"""Start position for a new consumer: earliest, latest, a timestamp (UTC if naive) or per-partition offsets."""


def build_start_options(topic: str, start: StartPosition) -> dict[str, str]:
    if isinstance(start, datetime):
        epoch_ms = round(start.replace(tzinfo=start.tzinfo or UTC).timestamp() * 1000)
        return {
            "startingTimestamp": str(epoch_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    if isinstance(start, Mapping):
        return {"startingOffsets": json.dumps({topic: dict(start)})}
    if start not in ("earliest", "latest"):
        raise ValueError(f"unknown start position {start!r}")
    return {"startingOffsets": start}


def to_log_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message log schema."""
    columns = (
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz"),
        "key",
        "value",
    )
    return kafka_df.select(*columns).toDF(
        "topic", "partition_no", "offset_no", "appended_at", "msg_key", "payload"
    )


def subscribe(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    start: StartPosition = "earliest",
) -> DataFrame:
    """Return a streaming DataFrame of a topic's records. Large partitions are split across multiple tasks."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return to_log_records(
        configure_session(spark)
        .readStream.format("kafka")
        .options(**options, **build_start_options(topic, start))
        .load()
    )
