"""Streaming source for the records of a single topic."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source


def stream_topic(
    run: StreamRun, data_dir: str, topic: str, *columns: str, wide: bool = False
) -> Source:
    """Stream a topic from the earliest offset in arrival order, selecting ``seq``, ``payload`` and ``columns``."""
    records = run.read(data_dir, "topic_records").where(F.col("topic") == topic)
    return run.stream(records.select("seq", "payload", *columns), topic, wide=wide)
