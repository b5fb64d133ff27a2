"""Jobs that consume the JSON application log topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator, all_not_null
from tidemill.functions.temporal import (
    HOUR,
    SECOND,
    parse_time,
    window_last_ms,
    window_start,
)
from tidemill.jobs.topics.records import stream_topic
from tidemill.operators.folds import SUM
from tidemill.sources.formats import CSV
from tidemill.sources.messages import decode_json_keys, decode_json_values
from tidemill.sources.tables import read_table_stream
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.windows import PerRowWatermarks, aggregate_windows

KEY_SCHEMA = "host string"
VALUE_SCHEMA = (
    "timestamp string, user string, event struct<type: string, message: string>"
)


def _log_columns() -> list[Column]:
    return [
        parse_time("value.timestamp", "T", "Z").alias("event_time"),
        F.col("value.user").alias("user_name"),
        F.col("value.event.type").alias("event_type"),
        F.col("value.event.message").alias("message"),
    ]


def decode_json_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "app_log",
    strict: bool = False,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Decode each log message into typed columns, along with its partition, offset and decoding outcome.

    Malformed messages are flagged without failing the job. In strict mode, a missing field fails the job.
    """
    records = read_table_stream(spark, data_dir, "topic_records").where(
        F.col("topic") == topic
    )
    decoded = decode_json_values(
        decode_json_keys(records, KEY_SCHEMA), VALUE_SCHEMA, strict
    )
    typed = decoded.select(
        "seq",
        "partition_no",
        "offset_no",
        F.col("key.host").alias("host_name"),
        "outcome",
        *_log_columns(),
    )
    return StreamRun(spark, stream).append(typed, path=output)


def json_log_normalize(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "app_log",
    delay_ms: int = 2 * SECOND,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Replace "is" with "was" in log messages, count duplicates per hour and user, and write the counts to CSV.

    The first query appends each closed hourly window to the intermediate ``normalized`` sink, dropping late
    messages. A second query streams that sink to the CSV files.
    """
    run = StreamRun(spark, stream)
    hour_end = window_last_ms("event_timestamp", HOUR)
    keys = ["event_timestamp", "user_name", "message"]
    normalized_cols = {
        "event_timestamp": window_start("event_time", HOUR),
        "message": F.replace("message", F.lit(" is "), F.lit(" was ")),
        "duplicate_count": indicator(),
    }

    def count_duplicates(batch: MicroBatch) -> DataFrame:
        decoded = decode_json_values(batch.rows(), VALUE_SCHEMA).select(
            "seq", *_log_columns()
        )
        watermarks = PerRowWatermarks.assign(
            batch,
            batch.cache(decoded.where(all_not_null("event_time"))),
            "event_time",
            "seq",
            delay_ms,
        )
        valid = watermarks.rows.withColumns(normalized_cols).where(
            ~watermarks.missed(hour_end) & all_not_null(*keys)
        )
        return aggregate_windows(
            batch, valid, keys, {"duplicate_count": SUM}, watermarks.reached(hour_end)
        ).closed

    intermediate_sink = run.sink("normalized")
    run.append_each(
        stream_topic(run, data_dir, topic, wide=True),
        count_duplicates,
        intermediate_sink,
    )
    return run.append(
        intermediate_sink.read(streaming=True), CSV, output, query="files"
    )
