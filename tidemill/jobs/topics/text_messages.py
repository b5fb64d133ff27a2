"""Streaming jobs on topics with plain-text messages. Malformed messages are skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import evaluate_once, all_not_null
from tidemill.functions.temporal import SECOND, window_last_ms, window_start
from tidemill.functions.text import (
    parse_integer,
    parse_unsigned_int,
    split_exactly,
    tokens,
    decode_utf8,
)
from tidemill.jobs.topics.records import stream_topic
from tidemill.operators.folds import SUM
from tidemill.operators.ordered import running_agg
from tidemill.operators.windows import get_window_start, tumbling_window
from tidemill.plans.tiles import tiled_join
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.ordered import (
    with_stateful_window_functions,
    buffer_until_watermark,
)
from tidemill.streaming.run import StreamRun


def _parse_fields(records: DataFrame, num_fields: int) -> DataFrame:
    """Split payloads on commas, keeping records with exactly ``num_fields`` fields and a non-empty first field."""
    parsed = records.withColumn(
        "fields", evaluate_once(split_exactly(decode_utf8("payload"), ",", num_fields))
    )
    return parsed.where(_get_field(0) != "")


def _get_field(index: int) -> Column:
    return F.col("fields")[index]


def word_count_time_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str = "chat",
    window_ms: int = 5 * SECOND,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Count the words in a text topic, without normalization, in tumbling windows of broker append time."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)

    def count_words(records: DataFrame) -> DataFrame:
        words = records.withColumn("word", F.explode(tokens(decode_utf8("payload"))))
        counts = words.groupBy(tumbling_window("appended_at", window_ms), "word").agg(
            F.count("*").alias("occurrences")
        )
        return counts.select(
            get_window_start().alias("window_start"), "word", "occurrences"
        )

    source = stream_topic(run, data_dir, topic, "appended_at").with_event_time(
        "appended_at"
    )
    return run.append(source.in_windows(count_words, window_ms, "window_start"))


def parse_word_numbers(
    records: DataFrame, value_col: str, value_type: str
) -> DataFrame:
    """Parse messages of the form ``word,number,event_ms``, dropping invalid ones."""
    values = parse_integer(_get_field(1), value_type).alias(value_col), parse_integer(
        _get_field(2), "long"
    ).alias("event_ms")
    return (
        _parse_fields(records, 3)
        .select("seq", _get_field(0).alias("word"), *values)
        .where(all_not_null(value_col, "event_ms"))
    )


def rolling_word_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    input_topic: str = "word_freq",
    output_topic: str = "word_totals",
    stream: StreamOptions | None = None,
) -> DataFrame:
    """For each frequency message, publish the word's running total to the output topic exactly once.

    Returns the parsed contents of the output topic.
    """
    run = StreamRun(spark, stream)

    def publish_totals(batch: MicroBatch) -> DataFrame:
        frequencies = batch.cache(parse_word_numbers(batch.rows(), "frequency", "int"))
        totals = with_stateful_window_functions(
            batch,
            frequencies,
            ["word"],
            ["seq"],
            {"total": running_agg(SUM, "frequency")},
        )
        payload = (
            F.concat_ws(",", "word", "total", "event_ms")
            .cast("binary")
            .alias("payload")
        )
        return totals.select(
            "seq",
            F.lit(output_topic).alias("topic"),
            F.col("word").cast("binary").alias("msg_key"),
            payload,
        )

    records = stream_topic(run, data_dir, input_topic)
    return parse_word_numbers(
        run.append_each(records, publish_totals, run.sink(output_topic)),
        "total",
        "long",
    )


def grade_salary_window_join(
    spark: SparkSession,
    data_dir: str,
    *,
    window_ms: int = 2 * SECOND,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Join grades and salaries by person within tumbling windows of broker append time.

    Each window is joined after it closes, so the pairs for a hot key can be distributed across many tasks.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    value_col_by_topic = {"grades": "grade", "salaries": "salary"}

    def get_closed_window_rows(
        batch: MicroBatch, topic: str, value_col: str
    ) -> DataFrame:
        values = F.col("seq").alias(f"{value_col}_seq"), parse_unsigned_int(
            _get_field(1)
        ).alias(value_col)
        window = window_start("appended_at", window_ms).alias("window_start")
        messages = _parse_fields(batch.rows(topic), 2).select(
            window, _get_field(0).alias("person"), *values
        )
        ready_rows = buffer_until_watermark(
            batch,
            messages.where(all_not_null(value_col)),
            window_last_ms("window_start", window_ms),
            topic,
        )
        return batch.cache(ready_rows)

    def join_closed_windows(batch: MicroBatch) -> DataFrame:
        grades, salaries = (
            get_closed_window_rows(batch, *side) for side in value_col_by_topic.items()
        )
        pairs = tiled_join(grades, salaries, ["window_start", "person"], F.lit(True))
        return pairs.select(
            "grade_seq", "salary_seq", "window_start", "person", "grade", "salary"
        )

    sources = {
        topic: stream_topic(run, data_dir, topic, "appended_at")
        for topic in value_col_by_topic
    }
    return run.append_each(
        {
            topic: source.with_event_time("appended_at")
            for topic, source in sources.items()
        },
        join_closed_windows,
    )
