"""Tests for replay, watermarks, state and sinks across micro-batches, failures and restarts."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, expected_rows
from tidemill.functions.aggregates import weighted_average
from tidemill.functions.temporal import epoch_ms, from_epoch_ms
from tidemill.jobs.payments.monitoring import fraud_alerts
from tidemill.operators.folds import SUM
from tidemill.operators.ordered import lag, lead, running_agg
from tidemill.operators.ranking import last_per_key
from tidemill.operators.sessions import to_event_sessions
from tidemill.operators.windows import get_window_start, tumbling_window
from tidemill.streaming.consumer import Consumer
from tidemill.streaming.options import LateRowsError, RowOrdering, StreamOptions
from tidemill.streaming.ordered import (
    with_stateful_window_functions,
    with_ttl_total,
    buffer_until_watermark,
    limit_by_arrival,
)
from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source
from tidemill.streaming.updating import upsert_latest, run_update_aggregation
from tidemill.streaming.windows import close_sessions


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "job"))


def timed(spark, times_ms):
    """Create one event per timestamp, all with the same key, in the given arrival order."""
    df = spark.createDataFrame(list(enumerate(times_ms)), "seq long, ms long").coalesce(
        1
    )
    return df.withColumns({"ts": from_epoch_ms("ms"), "key": F.lit(1)})


def totals(batch):
    measures = {"total": running_agg(SUM, "ms"), "two_back": lag("ms", 2)}
    return with_stateful_window_functions(
        batch, batch.rows(), ["key"], ["seq"], measures
    ).select("seq", *measures)


def test_replay_batches_rows_in_arrival_order(spark, options):
    run = StreamRun(spark, replace(options, rows_per_task=5))
    source = run.stream(spark.range(100).toDF("seq").repartition(3), wide=True)
    output_df = run.append_each(
        source, lambda batch: batch.rows().withColumn("batch", F.lit(batch.number))
    )
    seq_numbers, batch_ids = zip(*sorted(output_df.collect()), strict=True)
    assert list(seq_numbers) == list(range(100))
    assert list(batch_ids) == sorted(batch_ids)
    assert len(set(batch_ids)) == 5


def test_replay_of_growing_table_resumes_from_last_run(spark, options):
    for row_count, overrides in (
        (2, {"final": False}),
        (2, {"final": False}),
        (5, {"parallelism": 3}),
        (5, {}),
    ):
        run = StreamRun(spark, replace(options, **overrides))
        result = run.append_each(
            run.stream(timed(spark, [1, 2, 3, 4, 5][:row_count])), totals
        )
    assert_same_rows(
        result, [(0, 1, None), (1, 3, None), (2, 6, 1), (3, 10, 2), (4, 15, 3)]
    )
    with pytest.raises(LateRowsError, match="has ended"):
        run.stream(timed(spark, range(6)))


def test_output_is_exactly_once_when_batch_fails_after_write(spark, options):
    run = StreamRun(spark, replace(options, batches=3))
    source = run.stream(timed(spark, [1] * 9))

    def crash_in_second_batch(batch):
        batch.emit(run.sink(), totals(batch))
        if batch.number == 1:
            raise RuntimeError("lost")

    with pytest.raises(StreamingQueryException, match="lost"):
        run.process(source, crash_in_second_batch)
    assert_same_rows(
        run.append_each(source, totals).select("total"),
        [(total,) for total in range(1, 10)],
    )


def test_sink_rejects_output_path_of_another_job(spark, options, tmp_path):
    for _ in range(2):
        StreamRun(spark, options).sink(path=str(tmp_path / "out"))
    with pytest.raises(FileExistsError, match="not an output of the job"):
        StreamRun(spark).sink(path=str(tmp_path / "out"))


def test_retains_only_last_two_state_versions(spark, options):
    run = StreamRun(spark, replace(options, batches=4, final=False))
    run.append_each(run.stream(timed(spark, range(8))), totals)
    assert (
        len(list(Path(options.folder, "state", "main", "history").glob("batch-*"))) == 2
    )


def release(spark, options, times_ms, **overrides):
    run = StreamRun(
        spark, replace(options, batches=1, **overrides), RowOrdering.EVENT_TIME
    )
    source = run.stream(timed(spark, times_ms)).with_event_time("ts")
    emitted_df = run.append_each(
        source,
        lambda batch: buffer_until_watermark(batch, batch.rows(), epoch_ms("ts")),
    )
    return sorted(row.ms for row in emitted_df.collect())


def count_in_windows(spark, options, times_ms, **overrides):
    def count_per_window(df):
        return (
            df.groupBy(tumbling_window("ts", 7))
            .count()
            .select(get_window_start().alias("start"), "count")
        )

    run = StreamRun(
        spark, replace(options, batches=1, **overrides), RowOrdering.EVENT_TIME
    )
    source = run.stream(timed(spark, times_ms)).with_event_time("ts")
    return run.append(source.in_windows(count_per_window, 7, "start")).withColumn(
        "start", epoch_ms("start")
    )


def test_buffers_rows_until_end_of_input_without_max_delay(spark, options):
    assert release(spark, options, [10, 30, 20, 9_000], final=False) == []
    assert release(spark, options, [10, 30, 20, 9_000, -5]) == [-5, 10, 20, 30, 9_000]


def test_late_row_fails_every_run_until_quarantine_is_enabled(spark, options):
    options = replace(options, max_delay_ms=10)
    assert release(spark, options, [10, 30, 20, 35], final=False) == [10, 20]
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="behind the watermark"):
            release(spark, options, [10, 30, 20, 35, 24, 25])
    assert release(spark, options, [10, 30, 20, 35, 24, 25], set_aside_late=True) == [
        10,
        20,
        25,
        30,
        35,
    ]
    assert [
        row.ms
        for row in spark.read.parquet(
            f"{options.folder}/late/main/main/batch-*"
        ).collect()
    ] == [24]


def test_native_windows_close_on_watermark_including_before_epoch(spark, options):
    options = replace(options, max_delay_ms=1)
    times_ms = [-8, -1, 1, 5, 4, 12, 25]
    closed_windows = [(-14, 1), (-7, 1), (0, 3), (7, 1)]
    assert_same_rows(
        count_in_windows(spark, options, times_ms, final=False), closed_windows
    )
    assert_same_rows(
        count_in_windows(spark, options, times_ms), [*closed_windows, (21, 1)]
    )


def test_late_row_dropped_by_native_window_fails_subsequent_runs(spark, options):
    options = replace(options, max_delay_ms=1, final=False)
    count_in_windows(spark, options, [1, 50])
    for _ in range(2):
        with pytest.raises(LateRowsError, match="had closed"):
            count_in_windows(spark, options, [1, 50, 2])


def test_unordered_replay_accepts_lower_sequence_numbers(spark, options):
    for seq_numbers in ([10, 20], [10, 15, 20, 20, 30]):
        run = StreamRun(spark, replace(options, final=False), RowOrdering.NONE)
        input_df = spark.createDataFrame([(seq,) for seq in seq_numbers], "seq long")
        output_df = run.append_each(run.stream(input_df), lambda batch: batch.rows())
    assert_same_rows(output_df, input_df)


def test_keyed_table_appends_changes_and_rarely_compacts(spark, options):
    run = StreamRun(spark, replace(options, batches=7))
    input_df = timed(spark, range(70)).withColumn("key", F.col("seq") % 30)
    run.process(
        run.stream(input_df),
        lambda batch: upsert_latest(batch, batch.rows(), ["key"], "seq"),
    )
    assert_same_rows(
        last_per_key(run.changes("latest"), ["key"], ["seq"]),
        input_df.where("seq >= 40"),
    )
    assert (
        len(
            list(Path(options.folder, "state", "main", "latest").glob("batch-*/_whole"))
        )
        == 1
    )


def test_sessions_and_counters_expire_when_another_key_advances_watermark(
    spark, options
):
    run = StreamRun(spark, replace(options, final=False, max_delay_ms=0))

    def process_batch(batch):
        df = batch.rows()
        batch.emit(
            run.sink("sessions"),
            close_sessions(batch, to_event_sessions(df, "ts", 10), ["key"], "seq", {}),
        )
        with_ttl_total(
            batch,
            buffer_until_watermark(batch, df, epoch_ms("ts")),
            ["key"],
            ["ts", "seq"],
            F.lit(1),
            10,
            "count",
        )

    run.process(
        run.stream(
            timed(spark, [1, 2, 95, 100]).withColumn("key", F.col("seq"))
        ).with_event_time("ts"),
        process_batch,
    )
    assert_same_rows(run.sink("sessions").read().select("key"), [(0,), (1,)])
    assert_same_rows(run.table("counters").select("key"), [(2,)])


def test_limit_and_offset_on_stream(spark, options):
    run = StreamRun(spark, options)
    page_df = run.append_each(
        run.stream(timed(spark, range(10))),
        lambda batch: limit_by_arrival(batch, batch.rows(), [], "seq", 4, skip=3),
    )
    assert sorted(row.seq for row in page_df.collect()) == [3, 4, 5, 6]


def test_redelivered_stale_upsert_does_not_restore_deleted_key(
    spark, options, tmp_path
):
    schema = "seq long, key int, is_upsert boolean"
    input_dir = str(tmp_path / "live")
    run = StreamRun(spark, options)
    for message in [(1, 7, True), (2, 7, False), (1, 7, True)]:
        spark.createDataFrame([message], schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        run.process(
            Source(spark.readStream.schema(schema).parquet(input_dir)),
            lambda batch: upsert_latest(batch, batch.rows(), ["key"], "seq"),
        )
    assert_same_rows(
        last_per_key(run.changes("latest"), ["key"], ["seq"]), [(2, 7, False)]
    )


def test_consumer_resumes_from_offsets_regardless_of_file_order(
    spark, options, tmp_path
):
    log_dir = str(tmp_path / "log")
    run = StreamRun(spark, options)
    schema = "topic string, partition_no int, offset_no long"
    for offsets_per_file in ([[3, 4]], [[7], [4, 5, 6]]):
        for offsets in offsets_per_file:
            records_df = spark.createDataFrame(
                [("t", 0, offset) for offset in offsets], schema
            )
            records_df.coalesce(1).write.mode("append").parquet(log_dir)
        stream_df = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(log_dir)
        )
        consumer = Consumer(run, "reader", spark.read.parquet(log_dir), stream_df)
        consumer.consume(
            "latest", lambda batch, records: batch.emit(run.sink(), records)
        )
    assert_same_rows(run.sink().read().select("offset_no"), [(5,), (6,), (7,)])
    assert_same_rows(consumer.offsets(), [("t", 0, 8)])


def test_weighted_average_on_stream(spark, options):
    run = StreamRun(spark, options)
    averages_df = (
        run.stream(timed(spark, [99, 10, 40, None]))
        .rows.groupBy("key")
        .agg(weighted_average("ms", "seq").alias("average"))
    )
    assert_same_rows(
        run_update_aggregation(run, averages_df, ["key"]).select("average.*"),
        [(3, 30.0)],
    )


@pytest.mark.parametrize(
    ("step", "complaint"),
    [
        (lambda batch: (totals(batch), totals(batch)), "is taken"),
        (
            lambda batch: with_stateful_window_functions(
                batch, batch.rows(), ["key"], ["seq"], {"next": lead("ms")}
            ),
            "cannot look at later rows",
        ),
    ],
)
def test_rejects_invalid_state_usage(spark, options, step, complaint):
    run = StreamRun(spark, options)
    with pytest.raises(StreamingQueryException, match=complaint):
        run.process(run.stream(timed(spark, range(4))), step)


def test_live_job_ingests_new_files_incrementally(spark, awkward, options, tmp_path):
    landing_dir = tmp_path / "card_transactions.parquet"
    landing_dir.mkdir()
    payments = pq.read_table(Path(awkward, landing_dir.name)).sort_by("seq")
    for file_index, chunk in enumerate([payments[:200], payments[200:]]):
        pq.write_table(chunk, landing_dir / f"{file_index}.parquet")
        alerts_df = fraud_alerts(
            spark, str(tmp_path), stream=replace(options, live=True)
        )
    assert_same_rows(alerts_df, expected_rows("fraud_alerts", awkward))
    assert not Path(options.folder, "inbox").exists()
