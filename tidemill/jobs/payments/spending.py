"""Time-windowed aggregations of spending and account activity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.aggregates import approx_distinct
from tidemill.functions.columns import indicator, or_zero, all_not_null
from tidemill.functions.temporal import HOUR, MINUTE, window_last_ms, window_start
from tidemill.operators.folds import MAX, SUM, aggregate_by_key
from tidemill.operators.sessions import to_event_sessions
from tidemill.operators.windows import get_window_start, tumbling_window
from tidemill.sources.catalog import register_table
from tidemill.sources.formats import PARQUET
from tidemill.sources.tables import read_table, read_table_stream
from tidemill.storage import resolve_output_path
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.saved_state import KeyedState
from tidemill.streaming.updating import run_update_aggregation
from tidemill.streaming.windows import PerRowWatermarks, close_sessions


def hourly_spend(payments: DataFrame) -> DataFrame:
    """Sum each account's spend in one-hour tumbling windows, from a batch DataFrame or a watermarked stream."""
    hourly_totals = payments.groupBy("account_id", tumbling_window("ts", HOUR)).agg(
        F.sum("amount").alias("amount")
    )
    return hourly_totals.select(
        "account_id", get_window_start().alias("hour_start"), "amount"
    )


def spend_report(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "spend_report",
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Write each account's hourly spend to a catalog table.

    Runs in batch mode, or in streaming mode if stream options are given; both produce the same rows.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    read_fn = partial(read_table, spark) if stream is None else run.read
    payments = (
        read_fn(data_dir, "card_transactions")
        .where(all_not_null("account_id", "ts"))
        .drop("arrived_at")
    )
    if stream is None:
        location = resolve_output_path(spark, output)
        report = PARQUET.store(hourly_spend(payments), location.uri)
    else:
        location = run.sink(path=output).path
        source = run.stream(payments).with_event_time("ts")
        report = run.append(
            source.in_windows(hourly_spend, HOUR, "hour_start"), path=location.uri
        )
    return register_table(table, report, location)


def session_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = 3,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Group each account's payments into session windows to reassemble split purchases.

    A session ends when no payment follows within ``gap_ms``. Each session is written once, after it closes.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    payments = (
        run.read(data_dir, "card_transactions")
        .where(all_not_null("account_id", "ts"))
        .drop("arrived_at")
    )

    def sessionize(batch: MicroBatch) -> DataFrame:
        events = batch.rows().withColumns(
            {"transaction_count": indicator(), "amount": or_zero("amount")}
        )
        aggregations = {"transaction_count": SUM, "amount": SUM}
        return close_sessions(
            batch,
            to_event_sessions(events, "ts", gap_ms),
            ["account_id"],
            "seq",
            aggregations,
        )

    return run.append_each(
        run.stream(payments).with_event_time("ts"), sessionize, run.sink(path=output)
    )


def late_spend_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    delay_ms: int = 100,
    lateness_ms: int = 10 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Sum hourly spend with a short watermark delay, and count on-time, late and dropped payments.

    A payment is on time until the watermark reaches the end of its window. Late payments still update the window
    within the allowed lateness, and after that go to the ``dropped`` side output. ``first_amount`` is the total
    when the window closed, and ``final_amount`` is the total after late updates.
    """
    run = StreamRun(spark, stream)
    payments = (
        run.read(data_dir, "card_transactions")
        .where(all_not_null("ts"))
        .drop("arrived_at")
    )

    def audit_batch(batch: MicroBatch) -> None:
        windowed_df = batch.rows().withColumn("hour_start", window_start("ts", HOUR))
        watermarks = PerRowWatermarks.assign(batch, windowed_df, "ts", "seq", delay_ms)
        hour_end = window_last_ms("hour_start", HOUR)
        is_late = watermarks.missed(hour_end)
        is_dropped = watermarks.missed(hour_end + lateness_ms)
        metrics = {
            "on_time_count": indicator(~is_late),
            "late_count": indicator(is_late & ~is_dropped),
            "dropped_count": indicator(is_dropped),
            "first_amount": or_zero(F.when(~is_late, F.col("amount"))),
            "final_amount": or_zero(F.when(~is_dropped, F.col("amount"))),
        }
        watermarked_df = batch.cache(watermarks.rows)
        batch.emit(
            run.sink("dropped"),
            watermarked_df.where(is_dropped).select(*payments.columns),
        )
        # Window state is never evicted, because dropped payments are counted no matter how late they arrive.
        metrics_df = batch.with_state(
            "hours", watermarked_df.withColumns(metrics).select("hour_start", *metrics)
        )
        batch.save(
            "hours",
            aggregate_by_key(metrics_df, ["hour_start"], dict.fromkeys(metrics, SUM)),
        )

    run.process(run.stream(payments), audit_batch)
    return run.table("hours")


def approx_active_accounts(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Count daily payments and estimate daily distinct accounts, keeping one small sketch per day in state."""
    payments = read_table_stream(spark, data_dir, "card_transactions").where(
        all_not_null("ts")
    )
    daily_activity = payments.groupBy(F.to_date("ts").alias("activity_day")).agg(
        F.count("*").alias("transaction_count"),
        approx_distinct("account_id").alias("approx_accounts"),
    )
    return run_update_aggregation(
        StreamRun(spark, stream), daily_activity, ["activity_day"]
    )


def state_bootstrap_and_read(
    spark: SparkSession,
    data_dir: str,
    *,
    cutover: str = "2024-03-08 00:00:00",
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Bootstrap per-account totals from historical data, update them from a stream, and read the saved state.

    Payments that arrived before the cutover are aggregated as a batch instead of being streamed.
    """
    run = StreamRun(spark, stream, RowOrdering.NONE)
    is_before_cutover = F.col("arrived_at") < F.lit(cutover).cast("timestamp_ntz")
    state_columns = (
        "account_id",
        indicator(is_before_cutover).alias("seeded_count"),
        indicator().alias("total_count"),
        or_zero("amount").alias("total_amount"),
        F.col("seq").alias("last_seq"),
    )
    state = KeyedState(
        run,
        ["account_id"],
        {"seeded_count": SUM, "total_count": SUM, "total_amount": SUM, "last_seq": MAX},
    )
    history_df = read_table(spark, data_dir, "card_transactions").where(
        all_not_null("account_id") & is_before_cutover
    )
    recent_df = (
        run.read(data_dir, "card_transactions")
        .where(all_not_null("account_id") & ~is_before_cutover)
        .drop("ts")
    )
    state.advance(
        history_df.select(*state_columns),
        run.stream(recent_df).rows.select(*state_columns),
    )
    return state.read()
