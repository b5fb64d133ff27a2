"""Visitor activity jobs: sessionization, timers, counters, watermarks and windowed aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, indicator, all_not_null
from tidemill.functions.temporal import DAY, MINUTE, SECOND, epoch_ms, add_ms
from tidemill.operators.changelog import SIGN_COLUMN
from tidemill.operators.folds import MAX, SUM
from tidemill.operators.ordered import preceding_agg
from tidemill.operators.sessions import END, to_event_sessions
from tidemill.operators.windows import get_window_start, tumbling_window
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.ordered import (
    with_stateful_window_functions,
    with_ttl_total,
    buffer_until_watermark,
)
from tidemill.streaming.revisions import REPLACED_BY, emit_session_changelog
from tidemill.streaming.run import StreamRun
from tidemill.streaming.updating import run_update_aggregation
from tidemill.streaming.windows import close_sessions

# How long a session stays open after an event.
_SESSION_GAP_MS = 30 * MINUTE
_SESSION_GAP_OVERRIDES_MS = {"buy": MINUTE, "ping": 5 * MINUTE}


def read_visits(run: StreamRun, data_dir: str, *columns: str) -> DataFrame:
    """Read site events with non-null ``visitor_id`` and ``ts``, selecting those two, ``seq`` and ``columns``."""
    events = run.read(data_dir, "site_events")
    return events.where(all_not_null("visitor_id", "ts")).select(
        "seq", "visitor_id", "ts", *columns
    )


def dynamic_gap_sessions(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Sessionize each visitor's events, using a shorter inactivity gap after a purchase or a ping."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    event_name = F.col("event_name")
    gap_ms = F.coalesce(
        *[
            F.when(event_name == name, gap)
            for name, gap in _SESSION_GAP_OVERRIDES_MS.items()
        ],
        F.lit(_SESSION_GAP_MS),
    )
    counts = {"event_count": indicator(), "buy_count": indicator(event_name == "buy")}

    def sessionize(batch: MicroBatch) -> DataFrame:
        event_sessions = to_event_sessions(
            batch.rows().withColumns(counts), "ts", gap_ms
        )
        return close_sessions(
            batch, event_sessions, ["visitor_id"], "seq", dict.fromkeys(counts, SUM)
        )

    return run.append_each(
        run.stream(read_visits(run, data_dir, "event_name")).with_event_time("ts"),
        sessionize,
    )


def late_session_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_ms: int = MINUTE,
    delay_ms: int = 100,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Emit each visitor's sessions with low latency, then retract, merge and re-emit them when late events arrive.

    The changelog is written to ``output``. Returns every session ever emitted. For a retracted session,
    ``replaced_by`` identifies the event that caused the retraction; the remaining sessions count each event once.
    """
    run = StreamRun(spark, stream)

    def update_sessions(batch: MicroBatch) -> DataFrame:
        return emit_session_changelog(
            batch, batch.rows(), ["visitor_id"], ("ts", "seq"), gap_ms, delay_ms
        )

    changelog = run.append_each(
        run.stream(read_visits(run, data_dir)),
        update_sessions,
        run.sink("changelog", path=output),
    )
    return changelog.groupBy(*changelog.drop(REPLACED_BY, SIGN_COLUMN).columns).agg(
        F.max(REPLACED_BY).alias(REPLACED_BY)
    )


def inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    timeout_ms: int = 30 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Emit an alert when a visitor has been inactive for ``timeout_ms`` of event time.

    Each pending timer is modeled as an open session. It fires when the watermark passes the session's end, without
    waiting for the visitor's next event.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)

    def fire_timers(batch: MicroBatch) -> DataFrame:
        closed_sessions = close_sessions(
            batch,
            to_event_sessions(batch.rows(), "ts", timeout_ms),
            ["visitor_id"],
            "seq",
            {},
            "timers",
        )
        return closed_sessions.select(
            "visitor_id",
            add_ms(END, -timeout_ms).alias("last_seen"),
            F.col(END).alias("fired_at"),
        )

    return run.append_each(
        run.stream(read_visits(run, data_dir)).with_event_time("ts"), fire_timers
    )


def expiring_view_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    ttl_ms: int = 10 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Enrich each purchase with the visitor's view count, which expires ``ttl_ms`` after the last view."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    event_name = F.col("event_name")
    events = read_visits(run, data_dir, "event_name").where(
        event_name.isin("view", "buy")
    )

    def add_view_counts(batch: MicroBatch) -> DataFrame:
        ready_events = buffer_until_watermark(batch, batch.rows(), epoch_ms("ts"))
        with_counts = with_ttl_total(
            batch,
            ready_events,
            ["visitor_id"],
            ["ts", "seq"],
            F.when(event_name == "view", 1),
            ttl_ms,
            "view_count",
        )
        return with_counts.where(event_name == "buy").select(
            "seq", "visitor_id", "view_count"
        )

    return run.append_each(run.stream(events).with_event_time("ts"), add_view_counts)


def marker_watermarks(
    spark: SparkSession,
    data_dir: str,
    *,
    marker: str = "ping",
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Advance a per-visitor watermark on marker events, and flag events at or before the watermark as late."""
    run = StreamRun(spark, stream)
    watermark = {
        "watermark_ts": preceding_agg(
            MAX, F.when(F.col("event_name") == marker, F.col("ts"))
        )
    }
    is_late = is_true(F.col("ts") <= F.col("watermark_ts")).alias("is_late")

    def flag_late_events(batch: MicroBatch) -> DataFrame:
        watermarked = with_stateful_window_functions(
            batch, batch.rows(), ["visitor_id"], ["seq"], watermark
        )
        return watermarked.select("seq", "visitor_id", "watermark_ts", is_late)

    return run.append_each(
        run.stream(read_visits(run, data_dir, "event_name")), flag_late_events
    )


def wall_clock_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    window_ms: int = 10 * SECOND,
    trigger_interval_ms: int = 500,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Count events by name in processing-time windows, emitting partial counts at a fixed trigger interval.

    Every update is appended to the job's output. Returns the latest update for each window, so the counts sum
    to the number of events, but the windows themselves depend on when the job ran.
    """
    run = StreamRun(spark, stream)
    events = run.stream(
        run.read(data_dir, "site_events").select("seq", "event_name")
    ).rows
    timestamped = events.withColumn(
        "processed_at", F.current_timestamp()
    ).withWatermark("processed_at", "0 seconds")
    counts = timestamped.groupBy(
        tumbling_window("processed_at", window_ms), "event_name"
    ).agg(F.count("*").alias("event_count"))
    updates = counts.select(
        get_window_start().alias("window_start"), "event_name", "event_count"
    )
    return run_update_aggregation(
        run,
        updates,
        ["window_start", "event_name"],
        interval=f"{trigger_interval_ms} milliseconds",
    )


def daily_event_activity(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Report the tracking event count, total value and exact number of active users for each closed daily window.

    Spark does not support ``COUNT(DISTINCT)`` on streams, so each day is aggregated per user and those rows are counted.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    events = (
        run.read(data_dir, "events")
        .where(all_not_null("ts"))
        .select("event_id", "ts", "user_id", "value")
    )
    user_aggs = F.count("*").alias("events"), F.sum("value").alias("value")
    daily_aggs = {
        "event_count": F.sum("events"),
        "total_value": F.sum("value"),
        "active_users": F.count("user_id"),
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        user_totals = df.groupBy(tumbling_window("ts", DAY), "user_id").agg(*user_aggs)
        daily_totals = user_totals.groupBy("window").agg(
            *[agg.alias(name) for name, agg in daily_aggs.items()]
        )
        return daily_totals.select(get_window_start().alias("day_start"), *daily_aggs)

    return run.append(
        run.stream(events, arrival="event_id")
        .with_event_time("ts")
        .in_windows(aggregate_daily, DAY, "day_start")
    )
