"""Speed statistics over distance-, count- and time-based windows."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import is_true, indicator, all_not_null, make_struct
from tidemill.functions.numbers import truncating_div
from tidemill.functions.temporal import (
    MINUTE,
    SECOND,
    epoch_ms,
    from_epoch_ms,
    window_last_ms,
    window_start,
)
from tidemill.operators.chains import Chain
from tidemill.operators.covering import max_over_covering_intervals
from tidemill.operators.folds import LAST, MAX, SUM, aggregate_by_key
from tidemill.operators.ordered import (
    OrderedRows,
    preceding_agg,
    lag,
    lead,
    partition_agg,
    row_number,
    running_agg,
)
from tidemill.operators.windows import (
    assign_count_windows,
    with_eviction_columns,
    with_median_flag,
)
from tidemill.sources.formats import CSV
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.ordered import (
    with_stateful_window_functions,
    buffer_until_watermark,
)
from tidemill.streaming.run import StreamRun
from tidemill.streaming.windows import aggregate_windows


def top_speed_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    readings: str | None = None,
    metres: float = 50.0,
    span_ms: int = 10 * SECOND,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Emit each car's top speed over the last ``span_ms`` every time it has travelled more than ``metres``."""
    if span_ms < 1 or metres < 0:
        raise ValueError(
            f"the span must be positive and the distance not negative, unlike {span_ms} and {metres}"
        )
    run = StreamRun(spark, stream)
    valid_df = run.read(data_dir, "car_readings", readings).where(
        all_not_null("speed", "odometer", "ts")
    )
    readings_df = valid_df.select(
        "seq", "car_id", "speed", "odometer", epoch_ms("ts").alias("time_ms")
    )
    process_batch = partial(_report_top_speeds, metres=metres, span_ms=span_ms)
    return run.append_each(
        run.stream(readings_df), process_batch, run.sink(file_format=CSV, path=output)
    )


def _report_top_speeds(batch: MicroBatch, metres: float, span_ms: int) -> DataFrame:
    """Return the top speed at each distance trigger in the micro-batch.

    A reading stays in the window from its arrival until the car's ``clock`` (its maximum event time so far) is
    ``span_ms`` ahead of it. Per-car state holds an odometer-only baseline row and the fastest reading for each
    unexpired timestamp.
    """
    odometer = F.col("odometer")
    clock = F.col("clock")
    last_active_ms = F.col("time_ms") + (span_ms - 1)
    new_readings = (
        batch.rows()
        .withColumn(
            "rank", make_struct(speed=F.col("speed"), earliness=F.bitwise_not("seq"))
        )
        .drop("speed")
    )
    history = (
        OrderedRows.by(
            batch.with_state("cars", new_readings), ["car_id"], ["seq", "odometer"]
        )
        .add(
            clock=running_agg(MAX, "time_ms"),
            last_clock=partition_agg(MAX, "time_ms"),
            furthest=preceding_agg(MAX, odometer),
        )
        .add(
            since_tick=running_agg(
                MAX, F.when(last_active_ms >= clock, F.struct("clock", "rank"))
            )
        )
    )
    history = replace(history, sliced=batch.cache(history.sliced))
    # Only a reading that sets a new odometer maximum can be the first to exceed the distance threshold.
    trigger_candidates = history.where(
        all_not_null("odometer") & ~is_true(odometer <= F.col("furthest"))
    )
    trigger_chain = Chain(
        odometer, odometer, lambda current, baseline: current - baseline > metres
    )
    baselines = batch.cache(trigger_chain.follow(trigger_candidates))

    unexpired_df = history.rows.where(last_active_ms >= F.col("last_clock"))
    fastest_per_timestamp = aggregate_by_key(
        unexpired_df, ["car_id", "time_ms"], {"seq": MAX, "rank": MAX}
    )
    latest_baselines = aggregate_by_key(
        baselines, ["car_id"], {"seq": MAX, "odometer": MAX}
    )
    batch.carry_over(
        "cars",
        fastest_per_timestamp.unionByName(
            latest_baselines, allowMissingColumns=True
        ).select(*new_readings.columns),
    )

    triggers = baselines.where(all_not_null("furthest")).drop("rank")
    active_intervals = history.rows.select(
        "car_id", "rank", (clock + 1).alias("first"), last_active_ms.alias("last")
    )
    prior_max_df = max_over_covering_intervals(
        triggers, active_intervals, ["car_id"], "clock", "rank", longest=span_ms - 1
    )
    max_rank = F.greatest("rank", "since_tick.rank")
    top_speed_cols = max_rank["speed"].alias("top_speed"), F.bitwise_not(
        max_rank["earliness"]
    ).alias("top_seq")
    return triggers.join(prior_max_df, ["car_id", "clock"]).select(
        "seq", "car_id", *top_speed_cols
    )


def count_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 10,
    slide: int = 4,
    growth: int = 25,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Compute each car's speed sum and maximum over tumbling, sliding and cumulative count windows.

    Only complete windows are emitted.
    """
    run = StreamRun(spark, stream)
    readings = run.read(data_dir, "car_readings").select("seq", "car_id", "speed")
    running_aggs = {
        "place": row_number(),
        "speed_sum": running_agg(SUM, "speed"),
        "max_speed": running_agg(MAX, "speed"),
    }
    window_keys = ["window_kind", "car_id", "window_no"]
    window_aggs = {"last_seq": MAX, "speed_sum": SUM, "max_speed": MAX}
    agg_inputs = {
        "speed_sum": F.col("speed").cast("long"),
        "max_speed": F.col("speed"),
        "filled": indicator(),
    }

    def assign_windows(kind: str, step: int) -> Column:
        return F.transform(
            assign_count_windows("place", size, step),
            lambda window_no: make_struct(window_kind=F.lit(kind), window_no=window_no),
        )

    def emit_complete_windows(batch: MicroBatch) -> DataFrame:
        numbered_df = with_stateful_window_functions(
            batch, batch.rows(), ["car_id"], ["seq"], running_aggs
        )
        renamed_df = numbered_df.withColumnRenamed("seq", "last_seq")
        cumulative_windows = renamed_df.where(F.col("place") % growth == 0).withColumns(
            {
                "window_kind": F.lit("growing"),
                "window_no": truncating_div("place", growth) - 1,
            }
        )
        windowed_df = renamed_df.withColumns(agg_inputs).select(
            "*",
            F.inline(
                F.concat(assign_windows("tumble", size), assign_windows("slide", slide))
            ),
        )
        fixed_size_windows = aggregate_windows(
            batch,
            windowed_df,
            window_keys,
            {**window_aggs, "filled": SUM},
            F.col("filled") == size,
        )
        return fixed_size_windows.closed.select(*window_keys, *window_aggs).union(
            cumulative_windows.select(*window_keys, *window_aggs)
        )

    return run.append_each(run.stream(readings), emit_complete_windows)


def window_median_evictors(
    spark: SparkSession,
    data_dir: str,
    *,
    recent: int = 5,
    near: int = 10,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Compute speed statistics per car and one-minute window.

    Returns the median, the mean of the last ``recent`` readings to arrive, and the number of readings whose
    speed differs from the last one by less than ``near``.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    readings = run.read(data_dir, "car_readings").where(all_not_null("speed", "ts"))
    window_keys = ["car_id", "window_start"]
    speed = F.col("speed")

    def summarize_windows(batch: MicroBatch) -> DataFrame:
        windowed_df = (
            batch.rows()
            .withColumn("window_start", window_start("ts", MINUTE))
            .drop("ts")
        )
        closed_window_rows = buffer_until_watermark(
            batch, windowed_df, window_last_ms("window_start", MINUTE)
        )
        flagged_df = with_median_flag(
            with_eviction_columns(closed_window_rows, window_keys, "seq", "speed"),
            window_keys,
            "speed",
            "seq",
        )
        return flagged_df.groupBy(*window_keys).agg(
            F.avg(F.when(F.col("is_middle"), speed)).alias("median_speed"),
            F.avg(F.when(F.col("rows_after") < recent, speed)).alias("recent_mean"),
            F.count_if(F.abs(speed.cast("long") - F.col("last_value")) < near).alias(
                "near_count"
            ),
        )

    return run.append_each(
        run.stream(readings.select("seq", "car_id", "speed", "ts")).with_event_time(
            "ts"
        ),
        summarize_windows,
    )


def sustained_speeding_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 60,
    patience_ms: int = 5 * SECOND,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Alert once per episode when a car exceeds ``limit`` and no reading at or below it follows within ``patience_ms``.

    An alert fires when the watermark passes its deadline, without waiting for the car's next reading.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    valid_df = (
        run.read(data_dir, "car_readings")
        .where(all_not_null("speed", "ts"))
        .select("seq", "car_id", "speed", "ts")
    )
    is_speeding = F.col("speed") > limit
    deadline_ms = epoch_ms("ts") + patience_ms
    episode_start = F.when(
        is_speeding & ~is_true(F.col("was_fast")),
        make_struct(first_seq=F.col("seq"), alert_ms=deadline_ms),
    )

    def emit_alerts(batch: MicroBatch) -> DataFrame:
        history = OrderedRows.by(
            batch.with_state("recent", batch.rows()), ["car_id"], ["ts", "seq"]
        )
        history_with_lag_lead = history.add(
            was_fast=lag(is_speeding), next_ms=lead(deadline_ms)
        )
        readings = batch.share(
            history_with_lag_lead.add(run=running_agg(LAST, episode_start)).rows
        )
        # Expired readings cannot start a new alert, but the last one shows whether an episode is still ongoing.
        is_ongoing = is_speeding & ~is_true(batch.has_passed(F.col("next_ms")))
        batch.carry_over(
            "recent",
            readings.where(~batch.has_passed(deadline_ms) | is_ongoing).select(
                *valid_df.columns
            ),
        )

        alert_ms = F.col("run.alert_ms")
        is_newly_due = batch.has_passed(alert_ms) & ~batch.had_passed(alert_ms)
        episodes = readings.where(is_newly_due & (epoch_ms("ts") <= alert_ms)).groupBy(
            "car_id", "run"
        )
        sustained_episodes = episodes.agg(
            F.max("speed").alias("top_speed"), F.bool_and(is_speeding).alias("held")
        ).where("held")
        return sustained_episodes.select(
            "car_id",
            "run.first_seq",
            "top_speed",
            from_epoch_ms(alert_ms).alias("alerted_at"),
        )

    return run.append_each(run.stream(valid_df).with_event_time("ts"), emit_alerts)
