"""Streaming sales metrics computed from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import (
    indicator,
    or_zero,
    all_not_null,
    make_struct,
    sum_or_zero,
)
from tidemill.functions.temporal import (
    DAY,
    HOUR,
    epoch_ms,
    window_last_ms,
    window_start,
)
from tidemill.operators.changelog import apply_changes
from tidemill.operators.folds import MIN, SUM, aggregate_by_key
from tidemill.operators.frames import TimeFrame
from tidemill.operators.joins import AsOfJoinSpec
from tidemill.operators.ordered import lag, row_number
from tidemill.operators.ranking import descending_sort_key, top_n_per_key
from tidemill.operators.windows import (
    in_sliding_window,
    sliding_window,
    get_window_start,
)
from tidemill.streaming.joins import temporal_join
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.ordered import (
    with_stateful_frame_totals,
    with_stateful_window_functions,
    buffer_until_watermark,
    limit_by_arrival,
)
from tidemill.streaming.run import StreamRun
from tidemill.streaming.updating import TOTAL, snapshot_to_changelog, update_totals
from tidemill.streaming.windows import aggregate_windows


def sliding_window_sums(
    spark: SparkSession,
    data_dir: str,
    *,
    size_ms: int = 2500,
    slide_ms: int = 500,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Count and sum each product's orders over sliding windows, emitting each window once it has closed."""
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    orders = run.read(data_dir, "shop_orders").where(
        all_not_null("product", "ts") & in_sliding_window("ts", size_ms, slide_ms)
    )

    def aggregate_orders(df: DataFrame) -> DataFrame:
        windows = df.groupBy("product", sliding_window("ts", size_ms, slide_ms))
        totals = windows.agg(
            F.count("*").alias("order_count"),
            sum_or_zero("amount").alias("total_amount"),
        )
        return totals.select(
            "product",
            get_window_start().alias("window_start"),
            "order_count",
            "total_amount",
        )

    source = run.stream(
        orders.select("seq", "product", "amount", "ts")
    ).with_event_time("ts")
    return run.append(source.in_windows(aggregate_orders, slide_ms, "window_start"))


def hour_to_day_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    day_starts_at: int = 6,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Aggregate orders into hourly windows, then roll closed hours up into business days with their peak hour.

    Each micro-batch writes the current totals of every day that was open to the ``provisional`` sink. Once a day
    closes, its row with the highest ``batch_no`` holds the final result.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    orders = (
        run.read(data_dir, "shop_orders")
        .where(all_not_null("ts"))
        .select("seq", "channel", "amount", "ts")
    )
    hourly_aggs = {"order_count": SUM, "total_amount": SUM}
    order_cols = {
        "hour_start": window_start("ts", HOUR),
        "order_count": indicator(),
        "total_amount": or_zero("amount").cast("long"),
    }
    hour_cols = {
        "day_start": window_start("hour_start", DAY, day_starts_at * HOUR),
        "active_hours": F.lit(1),
        "peak": make_struct(
            negated_count=-F.col("order_count"), hour=F.col("hour_start")
        ),
    }
    peak_cols = F.col("peak.hour").alias("peak_hour"), (
        -F.col("peak.negated_count")
    ).alias("peak_count")
    output_cols = "channel", "day_start", "active_hours", *hourly_aggs, *peak_cols

    def roll_up(batch: MicroBatch) -> DataFrame:
        new_orders = batch.rows().withColumns(order_cols)
        is_hour_closed = batch.has_passed(window_last_ms("hour_start", HOUR))
        hours = aggregate_windows(
            batch,
            new_orders,
            ["channel", "hour_start"],
            hourly_aggs,
            is_hour_closed,
            "hours",
        )

        day_keys = ["channel", "day_start"]
        daily_aggs = {"active_hours": SUM, **hourly_aggs, "peak": MIN}
        is_day_closed = batch.has_passed(window_last_ms("day_start", DAY))
        days = aggregate_windows(
            batch,
            hours.closed.withColumns(hour_cols),
            day_keys,
            daily_aggs,
            is_day_closed,
            "days",
        )
        provisional = aggregate_by_key(
            days.open.unionByName(
                hours.open.withColumns(hour_cols).select(*day_keys, *daily_aggs)
            ),
            day_keys,
            daily_aggs,
        )
        updates = provisional.unionByName(days.closed).select(
            *output_cols, F.lit(batch.number).alias("batch_no")
        )
        batch.emit(run.sink("provisional"), updates)
        return days.closed.select(*output_cols)

    return run.append_each(run.stream(orders).with_event_time("ts"), roll_up)


def stream_running_totals(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Sort each product's orders by event time and add a row number, a running total and rolling totals.

    The totals cover all orders up to the current timestamp, the preceding hour, and the last three orders.
    Reading the output files in file name order preserves each product's event-time order.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    orders = run.read(data_dir, "shop_orders").where(all_not_null("product", "ts"))
    window_functions = {
        "sort_no": row_number(),
        "one_back": lag("amount"),
        "two_back": lag("amount", 2),
    }
    time_frames = {
        "running_amount": TimeFrame("amount", None, 0),
        "hour_amount": TimeFrame("amount", -HOUR, 0),
    }
    last3_amount = (F.col("amount") + or_zero("one_back") + or_zero("two_back")).alias(
        "last3_amount"
    )

    def add_totals(batch: MicroBatch) -> DataFrame:
        ready = buffer_until_watermark(batch, batch.rows(), epoch_ms("ts"))
        numbered = with_stateful_window_functions(
            batch, ready, ["product"], ["ts", "seq"], window_functions
        )
        totals = with_stateful_frame_totals(
            batch, batch.cache(numbered), ["product"], ["ts", "seq"], time_frames
        )
        result = batch.cache(
            totals.select("seq", "product", "sort_no", *time_frames, last3_amount)
        )
        return result.orderBy("product", "sort_no")

    amounts = orders.select(
        "seq", "product", "ts", or_zero("amount").cast("long").alias("amount")
    )
    return run.append_each(run.stream(amounts).with_event_time("ts"), add_totals)


def stream_top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Maintain the top ``count`` products by total amount per currency, retracting outdated rows.

    Product returns can decrease a total, so every product's total is kept in state. Returns the result of
    applying the full changelog.
    """
    run = StreamRun(spark, stream, RowOrdering.NONE)
    orders = run.read(data_dir, "shop_orders").where(
        all_not_null("currency", "product", "amount")
    )

    def rank_products(batch: MicroBatch) -> DataFrame:
        totals = update_totals(
            batch, batch.rows(), ["currency", "product"], F.col("amount")
        )
        top_products = top_n_per_key(
            totals,
            ["currency"],
            [descending_sort_key(totals, TOTAL), F.col("product")],
            count,
            "rank_no",
        )
        return snapshot_to_changelog(
            batch,
            top_products.select(
                "currency", "rank_no", "product", F.col(TOTAL).alias("total_amount")
            ),
        )

    return apply_changes(
        run.append_each(
            run.stream(orders.select("seq", "currency", "product", "amount")),
            rank_products,
        )
    )


def currency_temporal_join(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Convert each order using the exchange rate as of its event time.

    Orders are buffered until the watermark rules out further rate corrections. Orders without a rate are dropped.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    orders = run.read(data_dir, "shop_orders").select("seq", "currency", "amount", "ts")
    rates = run.read(data_dir, "rates_history").withColumnRenamed("seq", "rate_seq")
    converted = (F.col("amount").cast("long") * F.col("rate")).alias("converted")

    def convert_amounts(batch: MicroBatch) -> DataFrame:
        join_spec = AsOfJoinSpec(["currency"], "ts", "valid_from", "rate_seq")
        joined = temporal_join(
            batch, batch.rows("orders"), batch.rows("rates"), join_spec
        )
        return joined.select("seq", "currency", "valid_from", "rate", converted)

    sources = {
        "orders": run.stream(orders, "orders").with_event_time("ts"),
        "rates": run.stream(rates, "rates", arrival="rate_seq").with_event_time(
            "valid_from"
        ),
    }
    return run.append_each(sources, convert_amounts)


def stream_repeat_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = 1,
    count: int = 2,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Select the orders eligible for a loyalty offer: by default, each user's second and third by arrival."""
    run = StreamRun(spark, stream)
    orders = (
        run.read(data_dir, "shop_orders")
        .where(all_not_null("user_id"))
        .select("seq", "user_id", "product")
    )

    def select_repeat_orders(batch: MicroBatch) -> DataFrame:
        return limit_by_arrival(batch, batch.rows(), ["user_id"], "seq", count, skip)

    return run.append_each(run.stream(orders), select_repeat_orders)
