"""Jobs that join, union and compare the web and store order streams."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null, sum_or_zero
from tidemill.functions.numbers import floor_div
from tidemill.functions.temporal import HOUR, MINUTE, SECOND, epoch_ms, from_epoch_ms
from tidemill.operators.changelog import apply_changes
from tidemill.operators.joins import IntervalJoinSpec, join_on
from tidemill.operators.sets import (
    COPIES_BY_OPERATION,
    apply_set_operations,
    count_rows_per_side,
)
from tidemill.operators.windows import get_window_start, tumbling_window
from tidemill.sources.formats import CSV
from tidemill.sources.tables import read_table, read_table_stream
from tidemill.streaming.joins import bounded_join, membership_join, unbounded_join
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source
from tidemill.streaming.updating import (
    PREVIOUS_TOTAL,
    TOTAL,
    run_update_aggregation,
    update_totals,
)

CHANNELS = ("web", "store")

Orders = TypeVar("Orders", DataFrame, Source)


def split_by_channel(orders: Orders) -> dict[str, Orders]:
    """Split orders into one DataFrame or stream per channel."""
    return {channel: orders.where(F.col("channel") == channel) for channel in CHANNELS}


def _read_orders(run: StreamRun, data_dir: str, *columns: str) -> DataFrame:
    return _select_channel_orders(run.read(data_dir, "shop_orders"), *columns)


def _select_channel_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return orders.where(F.col("channel").isin(*CHANNELS)).select(
        "seq", "channel", *columns
    )


def order_stream_union(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Union web orders with ``amount > 2`` and store orders with ``amount < 2`` into one stream."""
    web, store = split_by_channel(
        read_table_stream(spark, data_dir, "shop_orders")
    ).values()
    merged = web.where(F.col("amount") > 2).union(store.where(F.col("amount") < 2))
    return StreamRun(spark, stream).append(
        merged.select("seq", "user_id", "product", "amount"), path=output
    )


def channel_set_operations(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Maintain the set and multiset union, intersection and difference of the channels' (user, product) pairs."""
    web, store = (
        orders.select("user_id", "product")
        for orders in split_by_channel(
            read_table_stream(spark, data_dir, "shop_orders")
        ).values()
    )
    counts = run_update_aggregation(
        StreamRun(spark, stream),
        count_rows_per_side(web, store),
        ["user_id", "product"],
    )
    return apply_set_operations(counts, *COPIES_BY_OPERATION)


def channel_interval_join(
    spark: SparkSession,
    data_dir: str,
    *,
    within_ms: int = 10 * MINUTE,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Interval-join each web order to the same user's store orders placed less than ``within_ms`` later.

    This is a full outer join: unmatched orders from either channel are emitted once the watermark rules out a match.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    join_spec = IntervalJoinSpec(["user_id"], "web_ts", "store_ts", 0, within_ms - 1)

    def join_channels(batch: MicroBatch) -> DataFrame:
        web, store = (
            batch.rows(side)
            .select("user_id", "seq", "ts")
            .toDF("user_id", f"{side}_seq", f"{side}_ts")
            for side in CHANNELS
        )
        joined = bounded_join(batch, web, store, join_spec, "full")
        return joined.select(
            "web_seq",
            "store_seq",
            "user_id",
            (epoch_ms("store_ts") - epoch_ms("web_ts")).alias("gap_ms"),
        )

    orders = run.stream(_read_orders(run, data_dir, "user_id", "ts")).with_event_time(
        "ts"
    )
    return run.append_each(split_by_channel(orders), join_channels)


def channel_stream_outer_join(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Full outer join web and store orders on user and product, where the store amount is at least the web amount.

    The join has no time bound. An unmatched order is emitted with nulls and retracted when a match arrives.
    Returns the result of applying the full changelog.
    """
    run = StreamRun(spark, stream, RowOrdering.NONE)
    keys = ["user_id", "product"]

    def join_channels(batch: MicroBatch) -> DataFrame:
        web, store = (
            batch.rows(side)
            .select(*keys, "seq", "amount")
            .toDF(*keys, f"{side}_seq", side)
            for side in CHANNELS
        )
        return unbounded_join(
            batch, web, store, keys, F.col("store") >= F.col("web"), "full"
        ).drop(*CHANNELS)

    changes = run.append_each(
        split_by_channel(run.stream(_read_orders(run, data_dir, *keys, "amount"))),
        join_channels,
    )
    is_matched = all_not_null("web_seq", "store_seq")
    output_cols = ["web_seq", "store_seq", *keys]
    return (
        changes.where(is_matched)
        .select(*output_cols)
        .union(apply_changes(changes.where(~is_matched)).select(*output_cols))
    )


def stream_semi_join(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: int = 20,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Semi-join web orders to the users whose running store total exceeds ``threshold``.

    A user's earlier web orders are emitted or retracted whenever the total crosses the threshold.
    Returns the result of applying the full changelog.
    """
    run = StreamRun(spark, stream, RowOrdering.NONE)
    orders = _read_orders(run, data_dir, "user_id", "product", "amount").where(
        all_not_null("user_id")
    )

    def semi_join_totals(batch: MicroBatch) -> DataFrame:
        totals = update_totals(batch, batch.rows("store"), ["user_id"], F.col("amount"))
        web = batch.rows("web").select("seq", "user_id", "product")
        return membership_join(
            batch,
            web,
            totals,
            ["user_id"],
            F.col(PREVIOUS_TOTAL) > threshold,
            F.col(TOTAL) > threshold,
        )

    return apply_changes(
        run.append_each(split_by_channel(run.stream(orders)), semi_join_totals)
    )


def window_cogroup_channels(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Compare each user's web and store orders per hourly window, including windows with only one channel.

    Aggregates by product first and then by user, which avoids collecting a user's orders into a list.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    orders = _read_orders(run, data_dir, "user_id", "product", "ts").where(
        all_not_null("user_id", "ts")
    )
    channel_counts = [
        F.count_if(F.col("channel") == channel).alias(channel) for channel in CHANNELS
    ]
    on_web = all_not_null("product") & (F.col("web") > 0)
    in_store = F.col("store") > 0
    metrics = {
        "web_count": F.sum("web"),
        "store_count": F.sum("store"),
        "shared_products": F.count_if(on_web & in_store),
        "web_only_products": F.count_if(on_web & ~in_store),
    }

    def compare_channels(df: DataFrame) -> DataFrame:
        product_counts = df.groupBy(
            "user_id", tumbling_window("ts", HOUR), "product"
        ).agg(*channel_counts)
        hourly = product_counts.groupBy("user_id", "window").agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )
        return hourly.select(
            "user_id", get_window_start().alias("hour_start"), *metrics
        )

    return run.append(
        run.stream(orders)
        .with_event_time("ts")
        .in_windows(compare_channels, HOUR, "hour_start")
    )


def window_join_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    window_ms: int = 10 * SECOND,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Write a CSV report of how often a product's windowed web sales are followed by store orders.

    Each window's web total matches the product's store orders from the window's last millisecond to one
    window later, and matches are summed over windows of ``2 * window_ms``. To avoid materializing the join,
    each store order is counted in the one or two windows it matches. Runs as a streaming job if ``stream`` is set.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    is_web = F.col("channel") == "web"
    time_ms = epoch_ms("ts")
    matching_windows = F.sequence(
        floor_div(time_ms, window_ms) - 1, floor_div(time_ms + 1, window_ms) - 1
    )
    window_numbers = F.when(is_web, F.array(floor_div(time_ms, window_ms))).otherwise(
        matching_windows
    )

    def assign_windows(orders: DataFrame) -> DataFrame:
        exploded = orders.withColumn("window_no", F.explode(window_numbers))
        return exploded.withColumn("ts", from_epoch_ms(F.col("window_no") * window_ms))

    def build_report(windowed: DataFrame) -> DataFrame:
        product_totals = windowed.groupBy(
            "product", tumbling_window("ts", window_ms)
        ).agg(
            F.bool_or(is_web).alias("sold"),
            sum_or_zero(F.when(is_web, F.col("amount"))).alias("total"),
            F.count_if(~is_web).alias("pairs"),
        )
        totals = (
            product_totals.where("sold AND pairs > 0")
            .groupBy(tumbling_window("window", 2 * window_ms))
            .agg(
                F.sum("pairs").alias("pair_count"),
                F.sum(F.col("pairs") * F.col("total")).alias("web_total"),
            )
        )
        return totals.select(
            get_window_start().alias("window_start"), "pair_count", "web_total"
        )

    table = (
        read_table(spark, data_dir, "shop_orders")
        if stream is None
        else run.read(data_dir, "shop_orders")
    )
    orders = _select_channel_orders(table, "product", "amount", "ts").where(
        all_not_null("product", "ts")
    )
    if stream is None:
        return CSV.store(build_report(assign_windows(orders)), output)
    source = run.stream(orders).transform(assign_windows).with_event_time("ts")
    return run.append(
        source.moved_back(2 * window_ms).in_windows(
            build_report, 2 * window_ms, "window_start"
        ),
        CSV,
        output,
    )


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile web and store totals per user and currency with a full outer join.

    The join is null-safe on ``currency`` only; a null ``user_id`` never matches.
    """
    keys = ["user_id", "currency"]
    web, store = (
        orders.groupBy(*keys).agg(sum_or_zero("amount").alias(f"{channel}_amount"))
        for channel, orders in split_by_channel(
            read_table(spark, data_dir, "shop_orders")
        ).items()
    )
    found_in = (
        F.when(~all_not_null("store_amount"), "web")
        .when(~all_not_null("web_amount"), "store")
        .otherwise("both")
    )
    joined = join_on(web, store, keys, "full", null_safe=["currency"])
    return joined.select(
        *keys, found_in.alias("found_in"), "web_amount", "store_amount"
    )
