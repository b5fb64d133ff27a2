"""Batch analytics over all orders: rankings, lead/lag, summaries and time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.aggregates import arg_max, first_non_null, last_non_null
from tidemill.functions.columns import all_not_null, sum_or_zero
from tidemill.functions.numbers import floor_div
from tidemill.functions.temporal import HOUR, epoch_ms, from_epoch_ms
from tidemill.functions.text import upper_case
from tidemill.jobs.shop.channels import CHANNELS
from tidemill.operators.collect import concat_ordered_by_key, collect_value_counts
from tidemill.operators.frames import with_value_at_offset
from tidemill.operators.joins import (
    AsOfJoinSpec,
    join_valid_versions,
    with_validity_period,
)
from tidemill.operators.ordered import OrderedRows, lag, lead, row_number
from tidemill.operators.ranges import explode_range
from tidemill.operators.ranking import descending_sort_key, with_ranks
from tidemill.plans.lineage import SnapshotStore, materialize
from tidemill.sources.tables import read_table


def order_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank orders by descending amount within each product, using all SQL ranking and distribution functions."""
    orders = read_table(spark, data_dir, "shop_orders").select(
        "seq", "product", "amount"
    )
    return with_ranks(
        orders, ["product"], descending_sort_key(orders, "amount"), "seq"
    ).drop("product", "amount")


def order_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each order with the user's previous product, next order time, and the order ``amount`` rows ahead."""
    orders = read_table(spark, data_dir, "shop_orders").where(
        all_not_null("user_id", "ts")
    )
    order_history = OrderedRows.by(orders, ["user_id"], ["ts", "seq"]).add(
        place=row_number(), previous=lag("product"), next_ts=lead("ts")
    )
    previous_product = (
        F.when(F.col("place") == 1, "none")
        .otherwise(F.col("previous"))
        .alias("previous_product")
    )
    lookahead_df = with_value_at_offset(
        order_history.rows,
        ["user_id"],
        "place",
        F.col("amount"),
        F.col("seq"),
        "ahead_seq",
    )
    return lookahead_df.select("seq", previous_product, "next_ts", "ahead_seq")


def user_order_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders per user: ordered product list, first and last product, counts per currency, largest order."""
    orders = read_table(spark, data_dir, "shop_orders").where(all_not_null("user_id"))
    user_keys = ["user_id"]
    user_stats = orders.groupBy(*user_keys).agg(
        first_non_null("product", "seq").alias("first_product"),
        last_non_null("product", "seq").alias("last_product"),
        arg_max("seq", "amount", "seq").alias("largest_seq"),
    )
    summary_df = user_stats.join(
        collect_value_counts(orders, user_keys, "currency", "currencies"), user_keys
    ).join(
        concat_ordered_by_key(orders, user_keys, ["seq"], "product", "product_list"),
        user_keys,
        "left",
    )
    formatted_counts = F.transform(
        F.map_entries("currencies"),
        lambda entry: F.format_string("%s=%d", entry["key"], entry["value"]),
    )
    currency_counts = F.array_join(formatted_counts, ";").alias("currency_counts")
    return summary_df.select(
        *user_keys,
        "product_list",
        "first_product",
        "last_product",
        currency_counts,
        "largest_seq",
    )


def hourly_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly time series of orders for every channel and currency, filling missing hours with zeros."""
    orders = read_table(spark, data_dir, "shop_orders").where(all_not_null("ts"))
    epoch_hour = floor_div(epoch_ms("ts"), HOUR).alias("hour")
    hourly_totals = orders.groupBy(epoch_hour, "channel", "currency").agg(
        F.count("*").alias("order_count"), sum_or_zero("amount").alias("total_amount")
    )
    hourly_snapshot, hour_bounds = SnapshotStore().save(
        hourly_totals, first=F.min("hour"), last=F.max("hour")
    )
    series_keys_df = (
        hourly_snapshot.select("currency")
        .where(all_not_null("currency"))
        .distinct()
        .withColumn("channel", F.explode(F.lit(list(CHANNELS))))
    )
    time_spine = explode_range(
        series_keys_df, F.lit(hour_bounds["first"]), F.lit(hour_bounds["last"]), "hour"
    )
    joined_df = time_spine.join(
        hourly_snapshot, ["hour", "channel", "currency"], "left"
    )
    filled_df = joined_df.fillna(0, ["order_count", "total_amount"])
    return filled_df.select(
        from_epoch_ms(F.col("hour") * HOUR).alias("hour_start"),
        *filled_df.drop("hour").columns,
    )


def product_text_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each order's product name and derive labels, an offer flag and hashes from it."""
    orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "trimmed", F.trim("product")
    )
    product_name = F.col("trimmed")
    return orders.select(
        "seq",
        product_name,
        upper_case(product_name).alias("upper_name"),
        F.char_length(product_name).alias("char_count"),
        F.concat("channel", F.lit(":"), F.substring(product_name, 1, 3)).alias(
            "short_label"
        ),
        product_name.contains("%_").alias("is_offer"),
        F.md5(product_name).alias("md5_hex"),
        F.sha1(product_name).alias("sha1_hex"),
        F.sha2(product_name, 256).alias("sha256_hex"),
        F.sha2(product_name, 512).alias("sha512_hex"),
    )


def rate_period_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders placed during each exchange rate's validity period, in total and in the rate's currency.

    The ratio shows whether customers switch currencies as rates change. Orders are pre-aggregated by interval
    between rate changes, so each order joins to one interval regardless of the number of currencies.
    """
    rates = read_table(spark, data_dir, "rates_history").toDF(
        "rate_seq", "rate_currency", "rate", "valid_from"
    )
    rate_changes = rates.select("rate_seq", F.col("valid_from").alias("span"))
    intervals = with_validity_period(
        rate_changes, AsOfJoinSpec([], "ts", "span", "rate_seq")
    )
    orders = (
        read_table(spark, data_dir, "shop_orders")
        .where(all_not_null("ts"))
        .select("ts", "currency")
    )
    interval_counts = materialize(
        join_valid_versions(orders, materialize(intervals), "ts")
        .groupBy("span", "currency")
        .count()
    )

    rate_periods = materialize(
        with_validity_period(
            rates, AsOfJoinSpec(["rate_currency"], "span", "valid_from", "rate_seq")
        )
    )
    own_currency_count = F.when(
        F.col("currency") == F.col("rate_currency"), F.col("count")
    )
    per_rate = join_valid_versions(interval_counts, rate_periods, "span").groupBy(
        "rate_seq", "rate_currency", "rate"
    )
    return per_rate.agg(
        F.sum("count").alias("order_count"),
        sum_or_zero(own_currency_count).alias("own_currency_count"),
    )
