"""Batch analytics over the full payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator, or_zero, all_not_null
from tidemill.functions.numbers import round_to_cents
from tidemill.functions.temporal import HOUR, MINUTE, SECOND
from tidemill.jobs.payments.monitoring import LARGE_AMOUNT
from tidemill.operators.folds import SUM
from tidemill.operators.frames import TimeFrame, with_frame_totals
from tidemill.operators.ordered import (
    OrderedRows,
    preceding_agg,
    lag,
    lead,
    partition_agg,
)
from tidemill.patterns.events import EventSequence
from tidemill.patterns.runs import find_increasing_runs
from tidemill.sources.tables import read_table


def account_window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-account window sums for each payment: total, running, remaining and sliding.

    ``running_total`` includes payments with the same timestamp. ``nearby`` covers two preceding rows to one
    following row, and ``around_hour`` covers one hour before to ten minutes after.
    """
    payments = read_table(spark, data_dir, "card_transactions").where(
        all_not_null("account_id", "ts", "amount")
    )
    amounts_df = payments.select(
        "seq", "account_id", "ts", round_to_cents("amount").alias("cents")
    )
    offset_functions = {
        "two_back": lag("cents", 2),
        "one_back": lag("cents"),
        "one_ahead": lead("cents"),
    }
    ordered_rows = OrderedRows.by(amounts_df, ["account_id"], ["ts", "seq"])
    windowed_rows = ordered_rows.add(
        total=partition_agg(SUM, "cents"),
        spent=preceding_agg(SUM, "cents"),
        **offset_functions,
    )
    frames = {
        "so_far": TimeFrame("cents", None, 0),
        "around": TimeFrame("cents", -HOUR, 10 * MINUTE),
    }
    window_sums = {
        "account_total": F.col("total"),
        "running_total": F.col("so_far"),
        "remaining": F.col("total") - or_zero("spent"),
        "nearby": sum(map(or_zero, offset_functions), F.col("cents")),
        "around_hour": F.col("around"),
    }
    return with_frame_totals(windowed_rows, frames).select(
        "seq",
        *[
            total.cast("decimal(38,2)").alias(name)
            for name, total in window_sums.items()
        ],
    )


def rising_spend_streaks(
    spark: SparkSession, data_dir: str, *, min_length: int = 4
) -> DataFrame:
    """Find streaks of strictly increasing payment amounts for each account."""
    payments = read_table(spark, data_dir, "card_transactions").where(
        all_not_null("account_id", "ts", "amount")
    )
    streaks = find_increasing_runs(
        EventSequence(payments, ["account_id"], "ts", "seq"), "amount"
    )
    return streaks.where(F.col("length") >= min_length).select(
        F.col("first.seq").alias("first_seq"),
        F.col("last.seq").alias("last_seq"),
        "account_id",
        F.col("length").cast("int").alias("streak_length"),
        (F.col("last.amount") - F.col("first.amount")).alias("rise"),
    )


def transactions_near_errors(
    spark: SparkSession, data_dir: str, *, reach_ms: int = 10 * SECOND
) -> DataFrame:
    """Count all payments and large payments within ``reach_ms`` of each site error, matching on time only."""
    errors = (
        read_table(spark, data_dir, "site_events")
        .where(F.col("event_name") == "error")
        .select("seq", "ts")
    )
    payments = read_table(spark, data_dir, "card_transactions").select(
        "seq",
        "ts",
        indicator().alias("payments"),
        indicator(F.col("amount") > LARGE_AMOUNT).alias("large"),
    )
    events = payments.unionByName(errors, allowMissingColumns=True).where(
        all_not_null("ts")
    )
    frames = {
        "transaction_count": TimeFrame("payments", -reach_ms, reach_ms),
        "large_count": TimeFrame("large", -reach_ms, reach_ms),
    }
    counts_df = with_frame_totals(
        OrderedRows.by(events, [], ["ts", "seq"]),
        frames,
        wanted=F.col("payments").isNull(),
    )
    return counts_df.select(F.col("seq").alias("error_seq"), *frames)
