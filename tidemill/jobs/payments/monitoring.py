"""Streaming jobs that monitor individual payments as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import any_of, all_not_null, make_struct, explode_when
from tidemill.functions.temporal import MINUTE, epoch_ms
from tidemill.operators.folds import MAX, MIN
from tidemill.operators.ordered import lag, running_agg
from tidemill.operators.ranking import descending_sort_key, top_n_rows
from tidemill.sources.tables import read_table_stream
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.ordered import with_stateful_window_functions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.updating import deduplicate_keep_first

TINY_AMOUNT = 1.00
LARGE_AMOUNT = 500.00


def fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Alert on a large payment that directly follows a tiny one on the same account within a minute.

    This detects card testing, where a stolen card is first tried with a tiny payment. Payments are processed
    in arrival order, and any intervening payment resets the pattern.
    """
    run = StreamRun(spark, stream)
    payments = run.read(data_dir, "card_transactions").where(
        all_not_null("account_id", "ts", "amount")
    )

    def detect_fraud(batch: MicroBatch) -> DataFrame:
        tiny_payment = F.when(F.col("amount") < TINY_AMOUNT, F.struct("seq", "ts"))
        lagged_df = with_stateful_window_functions(
            batch, batch.rows(), ["account_id"], ["seq"], {"tiny": lag(tiny_payment)}
        )
        is_fraud = (F.col("amount") > LARGE_AMOUNT) & (
            epoch_ms("ts") - epoch_ms("tiny.ts") < MINUTE
        )
        return lagged_df.where(is_fraud).select(
            "seq", "account_id", "ts", "amount", F.col("tiny.seq").alias("small_seq")
        )

    return run.append_each(
        run.stream(payments.drop("arrived_at")),
        detect_fraud,
        run.sink("alerts", path=output),
    )


def rolling_extremes(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Annotate each payment with its account's running maximum and minimum amounts and their sequence numbers.

    Ties resolve to the earliest payment for the maximum and to the latest for the minimum.
    """
    run = StreamRun(spark, stream)
    payments = run.read(data_dir, "card_transactions").where(
        all_not_null("account_id", "amount")
    )
    sort_key = make_struct(amount=F.col("amount"), inverted_seq=F.bitwise_not("seq"))
    running_aggs = {
        "largest": running_agg(MAX, sort_key),
        "smallest": running_agg(MIN, sort_key),
        "first_seq": running_agg(MIN, "seq"),
    }

    def add_running_extremes(batch: MicroBatch) -> DataFrame:
        return with_stateful_window_functions(
            batch, batch.rows(), ["account_id"], ["seq"], running_aggs
        ).select(
            "seq",
            "account_id",
            F.col("largest.amount").alias("max_amount"),
            F.bitwise_not("largest.inverted_seq").alias("max_seq"),
            F.col("smallest.amount").alias("min_amount"),
            F.bitwise_not("smallest.inverted_seq").alias("min_seq"),
            "first_seq",
        )

    return run.append_each(
        run.stream(payments.select("seq", "account_id", "amount")), add_running_extremes
    )


def drop_resent_transactions(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Deduplicate payments, keeping the first arrival regardless of how late a duplicate arrives.

    The deduplication key is account, timestamp and amount, compared with null-safe equality.
    """
    run = StreamRun(spark, stream)
    payments = run.stream(run.read(data_dir, "card_transactions"))
    return deduplicate_keep_first(
        run, payments.rows, ["account_id", "ts", "amount"], "seq"
    )


def transaction_side_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Route payments to the ``large``, ``refund``, ``delayed``, ``invalid`` and ``main`` output partitions.

    A valid payment is written to every partition it matches. All partitions are committed together in one pass.
    """
    is_valid = all_not_null("account_id", "ts", "amount")
    side_output_conditions = {
        "large": F.col("amount") > LARGE_AMOUNT,
        "refund": F.col("amount") < 0,
        "delayed": epoch_ms("arrived_at") - epoch_ms("ts") > MINUTE,
    }
    routes = {
        name: is_valid & condition for name, condition in side_output_conditions.items()
    }
    routes |= {
        "main": is_valid & ~any_of(side_output_conditions.values()),
        "invalid": ~is_valid,
    }
    output_tags = explode_when(
        *[
            (condition, make_struct(output_name=F.lit(name)))
            for name, condition in routes.items()
        ]
    )
    routed_df = read_table_stream(spark, data_dir, "card_transactions").select(
        "*", output_tags
    )
    committed_df = StreamRun(spark, stream).append(
        routed_df, path=output, partition_by=["output_name"]
    )
    return committed_df.select("output_name", "seq", "account_id")


def largest_transactions_page(
    spark: SparkSession,
    data_dir: str,
    *,
    skip: int = 100,
    page_size: int = 100,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Maintain one page of payments ranked by descending amount, with ties broken by earliest arrival.

    A payment ranked past the end of the page can never re-enter it, so only the top ``skip + page_size`` rows
    are kept in state.
    """
    run = StreamRun(spark, stream, RowOrdering.NONE)
    payments = run.read(data_dir, "card_transactions").where(all_not_null("amount"))

    def update_page(batch: MicroBatch) -> None:
        candidates = batch.with_state("leaders", batch.rows())
        sort_keys = [descending_sort_key(candidates, "amount"), F.col("seq")]
        batch.save(
            "leaders", top_n_rows(candidates, sort_keys, skip + page_size, "place_no")
        )

    run.process(run.stream(payments.select("seq", "account_id", "amount")), update_page)
    return (
        run.table("leaders")
        .where(F.col("place_no") > skip)
        .select("place_no", "seq", "account_id", "amount")
    )
