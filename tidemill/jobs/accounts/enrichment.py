"""Jobs that join payments with account data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import all_not_null
from tidemill.operators.joins import AsOfJoinSpec
from tidemill.operators.ranking import last_per_key
from tidemill.plans.lineage import materialize
from tidemill.sources.tables import read_table, read_table_stream
from tidemill.streaming.joins import temporal_join
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import RowOrdering, StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.source import Source


def latest_account_join(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Join each payment to the latest version of its account as of the payment's arrival time.

    Payments are dropped if the account did not yet exist or had been deleted at that time.
    """
    run = StreamRun(spark, stream, RowOrdering.EVENT_TIME)
    payments = run.read(data_dir, "card_transactions").select(
        "seq", "account_id", "arrived_at"
    )
    changes = run.read(data_dir, "account_changes").select(
        F.col("seq").alias("change_seq"),
        "account_id",
        "changed_at",
        "is_upsert",
        "tier",
        "credit_limit",
    )

    def join_batch(batch: MicroBatch) -> DataFrame:
        as_of_spec = AsOfJoinSpec(
            ["account_id"], "arrived_at", "changed_at", "change_seq"
        )
        joined_df = temporal_join(
            batch, batch.rows("payments"), batch.rows("changes"), as_of_spec
        )
        return joined_df.where("is_upsert").select(
            "seq", "account_id", "change_seq", "tier", "credit_limit"
        )

    sources = {
        "payments": run.stream(payments, "payments").with_event_time("arrived_at"),
        "changes": run.stream(changes, "changes", arrival="change_seq").with_event_time(
            "changed_at"
        ),
    }
    return run.append_each(sources, join_batch)


def account_lookup_enrich(
    spark: SparkSession, data_dir: str, *, stream: StreamOptions | None = None
) -> DataFrame:
    """Enrich a payment stream from a stored lookup table of active accounts, keeping unmatched payments.

    The join is planned per batch from the table's actual size: a broadcast join while it is small,
    otherwise a shuffle join that splits skewed account keys.
    """
    run = StreamRun(spark, stream)
    changes = read_table(spark, data_dir, "account_changes").select(
        "seq", "account_id", "is_upsert", "tier", "address.city"
    )
    accounts = (
        last_per_key(changes, ["account_id"], ["seq"]).where("is_upsert").drop("seq")
    )
    lookup_path = run.folder / "accounts"
    lookup_path.publish(lambda path: accounts.write.parquet(path.uri))

    def enrich_batch(batch: MicroBatch) -> DataFrame:
        joined_df = batch.rows().join(
            batch.spark.read.schema(accounts.schema).parquet(lookup_path.uri),
            "account_id",
            "left",
        )
        return joined_df.select(
            "seq",
            "account_id",
            all_not_null("is_upsert").alias("is_known"),
            "tier",
            "city",
        )

    payments = read_table_stream(spark, data_dir, "card_transactions").select(
        "seq", "account_id"
    )
    return run.append_each(Source(payments), enrich_batch)


def account_cogroup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's payments with its changes, counting payments outside the account's lifetime.

    Accounts present in only one input are included. Changes are pre-aggregated to one row per account,
    so no task has to collect all of an account's payments and changes.
    """
    is_upsert = F.col("is_upsert")
    changed_at = F.col("changed_at")
    account_lifetimes = materialize(
        read_table(spark, data_dir, "account_changes")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("change_count"),
            F.min(F.when(is_upsert, changed_at)).alias("opened_at"),
            F.max_by(F.when(~is_upsert, changed_at), "seq").alias("closed_at"),
        )
    )
    payments = read_table(spark, data_dir, "card_transactions").where(
        all_not_null("account_id")
    )
    payment_time = F.col("ts")
    is_outside_lifetime = all_not_null(payment_time) & (
        F.col("opened_at").isNull()
        | (payment_time < F.col("opened_at"))
        | (payment_time > F.col("closed_at"))
    )
    payment_counts = (
        payments.join(account_lifetimes, "account_id", "left")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("transaction_count"),
            F.count_if(is_outside_lifetime).alias("outside_count"),
        )
    )
    audit_df = payment_counts.join(account_lifetimes, "account_id", "full").fillna(
        0, ["transaction_count", "change_count", "outside_count"]
    )
    return audit_df.select(
        "account_id",
        "transaction_count",
        "change_count",
        "opened_at",
        "closed_at",
        "outside_count",
    )
