"""Archives, sorted exports and samples of payments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.operators.ranking import descending_sort_key, with_row_index
from tidemill.operators.sampling import sample_fraction, sample_size
from tidemill.plans.sizing import get_shuffle_partitions
from tidemill.sources.formats import PARQUET
from tidemill.sources.tables import read_table
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun


def bucketed_stream_sink(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_file: int = 5_000_000,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Archive payments partitioned by arrival hour, and count the rows committed to each partition.

    The job stops halfway and restarts; matching row and distinct counts show that no duplicates were written.
    """
    run = StreamRun(spark, stream)
    payments = run.read(data_dir, "card_transactions")
    sink_format = PARQUET.with_options(maxRecordsPerFile=str(rows_per_file))
    for phase in run.with_restart(payments):
        bucketed_df = phase.stream(payments).rows.withColumn(
            "bucket_name", F.date_format("arrived_at", "yyyy-MM-dd--HH")
        )
        archive_df = phase.append(
            bucketed_df, sink_format, output, partition_by=["bucket_name"]
        )
    return archive_df.groupBy("bucket_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("seq").alias("distinct_seqs"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def sorted_indexed_export(
    spark: SparkSession,
    data_dir: str,
    *,
    files: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export payments sorted by account and descending amount, range-partitioned evenly on a consecutive row index.

    ``unique_id`` is cheaper to compute than ``row_index``: it is unique but not consecutive.
    """
    payments = read_table(spark, data_dir, "card_transactions")
    files = files or max(get_shuffle_partitions(spark), 2)
    sortable_df = payments.withColumn(
        "falling_amount", descending_sort_key(payments, "amount")
    )
    indexed_df = with_row_index(
        sortable_df, ["account_id", "falling_amount", "seq"], "row_index"
    ).drop("falling_amount")
    partition_id = (F.col("row_index") * files / max(payments.count(), 1)).cast("int")
    partitioned_df = indexed_df.repartitionById(
        files, partition_id
    ).sortWithinPartitions("row_index")
    exported_df = PARQUET.store(
        partitioned_df.withColumn("unique_id", F.monotonically_increasing_id()), output
    )
    return exported_df.select("seq", "account_id", "row_index", "unique_id")


def _union_samples(sample_fn: Callable[[bool], DataFrame]) -> DataFrame:
    without_replacement_df, with_replacement_df = (
        sample_fn(replace).select(
            F.lit(replace).alias("with_replacement"), "seq", "account_id", "copies"
        )
        for replace in (False, True)
    )
    return without_replacement_df.union(with_replacement_df)


def sample_by_fraction(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Draw two independent, reproducible samples of a fraction of the payments, without and with replacement."""
    payments = read_table(spark, data_dir, "card_transactions")
    return _union_samples(
        lambda replace: sample_fraction(
            payments, "seq", fraction, seed + replace, replace
        )
    )


def sample_by_size(
    spark: SparkSession, data_dir: str, *, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Draw two independent, reproducible samples of a fixed number of payments, without and with replacement."""
    payments = read_table(spark, data_dir, "card_transactions").select(
        "seq", "account_id"
    )
    return _union_samples(
        lambda replace: sample_size(payments, "seq", size, seed + replace, replace)
    )
