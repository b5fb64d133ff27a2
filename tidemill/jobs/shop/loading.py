"""Order load jobs: run metadata, load audits and partition overwrites."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.aggregates import checksum
from tidemill.functions.columns import is_true, sum_or_zero
from tidemill.functions.numbers import seeded_integer, seeded_uniform
from tidemill.operators.changelog import compute_changelog
from tidemill.sources.formats import JSON_LINES, PARQUET
from tidemill.sources.partitioned import DEFAULT_PARTITION, PartitionedTable
from tidemill.sources.tables import read_table
from tidemill.storage import resolve_output_path

_log = logging.getLogger(__name__)


def order_run_stamps(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Generate a UUID, two seeded random numbers and a load timestamp for each order."""
    return read_table(spark, data_dir, "shop_orders").select(
        "seq",
        F.expr("uuid()").alias("row_uuid"),
        seeded_uniform(seed, "seq").alias("random_share"),
        seeded_integer(seed + 1, 10, "seq").cast("int").alias("random_bucket"),
        F.localtimestamp().alias("loaded_at"),
    )


def audit_by_amount(orders: DataFrame) -> DataFrame:
    """Return an exact histogram of amounts, with checksums independent of row order and file layout."""
    return orders.groupBy("amount").agg(
        F.count("*").alias("row_count"),
        F.count_if(~is_true(F.col("product") != "")).alias("missing_products"),
        checksum("channel", "product", "currency").alias("checksum"),
    )


def order_load_audit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Copy the orders, validate the copy against the source, and return its histogram and checksums.

    Writes ``copy``, ``audit``, ``rows_per_file`` and ``metrics.json`` (observed during the write) to the
    output directory. Raises ``RuntimeError`` if the copy differs from the source.
    """
    orders = read_table(spark, data_dir, "shop_orders")
    output_dir = resolve_output_path(spark, output)
    observation = Observation()
    metrics = {
        "rows": F.count("*"),
        "min_amount": F.min("amount"),
        "max_amount": F.max("amount"),
        "mean_amount": F.avg("amount"),
    }
    observed = orders.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    copy = PARQUET.store(observed, (output_dir / "copy").uri)
    _log.info("copied orders to %s: %s", output_dir.uri, observation.get)
    (output_dir / "metrics.json").write_text(json.dumps(observation.get))
    JSON_LINES.write(
        copy.groupBy("_metadata.file_name").count(), (output_dir / "rows_per_file").uri
    )

    audit = PARQUET.store(audit_by_amount(copy), (output_dir / "audit").uri)
    if not compute_changelog(audit_by_amount(orders), audit).isEmpty():
        raise RuntimeError(f"the copy under {output_dir.uri} differs from its source")
    return audit


def partitioned_overwrite(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load orders partitioned by day and currency, overwrite some partitions, and return per-partition totals.

    The latest day gets a dynamic overwrite with its web orders of ``amount > 2``, replacing only the currencies
    they contain. The default partition (null timestamps) gets a static overwrite with its store orders.
    """
    orders = read_table(spark, data_dir, "shop_orders").withColumn(
        "order_day", F.date_format("ts", "yyyy-MM-dd")
    )
    table = PartitionedTable.create(
        orders, resolve_output_path(spark, output), ["order_day", "currency"]
    )
    channel = F.col("channel")
    last_day = orders.agg(F.to_date(F.max("ts"))).scalar()
    table.overwrite_touched(
        orders.where(
            (channel == "web") & (F.col("amount") > 2) & (F.to_date("ts") == last_day)
        )
    )
    table.overwrite_named(
        DEFAULT_PARTITION, orders.where((channel == "store") & F.col("ts").isNull())
    )
    return (
        table.read()
        .groupBy("order_day", "currency")
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )
