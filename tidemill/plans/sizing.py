"""Partition sizing and broadcast thresholds."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SLICE_ROWS = "spark.tidemill.minSliceRows"
MAX_BROADCAST_BYTES = "spark.tidemill.maxBroadcastBytes"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_SLICES_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly configured, otherwise the default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which splitting a group costs more than it saves."""
    return int(spark.conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of full slices per table. It depends on the cluster, not the data."""
    return _SLICES_PER_TASK * get_shuffle_partitions(spark)


def get_target_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key in a table of ``total_rows`` rows is considered hot and is split."""
    return max(get_min_slice_rows(spark), math.ceil(total_rows / get_max_slices(spark)))


def estimate_num_partitions(spark: SparkSession, total_rows: int) -> int:
    """Return a partition count that keeps the cluster busy without creating tiny tasks."""
    partitions_by_size = math.ceil(2 * total_rows / get_min_slice_rows(spark))
    return max(1, min(get_shuffle_partitions(spark), partitions_by_size))


def collect_bounded(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect a DataFrame known to have at most ``max_rows`` rows to the driver as an Arrow table.

    The limit is enforced, so a wrong assumption raises an error instead of exhausting driver memory.
    """
    # Arrow rejects a null struct whose fields are declared non-nullable.
    nullable_df = df.select(
        *[df[field.name].cast(field.dataType) for field in df.schema.toNullable()]
    )
    table = nullable_df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} rows with columns {df.columns}")
    return table


def materialize_on_driver(df: DataFrame, max_rows: int) -> DataFrame:
    """Eagerly evaluate a bounded DataFrame, so that downstream plans embed its rows instead of its lineage."""
    return df.sparkSession.createDataFrame(
        collect_bounded(df, max_rows), df.schema.toNullable()
    )


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the size of ``df`` as JSON and return whether it is within the broadcast threshold."""
    size_bytes = df.agg(
        F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
    ).first()[0]
    return (size_bytes or 0) <= get_max_broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a join input and add a broadcast hint if it is small enough; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_broadcast(df) else df


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer input files than cores. Use before expensive per-row work.

    A large table already has enough files and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def repartition_if_few_partitions(df: DataFrame) -> DataFrame:
    """Like ``repartition_if_few_files``, but counts partitions, since a micro-batch's input files are unknown."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
