"""Audit exactly-once delivery of readings using each car's sequence number."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import or_zero
from tidemill.operators.ordered import lag, row_number
from tidemill.plans.sizing import get_shuffle_partitions
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.ordered import with_stateful_window_functions
from tidemill.streaming.run import StreamRun


def find_gaps(batch: MicroBatch, count_audited: bool = False) -> DataFrame:
    """Return readings whose ``reading_no`` is not the car's previous number plus one (or 1 for its first reading).

    With ``count_audited``, the ``cars`` state table also tracks a reading count per car. The count starts
    from 0 for state saved without that field.
    """
    window_functions = {"previous_no": lag("reading_no")} | (
        {"audited": row_number()} if count_audited else {}
    )
    windowed_df = with_stateful_window_functions(
        batch, batch.rows(), ["car_id"], ["seq"], window_functions, "cars"
    )
    readings_with_previous = windowed_df.withColumn(
        "previous_no", or_zero("previous_no")
    )
    delta = F.col("reading_no").cast("decimal(20,0)") - F.col("previous_no")
    return readings_with_previous.where(delta != 1).select(
        "seq", "car_id", "previous_no", "reading_no", (delta > 1).alias("skipped_ahead")
    )


def sequence_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Alert on missing, duplicate and out-of-order readings across a job upgrade.

    The job stops halfway and restarts from its saved state with twice the parallelism and an additional
    state field. The restart neither adds nor drops alerts.
    """
    run = StreamRun(spark, stream)
    readings = run.read(data_dir, "car_readings").select("seq", "car_id", "reading_no")
    initial_run, resumed_run = run.with_restart(readings)
    initial_run.append_each(
        initial_run.stream(readings), find_gaps, initial_run.sink(path=output)
    )

    doubled_parallelism = 2 * (
        resumed_run.options.parallelism or get_shuffle_partitions(spark)
    )
    upgraded_run = StreamRun(
        spark, replace(resumed_run.options, parallelism=doubled_parallelism)
    )
    find_gaps_and_count = partial(find_gaps, count_audited=True)
    return upgraded_run.append_each(
        upgraded_run.stream(readings),
        find_gaps_and_count,
        upgraded_run.sink(path=output),
    )
