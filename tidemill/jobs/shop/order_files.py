"""Jobs that ingest orders from daily CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.columns import indicator, all_not_null
from tidemill.functions.temporal import SECOND, window_last_ms, window_start
from tidemill.operators.folds import SUM
from tidemill.plans.lineage import materialize
from tidemill.plans.sizing import repartition_if_few_files
from tidemill.sources.formats import PARQUET
from tidemill.sources.lines import (
    matches_glob,
    parse_csv_lines,
    read_loaded_lines,
    read_numbered_lines,
)
from tidemill.streaming.microbatch import MicroBatch
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun
from tidemill.streaming.windows import PerRowWatermarks, aggregate_windows

ORDER_SCHEMA = "user_id int, product string, amount int, ts timestamp_ntz not null"


def order_csv_import(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    include: Sequence[str] = ("orders/**",),
    exclude: Sequence[str] = ("**.tmp",),
    output: str | None = None,
    rejects: str | None = None,
) -> DataFrame:
    """Load order files into a typed table and quarantine malformed lines with their path and line number.

    Reads from the ``landing`` directory if given, otherwise from ``file_lines``. Headers, empty lines and
    comments are skipped. Returns one row per remaining line, with an ``accepted`` flag.
    """
    if landing:
        lines = read_numbered_lines(spark, landing, include, exclude)
    else:
        lines = repartition_if_few_files(
            read_loaded_lines(spark, data_dir, include, exclude)
        )
    text = F.col("line_text")
    records = lines.where(
        (F.col("line_no") != 1) & (text != "") & ~text.startswith("#")
    )
    typed = parse_csv_lines(records, ORDER_SCHEMA, "order")
    parsed = materialize(
        typed.withColumn("line_text", F.when(~all_not_null("order"), text))
    )

    accepted = PARQUET.store(
        parsed.where(all_not_null("order")).select("seq", "order.*"), output
    )
    rejected = PARQUET.store(
        parsed.where(~all_not_null("order")).drop("order"), rejects
    )
    loaded = accepted.select(
        "seq", F.lit(True).alias("accepted"), *accepted.drop("seq").columns
    )
    return loaded.unionByName(
        rejected.select("seq", F.lit(False).alias("accepted")), allowMissingColumns=True
    )


def order_window_report(
    spark: SparkSession,
    data_dir: str,
    *,
    window_ms: int = 5 * SECOND,
    delay_ms: int = 3 * SECOND,
    output: str | None = None,
    stream: StreamOptions | None = None,
) -> DataFrame:
    """Stream the order files and report order count, total amount and distinct products per event-time window.

    The watermark delay is ``delay_ms``, and each window is appended once, when it closes. Late rows and
    malformed lines are dropped.
    """
    run = StreamRun(spark, stream)
    lines = (
        run.read(data_dir, "file_lines")
        .where(matches_glob("file_path", "orders/**.csv"))
        .select("seq", "line_text")
    )
    window_end = window_last_ms("window_start", window_ms)

    def build_report(batch: MicroBatch) -> DataFrame:
        parsed = parse_csv_lines(batch.rows(), ORDER_SCHEMA, "order")
        orders = batch.cache(
            parsed.where(all_not_null("order")).select("seq", "order.*").drop("user_id")
        )
        watermarks = PerRowWatermarks.assign(batch, orders, "ts", "seq", delay_ms)
        windowed = watermarks.rows.withColumns(
            {
                "window_start": window_start("ts", window_ms),
                "orders": indicator(),
                "amount": F.col("amount").cast("long"),
            }
        )
        on_time = windowed.where(~watermarks.missed(window_end))
        aggs = {"orders": SUM, "amount": SUM}
        product_windows = aggregate_windows(
            batch,
            on_time,
            ["window_start", "product"],
            aggs,
            watermarks.reached(window_end),
        )
        return product_windows.closed.groupBy("window_start").agg(
            F.sum("orders").alias("order_num"),
            F.sum("amount").alias("total_amount"),
            F.count("product").alias("unique_products"),
        )

    return run.append_each(
        run.stream(lines, wide=True), build_report, run.sink(path=output)
    )
