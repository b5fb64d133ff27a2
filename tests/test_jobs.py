"""Compare every deterministic job with its reference SQL or brute-force implementation.

Each job runs on the sample tables, and on the edge-case tables with hot keys split. On the edge-case tables, streaming
jobs are replayed with a watermark, stopped partway and resumed. They are also tested on tables that receive
out-of-order rows between two runs. Jobs on such small tables spend most of their time waiting, so they are submitted
to a thread pool ahead of their tests.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import JOB_SQL, assert_same_rows, expected_rows, get_data_dir
from tidemill.cli import find_jobs
from tidemill.functions.temporal import HOUR, MINUTE, SECOND
from tidemill.plans.sizing import MIN_SLICE_ROWS
from tidemill.streaming.options import LateRowsError, StreamOptions

ALL_JOBS = find_jobs()
JOBS_WITH_REFERENCE = [
    name for name in ALL_JOBS if name in JOB_SQL or hasattr(brute_force, name)
]
STREAMING_JOBS = [
    name
    for name in JOBS_WITH_REFERENCE
    if "stream" in inspect.signature(ALL_JOBS[name]).parameters
]
RESUME_SEQ = 2**40 + 50_000
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 58)

# Maximum out-of-orderness of the edge-case rows that a job reads.
WATERMARK_DELAY_MS = 80 * MINUTE
WATERMARK_DELAY_OVERRIDES_MS = {
    "daily_event_activity": 8 * HOUR,
    "sustained_speeding_alerts": 8 * SECOND,
    "window_median_evictors": 8 * SECOND,
}

STREAMED_TABLES = "card_transactions account_changes shop_orders site_events car_readings topic_records file_lines".split()
STREAMED_TABLES += ["rates_history", "feature_points", "documents", "events"]
ORDER_SENSITIVE_JOBS = """
    account_changelog account_upsert_table bucketed_stream_sink count_windows database_sync drop_resent_transactions
    fraud_alerts incremental_regression json_log_normalize late_session_revisions late_spend_audit marker_watermarks
    order_window_report retracting_tier_totals rolling_extremes rolling_word_totals sequence_gap_alerts
    state_machine_alerts stream_repeat_orders top_speed_windows
""".split()
# These jobs snapshot a lookup table, model, seeds or offsets on their first run, so results depend on its timing.
STARTUP_SNAPSHOT_JOBS = [
    "account_lookup_enrich",
    "feature_scaler",
    "state_bootstrap_and_read",
    "topic_start_positions",
]


def expected(name, data_dir):
    return (
        expected_rows(name, data_dir)
        if name in JOB_SQL
        else getattr(brute_force, name)(data_dir)
    )


def on_sample(spark, name, awkward, folder):
    return ALL_JOBS[name](spark, get_data_dir("sf0.001")).toArrow(), get_data_dir(
        "sf0.001"
    )


def sliced_and_resumed(spark, name, awkward, folder):
    spark.conf.set(MIN_SLICE_ROWS, 40)
    if name not in STREAMING_JOBS:
        return ALL_JOBS[name](spark, awkward).toArrow(), awkward
    delay_ms = WATERMARK_DELAY_OVERRIDES_MS.get(name, WATERMARK_DELAY_MS)
    ALL_JOBS[name](
        spark,
        awkward,
        stream=StreamOptions(
            str(folder), until=RESUME_SEQ, batches=1, max_delay_ms=delay_ms
        ),
    )
    return (
        ALL_JOBS[name](
            spark, awkward, stream=StreamOptions(str(folder), max_delay_ms=delay_ms)
        ).toArrow(),
        awkward,
    )


def grown_out_of_order(spark, name, awkward, folder):
    """Run the job twice, appending out-of-order rows to its input tables between the runs.

    The second run receives the later half of the rows plus some earlier ones, a few with pre-epoch (1969) timestamps.
    """
    for part, is_final in (("early", False), ("late", True)):
        for table_name in STREAMED_TABLES:
            table = pq.read_table(Path(awkward, f"{table_name}.parquet"))
            table = table.sort_by(table.column_names[0])
            for time_col in {"ts", "appended_at"} & set(table.column_names):
                timestamps = [
                    PRE_EPOCH_TIME if i % 40 == 0 else ts
                    for i, ts in enumerate(table[time_col].to_pylist())
                ]
                table = table.set_column(
                    table.column_names.index(time_col),
                    time_col,
                    pa.array(timestamps, table[time_col].type),
                )
            (folder / f"{table_name}.parquet").mkdir(exist_ok=True)
            mask = [
                (i % 5 == 0 or 2 * i > len(table)) == is_final
                for i in range(len(table))
            ]
            pq.write_table(
                table.filter(mask), folder / f"{table_name}.parquet" / f"{part}.parquet"
            )
        result_df = ALL_JOBS[name](
            spark,
            str(folder),
            stream=StreamOptions(str(folder / "job"), final=is_final),
        )
    return result_df.toArrow(), str(folder)


CASES = [
    (run, name)
    for run in (on_sample, sliced_and_resumed)
    for name in JOBS_WITH_REFERENCE
]
CASES += [
    (grown_out_of_order, name)
    for name in STREAMING_JOBS
    if name not in STARTUP_SNAPSHOT_JOBS
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, tmp_path_factory):
    """Map each selected test case to a future that returns the job's result and its input data directory."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (run, name): pool.submit(
            run, spark.newSession(), name, awkward, tmp_path_factory.mktemp(name)
        )
        for run, name in ((case["run"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("run", "name"), CASES)
def test_job_returns_expected_rows(outcomes, run, name):
    if run is grown_out_of_order and name in ORDER_SENSITIVE_JOBS:
        with pytest.raises(LateRowsError, match="arrived before"):
            outcomes[run, name].result()
    else:
        result, data_dir = outcomes[run, name].result()
        assert_same_rows(result, expected(name, data_dir))
