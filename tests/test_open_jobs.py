"""Property-based checks for jobs without a fixed expected result, and tests of job side outputs."""

from __future__ import annotations

import gzip
import itertools
import json
import math
import re
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests import brute_force
from tests.awkward_tables import write_table
from tests.support import (
    as_tuples,
    assert_same_rows,
    run_sql,
    read_table_rows,
    get_data_dir,
)
from tidemill.functions.temporal import HOUR
from tidemill.jobs.cars.delivery import sequence_gap_alerts
from tidemill.jobs.graphs.preparation import graph_import
from tidemill.jobs.graphs.synthetic import graph_generate_rmat, graph_generate_shapes
from tidemill.jobs.music.listening import music_top_songs
from tidemill.jobs.payments.exports import (
    bucketed_stream_sink,
    sample_by_fraction,
    sample_by_size,
    sorted_indexed_export,
)
from tidemill.jobs.payments.spending import approx_active_accounts, late_spend_audit
from tidemill.jobs.shop.loading import order_load_audit, order_run_stamps
from tidemill.jobs.shop.sales import hour_to_day_windows, stream_running_totals
from tidemill.jobs.texts.words import count_words_in_files
from tidemill.jobs.topics.app_logs import decode_json_messages
from tidemill.jobs.topics.binary_messages import avro_user_relay
from tidemill.jobs.topics.text_messages import grade_salary_window_join
from tidemill.jobs.visits.activity import late_session_revisions, wall_clock_windows
from tidemill.jobs.warehouse.lines import pricing_summary
from tidemill.operators.changelog import SIGN_COLUMN
from tidemill.operators.ranking import last_per_key
from tidemill.session import using_settings
from tidemill.streaming.options import StreamOptions
from tidemill.streaming.run import StreamRun


@pytest.fixture
def medium():
    return get_data_dir("sf0.01")


@pytest.fixture
def run(spark, tmp_path):
    return StreamRun(spark, StreamOptions(str(tmp_path / "job")))


def test_sample_by_fraction_has_expected_size_and_is_deterministic(spark, medium):
    account_counts = Counter(
        row["account_id"] for row in read_table_rows(medium, "card_transactions")
    )
    (top_account, top_count), samples = (
        account_counts.most_common(1)[0],
        sample_by_fraction(spark, medium).collect(),
    )
    for with_replacement in (False, True):
        sampled = [row for row in samples if row.with_replacement == with_replacement]
        for rows, size in (
            (sampled, account_counts.total()),
            ([row for row in sampled if row.account_id == top_account], top_count),
        ):
            assert abs(sum(row.copies for row in rows) - 0.1 * size) <= 5 * math.sqrt(
                0.1 * size
            )
        assert (max(row.copies for row in sampled) > 1) == with_replacement
    assert_same_rows(sample_by_fraction(spark, medium), samples)


def test_sample_by_size_is_exact_and_uniform(spark, medium):
    seqs = sorted(row["seq"] for row in read_table_rows(medium, "card_transactions"))
    samples = sample_by_size(spark, medium).collect()
    for with_replacement in (False, True):
        copies = {
            row.seq: row.copies
            for row in samples
            if row.with_replacement == with_replacement
        }
        assert sum(copies.values()) == 1000
        assert (len(copies) < 1000) == with_replacement
        assert 420 <= sum(copies.get(seq, 0) for seq in seqs[: len(seqs) // 2]) <= 580


def test_sample_size_larger_than_table(spark, awkward):
    totals_df = sample_by_size(spark, awkward).groupBy("with_replacement").sum("copies")
    assert_same_rows(
        totals_df,
        [(False, len(read_table_rows(awkward, "card_transactions"))), (True, 1000)],
    )


def test_export_is_indexed_and_range_partitioned(spark, awkward, tmp_path, tiny_slices):
    exported_df = sorted_indexed_export(
        spark, awkward, files=3, output=str(tmp_path / "out")
    )
    order_by = "account_id NULLS FIRST, amount DESC NULLS LAST, seq"
    query = f"SELECT seq, account_id, row_number() OVER (ORDER BY {order_by}) - 1 AS row_index FROM card_transactions"
    assert_same_rows(exported_df.drop("unique_id"), run_sql(awkward, query))
    parts = [pq.read_table(file) for file in sorted((tmp_path / "out").glob("part-*"))]
    assert len(parts) == 3
    assert [index for part in parts for index in part["row_index"].to_pylist()] == list(
        range(exported_df.count())
    )
    assert exported_df.select("unique_id").distinct().count() == exported_df.count()


def test_approx_active_accounts_is_within_tolerance(spark, medium):
    query = "SELECT ts::DATE, count(*), count(DISTINCT account_id) FROM card_transactions WHERE ts NOTNULL GROUP BY 1"
    exact_rows = sorted(as_tuples(run_sql(medium, query)))
    approx_rows = sorted(as_tuples(approx_active_accounts(spark, medium)))
    for (*expected_fields, exact_count), (*actual_fields, approx_count) in zip(
        exact_rows, approx_rows, strict=True
    ):
        assert actual_fields == expected_fields
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_run_stamps_have_unique_uuids_uniform_randoms_and_current_timestamp(
    spark, medium
):
    rows = order_run_stamps(spark, medium).collect()
    count = len(rows)
    assert (
        len({row.row_uuid for row in rows})
        == count
        == len(read_table_rows(medium, "shop_orders"))
    )
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", row.row_uuid)
        for row in rows
    )
    assert abs(sum(row.random_share for row in rows) / count - 0.5) <= 1.5 / math.sqrt(
        count
    )
    bucket_counts = Counter(row.random_bucket for row in rows)
    assert all(
        abs(bucket_counts[bucket] - count / 10) <= 1.5 * math.sqrt(count)
        for bucket in range(10)
    )
    (loaded_at,) = {row.loaded_at for row in rows}
    assert abs(loaded_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_wall_clock_windows_count_every_event_once(spark, awkward, run):
    windows_df = wall_clock_windows(spark, awkward, stream=run.options)
    event_counts = Counter(
        row["event_name"] for row in read_table_rows(awkward, "site_events")
    )
    assert_same_rows(
        windows_df.groupBy("event_name").sum("event_count"), event_counts.items()
    )
    assert run.sink("updates").read().select("batch_no").distinct().count() > 1


@pytest.mark.parametrize("count", [0, 1, 2, 5, 6, 17])
def test_generated_graph_shapes_match_definitions(spark, tmp_path, count):
    spark.range(count).toDF("vertex_id").write.parquet(
        str(tmp_path / "graph_vertices.parquet")
    )
    side = math.isqrt(count)
    edge_predicates = {
        "path": lambda a, b: b == a + 1,
        "cycle": lambda a, b: b == (a + 1) % count,
        "star": lambda a, b: a == 0,
        "singleton": lambda a, b: a % 2 == 0 and b == a + 1,
        "circulant": lambda a, b: any(b == (a + step) % count for step in (1, 2, 3)),
        "echo": lambda a, b: b == (a + count // 2) % count,
        "complete": lambda a, b: max(a, b) < side,
        "grid": lambda a, b: b < side**2
        and (b == a + side or (b == a + 1 and b % side != 0)),
        "hypercube": lambda a, b: max(a, b) < 2 ** int(math.log2(count))
        and (a ^ b).bit_count() == 1,
    }
    pairs = list(itertools.combinations(range(count), 2))
    expected = [
        (shape, a, b)
        for shape, is_edge in edge_predicates.items()
        for a, b in pairs
        if is_edge(a, b) or is_edge(b, a)
    ]
    assert_same_rows(graph_generate_shapes(spark, str(tmp_path)), expected)


def test_rmat_quadrant_frequencies_match_probabilities_at_every_bit(spark, medium):
    edges = sorted(as_tuples(graph_generate_rmat(spark, medium)))
    scale = math.ceil(math.log2(len(read_table_rows(medium, "graph_vertices"))))
    assert [edge_id for edge_id, _, _ in edges] == list(range(16 * 2**scale))
    assert all(
        0 <= vertex_id < 2**scale for _, *endpoints in edges for vertex_id in endpoints
    )
    for bit in range(scale):
        quadrant_counts = Counter(
            (src >> bit & 1, dst >> bit & 1) for _, src, dst in edges
        )
        for quadrant, probability in {
            (0, 0): 0.57,
            (0, 1): 0.19,
            (1, 0): 0.19,
            (1, 1): 0.05,
        }.items():
            assert abs(
                quadrant_counts[quadrant] / len(edges) - probability
            ) <= 2.5 / math.sqrt(len(edges))
    assert_same_rows(graph_generate_rmat(spark, medium), edges)


@pytest.mark.parametrize("stream", [None, StreamOptions()])
def test_word_count_reads_multiple_directories_recursively(spark, tmp_path, stream):
    (tmp_path / "a" / "deep").mkdir(parents=True)
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "deep" / "one.txt").write_text("To be,\r\nor NOT to_be naïve\n\n")
    (tmp_path / "b" / "two.txt.gz").write_bytes(gzip.compress(b"be 2"))
    count_words_in_files(
        spark,
        inputs=[str(tmp_path / "a"), str(tmp_path / "b")],
        output=str(tmp_path / "out"),
        stream=stream,
    )
    lines = [
        line
        for file in (tmp_path / "out").glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == [
        "2 1",
        "be 2",
        "na 1",
        "not 1",
        "or 1",
        "to 1",
        "to_be 1",
        "ve 1",
    ]


def test_avro_relay_preserves_payloads(spark, awkward, run):
    avro_user_relay(spark, awkward, stream=run.options)
    payloads = {
        row["seq"]: row["payload"] for row in read_table_rows(awkward, "topic_records")
    }
    assert_same_rows(
        run.sink("avro").read(),
        [(seq, payloads[seq]) for seq, *_ in brute_force.avro_user_relay(awkward)],
    )


def test_strict_decoding_fails_on_missing_field(spark, awkward):
    with pytest.raises(StreamingQueryException, match="a message lacks"):
        decode_json_messages(spark, awkward, strict=True)


def test_dropped_payments_are_written_to_side_output(spark, awkward, run):
    dropped_count = sum(
        row.dropped_count
        for row in late_spend_audit(spark, awkward, stream=run.options).collect()
    )
    assert run.sink("dropped").read().count() == dropped_count > 0


def test_latest_provisional_row_per_day_matches_final_result(spark, run):
    options = replace(run.options, batches=3, max_delay_ms=7 * HOUR)
    final_df = hour_to_day_windows(spark, get_data_dir("sf0.001"), stream=options)
    provisional_df = run.sink("provisional").read()
    assert provisional_df.count() > final_df.count()
    assert_same_rows(
        last_per_key(provisional_df, ["channel", "day_start"], ["batch_no"]).drop(
            "batch_no"
        ),
        final_df,
    )


def test_running_totals_are_written_in_order_when_hot_keys_are_sliced(
    spark, awkward, run, tmp_path, tiny_slices
):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        stream_running_totals(spark, awkward, stream=run.options)
    rows_per_product = Counter()
    for file in sorted((tmp_path / "job" / "output").glob("*/*/part-*")):
        for row in pq.read_table(file).to_pylist():
            rows_per_product[row["product"]] += 1
            assert row["sort_no"] == rows_per_product[row["product"]]
    assert rows_per_product["tea"] > 100


def test_window_join_spreads_hot_key_across_tasks(spark, run, tmp_path, tiny_slices):
    topics = ["grades", "salaries"] * 100
    records = [
        (n, topic, 0, n, datetime(2024, 1, 1), None, b"ann,1")
        for n, topic in enumerate(topics)
    ]
    write_table(tmp_path, "topic_records", records)
    grade_salary_window_join(spark, str(tmp_path), stream=run.options)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "job" / "output").glob("*/*/part-*")
    ]
    assert sum(row_counts) == 100 * 100 > 3 * max(row_counts)


def test_sessions_are_emitted_and_retracted_before_end_of_stream(spark, awkward, run):
    late_session_revisions(
        spark, awkward, stream=replace(run.options, final=False, batches=3)
    )
    cutoff_ts = max(
        row["ts"] for row in read_table_rows(awkward, "site_events") if row["ts"]
    ) - timedelta(milliseconds=99)
    emitted_sessions = [
        session
        for session in brute_force.late_session_revisions(awkward)
        if session[3] <= cutoff_ts
    ]
    retractions = [
        (seq, replaced_by, -1)
        for seq, *_, replaced_by in emitted_sessions
        if replaced_by
    ]
    assert retractions
    changelog_df = (
        run.sink("changelog").read().select("seq", "replaced_by", SIGN_COLUMN)
    )
    assert_same_rows(
        changelog_df, [(seq, None, 1) for seq, *_ in emitted_sessions] + retractions
    )


def test_state_schema_upgrade_initializes_new_field_to_default(spark, awkward, run):
    sequence_gap_alerts(
        spark, awkward, stream=StreamOptions(run.options.folder, final=False)
    )
    readings = read_table_rows(awkward, "car_readings")
    upgrade_seq = (
        min(row["seq"] for row in readings) + max(row["seq"] for row in readings)
    ) // 2
    counts_since_upgrade = Counter(
        row["car_id"] for row in readings if row["seq"] > upgrade_seq
    )
    assert_same_rows(
        run.table("cars").select("car_id", "audited"), counts_since_upgrade.items()
    )


def test_archive_files_roll_over_at_row_limit(spark, awkward, tmp_path):
    bucketed_stream_sink(
        spark, awkward, rows_per_file=20, output=str(tmp_path / "archive")
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "archive").glob("bucket_name=*/part-*")
        )
        == 20
    )


def test_load_audit_reports_metrics_and_rows_per_file(spark, awkward, tmp_path):
    order_load_audit(spark, awkward, output=str(tmp_path))
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    expected = run_sql(
        awkward,
        "SELECT count(*), min(amount), max(amount), avg(amount) FROM shop_orders",
    )
    assert_same_rows(
        [
            [
                metrics[name]
                for name in ("rows", "min_amount", "max_amount", "mean_amount")
            ]
        ],
        expected,
    )
    assert (
        sum(
            row["count"]
            for row in spark.read.json(str(tmp_path / "rows_per_file")).collect()
        )
        == metrics["rows"]
    )


def test_graph_import_rejects_dangling_edges(spark, awkward, tmp_path):
    graph_import(spark, awkward, rejects=str(tmp_path / "rejects"))
    vertex_ids = {
        row["vertex_id"] for row in read_table_rows(awkward, "graph_vertices")
    }
    dangling_edges = [
        (row["src"], row["dst"])
        for row in read_table_rows(awkward, "graph_edges")
        if {row["src"], row["dst"]} - vertex_ids
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")).select("src", "dst"),
        dangling_edges,
    )


def test_job_accepts_explicit_input_paths(spark, tmp_path):
    plays_df = spark.createDataFrame(
        [("ann", "wrong", 9), ("ann", "right", 1)],
        "listener string, song string, play_count int",
    )
    plays_df.write.parquet(str(tmp_path / "plays"))
    (tmp_path / "log.txt").write_text(
        "ERROR: <wrong track> a line made up for the test\n"
    )
    top_songs_df = music_top_songs(
        spark,
        "unused",
        plays=str(tmp_path / "plays"),
        mismatches=str(tmp_path / "log.txt"),
    )
    assert_same_rows(top_songs_df, [("ann", "right", 1)])


def test_existing_output_is_not_overwritten(spark, awkward, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        pricing_summary(spark, awkward, output=str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"
