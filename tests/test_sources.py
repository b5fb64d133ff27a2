"""Tests for file and Kafka sources, databases, the catalog and shared storage."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import TEXTS
from tests.support import assert_same_rows, expected_rows
from tidemill.jobs.shop.order_files import order_csv_import
from tidemill.jobs.warehouse.publishing import catalog_view_report
from tidemill.session import using_settings
from tidemill.sources import catalog, kafka
from tidemill.sources.formats import CSV, JSON_LINES, ORC, delimited_format
from tidemill.sources.lines import read_numbered_lines
from tidemill.sources.partitioned import DEFAULT_PARTITION, PartitionedTable
from tidemill.storage import RollingPaths, SharedPath, new_scratch_path, get_shared_root


@pytest.mark.parametrize(
    "file_format",
    [
        CSV,
        delimited_format(" "),
        delimited_format("\t", header="true"),
        JSON_LINES,
        ORC,
    ],
)
def test_format_round_trip_is_lossless(spark, file_format):
    data = [
        (
            text,
            [text, None],
            {"k": text},
            (text,),
            b"\0\xff",
            datetime(2024, 3, 10, 2, 30, 0, 123456),
            0.1 + 0.2,
            Decimal("1.10"),
        )
        for text in [*TEXTS, " ", "\t", "\0", '"', "\\"]
    ]
    schema = (
        "a string, b array<string>, c map<string,string>, d struct<x:string>,"
        " e binary, f timestamp_ntz, g double, h decimal(5,2)"
    )
    df = spark.createDataFrame(
        [*data, ("", [], {}, None, b"", None, None, None), (None,) * 8], schema
    ).coalesce(1)
    assert_same_rows(file_format.store(df), df)


def test_read_numbered_lines_filters_files_and_numbers_across_splits(
    spark, tmp_path, tiny_slices
):
    landing_dir = tmp_path / "a b+c"
    (landing_dir / "old").mkdir(parents=True)
    for name in ("a.csv", "é.csv", "a.csv.tmp", "acsv", "old/b.csv"):
        (landing_dir / name).write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, 31))
        )
    (landing_dir / "old" / "c.csv.gz").write_text(
        "made up: not an archive, so opening it would fail"
    )
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        lines_df = read_numbered_lines(
            spark, str(landing_dir), include=["**.csv*"], exclude=["**.tmp", "old/*"]
        )
    expected = [
        (name, line_no, f"line {line_no}")
        for name in ("a.csv", "é.csv")
        for line_no in range(1, 31)
    ]
    assert_same_rows(
        lines_df, [(seq, *line) for seq, line in enumerate(expected, start=1)]
    )


def test_rejected_lines_include_path_and_line_number(spark, tmp_path):
    (tmp_path / "landing" / "orders").mkdir(parents=True)
    # The last line is intentionally malformed.
    lines = [
        "user_id,product,amount,ts",
        "# note",
        "1,tea,2,2024-03-04 00:00:00",
        "1,tea,two,2024-03-04 00:00:00",
    ]
    (tmp_path / "landing" / "orders" / "a.csv").write_text("\n".join(lines))
    result_df = order_csv_import(
        spark,
        "unused",
        landing=str(tmp_path / "landing"),
        rejects=str(tmp_path / "rejects"),
    )
    assert_same_rows(result_df.select("accepted", "amount"), [(True, 2), (False, None)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rejects")).drop("seq"),
        [("orders/a.csv", 4, lines[3])],
    )


def test_partition_overwrite_is_idempotent(spark):
    df = spark.createDataFrame(
        [("d1", "x", 1), ("d1", "y", 2), ("d2", "x", 3), (None, "", 4)],
        "day string, kind string, n int",
    )
    table = PartitionedTable.create(
        df, new_scratch_path(spark, "table"), ["day", "kind"]
    )
    for _ in range(2):
        table.overwrite_touched(df.where("n = 1").withColumn("n", F.lit(10)))
        table.overwrite_named("d2", df.limit(0))
    expected = [
        ("d1", "x", 10),
        ("d1", "y", 2),
        (DEFAULT_PARTITION, DEFAULT_PARTITION, 4),
    ]
    assert_same_rows(table.read().select(*df.columns), expected)


def test_catalog_publishing_is_idempotent(spark, awkward):
    catalog_view_report(spark, awkward, database="twice")
    assert_same_rows(
        catalog_view_report(spark, awkward, database="twice"),
        expected_rows("catalog_view_report", awkward),
    )


def test_drop_table_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_table(spark, "someone_elses")


def test_kafka_start_options_and_record_schema(spark):
    assert kafka.build_start_options("t", "latest") == {"startingOffsets": "latest"}
    assert kafka.build_start_options("t", {0: 5}) == {
        "startingOffsets": '{"t": {"0": 5}}'
    }
    assert (
        kafka.build_start_options("t", datetime(1970, 1, 1, 0, 0, 2))[
            "startingTimestamp"
        ]
        == "2000"
    )
    messages_df = spark.createDataFrame(
        [],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    assert (
        dict(kafka.to_log_records(messages_df).dtypes)["appended_at"] == "timestamp_ntz"
    )


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    with using_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with using_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            assert new_scratch_path(spark, "x").parent.uri == str(tmp_path)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_rolling_paths_only_deletes_paths_from_current_run(spark, tmp_path):
    (tmp_path / "a").write_text("from an earlier run")
    rolling_paths = RollingPaths(keep=1)
    for name in "abc":
        rolling_paths.publish(
            SharedPath(spark, str(tmp_path / name)), lambda file: file.write_text("new")
        )
    assert {file.name: file.read_text() for file in tmp_path.glob("[a-z]")} == {
        "a": "from an earlier run",
        "c": "new",
    }
