"""Tests for the command-line interface."""

from __future__ import annotations

from fractions import Fraction

import pytest

from tidemill.cli import build_parser, main


def test_options_are_parsed_using_job_parameter_types():
    options = build_parser().parse_args(
        ["jaccard_similarity", "tables", "--minimum", "1/3", "--mirror"]
    )
    assert (options.data_dir, options.minimum, options.mirror) == (
        "tables",
        Fraction(1, 3),
        True,
    )
    assert "maximum" not in options


def test_parameter_without_default_is_required():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["count_words_in_files"])


def test_streaming_job_runs_and_saves_result(spark, awkward, tmp_path):
    stream_args = ["--stream-folder", str(tmp_path / "job"), "--stream-batches", "1"]
    main(
        [
            "largest_transactions_page",
            awkward,
            "--skip",
            "0",
            "--page-size",
            "3",
            "--save",
            str(tmp_path / "page"),
            *stream_args,
        ]
    )
    assert sorted(
        row.place_no for row in spark.read.parquet(str(tmp_path / "page")).collect()
    ) == [1, 2, 3]
    assert (tmp_path / "job" / "checkpoint").is_dir()
