"""Test the reports and the pipeline against sample tables and empty tables.

On tables this small the jobs spend most of their time waiting, so they are submitted to a thread pool up front.
"""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    generate_sentence,
)
from tests.support import assert_same_rows, run_sql, read_table_rows, get_data_dir
from tidemill.llm import queries
from tidemill.plans.lineage import materialize

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}
SQL_FILES = {
    path.stem: path for path in Path(queries.__file__).parent.glob("sql/*.sql")
}


@pytest.fixture(scope="module")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(Path(sample, f"{name}.parquet"))[:0],
            empty_dir / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        runs = {(name, "sample"): (report, sample) for name, report in REPORTS.items()}
        jobs = REPORTS | {"pipeline": corpus_pipeline.run}
        runs |= {(name, "empty"): (job, str(empty_dir)) for name, job in jobs.items()}
        yield {
            key: pool.submit(
                lambda job, data_dir: job(spark.newSession(), data_dir).toArrow(), *run
            )
            for key, run in runs.items()
        }


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_one_row_per_input_row(results, sample, name):
    table, key = (
        ("pages", "page_id") if name == "url_verdicts" else ("documents", "doc_id")
    )
    ids = results[name, "sample"].result()[key].to_pylist()
    assert sorted(ids) == sorted(row[key] for row in read_table_rows(sample, table))


@pytest.mark.parametrize("name", [*REPORTS, "pipeline"])
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result().num_rows == 0


@pytest.mark.parametrize("name", SQL_FILES)
def test_report_matches_reference_sql(results, sample, name):
    assert_same_rows(
        results[name, "sample"].result(), run_sql(sample, SQL_FILES[name].read_text())
    )


@pytest.mark.parametrize(
    ("name", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_held_out_recall_is_high_for_both_classes(results, sample, name, label):
    labels = {row["doc_id"]: row[label] for row in read_table_rows(sample, "labels")}
    held_out = [
        row for row in results[name, "sample"].result().to_pylist() if row["held_out"]
    ]
    for true_class in (0, 1):
        is_correct = [
            row["predicted"] == true_class
            for row in held_out
            if labels.get(row["doc_id"]) == true_class
        ]
        assert sum(is_correct) >= 0.85 * len(is_correct) > 0


def test_flags_exactly_the_documents_containing_benchmark_items(results, sample):
    def extract_bigrams(text):
        words = text.lower().split()
        return set(zip(words, words[1:], strict=False))

    items = [
        extract_bigrams(row["text"]) for row in read_table_rows(sample, "benchmark")
    ]
    bigrams_by_doc = {
        doc_id: extract_bigrams(text) for doc_id, text in load_sample_rows("sf0.01")
    }
    expected = {
        doc_id
        for doc_id, bigrams in bigrams_by_doc.items()
        if any(len(bigrams & item) > len(item) / 2 for item in items)
    }
    flags = results["benchmark_contamination", "sample"].result().to_pylist()
    assert {row["doc_id"] for row in flags if row["contaminated"]} == expected != set()


def test_each_pipeline_stage_drops_only_expected_documents(spark, sample):
    toxic_id = next(
        row["doc_id"] for row in read_table_rows(sample, "labels") if row["toxic"]
    )
    item = read_table_rows(sample, "benchmark")[0]["text"]
    article = generate_sentence("article", 300)
    toxic_text = dict(load_sample_rows("sf0.01"))[toxic_id]
    contaminated_text = f"{generate_sentence(4, 90)} {item}"
    rows = [
        (1, toxic_text),
        (2, article),
        (3, f"{article} more"),
        (4, contaminated_text),
    ]
    rows += [
        *((i, f"Sign up\n{generate_sentence(i, 20)}") for i in range(10, 20)),
        (20, "sign up"),
        *EDGE_CASE_ROWS,
    ]
    documents_df, remaining_ids = create_documents_df(spark, rows), {
        doc_id for doc_id, _ in rows
    }
    columns = documents_df.columns
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ({1}, {20}, {3, 9005}, {4}, set()), strict=True
    ):
        assert documents_df.columns == columns
        documents_df, remaining_ids = (
            materialize(stage(spark, documents_df, sample)),
            remaining_ids - dropped_ids,
        )
        assert {
            row.doc_id for row in documents_df.select("doc_id").collect()
        } == remaining_ids
    assert documents_df.where("octet_length(token_ids) != 4 * n_tokens").isEmpty()


def test_line_removal_updates_n_chars(spark):
    rows = [(i, f"é{i}\nshared", 9) for i in range(10)] + [(10, None, 0)]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    cleaned_df = corpus_pipeline.remove_common_lines(spark, documents_df, "unused")
    assert cleaned_df.dtypes == documents_df.dtypes
    assert_same_rows(
        cleaned_df, [rows[0], *[(i, f"é{i}", 2) for i in range(1, 10)], rows[10]]
    )
