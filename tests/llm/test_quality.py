from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    word_ngrams,
    load_sample_rows,
    generate_sentence,
    split_words,
)
from tests.support import assert_same_rows
from tidemill.llm.pu_learning import estimate_prior, fit_non_negative_pu
from tidemill.llm.quality_model import score_quality
from tidemill.llm.quality_rules import fit_beta_prior, evaluate_quality_by_host


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_quality_metrics_match_brute_force(spark):
    text_at_threshold = f"a b c d e {generate_sentence(1, 40)} a b c d e"
    rows = [*load_sample_rows(), *EDGE_CASE_ROWS, (-1, text_at_threshold)]
    rows += [(-2, "x\nx \n\n\n \n \nX\nx\r\nx"), (-3, "a b c d e A b c d e")]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics_df = evaluate_quality_by_host(
        create_documents_df(spark, rows), "host"
    ).select(*columns)
    assert_same_rows(
        metrics_df,
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


@pytest.mark.usefixtures("either_join")
def test_blocks_host_only_with_sufficient_evidence(spark):
    host_counts = {f"usual{n}": (n % 3, 20) for n in range(30)} | {
        "spam": (40, 60),
        "small": (2, 3),
        None: (9, 10),
    }
    rows = [
        (i, "buy" if i < failed else generate_sentence(i, 30), host)
        for host, (failed, total) in host_counts.items()
        for i in range(total)
    ]
    results = evaluate_quality_by_host(
        spark.createDataFrame(rows, "doc_id long, text string, domain string"), "domain"
    ).collect()
    assert len(results) == len(rows)
    assert {row.host for row in results if row.host_blocked} == {"spam"}
    assert all(
        row.kept == (row.n_words == 30 and row.host != "spam") for row in results
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(5, 200, 3_000)
    failures = rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        np.column_stack((doc_counts, failures)).tolist(),
        "documents long, failures long",
    )
    prior = fit_beta_prior(hosts_df)
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 15), rel=0.1)


@pytest.mark.parametrize("share", [0.3, 0.85])
def test_pu_learning_estimates_prior_and_separates_classes(share):
    rng = np.random.default_rng(2)

    def sample_features(labels):
        return rng.normal(size=(len(labels), 4)) + 2.5 * labels[:, None]

    hidden_labels, test_labels = (rng.random(4_000) < share for _ in range(2))
    positives = sample_features(np.ones(1_500))
    unlabelled = sample_features(hidden_labels)
    prior = estimate_prior(positives, unlabelled)
    model = fit_non_negative_pu(positives, unlabelled, prior)
    assert prior == pytest.approx(share, abs=0.04)
    assert (
        np.mean(
            (sample_features(test_labels) @ model.weights + model.intercept > 0)
            == test_labels
        )
        > 0.97
    )


def test_scores_every_row_including_edge_cases(spark):
    rows = [*((i, generate_sentence(i, 40 + i)) for i in range(60)), *EDGE_CASE_ROWS]
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*range(30), 1, None, 777)], "doc_id long"
    )
    scores = score_quality(
        create_documents_df(spark, rows), trusted_df, max_rows=50
    ).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert dict(scores)[9001] == dict(scores)[9002]
    assert {
        row.score
        for row in score_quality(
            create_documents_df(spark, rows[:5]), trusted_df.limit(0)
        ).collect()
    } == {0.5}
