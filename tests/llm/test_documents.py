from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tidemill.llm.documents import among, left_join_results, select_keyed_texts, without
from tidemill.llm.sieve import split_by_bloom_filter
from tidemill.plans.lineage import materialize_and_clean_shuffle
from tidemill.plans.sizing import MAX_BROADCAST_BYTES
from tidemill.session import using_settings


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with using_settings(spark, {MAX_BROADCAST_BYTES: 3_200}):
        candidate_ids, unmatched_ids = (
            {row.id for row in df.collect()}
            for df in split_by_bloom_filter(spark.range(9_000), spark.range(500))
        )
    assert (
        candidate_ids.isdisjoint(unmatched_ids)
        and len(candidate_ids) + len(unmatched_ids) == 9_000
    )
    assert candidate_ids >= set(range(500)) and len(candidate_ids) < 800


@pytest.mark.parametrize(
    "limit", [1_000_000, 1_000, -1], ids=["broadcast", "sifted", "shuffled"]
)
def test_left_semi_and_anti_joins_are_correct_for_any_broadcast_limit(spark, limit):
    rows = [(i, f"text {i % 7}") for i in range(1_000)] + EDGE_CASE_ROWS
    matched_rows = [
        (doc_id, text) for doc_id, text in rows if doc_id is None or doc_id % 4 == 3
    ]
    documents_df = create_documents_df(spark, rows)
    texts_df = select_keyed_texts(documents_df)
    results_df = materialize_and_clean_shuffle(
        texts_df.where("doc_id IS NULL OR doc_id % 4 = 3")
        .drop("text")
        .withColumn("hit", F.lit(1))
    )
    with using_settings(
        spark, {MAX_BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        expected_hits = [(row[0], 1 if row in matched_rows else None) for row in rows]
        assert_same_rows(
            left_join_results(texts_df, results_df.distinct()).select("doc_id", "hit"),
            expected_hits,
        )
        assert_same_rows(
            among(texts_df, results_df.select("row_key")).select("doc_id"),
            [row[:1] for row in matched_rows],
        )
        assert_same_rows(
            without(documents_df, results_df),
            with_conflicting_columns([row for row in rows if row not in matched_rows]),
        )
