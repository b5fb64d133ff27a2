from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    replace_words,
    create_documents_df,
    generate_words,
    word_ngrams,
    generate_sentence,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows
from tidemill.llm import sketch_lists
from tidemill.llm.link_groups import connected_components
from tidemill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tidemill.llm.sketches import SimilarityConfig


def reference_duplicate_groups(rows, threshold):
    word_lists = [split_words(ascii_lower(text or "")) for _, text in rows]
    shingle_sets = [
        set(word_ngrams(words, min(5, len(words)))) if words else set()
        for words in word_lists
    ]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ) >= Fraction(str(threshold)):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    group_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids, strict=True)
    ]


def run_near_dedup(spark, rows, config):
    return near_duplicate_groups(create_documents_df(spark, rows), config).drop(
        "row_key"
    )


def test_groups_match_brute_force_at_threshold_and_on_edge_cases(spark):
    base_words = generate_words("base", 104)
    long_words = generate_words("long", 3_000)
    texts = [
        base_words,
        base_words[:89],
        base_words[:88][::-1],
        generate_words("other", 104),
        generate_words("other", 104)[:88],
        ["a", "b"],
        ["A", "b"],
    ]
    texts += [long_words[step * 60 :][:1_000] for step in range(12)]
    texts += [
        replace_words(long_words, range(0, 3_000, gap), gap)
        for gap in (55, 61, 62, 70, 200)
    ]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS]
    expected = reference_duplicate_groups(rows, 0.85)
    assert [group_id for _, _, group_id, _ in expected[:5]] == [0, 0, 2, 3, 4]
    assert_same_rows(run_near_dedup(spark, rows, SimilarityConfig(0.85)), expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_splitting_long_posting_lists_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(sketch_lists, "BLOCK_SETS", 4)
    rng = random.Random(1)
    parts = [generate_sentence(i, 25) for i in range(12)]
    texts = [" ".join(part for part in parts if rng.random() < 0.6) for _ in range(150)]
    rows = list(enumerate(texts + [texts[0]] * 60))
    expected = reference_duplicate_groups(rows, 0.8)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 130
    assert_same_rows(run_near_dedup(spark, rows, SimilarityConfig(0.8)), expected)


def test_shared_boilerplate_line_produces_no_prefix_entries(spark):
    config = SimilarityConfig()
    shingle_sets = config.shingle_sets(
        pa.array(
            [
                f"{generate_sentence('common', 30)}\n{generate_sentence(n, 30)}"
                for n in range(100)
            ]
        )
    )
    rows = [
        (set_id, len(shingles), shingles[: config.sketch_size].tolist())
        for set_id, shingles in enumerate(shingle_sets)
    ]
    sketches_df = spark.createDataFrame(
        rows, "set_id long, n_shingles long, sketch array<long>"
    )
    assert sketch_lists.compute_set_prefixes(sketches_df, config).isEmpty()


def test_connected_components_contracts_long_paths_across_tasks(spark, tiny_slices):
    components = dict(
        connected_components(spark.range(120).selectExpr("id", "id + 2")).collect()
    )
    assert components == {node: components[node % 2] for node in range(122)}
    assert components[0] != components[1]


def test_keeps_one_document_per_duplicate_group(spark):
    text = generate_sentence("kept", 200)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, ""),
        (5, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        with_conflicting_columns([rows[0], *rows[4:]]),
    )
