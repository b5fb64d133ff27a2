from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import PandasCogroupedOps

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    replace_words,
    create_documents_df,
    generate_words,
    word_ngrams,
    load_sample_rows,
    generate_sentence,
    split_words,
)
from tests.support import assert_same_rows
from tidemill.llm import repeated_passages, stretch_blocks, tallies
from tidemill.llm.arrays import mix64, lengths_to_offsets
from tidemill.llm.compact_windows import (
    WindowPositions,
    RepeatConfig,
    build_compact_windows,
)
from tidemill.llm.excerpts import TOKEN_DTYPE, Excerpts
from tidemill.llm.repeated_passages import remove_repeated_spans, find_repeats


def run_passage_dedup(spark, rows):
    documents_df = create_documents_df(spark, rows)
    return remove_repeated_spans(documents_df, find_repeats(documents_df))


def reference_repeated_words(rows, ngram_size):
    """Return, for each document, the word positions covered by an n-gram that occurs in an earlier document."""
    seen, covered = set(), {}
    for doc_id, text in sorted(rows):
        ngrams = word_ngrams(split_words(ascii_lower(text)), ngram_size)
        covered[doc_id] = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(ngram_size)
        }
        seen.update(ngrams)
    return covered


def reference_similar_passages(target, source, config, shared_positions=None):
    """Return the spans of ``target`` that are similar to ``source``, using set operations and recursive splitting."""
    shared_positions = (
        [pos for pos, token in enumerate(target) if token in source]
        if shared_positions is None
        else shared_positions
    )
    if (
        len(source) < config.width
        or not shared_positions
        or shared_positions[-1] - shared_positions[0] + 1 < config.width
    ):
        return []
    source_positions = [source.index(target[pos]) for pos in shared_positions]
    gaps = [1, *np.diff(shared_positions)]
    passage = target[shared_positions[0] : shared_positions[-1] + 1]
    source_passage = source[min(source_positions) : max(source_positions) + 1]
    is_dense = max(gaps) <= config.width and min(
        len(shared_positions), len(source_passage)
    ) >= config.threshold * len(passage)
    if (
        is_dense
        and len({*passage} & {*source_passage}) / len({*passage, *source_passage})
        >= config.threshold
    ):
        return [(shared_positions[0], shared_positions[-1] + 1)]
    if max(gaps) > 1:
        max_gap_indices = [i for i, gap in enumerate(gaps) if gap == max(gaps)]
        split_idx = max_gap_indices[len(max_gap_indices) // 2]
        return reference_similar_passages(
            target, source, config, shared_positions[:split_idx]
        ) + reference_similar_passages(
            target, source, config, shared_positions[split_idx:]
        )
    is_exact_match = [
        ngram in word_ngrams(source, config.width)
        for ngram in word_ngrams(passage, config.width)
    ]
    boundaries = (
        np.flatnonzero(np.diff([False, *is_exact_match, False])).reshape(-1, 2)
        + shared_positions[0]
    )
    return [(start, end + config.width - 1) for start, end in boundaries.tolist()]


@given(
    st.lists(st.lists(st.integers(0, 11), max_size=40), min_size=1, max_size=5),
    st.integers(1, 6),
    st.sampled_from([0.5, 0.8, 1.0]),
)
@settings(deadline=None, max_examples=500)
def test_batched_comparison_matches_pairwise_reference(texts, width, threshold):
    config = RepeatConfig(min_words=width, threshold=threshold, shingle_words=1)
    target_indices, source_indices = np.divmod(np.arange(len(texts) ** 2), len(texts))
    excerpts = Excerpts(
        [np.array(text, TOKEN_DTYPE).tobytes() for text in texts], config
    )
    actual = [
        tuple(row)
        for batch in excerpts.similar_passages(target_indices, source_indices)
        for row in batch.tolist()
    ]
    assert sorted(actual) == [
        (pair, *span)
        for pair in range(len(target_indices))
        for span in reference_similar_passages(
            texts[target_indices[pair]], texts[source_indices[pair]], config
        )
    ]


@pytest.mark.parametrize(("block_tokens", "most_rows"), [(10_000, 200), (1_000, 1_200)])
def test_block_comparison_covers_all_earlier_near_duplicates_without_row_per_pair(
    spark, monkeypatch, block_tokens, most_rows
):
    # Synthetic data: 80 copies of one segment (3,160 pairs), each mutated in three places.
    monkeypatch.setattr(stretch_blocks, "BLOCK_TOKENS", block_tokens)
    rng = random.Random(1)
    texts = [list(range(70)) for _ in range(80)]
    for text in texts:
        for pos in rng.sample(range(67), 3):
            text[pos : pos + 3] = rng.sample(range(100, 2**32), 3)
    rows = [
        (n, n, n, 0, 70, np.array(text, TOKEN_DTYPE).tobytes())
        for n, text in enumerate(texts)
    ]
    schema = (
        "stretch long, doc_id long, row_key long, start long, end long, tokens binary"
    )
    segments_df = spark.createDataFrame(rows, schema)
    probes_df = segments_df.selectExpr("stretch", "end AS size", "7L AS company")
    candidates_df = segments_df.selectExpr(
        "stretch", "doc_id", "7L AS company", "0L AS first_id"
    )
    expected = {
        (n, *span): source_id
        for n, text in enumerate(texts)
        for source_id in reversed(range(n))
        for span in reference_similar_passages(text, texts[source_id], RepeatConfig())
    }
    matches_df = stretch_blocks.compare_in_blocks(
        probes_df, candidates_df, segments_df, RepeatConfig()
    )
    assert_same_rows(
        matches_df.drop("row_key"),
        [(*span, source_id) for span, source_id in expected.items()],
    )
    assert (
        sum(
            df.count()
            for df in stretch_blocks.build_tiles(probes_df, candidates_df, segments_df)
        )
        <= most_rows
    )


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 8),
)
@settings(deadline=None)
def test_compact_windows_cover_each_subsequence_once_with_its_minhash(texts, width):
    tokens = np.array([token for text in texts for token in text], np.uint64)
    offsets = lengths_to_offsets([len(text) for text in texts])
    hashes = mix64(tokens ^ mix64(np.array([3], np.uint64)))
    rows, signatures, packed = build_compact_windows(tokens, offsets, 2, width)
    windows = zip(
        rows, signatures.view(np.uint64), *WindowPositions.unpack(packed), strict=True
    )
    actual = [
        (row, start, minhash)
        for row, minhash, _, first, last in windows
        for start in range(first, last + 1)
    ]
    assert sorted(actual) == [
        (row, start, hashes[offsets[row] + start :][:width].min())
        for row, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]


def test_removes_all_exact_repeats_and_preserves_unique_text(spark):
    passage = generate_words("popular", 60)
    # The earliest documents that share the passage's shingles contain only parts of it.
    partial_copies = [
        generate_words(n, 80) + passage[n % 2 * 20 :][:40] + generate_words(-n, 80)
        for n in range(1, 21)
    ]
    full_copies = [
        generate_words(f"a{n}", n * 7) + passage + generate_words(f"b{n}", 30)
        for n in range(8)
    ]
    periodic_texts = [
        generate_words(f"c{n}", 9 + n) + ["tick", "tock"] * 200 for n in range(2)
    ]
    rows = load_sample_rows() + list(
        enumerate(
            map(" ".join, partial_copies + full_copies + periodic_texts), start=1_000
        )
    )
    exact_coverage = reference_repeated_words(rows, 50)
    shingle_coverage = reference_repeated_words(rows, 5)
    for row in run_passage_dedup(spark, rows).collect():
        removed = {pos for span in row.spans for pos in range(span.start, span.end)}
        assert exact_coverage[row.doc_id] <= removed
        assert len(removed & shingle_coverage[row.doc_id]) >= 0.9 * len(removed)
        assert all(
            span.end - span.start >= 50 and span.source_id < row.doc_id
            for span in row.spans
        )
        words = split_words(dict(rows)[row.doc_id])
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize("fragments", [8, 100])
def test_finds_edited_repeat_despite_earlier_partial_matches(spark, fragments):
    # Synthetic data: only the second-to-last text contains the full passage; the last has it with one word changed.
    passage = generate_words("popular", 60)
    partial_copies = [
        generate_words(n, 80) + passage[n % 2 * 20 :][:40] + generate_words(-n, 80)
        for n in range(1, fragments + 1)
    ]
    rows = list(
        enumerate(
            map(" ".join, [*partial_copies, passage, replace_words(passage, [30])])
        )
    )
    modified_rows = (
        run_passage_dedup(spark, rows).where("n_removed_words > 0").collect()
    )
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in modified_rows] == [
        (fragments + 1, [(0, 60, fragments)])
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edited_passages_short_passages_and_edge_cases(spark):
    source = generate_words("source", 400)
    lightly_edited = replace_words(source[:200], (60, 130))
    heavily_edited = replace_words(source[:200], range(0, 200, 9), 1)
    copies = [lightly_edited, source[200:250], source[300:349], heavily_edited]
    rows = [
        (n + 1, f"{generate_sentence(n, 30)}\n{' '.join(copy).upper()} end{n}")
        for n, copy in enumerate(copies)
    ]
    rows += [(0, " ".join(source)), *EDGE_CASE_ROWS]
    expected = [
        (1, 200, f"{generate_sentence(0, 30)}\nend0"),
        (2, 50, f"{generate_sentence(1, 30)}\nend1"),
    ]
    expected += [(doc_id, 0, text or "") for doc_id, text in rows[2:]]
    assert_same_rows(
        run_passage_dedup(spark, rows).select("doc_id", "n_removed_words", "text"),
        expected,
    )


def test_finds_repeats_across_batches_without_shuffling_row_per_word(
    spark, monkeypatch
):
    # Synthetic data: eight overlapping slices of one long passage, each offset by 500 words from the previous one.
    monkeypatch.setattr(tallies, "PORTION_ENTRIES", 3_000)
    passage = generate_words("long", 10_000)
    sc = spark.sparkContext
    rows = [(n, " ".join(passage[500 * n :][:6_000])) for n in range(8)]
    sc.setLocalProperty("spark.jobGroup.id", "portions")
    try:
        removed_counts = (
            run_passage_dedup(spark, rows).select("doc_id", "n_removed_words").collect()
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, removed_counts)) == [
        (n, 5_500 if n else 0) for n in range(8)
    ]

    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("portions")
        for stage in tracker.getJobInfo(job).stageIds
    }
    shuffle_records = [
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]
    # Of the 48,000 words, only the 9,000 distinct shared shingles become rows. The rest are shuffled as packed arrays.
    assert 0 < sum(shuffle_records) < 11_000


def generate_near_duplicates(count):
    # Synthetic data: copies of one template, each with six words randomly replaced by "this" or "that".
    rng = random.Random(2)
    template = generate_words("template", 150)
    edit_positions = [rng.sample(range(len(template)), 6) for _ in range(count)]
    copies = [
        [
            rng.choice(("this", "that")) if n in positions else word
            for n, word in enumerate(template)
        ]
        for positions in edit_positions
    ]
    return list(enumerate(map(" ".join, copies)))


def test_large_near_duplicate_group_emits_few_rows_per_document(spark, monkeypatch):
    row_counters = []
    original_apply = PandasCogroupedOps.applyInArrow

    def apply_with_row_count(cogrouped, func, schema):
        row_counters.append(row_counter := spark.sparkContext.accumulator(0))

        def count_output_rows(left, right):
            row_counter.add(len(result := func(left, right)))
            return result

        return original_apply(cogrouped, count_output_rows, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_row_count)
    # Skip the initial pass over the earliest candidates so that every pair goes through the full search.
    monkeypatch.setattr(repeated_passages, "_EARLIEST_HOLDERS", 0)
    rows = generate_near_duplicates(600)
    shingle_lists = [word_ngrams(split_words(text), 5) for _, text in rows]
    expected = [
        (n,)
        for n, target in enumerate(shingle_lists)
        if any(
            reference_similar_passages(target, source, RepeatConfig())
            for source in shingle_lists[:n]
        )
    ]
    assert_same_rows(
        run_passage_dedup(spark, rows).where("n_removed_words > 0").select("doc_id"),
        expected,
    )
    assert 0 < max(counter.value for counter in row_counters) < 10 * len(rows)


def test_merging_passages_preserves_removed_spans_and_sources(spark, monkeypatch):
    monkeypatch.setattr(stretch_blocks, "BLOCK_TOKENS", 2_000)
    rows = generate_near_duplicates(150)
    merged_results = run_passage_dedup(spark, rows).collect()
    compare_unmerged = stretch_blocks.compare_in_blocks
    monkeypatch.setattr(
        repeated_passages,
        "extend_in_blocks",
        lambda found, texts, *args: compare_unmerged(*args),
    )
    assert sorted(merged_results) == sorted(run_passage_dedup(spark, rows).collect())


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("block_tokens", [10_000, 50])
def test_reports_sources_within_merged_passage_and_breaks_ties_by_earliest(
    spark, monkeypatch, block_tokens
):
    # Synthetic data: document 9 repeats all the others. Documents 2 and 3 match the same passage. Documents 4 and 5
    # contain repeats themselves, but a second row with doc_id 5 has none.
    monkeypatch.setattr(stretch_blocks, "BLOCK_TOKENS", block_tokens)
    token_ranges = {
        1: (0, 100),
        2: (10, 70),
        3: (10, 70),
        4: (60, 120),
        5: (20, 80),
        9: (0, 120),
    }
    rows = [
        (n, n, n, 5, 5 + end - start, np.arange(start, end, dtype=TOKEN_DTYPE))
        for n, (start, end) in token_ranges.items()
    ]
    schema = (
        "stretch long, doc_id long, row_key long, start long, end long, tokens binary"
    )
    segments_df = spark.createDataFrame(
        [(*row, tokens.tobytes()) for *row, tokens in rows], schema
    )
    texts_df = spark.createDataFrame(
        [*zip(token_ranges, token_ranges), (5, 55)], "doc_id long, row_key long"
    )
    known_matches = [(4, 4, 5, 55, 0), (5, 5, 5, 55, 0), (9, 9, 0, 110, 8)]
    known_matches_df = spark.createDataFrame(
        known_matches, "doc_id long, row_key long, start long, end long, source_id long"
    )
    probes_df = segments_df.where("doc_id = 9").selectExpr(
        "stretch", "end - start AS size", "7L AS company"
    )
    candidates_df = segments_df.selectExpr(
        "stretch", "doc_id", "7L AS company", "1L AS first_id"
    )
    new_matches_df = stretch_blocks.extend_in_blocks(
        known_matches_df,
        texts_df,
        probes_df,
        candidates_df,
        segments_df,
        RepeatConfig(),
    )
    assert_same_rows(
        new_matches_df.drop("row_key"), [(9, 5, 125, 1), (9, 15, 75, 2), (9, 25, 85, 5)]
    )
