from __future__ import annotations

import random
from collections import Counter
from functools import cache
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    generate_words,
    word_ngrams,
    generate_sentence,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tidemill.llm import gram, run_index
from tidemill.llm.decontamination import (
    MatchCriteria,
    SearchConfig,
    common_subsequence_length,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    split_into_sections,
)
from tidemill.llm.documents import select_texts
from tidemill.llm.latent_space import (
    MAX_QUERY_WORDS,
    Corpus,
    Passages,
    TfIdf,
    build_index,
)
from tidemill.llm.run_index import NgramIndex
from tidemill.llm.words import Words
from tidemill.plans.lineage import temporary_table

SEQUENCES = st.lists(st.integers(0, 3), max_size=25).map(tuple)


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_lcs_length_matches_recursive_reference(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return max(
            lcs_length(a[1:], b),
            lcs_length(a, b[1:]),
            lcs_length(a[1:], b[1:]) + (a[0] == b[0]),
        )

    assert common_subsequence_length(left, right) == lcs_length(left, right)


@given(st.integers(4, 400), st.integers(1, 32))
@settings(deadline=None)
def test_each_item_ngram_appears_in_exactly_one_section(length, ngram_size):
    items = pa.table(
        {"item_id": [1], "text": [generate_sentence("item", length)], "answer": [""]}
    )
    sections = [
        section.words.tolist()
        for section in split_into_sections(
            items, MatchCriteria(verbatim_words=ngram_size)
        )
    ]
    item_hashes = Words.folded(items["text"].combine_chunks()).hashes.tolist()
    assert max(map(len, sections)) <= MAX_QUERY_WORDS
    assert [
        ngram for section in sections for ngram in word_ngrams(section, ngram_size)
    ] == word_ngrams(item_hashes, ngram_size)


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    short_item, plain_item, long_item, question = (
        generate_words(name, size)
        for name, size in zip("splq", (9, 40, 300, 30), strict=True)
    )
    items = [
        (1, short_item, None),
        (2, plain_item, None),
        (2, plain_item, None),
        (3, long_item, None),
        (4, question, "Forty-two"),
    ]
    items = [(item_id, " ".join(words), answer) for item_id, words, answer in items]
    items += [(5, "the", ""), (6, None, None), (None, "", None)]
    paraphrased_question = replace_words(question, range(0, 30, 2))
    contaminated = {
        10: (1, short_item),
        11: (2, [f"{word.upper()}," for word in plain_item]),
        12: (2, replace_words(plain_item, range(0, 40, 4))),
        13: (3, long_item[100:120]),
        14: (3, long_item[50:70]),
        None: (4, [*paraphrased_question, "forty", "two"]),
    }
    clean = {
        20: paraphrased_question,
        21: random.Random(1).sample(plain_item, 40),
        22: plain_item[:6],
    }

    def build_padded_row(doc_id, words):
        return doc_id, " ".join(
            [
                generate_sentence(doc_id, 45),
                *words,
                generate_sentence(f"after {doc_id}", 200),
            ]
        )

    clean_rows = [build_padded_row(*row) for row in clean.items()] + EDGE_CASE_ROWS
    documents_df = create_documents_df(
        spark,
        [build_padded_row(doc_id, words) for doc_id, (_, words) in contaminated.items()]
        + clean_rows,
    )
    items += [
        (item_id, generate_sentence(f"absent {item_id}", 30), None)
        for item_id in range(100, 230)
    ]
    benchmark_df = spark.createDataFrame(
        items, "item_id long, text string, answer string"
    )
    leaks_df = find_leaks(
        documents_df, benchmark_df, SearchConfig(rank=32, blocks_per_pass=2)
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, item_id) for doc_id, (item_id, _) in contaminated.items()],
    )
    assert_same_rows(
        drop_contaminated(documents_df, leaks_df), with_conflicting_columns(clean_rows)
    )
    expected_flags = [(doc_id, True) for doc_id in contaminated] + [
        (doc_id, False) for doc_id, _ in clean_rows
    ]
    assert_same_rows(
        flag_contaminated(documents_df, leaks_df).select("doc_id", "contaminated"),
        expected_flags,
    )


def test_detects_exact_stopword_ngrams_surrounded_by_rare_words(spark):
    # Synthetic data: the copied words occur throughout the corpus, so they contribute little to cosine similarity.
    rng = random.Random(3)
    stopwords = "the of and to in is it was".split()
    ngrams = [rng.choices(stopwords, k=length) for length in (13, 13, 13, 9, 7)]
    sizes = (50, 51, 187, 7, 0)
    items = [
        generate_words(f"item {n}", size) + ngram
        for n, (ngram, size) in enumerate(zip(ngrams, sizes, strict=True))
    ]
    texts = [
        [f"a{n}x{prefix_len}x{pos}" for pos in range(prefix_len)]
        + ngram
        + [f"b{n}x{pos}" for pos in range(suffix_len)]
        for prefix_len, suffix_len in ((0, 40), (25, 40), (45, 0))
        for n, ngram in enumerate(ngrams)
    ]
    clean_texts = [
        [],
        ngrams[0][:12],
        ngrams[0][12:],
        *(rng.sample(stopwords, 5) for _ in range(400)),
    ]
    documents_df = create_documents_df(
        spark, list(enumerate(map(" ".join, texts + clean_texts)))
    )
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    leaks_df = find_leaks(documents_df, benchmark_df).select("doc_id", "item_id")
    assert_same_rows(
        leaks_df, [(doc_id, doc_id % len(ngrams)) for doc_id in range(len(texts))]
    )


def test_latent_basis_is_fit_on_all_passages_of_large_corpus(spark):
    # Synthetic data: 200,000 filler passages, plus 40 short texts that alone determine the top singular vector.
    counts = np.array([(n % 7, n % 5, 1 + n % 3) for n in range(40)])
    texts = [
        "red " * red + "green " * green + "blue " * blue
        for red, green, blue in counts.tolist()
    ]
    rows = list(enumerate(texts + ["x " * 16 * 1_001] * 200))
    corpus = Corpus.of(select_texts(create_documents_df(spark, rows)))
    hashes = Words.folded(pa.array(["red green blue"])).hashes
    index = build_index(corpus, np.split(hashes, 3), rank=1)

    buckets = hashes % np.uint64(len(corpus.idf) - 1)
    vectors = counts * corpus.idf[buckets]
    top_singular_vector = np.linalg.svd(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).Vh[0]
    assert np.allclose(
        abs(index.basis[index.weights.columns[buckets], 0]),
        abs(top_singular_vector),
        atol=1e-3,
    )


def test_low_rank_search_recalls_exact_cosine_matches(spark):
    items = [generate_words(f"item {i}", 15 + i % 45) for i in range(256)]
    texts = [
        " ".join(generate_words(i, i % 50) + item + generate_words(-i, 20))
        for i, item in enumerate(items[::2])
    ]
    corpus = Corpus.of(select_texts(create_documents_df(spark, list(enumerate(texts)))))
    queries = [Words.folded(pa.array([" ".join(item)])).hashes for item in items]
    passages = Passages.of(Words.folded(pa.array(texts)))

    def to_unit_vector(buckets):
        weights = {
            bucket: count * corpus.idf[bucket]
            for bucket, count in Counter(buckets.tolist()).items()
        }
        norm = np.linalg.norm(list(weights.values()))
        return {bucket: weight / norm for bucket, weight in weights.items()}

    query_vectors = [
        to_unit_vector(hashes % np.uint64(len(corpus.idf) - 1)) for hashes in queries
    ]
    exact_pairs = {
        (passage_idx, query_idx)
        for passage_idx, passage in enumerate(map(to_unit_vector, passages.buckets()))
        for query_idx, query in enumerate(query_vectors)
        if sum(
            passage[bucket] * query[bucket] for bucket in passage.keys() & query.keys()
        )
        >= 0.4
    }
    index = build_index(corpus, queries, rank=128)
    candidate_pairs = set(
        zip(
            *index.search(
                passages, index.weights.norms(passages.buckets()), min_cosine=0.25
            ),
            strict=True,
        )
    )
    assert len(exact_pairs & candidate_pairs) >= 0.98 * len(exact_pairs) > len(texts)
    assert len(candidate_pairs) < 0.02 * len(passages.rows) * len(items)


@given(
    st.lists(st.tuples(SEQUENCES, st.integers(1, 7)), min_size=1, max_size=4),
    st.lists(SEQUENCES, max_size=5),
)
@settings(deadline=None)
def test_ngram_index_locates_mixed_length_ngrams_within_text_boundaries(queries, texts):
    def to_words(*rows):
        return Words.folded(
            pa.array([" ".join(map(str, row)) for row in rows], pa.string())
        )

    index = NgramIndex.of(
        [to_words(query).hashes for query, _ in queries],
        [length for _, length in queries],
    )
    words = to_words(*texts)
    expected = [
        (words.offsets[row] + pos, query_idx)
        for row, text in enumerate(texts)
        for query_idx, (query, length) in enumerate(queries)
        for pos, ngram in enumerate(word_ngrams(text, length))
        if ngram in word_ngrams(query, length)
    ]
    assert sorted(zip(*index.search(words), strict=True)) == sorted(expected)


def test_ngram_index_hashes_text_once_for_all_ngram_lengths():
    items = [
        [f"item{length}x{pos}" for pos in range(length)] for length in range(4, 14)
    ]
    index = NgramIndex.of(
        [Words.folded(pa.array([" ".join(item)])).hashes for item in items],
        list(map(len, items)),
    )
    words = Words.folded(
        pa.array(
            [" ".join(generate_words(i, 1_000) + item) for i, item in enumerate(items)]
        )
    )
    with mock.patch.object(
        run_index, "window_hashes", wraps=run_index.window_hashes
    ) as hash_spy:
        _, matched_items = index.search(words)
    assert sorted(matched_items) == list(range(len(items)))
    assert sum(len(call.args[0]) for call in hash_spy.call_args_list) < 1.5 * len(
        words.hashes
    )


@given(
    st.lists(
        st.lists(st.integers(0, 4), min_size=4, max_size=4), min_size=1, max_size=6
    )
)
@settings(deadline=None)
def test_tfidf_norms_use_per_row_term_frequencies(rows):
    idf = np.array([0.5, 1, 3, 7, 0], np.float32)
    expected = [
        np.linalg.norm(np.bincount(row, minlength=len(idf)) * idf) for row in rows
    ]
    assert np.allclose(
        TfIdf(idf, np.zeros(0, np.int32)).norms(np.array(rows, np.int32)), expected
    )


def test_search_matches_brute_force_matrix_product(spark):
    items = [generate_words(f"item {i}", 40) for i in range(30)]
    texts = [
        " ".join(generate_words(i, 90) + item[: i + 5]) for i, item in enumerate(items)
    ] + ["", "alone"]
    corpus = Corpus.of(select_texts(create_documents_df(spark, list(enumerate(texts)))))
    index = build_index(
        corpus,
        [Words.folded(pa.array([" ".join(item)])).hashes for item in items],
        rank=24,
    )

    passages = Passages.of(Words.folded(pa.array(texts)))
    buckets = passages.buckets()
    norms = index.weights.norms(passages.buckets())
    latent = (
        corpus.idf[buckets][..., None] * index.basis[index.weights.columns[buckets]]
    ).sum(axis=1)
    cosines = latent @ index.probes.T / norms[:, None]
    for min_cosine in (-0.1, 0.1, 0.25, 0.6):
        match_mask = np.zeros(cosines.shape, bool)
        match_mask[index.search(passages, norms, min_cosine)] = True
        assert match_mask.any()
        assert np.allclose(
            cosines[match_mask != (cosines >= min_cosine)], min_cosine, atol=1e-6
        )


@pytest.mark.parametrize("width", [1, 40, 300, 2_700])
def test_gram_tiles_match_reference_and_do_not_grow_with_duplicate_input(spark, width):
    rng = np.random.default_rng(width)
    blocks = rng.integers(0, width, (7_000, 16))
    weights = rng.random(6_999) * (rng.random(6_999) < 0.9)
    factor = rng.standard_normal((width, 3))
    passages = np.hstack((blocks[:-1], blocks[1:]))
    projection = (factor[passages] * (passages != 0)[..., None]).sum(axis=1) * weights[
        :, None
    ]
    expected = np.zeros_like(factor)
    np.add.at(expected, passages, projection[:, None])
    expected[0] = 0

    table_sizes = set()
    for num_copies in (1, 18):
        input_df = spark.range(num_copies, numPartitions=num_copies)
        with temporary_table(
            gram.compute_gram_tiles(input_df, lambda _: (blocks, weights), width)
        ) as tiles_df:
            product = gram.multiply_gram(tiles_df, factor)
            table_sizes.add(
                tuple(tiles_df.selectExpr("count(*)", "sum(length(cells))").first())
            )
            files = [Path(urlparse(uri).path) for uri in tiles_df.inputFiles()]
        assert np.allclose(
            product / num_copies, expected, rtol=0, atol=1e-5 * abs(expected).max()
        )
        assert files and not any(file.exists() for file in files)
    assert len(table_sizes) == 1
