from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tidemill.llm.arrays import find_component_roots
from tidemill.llm.words import Words, to_code_points

TEXTS = st.lists(st.text("ab\0é🙂 \n\xa0", max_size=60), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.verbatim(pa.array(texts))
    expected = [split_words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    indices, vocabulary = words.vocabulary()
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert vocabulary.take(indices).to_pylist() == all_words
    assert (
        len(set(zip(all_words, words.hashes, strict=True)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_chunk_order():
    a, b = "abcdefgh", "ijklmnop"
    assert (
        len(set(Words.verbatim(pa.array([f"{a}{a}{b} {a}{b}{a} {b}{a}{a}"])).hashes))
        == 3
    )


def test_normalization_ignores_case_and_punctuation():
    indices, vocabulary = Words.folded(
        pa.array(["«Été», “très”—chaud! 日本。"])
    ).vocabulary()
    assert vocabulary.take(indices).to_pylist() == ["été", "très", "chaud", "日本"]


def test_to_code_points_handles_sliced_array():
    code_points, offsets = to_code_points(pa.array(["skipped", "é🙂", "", "a"])[1:])
    assert (code_points.tolist(), offsets.tolist()) == (
        [0xE9, 0x1F642, 0x61],
        [0, 2, 2, 3],
    )


def test_component_root_is_smallest_node():
    assert find_component_roots(
        7, np.array([6, 5, 4, 2]), np.array([5, 4, 1, 0])
    ).tolist() == [0, 1, 0, 3, 1, 1, 1]
