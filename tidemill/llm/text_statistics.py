"""Surface-level text statistics, used by quality rules and as features for the quality model."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.arrays import (
    GOLDEN_RATIO_64,
    count_covering_intervals,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from tidemill.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SHORT_WORD_BYTES = 3
# Added to the word count in the denominator of a ratio, so that very short texts do not get extreme values.
_SMOOTHING_WORDS = 3


def compute_basic_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words`` per text.

    Only non-blank lines are counted, and a duplicate line must match an earlier one exactly. A word is repeated if it
    is part of a 5-gram that occurs at least twice in the text; the first occurrence counts too.
    """
    line_counts = np.array(
        [_count_lines(text) for text in texts.cast(pa.large_binary()).to_pylist()],
        np.int64,
    )
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - words.count_bytes(_CONTINUATION_BYTES),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_lines": line_counts[:, 0],
        "n_dup_lines": line_counts[:, 1],
        "n_repeat_words": _count_repeated_words(words),
    }


def extract_surface_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text. No feature depends on a language's vocabulary."""
    words = Words.verbatim(texts)
    counts = compute_basic_counts(texts, words)
    repeats_previous = np.zeros(len(words.hashes), bool)
    repeats_previous[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    per_word = [
        counts["n_symbols"],
        counts["n_repeat_words"],
        counts["n_lines"],
        row_sums(repeats_previous, words.offsets),
        row_sums(words.ends - words.starts <= _SHORT_WORD_BYTES, words.offsets),
        words.count_bytes(b"!?"),
        words.count_bytes(b".,;:"),
    ]
    per_character = [
        words.count_bytes(char_class.encode())
        for char_class in (string.ascii_uppercase, string.digits)
    ]
    smoothed_words = words.counts + _SMOOTHING_WORDS
    smoothed_chars = pc.utf8_length(texts).to_numpy() + _SMOOTHING_WORDS * REPEAT_WINDOW
    ratios = [
        *(count / smoothed_words for count in per_word),
        *(count / smoothed_chars for count in per_character),
        counts["n_dup_lines"] / (counts["n_lines"] + 1),
    ]
    return np.column_stack(
        [
            *np.minimum(ratios, 1),
            np.log1p(counts["word_chars"] / smoothed_words),
            np.log(smoothed_words),
            1 / smoothed_words,
        ]
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    shingles, offsets = words.shingles(REPEAT_WINDOW)
    # Salt each hash with its row index so that a single sort finds the duplicates within every text in the batch.
    salted = (
        shingles + offsets_to_row_indices(offsets).view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(salted)
    duplicates = np.flatnonzero(np.diff(salted[order]) == 0)
    window_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[
        order[np.concatenate((duplicates, duplicates + 1))]
    ]
    return row_sums(
        count_covering_intervals(
            window_starts, window_starts + REPEAT_WINDOW, len(words.starts)
        )
        > 0,
        words.offsets,
    )
