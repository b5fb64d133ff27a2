"""Exact search for the word n-grams that texts share with a set of queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tidemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sorted_distinct,
    window_hashes,
)
from tidemill.llm.words import Words

_SLOT_MASK = np.uint64((1 << 21) - 1)


@dataclass(frozen=True)
class NgramIndex:
    """An index of sorted n-gram hashes (``runs``) and the query each belongs to (``queries``).

    ``occupied`` is a bitmap of hashed n-gram prefixes, each as long as the shortest n-gram. It acts as a prefilter that
    rules out most positions in a text for all ``lengths`` at once.
    """

    lengths: tuple[int, ...]
    runs: np.ndarray
    queries: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, queries: Sequence[np.ndarray], lengths: Sequence[int]) -> NgramIndex:
        """Index the n-grams of each query (an array of word hashes), taking n from the matching entry of ``lengths``."""
        ngrams_per_query = [
            sorted_distinct(window_hashes(*query))
            for query in zip(queries, lengths, strict=True)
        ]
        ngrams = np.concatenate(ngrams_per_query)
        query_ids = offsets_to_row_indices(
            lengths_to_offsets([len(hashes) for hashes in ngrams_per_query])
        )
        order = np.argsort(ngrams)
        occupied = np.zeros(int(_SLOT_MASK) + 1, bool)
        prefix_length = min(lengths)
        for query in queries:
            occupied[_slots(window_hashes(query, prefix_length))] = True
        return cls(
            tuple(sorted(set(lengths))), ngrams[order], query_ids[order], occupied
        )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram matches as parallel arrays of the starting word's index in the batch and the query index."""
        candidates = np.flatnonzero(
            self.occupied.take(_slots(window_hashes(words.hashes, self.lengths[0])))
        )
        words_left = (
            words.offsets[np.searchsorted(words.offsets, candidates, side="right")]
            - candidates
        )
        # Rehash only the words that follow a candidate position, and only once where candidates overlap.
        sizes = np.minimum(
            np.diff(candidates, append=len(words.hashes)), self.lengths[-1]
        )
        candidate_words = words.hashes[concat_ranges(candidates, sizes)]
        starts = lengths_to_offsets(sizes)[:-1]
        hits = []
        for length in self.lengths:
            positions, ngrams = (
                candidates[words_left >= length],
                window_hashes(candidate_words, length)[starts[words_left >= length]],
            )
            left, right = (
                np.searchsorted(self.runs, ngrams, side=side)
                for side in ("left", "right")
            )
            hits.append(
                (
                    np.repeat(positions, right - left),
                    self.queries[concat_ranges(left, right - left)],
                )
            )
        positions, query_ids = map(np.concatenate, zip(*hits, strict=True))
        return positions, query_ids


def _slots(ngram_hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes & _SLOT_MASK).view(np.int64)
