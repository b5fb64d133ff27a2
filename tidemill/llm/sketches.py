"""Shingle sets, bottom-k sketches, and pairwise similarity checks within small groups."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.llm.arrays import offsets_to_row_indices, sorted_distinct, window_hashes
from tidemill.llm.words import Words

_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. Sketches are only used to prune candidate pairs, with a
    false negative probability of about ``miss_chance``, or zero when the union of both sets fits in one sketch.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 128
    miss_chance: float = 1e-9

    @cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    @cached_property
    def slack(self) -> int:
        """Maximum number of values in a matching pair's union sketch that only one set holds (a binomial quantile)."""
        n, p = self.sketch_size, self.threshold
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        return min(n - 1, n - sum(tail < self.miss_chance for tail in accumulate(pmf)))

    def required_overlap(self, set_size: Column) -> Column:
        """Return the minimum number of values a set's sketch must share with the sketch of any matching set."""
        numerator, denominator = self.ratio
        max_differing = F.least(
            F.floor(set_size * (denominator - numerator) / numerator), F.lit(self.slack)
        )
        return F.least(
            F.ceil(set_size * numerator / denominator), self.sketch_size - max_differing
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than one shingle yields a single shingle, and a text with no words yields none.
        """
        words = Words.ascii_lower(texts)
        hashes, offsets = words.shingles(self.shingle_words)
        per_text = np.split(hashes, offsets[1:-1])
        for row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            per_text[row] = window_hashes(
                words.hashes[words.offsets[row] : words.offsets[row + 1]],
                words.counts[row],
            )
        return [sorted_distinct(shingles.view(np.int64)) for shingles in per_text]

    def linked(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of which pairs of full shingle sets meet the Jaccard threshold."""
        (numerator, denominator), sizes, overlaps = (
            self.ratio,
            np.diff(offsets),
            count_pairwise_overlaps(values, offsets),
        )
        return (denominator + numerator) * overlaps >= numerator * (
            sizes[:, None] + sizes
        )

    def plausible(
        self, values: np.ndarray, offsets: np.ndarray, set_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of which pairs of sketches may come from matching sets.

        Two sketches contain the full union of their sets up to the smaller of their maximum values. The fraction of
        this union sketch present in both estimates the Jaccard similarity.
        """
        (numerator, denominator), overlaps = self.ratio, count_pairwise_overlaps(
            values, offsets
        )
        cutoffs = np.where(
            set_sizes > self.sketch_size,
            values[offsets[1:] - 1],
            np.iinfo(np.int64).max,
        )
        counts_to_cutoff = np.array(
            [
                np.searchsorted(sketch, cutoffs, "right")
                for sketch in np.split(values, offsets[1:-1])
            ]
        )
        union_sizes = counts_to_cutoff + counts_to_cutoff.T - overlaps
        min_differing = np.maximum(
            union_sizes - overlaps, np.abs(set_sizes[:, None] - set_sizes)
        )
        within_slack = (
            union_sizes - overlaps
        ) * self.sketch_size <= self.slack * union_sizes
        return within_slack & (
            (denominator + numerator) * min_differing
            <= (denominator - numerator) * (set_sizes[:, None] + set_sizes)
        )


def count_pairwise_overlaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the values shared by each pair of different sets, multiplying their incidence matrix in column chunks."""
    num_sets = len(offsets) - 1
    order = np.argsort(values)
    equals_previous = np.concatenate(([False], np.diff(values[order]) == 0, [False]))[
        : len(values) + 1
    ]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((num_sets, num_sets), np.int64)
    chunk_width = _MAX_MATRIX_CELLS // num_sets
    for chunk_start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(
            *np.searchsorted(columns, (chunk_start, chunk_start + chunk_width))
        )
        incidence = np.zeros(
            (num_sets, columns[chunk][-1] - chunk_start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - chunk_start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
