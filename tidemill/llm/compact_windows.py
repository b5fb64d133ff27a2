"""Compact windows (Feng and Deng 2021): construction and per-document processing.

Tokens are word shingles. For a given hash function, each node of a text's Cartesian tree is the minimum token of a
span, and therefore the MinHash of every subspan that contains it. One window per node represents all those subspans.
Subtrees shorter than the minimum passage length are pruned, which leaves about two windows per passage length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidemill.llm.arrays import (
    GOLDEN_RATIO_64,
    find_component_roots,
    mix64,
    concat_ranges,
)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# An odd multiplier permutes positions, which breaks ties between equal tokens pseudo-randomly and keeps trees shallow.
_HASH_MULTIPLIER = GOLDEN_RATIO_64 >> np.uint64(32)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for near-duplicate passage detection. A repeat is a passage of at least ``min_words`` words whose
    shingles have a Jaccard similarity of at least ``threshold`` with those of a passage in an earlier document.

    Passages become candidates if ``min_agreeing`` of their ``hash_functions`` MinHash values match, as exact duplicates
    always do. With the defaults, recall is 97% for the shortest repeats at the threshold, and higher for longer or more
    similar ones.
    """

    min_words: int = 50
    threshold: float = 0.8
    shingle_words: int = 5
    hash_functions: int = 4
    min_agreeing: int = 2

    @property
    def width(self) -> int:
        """Minimum passage length in tokens."""
        return self.min_words - self.shingle_words + 1


class WindowPositions(NamedTuple):
    """Each window's hash ``function`` index and the ``first`` and ``last`` start of a minimum-length passage in it."""

    function: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def pack(self) -> np.ndarray:
        """Bit-pack each window into one integer to reduce shuffle size. Packed values sort by ``first``."""
        return self.first << 24 | (self.last - self.first) << 8 | self.function

    @classmethod
    def unpack(cls, packed: np.ndarray) -> WindowPositions:
        return cls(packed & 0xFF, packed >> 24, (packed >> 24) + (packed >> 8 & 0xFFFF))


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, hash_index: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, signature and packed position. All trees in the batch are built breadth-first."""
    hashes = mix64(tokens ^ mix64(np.array([hash_index + 1], np.uint64)))
    positions = concat_ranges(np.zeros_like(offsets[1:]), np.diff(offsets)).view(
        np.uint64
    )
    keys = np.append(
        hashes & ~_LOW_32_MASK | positions * _HASH_MULTIPLIER & _LOW_32_MASK,
        _LOW_32_MASK,
    )

    levels = []
    rows, starts, ends = np.arange(len(offsets) - 1), offsets[:-1], offsets[1:]
    while len(rows):
        rows, starts, ends = (
            column[ends - starts >= width] for column in (rows, starts, ends)
        )
        min_keys = np.minimum.reduceat(keys, np.column_stack((starts, ends)).ravel())[
            ::2
        ]
        roots = offsets[rows] + (
            min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK
        ).view(np.int64)
        levels.append((rows, starts, roots, ends))
        rows = np.repeat(rows, 2)
        starts, ends = (
            np.column_stack((starts, roots + 1)).ravel(),
            np.column_stack((roots, ends)).ravel(),
        )

    rows, starts, roots, ends = map(np.concatenate, zip(*levels, strict=True))
    first = np.maximum(starts, roots - width + 1)
    last = np.minimum(roots, ends - width)
    return (
        rows,
        hashes[roots].view(np.int64),
        WindowPositions(hash_index, first - offsets[rows], last - offsets[rows]).pack(),
    )


def merge_collision_regions(
    pair_ids: np.ndarray,
    current: WindowPositions,
    other: WindowPositions,
    config: RepeatConfig,
) -> np.ndarray:
    """Merge overlapping or adjacent hash collisions. The input must be sorted by document pair id, then by position.

    A collision is a rectangle: a range of start positions in one text by a range in the other. Passages match where
    the rectangles of enough hash functions overlap. Each output row is a cluster of such rectangles: the index of a
    representative collision, then the start and end of the covered tokens in the current text and in the other.
    """
    num_collisions = len(pair_ids)
    neighbor_counts = (
        np.searchsorted(
            pair_ids << 32 | current.first,
            pair_ids << 32 | current.last + 1,
            side="right",
        )
        - np.arange(num_collisions)
        - 1
    )
    left = np.repeat(np.arange(num_collisions), neighbor_counts)
    right = concat_ranges(np.arange(num_collisions) + 1, neighbor_counts)
    gap = np.maximum(
        other.first[right] - other.last[left], other.first[left] - other.last[right]
    )
    gap = np.maximum(gap, current.first[right] - current.last[left])

    function_masks = 1 << current.function
    for dst, src in ((left, right), (right, left)):
        np.bitwise_or.at(
            function_masks, dst[gap <= 0], 1 << current.function[src[gap <= 0]]
        )
    roots = find_component_roots(num_collisions, left[gap <= 1], right[gap <= 1])
    matched_roots = np.unique(
        roots[np.bitwise_count(function_masks) >= config.min_agreeing]
    )

    def reduce_by_cluster(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        reduction.at(result := values.copy(), roots, values)
        return result[matched_roots]

    bounds = [
        (
            reduce_by_cluster(np.minimum, side.first),
            reduce_by_cluster(np.maximum, side.last) + config.width,
        )
        for side in (current, other)
    ]
    return np.column_stack((matched_roots, *bounds[0], *bounds[1]))


def find_high_frequency_segments(
    rows: np.ndarray,
    shared: WindowPositions,
    frequent_rows: np.ndarray,
    frequent: WindowPositions,
    config: RepeatConfig,
) -> np.ndarray:
    """Return (row, start, end) of ``shared`` window runs with ``min_agreeing`` depth and a ``frequent`` window."""
    window_starts = np.sort(rows << 32 | shared.first)
    window_ends = np.sort(rows << 32 | shared.last + 1)
    run_indices = np.flatnonzero(window_starts > np.append(-1, window_ends)[:-1])
    run_starts = window_starts[run_indices]
    run_ends = window_ends[np.append(run_indices, len(window_ends))[1:] - 1]
    depth = (
        np.arange(len(window_starts))
        + 1
        - np.searchsorted(window_ends, window_starts, side="right")
    )
    anchors = (
        window_starts[depth >= config.min_agreeing],
        frequent_rows << 32 | frequent.first,
    )
    selected_runs = np.intersect1d(
        *(
            np.searchsorted(run_starts, positions, side="right") - 1
            for positions in anchors
        )
    )
    segment_rows, segment_starts = np.divmod(run_starts[selected_runs], 1 << 32)
    return np.column_stack(
        (
            segment_rows,
            segment_starts,
            segment_starts + (run_ends - run_starts)[selected_runs] + config.width - 1,
        )
    )
