"""Batched comparison of excerpt pairs by the exact Jaccard similarity of their passages.

For each pair, the search starts with the span from the first to the last shared token. Spans below the similarity
threshold are split at their widest gap, so a verbatim run is never cut. Each step is vectorised across all pairs and
operates on runs of shared tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np

from tidemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    window_hashes,
)
from tidemill.llm.compact_windows import RepeatConfig

# 32 bits are enough to distinguish shingles within a single pair of texts.
TOKEN_DTYPE = np.dtype("<u4")

_TOKENS_PER_BATCH = 1 << 19
_LOW_32_MASK = 0xFFFFFFFF


class Excerpts:
    """Token sequences, each preprocessed once regardless of how many pairs it appears in."""

    def __init__(self, packed_tokens: Sequence[bytes], config: RepeatConfig):
        self._repeats = config
        self._lengths = np.array(
            [len(excerpt) // TOKEN_DTYPE.itemsize for excerpt in packed_tokens],
            np.int64,
        )
        self._offsets = lengths_to_offsets(self._lengths)
        self._prints = cache(
            lambda idx: window_hashes(
                np.frombuffer(packed_tokens[idx], TOKEN_DTYPE), config.width
            )
        )

        positions = np.arange(self._offsets[-1])
        sort_keys = np.sort(
            np.frombuffer(b"".join(packed_tokens), TOKEN_DTYPE).astype(np.int64) << 32
            | positions
        )
        tokens = sort_keys >> 32
        order = sort_keys & _LOW_32_MASK
        is_first = run_start_mask(tokens, offsets_to_row_indices(self._offsets)[order])
        self._codes = np.empty_like(positions)
        self._firsts = np.empty(len(positions), np.int32)
        self._codes[order] = np.cumsum(run_start_mask(tokens))
        self._firsts[order] = order[np.maximum.accumulate(positions * is_first)]
        dup_idx = np.flatnonzero(~is_first)
        self._recurring, self._previous = np.divmod(
            np.sort(order[dup_idx] << 32 | order[dup_idx - 1]), 1 << 32
        )

        # No token has code 0, so it serves as a sentinel that separates the runs of consecutive pairs.
        terminated = np.insert(self._codes, self._offsets[1:], 0)
        bounds = lengths_to_offsets(self._lengths + 1).tolist()
        self._closed = [terminated[start:end] for start, end in pairwise(bounds)]

    def similar_passages(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of (pair, start, end) for passages of excerpt ``left[pair]`` that match one in ``right[pair]``."""
        pairs = np.flatnonzero(
            np.minimum(self._lengths[left], self._lengths[right]) >= self._repeats.width
        )
        pairs = pairs[np.argsort(right[pairs], kind="stable")]
        batch_starts = np.flatnonzero(
            run_start_mask(np.cumsum(self._lengths[left[pairs]]) // _TOKENS_PER_BATCH)
        )
        for batch in np.split(pairs, batch_starts)[1:]:
            matches = np.vstack(
                [np.empty((0, 3), np.int64), *self._search(left[batch], right[batch])]
            )
            matches[:, 0] = batch[matches[:, 0]]
            yield matches

    def _search(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        width = self._repeats.width
        threshold = self._repeats.threshold
        pair_offsets = lengths_to_offsets(self._lengths[left] + 1)
        match_positions = self._mates(left, right, pair_offsets)
        runs = _find_true_runs(match_positions >= 0)
        starts, ends = runs.T
        lows, highs = (
            ufunc.reduceat(match_positions, runs.ravel())[::2]
            for ufunc in (np.minimum, np.maximum)
        )
        pairs = np.searchsorted(pair_offsets, starts, side="right") - 1
        cum_shared = lengths_to_offsets(ends - starts)
        gaps = starts - np.roll(ends, 1)

        first = np.flatnonzero(run_start_mask(pairs) | (gaps >= width))
        stop = np.append(first, len(runs))[1:]
        while (is_long := ends[stop - 1] - starts[first] >= width).any():
            first, stop = first[is_long], stop[is_long]
            pair, start, end, n_shared = (
                pairs[first],
                starts[first],
                ends[stop - 1],
                cum_shared[stop] - cum_shared[first],
            )
            run_idx = concat_ranges(first, stop - first)
            span_offsets = lengths_to_offsets(stop - first)[:-1]
            low, high = (
                np.minimum.reduceat(lows[run_idx], span_offsets),
                np.maximum.reduceat(highs[run_idx], span_offsets) + 1,
            )

            is_similar = np.minimum(n_shared, high - low) >= threshold * (end - start)
            candidates = (
                arr[is_similar]
                for arr in (
                    start,
                    end,
                    self._offsets[left[pair]] - pair_offsets[pair],
                    n_shared,
                    low,
                    high,
                )
            )
            is_similar[np.flatnonzero(is_similar)] = (
                self._jaccard(match_positions, *candidates) >= threshold
            )
            passages = np.column_stack(
                (pair, start - pair_offsets[pair], end - pair_offsets[pair])
            )
            yield passages[is_similar]

            has_gaps = stop - first > 1
            for pair_idx, *span in passages[~is_similar & ~has_gaps].tolist():
                yield np.insert(
                    self._verbatim(left[pair_idx], right[pair_idx], *span),
                    0,
                    pair_idx,
                    axis=1,
                )
            first, stop = _split_at_widest_gap(
                gaps, first[~is_similar & has_gaps], stop[~is_similar & has_gaps]
            )

    def _mates(
        self, left: np.ndarray, right: np.ndarray, pair_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the first position of each left token in the pair's right excerpt, or -1 if it is absent.

        ``pair_offsets`` gives the offset at which each pair's left tokens begin.
        """
        codes = np.concatenate([self._closed[idx] for idx in left.tolist()])
        match_positions = np.empty(len(codes), np.int32)
        position_by_code = np.full(len(self._codes) + 1, -1, np.int32)
        for first, stop in pairwise(
            [*np.flatnonzero(run_start_mask(right)), len(right)]
        ):
            right_slice = slice(*self._offsets[right[first] : right[first] + 2])
            left_slice = slice(pair_offsets[first], pair_offsets[stop])
            position_by_code[self._codes[right_slice]] = self._firsts[right_slice]
            match_positions[left_slice] = position_by_code[codes[left_slice]]
            position_by_code[self._codes[right_slice]] = -1
        return match_positions

    def _jaccard(
        self,
        match_positions: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        shift: np.ndarray,
        n_shared: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Compute the Jaccard similarity of each left range ``[start, end)`` and right range ``[low, high)``.

        Left ranges index into ``match_positions``; adding ``shift`` converts them to global token positions.
        """
        range_idx, positions = self._repeated(start + shift, end + shift)
        matched_range_idx = range_idx[
            match_positions[positions - shift[range_idx]] >= 0
        ]
        duplicates = range_idx, matched_range_idx, self._repeated(low, high)[0]
        left_dups, shared_dups, right_dups = (
            np.bincount(idx, minlength=len(start)) for idx in duplicates
        )
        intersection = n_shared - shared_dups
        return intersection / (
            end - start - left_dups + high - low - right_dups - intersection
        )

    def _repeated(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and position of each token that duplicates an earlier token in its range."""
        first, stop = np.searchsorted(self._recurring, (starts, ends))
        range_idx = offsets_to_row_indices(lengths_to_offsets(stop - first))
        dup_idx = concat_ranges(first, stop - first)
        in_range = self._previous[dup_idx] >= starts[range_idx]
        return range_idx[in_range], self._recurring[dup_idx[in_range]]

    def _verbatim(self, left: int, right: int, start: int, end: int) -> np.ndarray:
        tail = self._repeats.width - 1
        return _find_true_runs(
            np.isin(self._prints(left)[start : end - tail], self._prints(right))
        ) + (start, start + tail)


def _split_at_widest_gap(
    gaps: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each range of runs at its widest gap, taking the middle one on ties. ``gaps[i]`` precedes run ``i``."""
    inner_runs = concat_ranges(first + 1, stop - first - 1)
    offsets = lengths_to_offsets(stop - first - 1)
    is_widest = gaps[inner_runs] == np.repeat(
        np.maximum.reduceat(gaps[inner_runs], offsets[:-1]), np.diff(offsets)
    )
    widest_offsets = lengths_to_offsets(is_widest)[offsets]
    split_points = inner_runs[is_widest][
        widest_offsets[:-1] + np.diff(widest_offsets) // 2
    ]
    return np.concatenate((first, split_points)), np.concatenate((split_points, stop))


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
