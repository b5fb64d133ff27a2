"""Sparse-dense matrix multiplication for the document-term matrix of one batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidemill.llm.arrays import lengths_to_offsets, concat_ranges

_MAX_SMALL_GROUP_SIZE = 16
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TermMatrix:
    """A sparse word-count matrix with ``height`` rows, stored as one (row, column) pair per word, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    @classmethod
    def of(cls, term_ids: np.ndarray) -> TermMatrix:
        """Build the matrix from a 2-D array of each word's column index. Words with index 0 are skipped."""
        positions = np.flatnonzero(term_ids != 0)
        return cls(
            positions // term_ids.shape[1], term_ids.take(positions), len(term_ids)
        )

    def where(self, mask: np.ndarray) -> TermMatrix:
        positions = np.flatnonzero(mask)
        return TermMatrix(
            self.rows.take(positions), self.columns.take(positions), self.height
        )

    def dense(self, width: int) -> np.ndarray:
        counts = np.zeros((self.height, width), np.float32)
        np.add.at(counts.ravel(), self.rows * width + self.columns, np.float32(1))
        return counts

    def times(self, other: np.ndarray) -> np.ndarray:
        return _sum_row_groups(
            other, self.columns, np.bincount(self.rows, minlength=self.height)
        )

    def transposed_times(self, other: np.ndarray, width: int) -> np.ndarray:
        rows_by_column = (
            np.sort(self.columns.astype(np.int64) << 32 | self.rows) & 0xFFFFFFFF
        )
        return _sum_row_groups(
            other, rows_by_column, np.bincount(self.columns, minlength=width)
        )


def _sum_row_groups(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows at ``row_indices`` in consecutive groups of ``group_sizes``. Large groups are summed in chunks."""
    starts = lengths_to_offsets(group_sizes)[:-1]
    is_large = group_sizes > _MAX_SMALL_GROUP_SIZE
    sums = _sum_small_groups(
        matrix, row_indices, starts, np.where(is_large, 0, group_sizes)
    )
    if is_large.any():
        chunk_counts = -(-group_sizes[is_large] // _MAX_SMALL_GROUP_SIZE)
        chunk_offsets = (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * _MAX_SMALL_GROUP_SIZE
        )
        chunk_sizes = np.minimum(
            np.repeat(group_sizes[is_large], chunk_counts) - chunk_offsets,
            _MAX_SMALL_GROUP_SIZE,
        )
        partial_sums = _sum_small_groups(
            matrix,
            row_indices,
            np.repeat(starts[is_large], chunk_counts) + chunk_offsets,
            chunk_sizes,
        )
        sums[is_large] = _sum_row_groups(
            partial_sums, np.arange(len(chunk_sizes)), chunk_counts
        )
    return sums


def _sum_small_groups(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    group_sizes: np.ndarray,
) -> np.ndarray:
    """Sum each group of rows, batching groups of equal size so that one matrix product sums many of them."""
    sums = np.empty((len(group_sizes), matrix.shape[1]), matrix.dtype)
    sums[group_sizes == 0] = 0
    for size in range(1, group_sizes.max() + 1):
        groups = np.flatnonzero(group_sizes == size)
        ones = np.ones(size, matrix.dtype)
        batch_size = _ROWS_PER_BATCH // size
        member_indices = row_indices[starts[groups] + np.arange(size)[:, None]]
        for batch_start in range(0, len(groups), batch_size):
            batch_rows = matrix.take(
                member_indices[:, batch_start : batch_start + batch_size], axis=0
            )
            batch_sums = ones @ batch_rows.reshape(size, -1) if size > 1 else batch_rows
            sums[groups[batch_start : batch_start + batch_size]] = batch_sums.reshape(
                batch_rows.shape[1:]
            )
    return sums
