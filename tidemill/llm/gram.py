"""Distributed Gram matrix A^T A, computed in one pass, where A holds the word counts of weighted passages.

Its size is bounded by the vocabulary, so the cost of multiplying by it does not grow with the corpus. Because it is
symmetric, only one half H is stored, with A^T A = H + H^T. H is a table of sparse square tiles, numbered in row-major
order over the lower triangle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import concat_ranges, run_start_mask
from tidemill.llm.batches import (
    Columns,
    WorkerSingleton,
    map_partitions,
    sum_over_batches,
)
from tidemill.llm.term_matrix import TermMatrix
from tidemill.session import using_settings

_TILE_SIZE = 256
_CELLS_PER_TILE = _TILE_SIZE * _TILE_SIZE
_TILES_SCHEMA = "tile long, cells binary, sums binary"

_NUM_COMMON_WORDS = 64
# The dense tiles take 19 MB and cover all pairs of the first 2,048 words.
_NUM_DENSE_TILES = 36
_MAX_BUFFERED_PAIRS = 1 << 19
_PASSAGES_PER_BATCH = 3072
_TASKS_PER_SUM = 16
# Each stored row holds a whole tile, so the Parquet reader must not buffer its default of thousands of rows.
_SMALL_READ_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 8}


def compute_gram_tiles(
    df: DataFrame,
    extract_passages: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    width: int,
) -> DataFrame:
    """Compute the Gram tiles of a matrix with ``width`` columns. Fastest when columns go from common to rare words.

    ``extract_passages`` returns the blocks of a batch, holding each word's column index or 0, and one weight per
    passage. Passage ``i`` consists of blocks ``i`` and ``i + 1``, and each of its word pairs contributes that weight.
    """

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        accumulator = _GramAccumulator(width)
        for blocks, weights in map(extract_passages, batches):
            for start in range(0, len(weights), _PASSAGES_PER_BATCH):
                end = start + _PASSAGES_PER_BATCH
                yield from accumulator.add(
                    TermMatrix.of(blocks[start : end + 1]), weights[start:end]
                )
        yield from accumulator.finish()

    tiles = map_partitions(df, accumulate, _TILES_SCHEMA)
    # Pre-aggregate neighbouring partitions so that no task has to read a tile from every other task.
    tiles = tiles.withColumn(
        "neighbours", F.floor(F.spark_partition_id() / _TASKS_PER_SUM)
    )
    for keys in (("tile", "neighbours"), ("tile",)):
        tiles = map_partitions(
            tiles.repartition(*keys).sortWithinPartitions("tile"),
            _merge_tiles,
            _TILES_SCHEMA,
        )
    return tiles


def multiply_gram(tiles: DataFrame, factor: np.ndarray) -> np.ndarray:
    """Multiply A^T A, given as a materialised table of tiles, by ``factor``."""
    shared_factor = WorkerSingleton.of(
        tiles.sparkSession, factor.astype(np.float32, order="C")
    )

    def add_tile_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = shared_factor.get()
        for tile_id, cells, sums in _unpack_tiles(batch):
            tile_row = (math.isqrt(8 * tile_id + 1) - 1) // 2
            rows, cols = (
                slice(i * _TILE_SIZE, (i + 1) * _TILE_SIZE)
                for i in (tile_row, tile_id - tile_row * (tile_row + 1) // 2)
            )
            tile = np.bincount(cells, sums, _CELLS_PER_TILE).reshape(
                _TILE_SIZE, _TILE_SIZE
            )[: len(total[rows]), : len(total[cols])]
            total[rows] += tile @ matrix[cols]
            total[cols] += tile.T @ matrix[rows]

    with using_settings(tiles.sparkSession, _SMALL_READ_BATCH_CONF):
        return sum_over_batches(tiles, add_tile_products, factor.shape)


class _GramAccumulator:
    """Accumulates one task's partial sum of H in bounded memory. Its methods yield the tiles they flush.

    Pairs involving a common word are computed by matrix products; all other pairs are enumerated. Pairs that fall in
    the dense tiles are summed in place, and the rest are buffered until there are enough to combine and flush.
    """

    def __init__(self, width: int):
        tile_idx, tile_offset = np.divmod(np.arange(width), _TILE_SIZE)
        self._as_row = (
            tile_idx * (tile_idx + 1) // 2 * _CELLS_PER_TILE + tile_offset * _TILE_SIZE
        )
        self._as_column = tile_idx * _CELLS_PER_TILE + tile_offset
        self._with_common = np.zeros((width, min(_NUM_COMMON_WORDS, width)))
        self._dense = np.zeros(_NUM_DENSE_TILES * _CELLS_PER_TILE + 1)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting_pairs = 0

    def add(self, blocks: TermMatrix, weights: np.ndarray) -> Iterator[Columns]:
        width, n_common = self._with_common.shape
        common_counts = blocks.where(blocks.columns < n_common).dense(n_common)
        rare = blocks.where(blocks.columns >= n_common)
        passage_counts = np.zeros((blocks.height + 1, n_common), np.float32)
        np.add(common_counts[:-1], common_counts[1:], out=passage_counts[1:-1])
        passage_counts[1:-1] *= weights[:, None].astype(np.float32)
        context_counts = passage_counts[:-1] + passage_counts[1:]
        self._with_common[:n_common] += common_counts.T @ context_counts / 2
        self._with_common += rare.transposed_times(context_counts, width)

        padded = np.pad(weights, 1).astype(np.float64)
        next_block_weight = padded[1:][rare.rows]
        same_block_weight = (padded[:-1] + padded[1:])[rare.rows]
        ends = np.cumsum(np.bincount(rare.rows, minlength=rare.height + 1))
        positions = np.arange(len(rare.rows))
        block_end = ends[rare.rows]
        next_block_end = ends[rare.rows + 1]
        columns = rare.columns.astype(np.intp)
        yield from self._enter(columns, columns, same_block_weight / 2)
        for start, end, weight in (
            (positions + 1, block_end, same_block_weight),
            (block_end, next_block_end, next_block_weight),
        ):
            left = np.repeat(columns, end - start)
            right = columns.take(concat_ranges(start, end - start))
            yield from self._enter(
                np.maximum(left, right),
                np.minimum(left, right),
                np.repeat(weight, end - start),
            )

    def finish(self) -> Iterator[Columns]:
        rows, columns = np.nonzero(self._with_common)
        yield from self._enter(rows, columns, self._with_common[rows, columns])
        yield from self._pass_on()
        for tile_id, tile in enumerate(self._dense[:-1].reshape(-1, _CELLS_PER_TILE)):
            yield from _pack_nonzero_cells(tile_id, tile)

    def _enter(
        self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> Iterator[Columns]:
        cells = self._as_row.take(rows) + self._as_column.take(columns)
        overflow_cell = len(self._dense) - 1
        np.add.at(self._dense, np.minimum(cells, overflow_cell), weights)
        if len(overflow_idx := np.flatnonzero(cells >= overflow_cell)):
            self._waiting.append((cells[overflow_idx], weights[overflow_idx]))
            self._waiting_pairs += len(overflow_idx)
        if self._waiting_pairs >= _MAX_BUFFERED_PAIRS:
            yield from self._pass_on()

    def _pass_on(self) -> Iterator[Columns]:
        if not self._waiting:
            return
        cells, weights = map(np.concatenate, zip(*self._waiting, strict=True))
        self._waiting, self._waiting_pairs = [], 0
        order = np.argsort(cells)
        cell_starts = np.flatnonzero(run_start_mask(cells[order]))
        sums = np.add.reduceat(weights[order], cell_starts)
        tile_ids, cells = np.divmod(cells[order[cell_starts]], _CELLS_PER_TILE)
        tile_starts = np.flatnonzero(run_start_mask(tile_ids))
        yield from map(
            _packed,
            tile_ids[tile_starts].tolist(),
            np.split(cells, tile_starts[1:]),
            np.split(sums, tile_starts[1:]),
        )


def _merge_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for tile_id, partials in groupby(
        (partial for batch in batches for partial in _unpack_tiles(batch)),
        itemgetter(0),
    ):
        tile = np.zeros(_CELLS_PER_TILE)
        for _, cells, sums in partials:
            np.add.at(tile, cells, sums)
        yield from _pack_nonzero_cells(tile_id, tile)


def _pack_nonzero_cells(number: int, tile: np.ndarray) -> Iterator[Columns]:
    if len(cells := np.flatnonzero(tile != 0)):
        yield _packed(number, cells, tile[cells])


def _packed(number: int, cells: np.ndarray, sums: np.ndarray) -> Columns:
    return {
        "tile": [number],
        "cells": [cells.astype("<u2").tobytes()],
        "sums": [sums.astype("<f4").tobytes()],
    }


def _unpack_tiles(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for tile_id, cells, sums in zip(
        batch["tile"].to_pylist(), batch["cells"], batch["sums"], strict=True
    ):
        yield tile_id, np.frombuffer(cells.as_buffer(), "<u2"), np.frombuffer(
            sums.as_buffer(), "<f4"
        ).astype(np.float64)
