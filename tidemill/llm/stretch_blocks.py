"""Compare segments with earlier segments that contain their probes, without materializing a row per pair.

Candidate sources (``holders``) are packed into blocks, and the query segments (``seekers``) for each block are hash
partitioned into tiles of about the same size. A task processes one block and one tile at a time, so a large group of
near duplicates is distributed across the cluster in bounded chunks.

In such a group, nearly every pair yields a passage with different bounds. When there may be many candidate sources, a
task therefore returns only what its passages add to the known spans, with overlapping passages merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)
from tidemill.llm.batches import Columns, map_batches
from tidemill.llm.compact_windows import RepeatConfig
from tidemill.llm.documents import among
from tidemill.llm.excerpts import Excerpts
from tidemill.plans.lineage import materialize_and_clean_shuffle, settled
from tidemill.plans.tiles import tiled_join

BLOCK_TOKENS = 1 << 17

_ROW_KEY_COLUMNS = ["doc_id", "row_key"]
_SPAN_COLUMNS = (*_ROW_KEY_COLUMNS, "start", "end")
_TILE_COLUMNS = ["block", "tile"]

_SearchFn = Callable[[pa.Table, pa.Table, RepeatConfig], np.ndarray]


@settled
def compare_in_blocks(
    probes: DataFrame, holders: DataFrame, stretches: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Return similar passages as ``doc_id``, ``row_key``, ``start``, ``end`` and the smallest ``source_id``.

    Each segment in the materialized ``probes`` is compared with all earlier ``holders`` that share its ``company`` key.
    """
    return _keep_earliest_source(
        _search_tiles(*build_tiles(probes, holders, stretches), _spans, repeats)
    )


@settled
def extend_in_blocks(
    found: DataFrame,
    texts: DataFrame,
    probes: DataFrame,
    holders: DataFrame,
    stretches: DataFrame,
    repeats: RepeatConfig,
) -> DataFrame:
    """Return a compact set of the spans that ``compare_in_blocks`` would add to the repeats ``found`` in ``texts``.

    Combined with ``found``, both results remove the same words, give each merged span the same smallest source, and
    report the same sources among documents that have a text without repeats.
    """
    seekers, blocks = build_tiles(probes, holders, stretches)
    known_spans = _group_spans_by_segment(_merge_spans(found), stretches)
    reported_spans = materialize_and_clean_shuffle(
        _search_tiles(
            seekers.join(known_spans, "stretch", "left"),
            blocks,
            _find_additional_spans,
            repeats,
        )
    )
    new_spans = materialize_and_clean_shuffle(
        _merge_spans(reported_spans.where("start < end"))
    )

    # Merging keeps only the smallest source. Restore a dropped source if no block has an earlier one for its passage.
    dropped_sources = materialize_and_clean_shuffle(
        among(
            blocks,
            _find_unreported_sources(
                reported_spans, found.unionByName(new_spans), texts
            ),
        )
    )
    if dropped_sources.isEmpty():
        return new_spans
    passages = materialize_and_clean_shuffle(
        _keep_earliest_source(
            _search_tiles(
                _semi_join_on_tile(seekers, dropped_sources),
                dropped_sources,
                _spans,
                repeats,
            )
        )
    )
    matched_seekers = materialize_and_clean_shuffle(
        seekers.join(
            materialize_and_clean_shuffle(_group_spans_by_segment(passages, stretches)),
            "stretch",
        )
    )
    alternatives = _search_tiles(
        matched_seekers,
        _semi_join_on_tile(blocks, matched_seekers),
        _find_alternative_sources,
        repeats,
    )
    return new_spans.unionByName(
        _keep_earliest_source(passages.unionByName(alternatives))
    )


def build_tiles(
    probes: DataFrame, holders: DataFrame, stretches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the query and source segments keyed by ``block`` and ``tile``, both with ``tokens`` and ``companies``."""
    assignments = materialize_and_clean_shuffle(_assign_blocks(holders, stretches))
    block_groups = materialize_and_clean_shuffle(
        assignments.select("block", F.explode("companies").alias("company")).distinct()
    )
    probe_matches = tiled_join(
        probes.select("stretch", "size", "company"),
        block_groups,
        ["company"],
        F.lit(True),
    )
    block_queries = materialize_and_clean_shuffle(
        probe_matches.groupBy("stretch", "size", "block").agg(
            F.collect_list("company").alias("companies")
        )
    )
    tile_counts = materialize_and_clean_shuffle(
        block_queries.groupBy("block").agg(
            F.ceil(F.sum("size") / BLOCK_TOKENS).alias("tiles")
        )
    )

    queries, sources = (
        side.join(tile_counts, "block").join(stretches, "stretch")
        for side in (block_queries, assignments)
    )
    seekers = queries.select(
        "block",
        F.pmod("stretch", "tiles"),
        "tokens",
        "companies",
        "stretch",
        *_ROW_KEY_COLUMNS,
        "start",
    )
    blocks = sources.select(
        "block",
        F.explode(F.expr("sequence(0, tiles - 1)")),
        "tokens",
        "companies",
        "doc_id",
    )
    common_columns = "block", "tile", "tokens", "companies"
    return seekers.toDF(
        *common_columns, "stretch", *_ROW_KEY_COLUMNS, "start"
    ), blocks.toDF(*common_columns, "source_id")


def _assign_blocks(holders: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return each source segment's ``companies`` and ``block``. A block is identified by the id of its first segment."""

    def assign_block_ids(batch: pa.RecordBatch) -> Columns:
        is_block_start = run_start_mask(
            lengths_to_offsets(batch["size"].to_numpy())[:-1] // BLOCK_TOKENS
        )
        return {
            "block": batch["stretch"].to_numpy()[is_block_start][
                np.cumsum(is_block_start) - 1
            ]
        }

    # Segments that mostly repeat the same document are queried together, so sort them next to each other.
    origin = F.mode("first_id", deterministic=True).alias("origin")
    sources = holders.groupBy("stretch").agg(
        origin, F.collect_list("company").alias("companies")
    )
    sources_with_size = materialize_and_clean_shuffle(
        sources.join(stretches.selectExpr("stretch", "end - start AS size"), "stretch")
    )
    return map_batches(
        sources_with_size.orderBy("origin", "stretch"),
        assign_block_ids,
        "stretch long, block long, companies array<long>",
    )


def _search_tiles(
    seekers: DataFrame, blocks: DataFrame, search_fn: _SearchFn, repeats: RepeatConfig
) -> DataFrame:
    """Apply ``search_fn`` to each tile and its block, returning spans with document-relative positions."""

    def search_tile(tile: pa.Table, block: pa.Table) -> pa.Table:
        rows, starts, ends, source_ids = (
            search_fn(tile, block, repeats)
            if len(tile) and len(block)
            else _empty_spans()
        ).T
        doc_ids, row_keys, segment_starts = (
            tile[name].to_numpy()[rows] for name in (*_ROW_KEY_COLUMNS, "start")
        )
        return pa.table(
            [
                doc_ids,
                row_keys,
                segment_starts + starts,
                segment_starts + ends,
                source_ids,
            ],
            [*_SPAN_COLUMNS, "source_id"],
        )

    # Neither side of a cogroup may carry columns that the other is derived from, so re-alias the columns of both.
    left, right = (
        side.toDF(*side.columns).groupBy(*_TILE_COLUMNS) for side in (seekers, blocks)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in (*_SPAN_COLUMNS, "source_id"))
    )


def _semi_join_on_tile(side: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows of ``side`` whose block and tile also appear in the materialized ``other``."""
    return side.join(
        materialize_and_clean_shuffle(other.select(*_TILE_COLUMNS).distinct()),
        _TILE_COLUMNS,
        "semi",
    )


def _keep_earliest_source(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*_SPAN_COLUMNS).agg(F.min("source_id").alias("source_id"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text, keeping the smallest ``source_id``."""
    window = Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opening",
        F.when(prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")),
    )
    islands = flagged.withColumn("start", F.max("opening").over(window)).groupBy(
        *_ROW_KEY_COLUMNS, "start"
    )
    return islands.agg(F.max("end").alias("end"), F.min("source_id").alias("source_id"))


def _group_spans_by_segment(spans: DataFrame, stretches: DataFrame) -> DataFrame:
    """Return each segment id (``stretch``) with the sorted ``spans`` that overlap it, omitting segments with none."""
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "source_id"))
    ).alias("spans")
    overlapping = F.filter(
        "spans",
        lambda span: (span["start"] < F.col("end")) & (span["end"] > F.col("start")),
    )
    segments_with_spans = stretches.join(
        spans.groupBy(*_ROW_KEY_COLUMNS).agg(sorted_spans), _ROW_KEY_COLUMNS
    )
    return segments_with_spans.select("stretch", overlapping.alias("spans")).where(
        F.size("spans") > 0
    )


def _find_unreported_sources(
    spans: DataFrame, found: DataFrame, texts: DataFrame
) -> DataFrame:
    """Materialize each ``source_id`` in ``spans`` that is not a source in ``found`` and has a text without repeats."""
    source_ids = spans.select("source_id").subtract(found.select("source_id"))
    texts_without_repeats = among(
        texts, materialize_and_clean_shuffle(source_ids.toDF("doc_id"))
    ).join(found, _ROW_KEY_COLUMNS, "anti")
    return materialize_and_clean_shuffle(
        texts_without_repeats.select(F.col("doc_id").alias("source_id")).distinct()
    )


def _find_additional_spans(
    seekers: pa.Table, block: pa.Table, repeats: RepeatConfig
) -> np.ndarray:
    """Return an empty marker span per source, plus merged passages that add words or a smaller source to known spans."""
    spans = _spans(seekers, block, repeats)
    known_spans = _extract_spans(seekers)
    source_markers = spans[np.unique(spans[:, 3], return_index=True)[1]]
    source_markers[:, 2] = source_markers[:, 1]
    if len(known_spans):
        known_spans[:, 1] = np.maximum(known_spans[:, 1], 0)
        preceding_idx = (
            np.searchsorted(
                _span_sort_keys(known_spans)[0], _span_sort_keys(spans)[0], side="right"
            )
            - 1
        )
        is_covered = (preceding_idx >= 0) & (
            _span_sort_keys(spans)[1] <= _span_sort_keys(known_spans)[1][preceding_idx]
        )
        spans = spans[~is_covered | (spans[:, 3] < known_spans[preceding_idx, 3])]
    starts, ends = _span_sort_keys(spans)
    group_starts = np.flatnonzero(
        starts > np.maximum.accumulate(np.append(-1, ends))[:-1]
    )
    merged_ends = np.maximum.reduceat(spans[:, 2], group_starts)
    source_ids = np.minimum.reduceat(spans[:, 3], group_starts)
    return np.vstack(
        (
            source_markers,
            np.column_stack((spans[group_starts, :2], merged_ends, source_ids)),
        )
    )


def _find_alternative_sources(
    seekers: pa.Table, block: pa.Table, repeats: RepeatConfig
) -> np.ndarray:
    """Return passages with the same bounds as a query's known spans, from sources earlier than its latest known one."""
    known_spans = _extract_spans(seekers)
    max_source_ids = np.maximum.reduceat(
        known_spans[:, 3], np.flatnonzero(run_start_mask(known_spans[:, 0]))
    )
    spans = _spans(seekers, block, repeats, max_source_ids)
    bounds_ids = np.unique(
        np.vstack((spans, known_spans))[:, :3], axis=0, return_inverse=True
    )[1].ravel()
    return spans[np.isin(bounds_ids[: len(spans)], bounds_ids[len(spans) :])]


def _extract_spans(seekers: pa.Table) -> np.ndarray:
    """Convert the ``spans`` column of ``seekers`` to the array format returned by ``_spans``."""
    flat_spans, offsets = flatten_list_array(seekers["spans"].combine_chunks())
    rows, (starts, ends, source_ids) = offsets_to_row_indices(offsets), (
        field.to_numpy() for field in flat_spans.flatten()
    )
    segment_starts = seekers["start"].to_numpy()[rows]
    return np.column_stack(
        (rows, starts - segment_starts, ends - segment_starts, source_ids)
    )


def _span_sort_keys(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack span starts and ends into integer keys that sort by query row, then by position."""
    return spans[:, 0] << 32 | spans[:, 1], spans[:, 0] << 32 | spans[:, 2]


def _spans(
    seekers: pa.Table,
    block: pa.Table,
    repeats: RepeatConfig,
    below: np.ndarray | None = None,
) -> np.ndarray:
    """Return a tile's sorted, distinct passages as (query row, segment-relative start and end, smallest source id).

    Only sources with an id less than the query's entry in ``below`` are considered. This defaults to its ``doc_id``.
    """
    source_ids = block["source_id"].to_numpy()
    below = seekers["doc_id"].to_numpy() if below is None else below
    source_rows, query_rows = np.nonzero(
        (_shared_group_mask(seekers, block) & (source_ids < below[:, None])).T
    )
    excerpts = Excerpts(
        seekers["tokens"].to_pylist() + block["tokens"].to_pylist(), repeats
    )
    spans = _empty_spans()
    pending: list[np.ndarray] = []
    for passages in excerpts.similar_passages(query_rows, len(seekers) + source_rows):
        pending.append(
            np.column_stack(
                (
                    query_rows[passages[:, 0]],
                    passages[:, 1:],
                    source_ids[source_rows[passages[:, 0]]],
                )
            )
        )
        if sum(map(len, pending)) > max(len(spans), BLOCK_TOKENS):
            spans = _min_source_per_span(np.vstack([spans, *pending]))
            pending = []
    return _min_source_per_span(np.vstack([spans, *pending]))


def _empty_spans() -> np.ndarray:
    return np.empty((0, 4), np.int64)


def _min_source_per_span(spans: np.ndarray) -> np.ndarray:
    sorted_spans = spans[np.lexsort((spans[:, 2], spans[:, 0] << 32 | spans[:, 1]))]
    group_starts = np.flatnonzero(run_start_mask(*sorted_spans.T[:3]))
    return np.column_stack(
        (
            sorted_spans[group_starts, :3],
            np.minimum.reduceat(sorted_spans[:, 3], group_starts),
        )
    )


def _shared_group_mask(seekers: pa.Table, block: pa.Table) -> np.ndarray:
    """Return a boolean query-by-source matrix of which pairs share a group key in ``companies``."""
    query_groups, query_offsets = flatten_list_array(
        seekers["companies"].combine_chunks()
    )
    source_groups, source_offsets = flatten_list_array(
        block["companies"].combine_chunks()
    )
    unique_groups, group_idx = np.unique(
        np.concatenate((source_groups.to_numpy(), query_groups.to_numpy())),
        return_inverse=True,
    )
    source_rows = offsets_to_row_indices(source_offsets)
    group_bitsets = np.zeros((len(unique_groups), -(-len(block) // 64)), "<i8")
    np.bitwise_or.at(
        group_bitsets,
        (group_idx[: len(source_groups)], source_rows // 64),
        1 << source_rows % 64,
    )
    query_bitsets = np.bitwise_or.reduceat(
        group_bitsets[group_idx[len(source_groups) :]], query_offsets[:-1]
    )
    return np.unpackbits(
        query_bitsets.view(np.uint8), axis=1, count=len(block), bitorder="little"
    ).view(bool)
