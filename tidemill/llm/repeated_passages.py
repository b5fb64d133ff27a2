"""Substring deduplication: remove passages that are exact or near duplicates of a passage in an earlier document.

1. Compute a few compact windows per text and hash function. Windows with the same signature collide.
2. For each document pair, use an interval join to find regions where collisions from enough hash functions overlap.
3. Verify each candidate by comparing the tokens of both regions exactly.

Each window is initially paired only with the earliest few windows of its signature, so the number of pairs stays linear
in the number of copies, even for a passage found in a third of all documents. Where this cap could miss a source, the
affected segments are searched exhaustively: identical segments are deduplicated, exact repeats are matched by
fingerprint, and the remaining fuzzy candidates are compared with every earlier segment that could be their source.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_start_mask,
    window_hashes,
)
from tidemill.llm.batches import Columns, map_batches
from tidemill.llm.compact_windows import (
    WindowPositions,
    RepeatConfig,
    merge_collision_regions,
    build_compact_windows,
    find_high_frequency_segments,
)
from tidemill.llm.documents import among, left_join_results, select_keyed_texts
from tidemill.llm.excerpts import TOKEN_DTYPE, Excerpts
from tidemill.llm.stretch_blocks import compare_in_blocks, extend_in_blocks
from tidemill.llm.stretch_index import SegmentIndex
from tidemill.llm.tallies import (
    HashAggregation,
    map_with_totals,
    matches,
    pack,
    make_combiner,
    unpack,
)
from tidemill.llm.words import Words
from tidemill.plans.lineage import materialize_and_clean_shuffle, settled

MAX_WINDOWS_PER_SIGNATURE = 3

# Candidate sources per probe in the first pass, which resolves frequent passages. Unresolved probes then check them all.
_EARLIEST_HOLDERS = 8

_REGION_COLUMNS = ("doc_id", "start", "end", "source_id", "source_start", "source_end")
_REPEATS_SCHEMA = "doc_id long, row_key long, start long, end long, source_id long"
_SPANS_SCHEMA = "spans array<struct<start:long,end:long,source_id:long>>"


@settled
def find_repeats(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return repeated spans as ``doc_id``, ``row_key``, word range [``start``, ``end``) and the earlier ``source_id``.

    Words are split on ASCII whitespace and indexed from 0, and matching is ASCII case-insensitive. Earlier means a
    smaller id, so first occurrences are not reported, nor are repeats within a document or between duplicate rows.
    Rows with a null id or a null, empty or short text are ignored. Spans may overlap, and overlapping passages may be
    merged into one span with the smallest of their source ids.
    """
    texts = select_keyed_texts(documents).where(F.col("doc_id").isNotNull())
    initial_matches = _find_initial_matches(texts, repeats)
    segments = initial_matches.where("source_id = doc_id").drop("source_id")
    segments = segments.withColumn("stretch", F.xxhash64("row_key", "start"))
    repeated_spans = (
        initial_matches.where("source_id < doc_id")
        .drop("tokens")
        .unionByName(materialize_and_clean_shuffle(_verbatim(segments, repeats)))
    )
    repeated_spans = _add_fuzzy_repeats(repeated_spans, texts, segments, repeats)
    return repeated_spans.withColumn("end", F.col("end") + repeats.shingle_words - 1)


def remove_repeated_spans(documents: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed_words``, the merged ``spans`` and the cleaned ``text`` for each row.

    Each span is removed along with its trailing whitespace. Other text is unchanged, and null becomes an empty string.
    """
    spans = F.sort_array(F.collect_set(F.struct("start", "end", "source_id"))).alias(
        "spans"
    )
    texts_with_spans = left_join_results(
        select_keyed_texts(documents),
        materialize_and_clean_shuffle(
            repeated_spans.groupBy("doc_id", "row_key").agg(spans)
        ),
    )

    def remove_spans(batch: pa.RecordBatch) -> Columns:
        words = Words.verbatim(batch["text"])
        merged = [
            _merge_spans(row_spans or []) for row_spans in batch["spans"].to_pylist()
        ]
        return {
            "n_words": words.counts,
            "n_removed_words": [
                sum(span["end"] - span["start"] for span in row_spans)
                for row_spans in merged
            ],
            "spans": merged,
            "text": [
                _remove_spans_from_text(words, row, row_spans)
                for row, row_spans in enumerate(merged)
            ],
        }

    return map_batches(
        texts_with_spans,
        remove_spans,
        f"doc_id long, n_words long, n_removed_words long, {_SPANS_SCHEMA}, text string",
    )


@settled
def _find_initial_matches(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the repeats in colliding regions, plus the segments to search exhaustively (``source_id = doc_id``)."""
    regions = _find_candidate_regions(texts, repeats)
    candidate_ids = regions.select(
        F.explode(F.array_compact(F.array("doc_id", "source_id"))).alias("doc_id")
    ).distinct()
    tokens = materialize_and_clean_shuffle(
        _tokens(
            among(texts, materialize_and_clean_shuffle(candidate_ids)), repeats
        ).distinct()
    )

    excerpts = regions.join(tokens, "doc_id").withColumn(
        "tokens", _slice_tokens("start", "end")
    )
    excerpts = materialize_and_clean_shuffle(excerpts)
    has_source = F.col("source_id").isNotNull()
    sources = tokens.select(F.col("doc_id").alias("source_id"), "tokens")
    pairs = (
        excerpts.where(has_source)
        .withColumnRenamed("tokens", "own")
        .join(sources, "source_id")
    )
    verified = _verify_candidates(
        pairs.withColumn("tokens", _slice_tokens("source_start", "source_end")), repeats
    )
    return materialize_and_clean_shuffle(verified).unionByName(
        _deduplicate_segments(excerpts.where(~has_source), repeats),
        allowMissingColumns=True,
    )


def _compute_windows(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return each text's packed window signatures and positions as ``windows``, and the window count as ``size``."""

    def compute_batch_windows(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = Words.ascii_lower(batch["text"]).shingles(
            repeats.shingle_words
        )
        windows_per_hash = [
            build_compact_windows(tokens, offsets, hash_idx, repeats.width)
            for hash_idx in range(repeats.hash_functions)
        ]
        rows, signatures, positions = map(
            np.concatenate, zip(*windows_per_hash, strict=True)
        )
        windows = np.column_stack((signatures, positions)).take(
            np.argsort(rows, kind="stable"), axis=0
        )
        sizes = np.bincount(rows, minlength=len(batch))
        return {"size": sizes, "windows": pack(windows, lengths_to_offsets(sizes))}

    return map_batches(
        texts, compute_batch_windows, "doc_id long, size long, windows binary"
    ).where("size > 0")


def _rank_within_signature(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted signature's zero-based rank within its group of equal values, and the size of that group."""
    counts = np.diff(np.flatnonzero(run_start_mask(signatures)), append=len(signatures))
    return concat_ranges(np.zeros_like(counts), counts), np.repeat(counts, counts)


def _keep_earliest_windows(windows: np.ndarray) -> np.ndarray:
    """Keep the earliest (signature, id, position) rows per signature, enough to detect high-frequency signatures."""
    (ranks, group_sizes), order = _rank_within_signature(windows[:, 0]), np.arange(
        len(windows)
    )
    tied = np.flatnonzero(group_sizes > 1)
    order[tied] = tied[np.lexsort(windows[tied].T[::-1])]
    return windows.take(order[ranks <= MAX_WINDOWS_PER_SIGNATURE + 1], axis=0)


@settled
def _find_candidate_regions(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return token ranges paired with a source range to verify. Ranges with a null source need an exhaustive search."""

    def extract_entries(table: pa.Table) -> np.ndarray:
        windows, counts = unpack(table["windows"], 2)
        return np.column_stack(
            (
                windows[:, 0],
                np.repeat(table["doc_id"].to_numpy(), counts),
                windows[:, 1],
            )
        )

    def join_intervals(table: pa.Table, earliest: np.ndarray) -> Columns:
        windows, (ranks, group_sizes) = extract_entries(table), _rank_within_signature(
            earliest[:, 0]
        )
        group_starts = np.flatnonzero(ranks == 0)
        matched_idx, group_idx = matches(windows[:, 0], earliest[group_starts])
        columns = np.vstack(
            (windows[matched_idx, 1], windows[matched_idx, 2], group_starts[group_idx])
        )
        columns = columns[:, np.lexsort(columns[::-1])]
        doc_ids, positions, group_starts = columns[:, run_start_mask(*columns)]

        counts = np.minimum(group_sizes[group_starts], MAX_WINDOWS_PER_SIGNATURE)
        window_idx = offsets_to_row_indices(lengths_to_offsets(counts))
        candidates = earliest[concat_ranges(group_starts, counts)]
        order = np.flatnonzero(candidates[:, 1] < doc_ids[window_idx])
        order = order[np.lexsort((candidates[order, 1], doc_ids[window_idx[order]]))]
        window_idx, (_, source_ids, source_positions) = (
            window_idx[order],
            candidates[order].T,
        )
        pair_ids = np.cumsum(run_start_mask(doc_ids[window_idx], source_ids))
        collision_idx, starts, ends, *source_bounds = merge_collision_regions(
            pair_ids,
            WindowPositions.unpack(positions[window_idx]),
            WindowPositions.unpack(source_positions),
            repeats,
        ).T
        paired = np.vstack(
            (
                doc_ids[window_idx[collision_idx]],
                starts,
                ends,
                source_ids[collision_idx],
                *source_bounds,
            )
        )

        rows = np.cumsum(run_start_mask(doc_ids)) - 1
        masks = (
            run_start_mask(doc_ids, positions),
            group_sizes[group_starts] > MAX_WINDOWS_PER_SIGNATURE + 1,
        )
        distinct, high_frequency = (
            (rows[mask], WindowPositions.unpack(positions[mask])) for mask in masks
        )
        unpaired = np.pad(
            find_high_frequency_segments(*distinct, *high_frequency, repeats).T,
            ((0, 3), (0, 0)),
        )
        unpaired[0] = doc_ids[run_start_mask(doc_ids)][unpaired[0]]
        regions = np.ma.array(np.hstack((paired, unpaired)), mask=False)
        regions[3:, len(collision_idx) :] = np.ma.masked
        return dict(zip(_REGION_COLUMNS, map(pa.array, regions), strict=True))

    aggregation = HashAggregation(
        3,
        extract_entries,
        _keep_earliest_windows,
        lambda windows: _rank_within_signature(windows[:, 0])[1] > 1,
    )
    schema = ", ".join(f"{name} long" for name in _REGION_COLUMNS)
    return map_with_totals(
        materialize_and_clean_shuffle(_compute_windows(texts, repeats)),
        F.col("size"),
        aggregation,
        join_intervals,
        schema,
    )


def _tokens(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    def tokenize(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = Words.ascii_lower(batch["text"]).shingles(
            repeats.shingle_words
        )
        return {
            "tokens": [
                row_tokens.tobytes()
                for row_tokens in np.split(tokens.astype(TOKEN_DTYPE), offsets[1:-1])
            ]
        }

    return map_batches(texts, tokenize, "doc_id long, row_key long, tokens binary")


def _slice_tokens(start: str, end: str) -> Column:
    token_bytes = TOKEN_DTYPE.itemsize
    return F.col("tokens").substr(
        F.col(start) * token_bytes + 1, (F.col(end) - F.col(start)) * token_bytes
    )


def _verify_candidates(pairs: DataFrame, repeats: RepeatConfig) -> DataFrame:
    def verify(batch: pa.RecordBatch) -> Columns:
        encoded = pa.concat_arrays([batch["own"], batch["tokens"]]).dictionary_encode()
        passages = Excerpts(encoded.dictionary.to_pylist(), repeats).similar_passages(
            *np.split(encoded.indices.to_numpy(), 2)
        )
        rows, starts, ends = np.vstack([np.empty((0, 3), np.int64), *passages]).T
        region_starts = batch["start"].to_numpy()[rows]
        id_columns = {
            name: batch[name].take(rows) for name in ("doc_id", "row_key", "source_id")
        }
        return id_columns | {
            "start": region_starts + starts,
            "end": region_starts + ends,
        }

    return map_batches(pairs, verify, _REPEATS_SCHEMA)


def _deduplicate_segments(excerpts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the segments with their ``tokens``, setting ``source_id`` to the first document with an identical one."""
    # Rows with the same id share their ranges, so a range may extend past the end of the shorter text.
    length = F.floor(F.length("tokens") / TOKEN_DTYPE.itemsize)
    segments = excerpts.where(length >= repeats.width).select(
        "doc_id", "row_key", "start", "tokens"
    )
    segments = segments.withColumns(
        {"end": F.col("start") + length, "fingerprint": F.xxhash64("tokens")}
    )
    first_occurrences = materialize_and_clean_shuffle(
        segments.groupBy("fingerprint").agg(F.min("doc_id").alias("source_id"))
    )
    return segments.join(first_occurrences, "fingerprint").drop("fingerprint")


def _add_fuzzy_repeats(
    repeated_spans: DataFrame,
    texts: DataFrame,
    segments: DataFrame,
    repeats: RepeatConfig,
) -> DataFrame:
    """Add fuzzy repeats between distinct segments that remove words not yet covered by ``repeated_spans``."""
    index = SegmentIndex.of(texts, segments, repeated_spans, repeats)
    probes = materialize_and_clean_shuffle(index.probes(repeated_spans))
    if probes.isEmpty():
        return repeated_spans
    candidates = materialize_and_clean_shuffle(index.holders(probes))
    rank = F.row_number().over(
        Window.partitionBy("company").orderBy("doc_id", "stretch")
    )
    earliest = candidates.withColumn("arrival", rank).where(
        F.col("arrival") <= _EARLIEST_HOLDERS
    )
    repeated_spans = repeated_spans.unionByName(
        compare_in_blocks(probes, earliest, segments, repeats)
    )

    # Adding spans can only eliminate probes, so the existing candidates already cover the remaining probes.
    probes = materialize_and_clean_shuffle(
        index.only(
            materialize_and_clean_shuffle(probes.select("stretch").distinct())
        ).probes(repeated_spans)
    )
    if probes.isEmpty():
        return repeated_spans
    candidates = among(
        candidates, materialize_and_clean_shuffle(probes.select("company").distinct())
    )
    return repeated_spans.unionByName(
        extend_in_blocks(repeated_spans, texts, probes, candidates, segments, repeats)
    )


def _verbatim(segments: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Find exact repeats by matching each minimum-length passage of the segments to the first document containing it."""

    def fingerprint_passages(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        excerpts = table["tokens"].to_pylist()
        lengths = np.array([len(tokens) // TOKEN_DTYPE.itemsize for tokens in excerpts])
        counts = np.maximum(lengths - repeats.width + 1, 0)
        fingerprints = window_hashes(
            np.frombuffer(b"".join(excerpts), TOKEN_DTYPE), repeats.width
        ).view(np.int64)
        return (
            fingerprints[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)],
            counts,
        )

    def extract_entries(table: pa.Table) -> np.ndarray:
        fingerprints, counts = fingerprint_passages(table)
        doc_ids = np.repeat(table["doc_id"].to_numpy(), counts)
        return np.column_stack((fingerprints, doc_ids, doc_ids))

    def build_spans(table: pa.Table, doc_id_ranges: np.ndarray) -> Columns:
        fingerprints, counts = fingerprint_passages(table)
        doc_ids, row_keys, segment_starts = (
            table[name].to_numpy() for name in ("doc_id", "row_key", "start")
        )
        matched_idx, range_idx = matches(fingerprints, doc_id_ranges)
        hits = np.vstack(
            (
                offsets_to_row_indices(lengths_to_offsets(counts))[matched_idx],
                concat_ranges(segment_starts, counts)[matched_idx],
                doc_id_ranges[range_idx, 1],
            )
        )
        rows, starts, source_ids = hits[:, hits[2] < doc_ids[hits[0]]]
        group_starts = np.flatnonzero(run_start_mask(rows, starts // repeats.width))
        return {
            "doc_id": doc_ids[rows[group_starts]],
            "row_key": row_keys[rows[group_starts]],
            "start": starts[group_starts],
            "end": np.maximum.reduceat(starts, group_starts) + repeats.width,
            "source_id": np.minimum.reduceat(source_ids, group_starts),
        }

    aggregation = HashAggregation(
        3,
        extract_entries,
        make_combiner(np.minimum, np.maximum),
        lambda doc_id_ranges: doc_id_ranges[:, 1] < doc_id_ranges[:, 2],
    )
    segment_tokens = segments.select("doc_id", "row_key", "start", "end", "tokens")
    repeated_spans = map_with_totals(
        segment_tokens,
        F.col("end") - F.col("start"),
        aggregation,
        build_spans,
        _REPEATS_SCHEMA,
    )
    # Passages that start within one passage length of each other overlap, so merge each bucket into one span.
    buckets = repeated_spans.groupBy(
        "doc_id", "row_key", F.floor(F.col("start") / repeats.width).alias("stretch")
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return buckets.agg(*bounds, F.min("source_id").alias("source_id")).drop("stretch")


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Merge sorted spans that overlap or are adjacent, keeping the smallest ``source_id``."""
    merged: list[dict[str, int]] = []
    for span in spans:
        if merged and span["start"] <= (last := merged[-1])["end"]:
            last.update(
                end=max(last["end"], span["end"]),
                source_id=min(last["source_id"], span["source_id"]),
            )
        else:
            merged.append(span)
    return merged


def _remove_spans_from_text(
    words: Words, row: int, spans: list[dict[str, int]]
) -> bytes:
    text_end = words.text_starts[row + 1] - 1

    def get_byte_offset(word_idx: int) -> int:
        return (
            words.starts[words.offsets[row] + word_idx]
            if word_idx < words.counts[row]
            else text_end
        )

    boundaries = [
        words.text_starts[row],
        *(get_byte_offset(span[bound]) for span in spans for bound in ("start", "end")),
        text_end,
    ]
    return b"".join(
        words.data[start:end] for start, end in list(pairwise(boundaries))[::2]
    )
